import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from tablecontext.sources.store import Store, new_scratch_path
from tablecontext.sources.tables import SCHEMAS
from tests.awkward_tables import EdgeCaseTables
from tests.support import add_rows, read_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A time zone with daylight saving exposes any step that localizes timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def new_scratch(spark):
    """A function that lists what the test has so far left in the shared folder."""
    scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
    existing_paths = set(scratch_dir.glob("tablecontext-*"))
    return lambda: set(scratch_dir.glob("tablecontext-*")) - existing_paths


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def no_activity(spark, awkward, tmp_path_factory) -> str:
    """Create a dataset with models and endpoints, leaving every other table empty."""
    tables_dir = tmp_path_factory.mktemp("no_activity")
    for name in SCHEMAS:
        is_populated = name in ("model_versions", "model_contexts", "endpoints")
        add_rows(
            tables_dir, name, read_arrow_table(awkward, name) if is_populated else []
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def no_contexts(spark, awkward, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("no_contexts")
    for name in SCHEMAS:
        add_rows(
            tables_dir,
            name,
            [] if name == "model_contexts" else read_arrow_table(awkward, name),
        )
    return str(tables_dir)
