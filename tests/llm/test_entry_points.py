import os
import re
import runpy
import subprocess
import sys
from pathlib import Path

from tablecontext import llm

# Add the package to sys.path only after Spark has started, so that Python workers cannot import it.
RUN_ALL_JOBS_SCRIPT = """
import sys
from glob import glob
from pyspark.sql import SparkSession

root, tables, shared = sys.argv[1:]
settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": shared}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
sys.path.append(root)
from tablecontext.cli import jobs
from tablecontext.llm import queries

for name, job in jobs([queries]).items():
    n_tables = len(glob(f"{shared}/tablecontext-*"))
    assert job(spark, tables).collect(), name
    assert len(glob(f"{shared}/tablecontext-*")) <= n_tables + 1, name
"""


def test_readme_example_runs(spark):
    namespace = {"spark": spark}
    exec(
        re.search(
            r"```python\n(.*?)```",
            Path(llm.__file__).with_name("README.md").read_text(),
            re.DOTALL,
        )[1],
        namespace,
    )
    assert sorted(
        doc_id for row in namespace["sequences"].collect() for doc_id in row.doc_ids
    ) == list(range(10))


def test_corpus_job_runs_from_cli(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "page_articles", "--tables", tiny, "--output", f"{tmp_path}/articles"],
    )
    runpy.run_module(llm.__name__)
    assert (
        spark.read.parquet(f"{tmp_path}/articles").count()
        == spark.read.parquet(f"{tiny}/pages.parquet").count()
    )


def test_jobs_run_without_package_on_executors_and_leave_at_most_one_scratch_table(
    tiny, tmp_path
):
    command = [
        sys.executable,
        "-c",
        RUN_ALL_JOBS_SCRIPT,
        Path(llm.__file__).parents[2],
        tiny,
        tmp_path / "shared",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
