"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablecontext.llm.tables import SCHEMAS
from tablecontext.sources.local import create_local_df
from tests.support import assert_rows_equal, read_arrow_table, to_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block bucket bytes component_id count digest draw line_hash line_nos lines n_removed number
    owner row score site size start stripe words _n _row with.dot""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with ids 0, 1, 2, ..., plus columns that collide with the operators' internal names."""
    return with_conflicting_columns(
        create_local_df(spark, enumerate(texts), "doc_id long, text string")
    )


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Return every row twice, plus a third copy with a null ``doc_id``."""
    return docs.union(docs).union(docs.withColumn("doc_id", lit(None).cast("long")))


def generate_words(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = "ba ke li mo nu ra se té vö".split(),
):
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def read_texts_by_id(tables_dir: str) -> dict[int, str | None]:
    return dict(
        to_tuples(read_arrow_table(tables_dir, "documents").select(["doc_id", "text"]))
    )


def assert_matches_sql(result: DataFrame, tables_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
        expected = pa.table(connection.sql(query))
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(actual, to_tuples(expected))
