"""Test helpers for comparing results and building small Parquet input datasets."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecontext.sources.tables import SCHEMAS


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(tables_dir, f"{table_name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, dict) and isinstance(expected, dict):
        return is_close(list(actual.items()), list(expected.items()))
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list | dict)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    actual_rows = sorted(to_tuples(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not is_close(*pair)
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result_df: DataFrame,
    tables_dir: str,
    sql: str,
    free_text_columns: Sequence[str] = (),
) -> None:
    """Assert that column names, types and rows match the reference query, excluding free-text columns."""
    actual = result_df.toArrow().drop_columns(list(free_text_columns))
    expected = run_sql(tables_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected))


def add_rows(
    tables_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to a table as one Parquet file. Columns missing from a row are set to null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    table_path = tables_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    # Spark ignores hidden files, so write to one and rename it to keep streaming queries from reading a partial file.
    pq.write_table(rows, table_path / ".arriving")
    (table_path / ".arriving").rename(part_path)


def read_arrow_table(tables_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet")


@contextmanager
def configured(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exact_weights(
    examples: Sequence[Sequence[float]], row: Sequence[float], scaled_by=None
) -> list[float]:
    """Return each example's normalized kernel weight, computing distances with exact rational arithmetic."""
    distances = [Fraction(0)] * len(examples)
    for feature_index, value in enumerate(row):
        column = [Fraction(example[feature_index]) for example in scaled_by or examples]
        mean = sum(column) / len(column)
        if variance := sum((x - mean) ** 2 for x in column) / len(column):
            for example_index, example in enumerate(examples):
                distances[example_index] += (
                    Fraction(value) - Fraction(example[feature_index])
                ) ** 2 / variance
    min_distance = min(distances)
    weights = [
        math.exp(-2 * min(distance - min_distance, 1000)) for distance in distances
    ]
    return [weight / math.fsum(weights) for weight in weights]


def exact_prediction(examples, labels, row, scaled_by=None) -> float:
    return math.fsum(
        weight * label
        for weight, label in zip(exact_weights(examples, row, scaled_by), labels)
    )


def r_squared(labels, predictions) -> float:
    return 1 - ((labels - predictions) ** 2).mean() / labels.var(ddof=0)
