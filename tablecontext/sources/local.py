"""Helpers for moving small, bounded datasets between the driver and Spark."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import getbit, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row limit for holding a narrow table, such as endpoints or their settings, as a local relation.
MAX_LOCAL_ROWS = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing mapping keys become nulls.

    Converting through Arrow yields a local relation, so the optimizer knows its size and reading it
    does not start a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_within_limit(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` to Arrow, or return None if it exceeds ``max_rows``. Fetches at most ``max_rows + 1`` rows."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return arrow_table.combine_chunks() if arrow_table.num_rows <= max_rows else None


def bisect_until_success[T](
    df: DataFrame, columns: Sequence[str], try_process: Callable[[DataFrame], T | None]
) -> Iterator[tuple[DataFrame, T]]:
    """Yield (chunk, result) pairs. If ``try_process`` returns None, split the chunk in two by hash and retry."""
    pending = [(df, 0)]
    while pending:
        chunk_df, bit = pending.pop()
        result = try_process(chunk_df)
        if result is None:
            hash_bit = getbit(xxhash64(*columns), lit(bit))
            pending += [
                (chunk_df.where(hash_bit == bit_value), bit + 1) for bit_value in (0, 1)
            ]
        else:
            yield chunk_df, result


def materialise_locally(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``df`` as a local relation, or return it unchanged if it exceeds ``max_rows``."""
    arrow_table = collect_within_limit(df, max_rows)
    return (
        df
        if arrow_table is None
        else df.sparkSession.createDataFrame(arrow_table, df.schema)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
