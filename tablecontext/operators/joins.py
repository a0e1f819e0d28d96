"""Join helpers for null keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from tablecontext.functions.sql_text import identifier
from tablecontext.operators.execution import shuffle_partitions
from tablecontext.sources.local import create_local_df

SALT_COLUMN = "_slice"
ROWS_PER_SALT_BUCKET = 20_000

# At most 1,000 keys can each exceed 0.1% of the rows. A sketch with 3,000 counters keeps its error below that.
_MAX_HOT_KEYS = 1_000
_SKETCH_COUNTERS = 3_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality (``<=>``), keeping the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(
            f"{identifier(name)} <=> {identifier(alias)}"
            for name, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salt_bucket_count(
    df: DataFrame, group_size: Column, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> Column:
    """Return a group's number of salt buckets, capped at a few per shuffle partition since more would not help."""
    max_buckets = 4 * shuffle_partitions(df.sparkSession)
    return least(ceil(group_size / rows_per_slice), lit(max_buckets)).cast("int")


def compute_salt(df: DataFrame, n_buckets: Column) -> Column:
    """Compute a deterministic salt from a row's values, so that task retries assign it to the same bucket."""
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return (
        when(n_buckets > 1, pmod(xxhash64(*hash_cols), n_buckets))
        .otherwise(0)
        .cast("int")
    )


def find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame | None:
    """Collect the keys with more than ``rows_per_slice`` rows and their ``_size``; return None if there are none.

    The number of keys larger than an average partition cannot exceed the shuffle partition count, so the result
    is limited to that many keys and can be broadcast.
    """
    key_counts = (
        df.groupBy(*on)
        .agg(F.count("*").alias("_size"))
        .filter(col("_size") > rows_per_slice)
    )
    hot_keys = (
        key_counts.orderBy(desc("_size"), *on)
        .limit(shuffle_partitions(df.sparkSession))
        .collect()
    )
    return (
        broadcast(create_local_df(df.sparkSession, hot_keys, key_counts.schema))
        if hot_keys
        else None
    )


def split_hot_keys(
    df: DataFrame, on: Sequence[str | Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Return (regular rows, hot-key rows or None). Hot keys exceed both one salt bucket and about 0.1% of all rows.

    On high-cardinality keys, ``find_hot_keys`` shuffles a count for nearly every row; this shuffles one small sketch
    per task. The estimates only affect routing: each row is in exactly one output, with all other rows of its key.
    """
    key_hash = xxhash64(*on)
    sketch = call_function(
        "approx_top_k", key_hash, lit(_MAX_HOT_KEYS), lit(_SKETCH_COUNTERS)
    )
    n_rows, top_k = df.agg(F.count("*"), sketch).first()
    hot_hashes = [
        value
        for value, count in top_k
        if count > max(ROWS_PER_SALT_BUCKET, n_rows / _MAX_HOT_KEYS)
    ]
    return (
        (df.filter(~key_hash.isin(hot_hashes)), df.filter(key_hash.isin(hot_hashes)))
        if hot_hashes
        else (df, None)
    )


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides, so that shuffling by key and salt spreads hot keys across partitions.

    For each hot key, left rows are distributed over its salt buckets and right rows are replicated to every bucket.
    """
    hot_keys = find_hot_keys(left, on, rows_per_slice)
    if hot_keys is None:
        return left.withColumn(SALT_COLUMN, lit(0)), right.withColumn(
            SALT_COLUMN, lit(0)
        )
    n_buckets = salt_bucket_count(left, coalesce("_size", lit(1)), rows_per_slice)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys, on, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_size")
        )

    all_salts = explode(sequence(lit(0), n_buckets - 1))
    return add_salt(left, compute_salt(left, n_buckets)), add_salt(right, all_salts)


def join_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a salted inner or left join to handle skewed keys on the left side.

    AQE only splits a skewed join automatically when both sides come directly from a shuffle,
    which is not the case for a side that was just aggregated by the join key.
    """
    left, right = salt_hot_keys(left, right, on)
    return left.join(right, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)
