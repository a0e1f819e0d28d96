"""Deterministic splits and samples that depend only on the seed and the row keys.

Hashing the unique key gives a pseudorandom ordering that is independent of partitioning and input row
order. The test set takes the lowest hashes, and contexts are sampled from the highest.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    signum,
    sort_array,
    when,
    xxhash64,
)

from tablecontext.operators.joins import join_null_safe
from tablecontext.operators.ranking import (
    get_bucket_count,
    add_row_numbers_bucketed,
    add_row_numbers,
    get_top_k_per_group,
)
from tablecontext.sources.local import create_local_df

# Evaluation defaults: seed, holdout fraction, examples per context and examples per ensemble member.
SEED = 42
TEST_FRACTION = 0.2
CONTEXT_SIZE = 100
ROWS_PER_ESTIMATOR = 100

_BUCKETS_PER_DOUBLING = 256


class TooFewRows(ValueError):
    """Raised when sampling without replacement requests more rows than are available."""


def draw(key: str, seed: int = SEED) -> Column:
    """Return the seeded key hash that defines the sampling order. Distinct bigint keys never collide."""
    return xxhash64(lit(seed), key)


def hash_to_fraction(key: str, seed: int = SEED) -> Column:
    """Scale the hash from ``draw`` to a uniform value between 0 and 1."""
    return draw(key, seed) / 2.0**64 + 0.5


def _to_decimal_fraction(test_fraction: float) -> Decimal:
    """Validate the fraction and convert it to an exact decimal. With floats, 7% of 100 rows would round up to 8."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    return Decimal(str(test_fraction))


def get_holdout_count(n_rows: int, test_fraction: float = TEST_FRACTION) -> int:
    return ceil(n_rows * _to_decimal_fraction(test_fraction))


@dataclass(frozen=True)
class TrainTestSplit:
    """A train/test split defined by a single hash threshold, so assigning rows requires no shuffle."""

    key: str
    seed: int
    n_train: int
    n_test: int
    last_test_draw: int | None

    def is_test(self) -> Column:
        if self.last_test_draw is None:
            return lit(False)
        return draw(self.key, self.seed) <= self.last_test_draw

    def side(self) -> Column:
        return when(self.is_test(), "test").otherwise("train")

    def role(self, context_df: DataFrame, context_key: str = "example_id") -> Column:
        """Return 'context' for rows selected by ``sample_context`` with the same seed, otherwise 'test' or 'train'."""
        min_context_hash = min(
            context_df.select(draw(context_key, self.seed)).collect()
        )[0]
        return when(draw(self.key, self.seed) >= min_context_hash, "context").otherwise(
            self.side()
        )


def split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Hold out exactly ``ceil(test_fraction * n)`` random rows, in at most two passes and without a global sort.

    Hashes are uniform, so the threshold lies about sqrt(n) rows from its expected value. The first pass counts
    the hashes in buckets that narrow towards that value: about 16,000 buckets for a trillion rows, with about
    a thousand rows in the one containing the threshold. A second pass, if needed, searches only that bucket.
    """
    hashes = df.select(draw(key, seed).alias("draw"))
    offset = col("draw") - (float(_to_decimal_fraction(test_fraction)) - 0.5) * 2.0**64
    bucket_id = signum(offset) * floor(_BUCKETS_PER_DOUBLING * log2(F.abs(offset) + 1))
    histogram = (
        hashes.groupBy(bucket_id)
        .agg(F.min("draw").alias("first"), F.max("draw"), count("*"))
        .toArrow()
    )
    _, min_hashes, max_hashes, bucket_sizes = (
        column.to_pylist() for column in histogram.sort_by("first").columns
    )
    n_rows = sum(bucket_sizes)
    n_test = get_holdout_count(n_rows, test_fraction)
    if n_test == 0:
        return TrainTestSplit(key, seed, n_rows, 0, None)
    bucket_index = bisect_left(list(accumulate(bucket_sizes)), n_test)
    rank_in_bucket = n_test - sum(bucket_sizes[:bucket_index])
    threshold = {
        1: min_hashes[bucket_index],
        bucket_sizes[bucket_index]: max_hashes[bucket_index],
    }.get(rank_in_bucket)
    if threshold is None:
        bucket_hashes = hashes.filter(
            col("draw").between(min_hashes[bucket_index], max_hashes[bucket_index])
        )
        threshold = (
            bucket_hashes.orderBy("draw")
            .limit(rank_in_bucket)
            .agg(F.max("draw"))
            .first()[0]
        )
    return TrainTestSplit(key, seed, n_rows - n_test, n_test, threshold)


def _take_ordered(
    df: DataFrame, order_cols: Sequence[Column], n: int, at_least: int = 0
) -> DataFrame:
    """Collect the first n rows into a local DataFrame with a 0-based ``pos``. Each task emits only its top n."""
    top_rows = df.orderBy(*order_cols).limit(n).collect()
    if len(top_rows) < at_least:
        raise TooFewRows(f"cannot draw {at_least} distinct rows from {len(top_rows)}")
    schema = df.select(lit(0).alias("pos"), "*").schema
    return create_local_df(
        df.sparkSession, [(pos, *row) for pos, row in enumerate(top_rows)], schema
    )


def take_random(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Return the n rows with the lowest hashes, with their ``pos``. The test set starts with the same rows."""
    return _take_ordered(df, [draw(key, seed), col(key)], n)


def take_latest(
    df: DataFrame, order_cols: Sequence[str], n: int = CONTEXT_SIZE
) -> DataFrame:
    """Return the latest n rows by ``order_cols``, with ``pos`` 0 for the most recent."""
    return _take_ordered(df, [desc(name) for name in order_cols], n)


def sample_context(
    df: DataFrame,
    key: str,
    context_size: int = CONTEXT_SIZE,
    seed: int = SEED,
    allow_fewer: bool = False,
) -> DataFrame:
    """Sample ``context_size`` rows without replacement, with their ``pos`` in the sample.

    Raises ``TooFewRows`` if there are too few rows, unless ``allow_fewer`` is set.
    """
    return _take_ordered(
        df,
        [draw(key, seed).desc(), desc(key)],
        context_size,
        at_least=0 if allow_fewer else context_size,
    )


def sample_contexts(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    context_size: int = CONTEXT_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``context_size`` rows per group. Smaller groups are returned in full."""
    return get_top_k_per_group(
        df, group_cols, [draw(key, seed).desc(), desc(key)], context_size, "_place"
    ).drop("_place")


def split_groups(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    is_eligible: Column | None = None,
    test_fraction: float = TEST_FRACTION,
    context_size: int = CONTEXT_SIZE,
    seed: int = SEED,
    in_bands: bool = True,
) -> DataFrame:
    """Hold out an exact fraction of each group's eligible rows and sample a context from the rest.

    Adds ``used_as`` ('test', 'context' or 'train'; null if not eligible), the group's ``n_context``
    and its ``group_size``. ``in_bands`` buckets each group across many tasks, which only benefits large groups.
    """
    row_hash = draw(key, seed)
    if in_bands:
        bucketed_df = df.withColumn(
            "_band", shiftright(row_hash, 64 - (get_bucket_count(df) - 1).bit_length())
        )
        numbered_df = add_row_numbers_bucketed(
            bucketed_df, group_cols, [row_hash, key], "_band", is_eligible
        )
    else:
        numbered_df = add_row_numbers(df, group_cols, [row_hash, key], is_eligible)
    position = col("position")
    n_eligible = col("n_counted")
    n_test = F.ceil(n_eligible * lit(_to_decimal_fraction(test_fraction))).cast("long")
    n_context = least(n_eligible - n_test, lit(context_size))
    used_as = (
        when(position < n_test, "test")
        .when(position >= n_eligible - context_size, "context")
        .when(position.isNotNull(), "train")
    )
    split_df = numbered_df.withColumns(
        {"used_as": used_as, "n_context": n_context.cast("int")}
    )
    return split_df.drop("position", "n_counted")


def assign_ensemble_members(
    contexts: DataFrame,
    key: str,
    n_estimators: Column,
    group_cols: Sequence[str] = (),
    rows_per_estimator: int = ROWS_PER_ESTIMATOR,
    seed: int = SEED,
) -> DataFrame:
    """Add ``members``, listing the estimators that use each context row. Each estimator samples its own subset."""
    candidates = contexts.select(
        *group_cols, key, explode(sequence(lit(0), n_estimators - 1)).alias("_member")
    )
    sampled_df = get_top_k_per_group(
        candidates,
        [*group_cols, "_member"],
        [xxhash64(lit(seed), "_member", key), key],
        rows_per_estimator,
    )
    members = sampled_df.groupBy(*group_cols, key).agg(
        sort_array(collect_list("_member")).alias("members")
    )
    joined_df = join_null_safe(contexts, members, [*group_cols, key], "left")
    return joined_df.withColumn("members", coalesce("members", array()))
