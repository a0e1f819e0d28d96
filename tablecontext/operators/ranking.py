"""Compute latest rows, top-k rows and row numbers per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tablecontext.operators.buckets import bucket_edges, bucketize
from tablecontext.operators.execution import repartition_for_compute, shuffle_partitions
from tablecontext.operators.joins import compute_salt
from tablecontext.sources.local import create_local_df


def get_latest_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Return the last row of each group by ``order_cols``. Also supports streaming DataFrames.

    Partial aggregation means at most one row per group is shuffled from each input partition.
    """
    value_cols = [name for name in rows.columns if name not in group_cols]
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_winner")
    return rows.groupBy(*group_cols).agg(latest_row).select(*group_cols, "_winner.*")


def get_top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first k rows of each group, with their 1-based rank in ``rank_col``.

    Spark limits each input partition to k rows per group before the shuffle, but only for k up to
    ``windowGroupLimitThreshold``. For larger k, groups are salted and reduced to k rows per salt first.
    """

    def limit_per_group(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = limit_per_group(
            rows, *group_cols, compute_salt(rows, lit(shuffle_partitions(spark)))
        )
    return limit_per_group(rows, *group_cols)


def get_bucket_count(rows: DataFrame) -> int:
    """Return a bucket count that lets ``add_row_numbers_bucketed`` spread a group over all shuffle partitions."""
    return 4 * shuffle_partitions(rows.sparkSession)


def add_row_numbers(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    is_counted: Column | None = None,
) -> DataFrame:
    """Add the same columns as ``add_row_numbers_bucketed``, for groups that each fit in one task.

    Uses a single shuffle, which leaves each group in one partition.
    """
    rows = repartition_for_compute(
        rows.withColumn("_counted", lit(True) if is_counted is None else is_counted),
        group_cols,
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy(
        desc("_counted"), *order_cols
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbering_cols = {
        "position": when(
            col("_counted"), F.row_number().over(ordered_window).cast("long") - 1
        ),
        "n_counted": count_if("_counted").over(group_window),
        "group_size": count("*").over(group_window),
    }
    return rows.withColumns(numbering_cols).drop("_counted")


def add_row_numbers_bucketed(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    bucket_col: str,
    is_counted: Column | None = None,
) -> DataFrame:
    """Assign exact row numbers within each group, regardless of group size.

    ``bucket_col`` must be non-decreasing when sorted by ``order_cols``. Each bucket is sorted independently and
    offset by the cumulative count of the preceding buckets, so only a group's bucket counts go to a single task.

    Adds ``position`` (0-based; null for rows that do not satisfy ``is_counted``), ``n_counted`` and ``group_size``.
    """
    rows = rows.withColumn("_counted", lit(True) if is_counted is None else is_counted)
    # A struct join key is null-safe and lets the join and the window share a shuffle.
    # The leading hash makes that key fast to sort.
    bucket_key = {
        "_hash": xxhash64(*group_cols, bucket_col),
        "_key": struct(*group_cols, bucket_col),
    }
    bucket_sizes = rows.groupBy(*group_cols, bucket_col).agg(
        count_if("_counted").alias("_n"), count("*").alias("_size")
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = bucket_sizes.withColumns(bucket_key).select(
        *bucket_key,
        (F.sum("_n").over(group_window.orderBy(bucket_col)) - col("_n")).alias(
            "_start"
        ),
        F.sum("_n").over(group_window).alias("n_counted"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy(desc("_counted"), *order_cols)
    )
    position = when(col("_counted"), col("_start") + rank_in_bucket - 1)
    numbered_df = (
        rows.withColumns(bucket_key)
        .join(bucket_offsets, list(bucket_key))
        .withColumn("position", position)
    )
    return numbered_df.drop("_counted", "_start", bucket_col, *bucket_key)


def exact_quantiles(rows: DataFrame, column: str, n_parts: int) -> list[float]:
    """Return the distinct quantiles that split a column of finite values into ``n_parts`` equal parts.

    Approximate quantiles only set the bucket edges. Ranks are exact, so the result is independent of row order.
    """
    n_buckets = get_bucket_count(rows)
    approx_quantiles = rows.approxQuantile(
        column, [bucket / n_buckets for bucket in range(1, n_buckets)], 0.25 / n_buckets
    )
    value_counts = rows.groupBy(col(column).cast("double").alias("value")).agg(
        count("*").alias("n")
    )
    value_counts = bucketize(
        value_counts.withColumn("band", col("value")),
        {"band": bucket_edges(approx_quantiles)},
    )
    bucket_offsets, total = [], 0
    for bucket, size in sorted(value_counts.groupBy("band").sum("n").collect()):
        bucket_offsets.append((bucket, total))
        total += size
    value_counts = value_counts.join(
        create_local_df(rows.sparkSession, bucket_offsets, "band int, start long"),
        "band",
    )
    ranked_df = value_counts.withColumn(
        "rank",
        col("start") + F.sum("n").over(Window.partitionBy("band").orderBy("value")),
    )
    quantiles_df = ranked_df.filter(
        f"rank * {n_parts} div {total + 1} > (rank - n) * {n_parts} div {total + 1}"
    )
    return sorted(value for (value,) in quantiles_df.select("value").collect())
