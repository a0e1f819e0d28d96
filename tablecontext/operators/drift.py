"""Feature drift between a model's inputs and the examples in its context."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, struct, try_divide

from tablecontext.functions.calendar import week_start
from tablecontext.functions.numeric import count_and_total
from tablecontext.functions.payloads import parse_request
from tablecontext.operators.buckets import bucket_edges, bucketize
from tablecontext.operators.requests import deduplicate_requests
from tablecontext.signature import Signature
from tablecontext.sources.local import collect_within_limit, bisect_until_success

RANGES_PER_PASS = 50_000

_BOUND_COLUMNS = ["context_min", "context_max"]


def count_out_of_range(
    df: DataFrame,
    ranges: DataFrame,
    features: Sequence[str],
    ranges_per_pass: int = RANGES_PER_PASS,
) -> DataFrame:
    """For each ``feature`` range, count the finite values below ``context_min`` and above ``context_max``.

    The range bounds are used as bucket edges, so a single histogram of the input covers all ranges.
    Additional passes are needed if there are more than ``ranges_per_pass`` distinct ranges.
    """
    values = df.select(*features).unpivot([], list(features), "feature", "bucket")
    batches = bisect_until_success(
        ranges,
        _BOUND_COLUMNS,
        lambda batch: collect_within_limit(
            batch.select(*_BOUND_COLUMNS).distinct(), ranges_per_pass
        ),
    )
    counts = reduce(
        DataFrame.unionByName,
        [_count_out_of_range_batch(values, batch, bounds) for batch, bounds in batches],
    )
    return counts.withColumn(
        "share_outside", try_divide(col("n_below") + col("n_above"), col("n"))
    )


def _count_out_of_range_batch(
    values: DataFrame, ranges: DataFrame, bounds: pa.Table
) -> DataFrame:
    lower_bounds, upper_bounds = (column.to_numpy() for column in bounds.columns)
    edges = {
        "bucket": bucket_edges([*lower_bounds, *np.nextafter(upper_bounds, np.inf)])
    }
    histogram = (
        bucketize(values, edges)
        .groupBy("feature", "bucket")
        .agg(count("bucket").alias("size"))
    )
    # Emit two zero-count markers per range, sorted just before its lower bound's bucket and just after its upper's.
    bound_rows = inline(
        expr(
            "array((context_min AS at, -0.5D AS side), (context_max AS at, 0.5D AS side))"
        )
    )
    markers = bucketize(ranges.select("*", bound_rows.alias("bucket", "side")), edges)
    feature_window = Window.partitionBy("feature")
    cumulative_count = F.sum("size").over(feature_window.orderBy("bucket", "side"))
    return (
        histogram.unionByName(markers, allowMissingColumns=True)
        .fillna(0, ["size", "side"])
        .withColumns(
            {"before": cumulative_count, "n": F.sum("size").over(feature_window)}
        )
        .filter("side != 0")
        .groupBy(*ranges.columns, "n")
        .agg(
            F.min("before").alias("n_below"),
            (col("n") - F.max("before")).alias("n_above"),
        )
    )


def weekly_drift(
    request_log: DataFrame, baselines: DataFrame, signature: Signature
) -> DataFrame:
    """Compute weekly feature means per endpoint and their ``shift`` in standard deviations of the context.

    ``baselines`` provides ``mean_value`` and ``scale`` per ``endpoint_name`` and ``feature``. Each request is
    reduced to counts and sums map-side, so deduplication does not shuffle request bodies.
    """
    group_cols = ["endpoint_name", "week_start"]
    parsed = request_log.withColumns(
        {
            "week_start": week_start("requested_at"),
            "_records": parse_request("request_body", signature),
        }
    )
    sums = parsed.withColumns(
        {name: count_and_total(col("_records")[name]) for name in signature.columns}
    )

    def summarize(name: str) -> Column:
        n = F.sum(col(name)["n"])
        total = F.sum(col(name)["total"])
        return struct(n.alias("n"), try_divide(total, n).alias("live_mean")).alias(name)

    live_stats = (
        deduplicate_requests(sums, *group_cols, *signature.columns)
        .groupBy(*group_cols)
        .agg(*map(summarize, signature.columns))
    )
    shift = try_divide(col("live.live_mean") - col("mean_value"), col("scale"))
    return (
        live_stats.unpivot(group_cols, signature.columns, "feature", "live")
        .filter(col("live.n") > 0)
        .join(baselines, ["endpoint_name", "feature"])
        .select(
            *group_cols,
            "feature",
            "live.*",
            col("mean_value").alias("context_mean"),
            shift.alias("shift"),
        )
    )
