"""Compute forecast errors against every label observed for the same key within a time horizon.

Keys with few forecasts and labels use a plain join. For a skewed key, that join would be quadratic and
run in a single task, so its labels are indexed by day instead and its forecasts, distributed across many
tasks, query the index for their error sums. Both strategies count every forecast-label pair.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    to_date,
    xxhash64,
)

from tablecontext.functions.calendar import microseconds_between
from tablecontext.operators.scoring import score_groups
from tablecontext.predictors.window_errors import WindowErrors
from tablecontext.sources.store import materialize

HORIZON = timedelta(days=7)
ERROR_SUM_COLUMNS = ["n", "squared_error", "absolute_error"]

MAX_JOINED_PAIRS = 250_000
LABELS_PER_INDEX = 200_000


def error_sums(
    forecasts: DataFrame,
    labels: DataFrame,
    key: str,
    group_cols: Sequence[str],
    horizon: timedelta = HORIZON,
    max_joined_pairs: int = MAX_JOINED_PAIRS,
    labels_per_index: int = LABELS_PER_INDEX,
) -> DataFrame:
    """Aggregate ``ERROR_SUM_COLUMNS`` by ``group_cols`` and ``observed_day``.

    Each forecast is compared with the labels observed in ``[scored_at, scored_at + horizon)``.
    Forecasts need a ``forecast_id``, ``scored_at`` and a finite ``prediction``; labels need a ``label_id``,
    ``observed_at`` and a finite ``label``. Use ``merge_error_sums`` to combine sums over disjoint sets of pairs.
    """
    skewed_keys = _find_skewed_keys(forecasts, labels, key, max_joined_pairs)
    if skewed_keys.isEmpty():
        return merge_error_sums(
            _errors_via_join(forecasts, labels, key, group_cols, horizon), group_cols
        )
    skewed_keys = materialize(skewed_keys)
    unskewed_errors = _errors_via_join(
        forecasts, labels.join(skewed_keys, key, "left_anti"), key, group_cols, horizon
    )
    forecasts, labels = (
        df.join(skewed_keys, key, "left_semi") for df in (forecasts, labels)
    )
    return merge_error_sums(
        unskewed_errors.unionByName(
            _errors_via_index(
                forecasts, labels, key, group_cols, horizon, labels_per_index
            )
        ),
        group_cols,
    )


def merge_error_sums(sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        sums.groupBy(*group_cols, "observed_day")
        .agg(*[F.sum(name).alias(name) for name in ERROR_SUM_COLUMNS])
        .filter("n > 0")
    )


def compute_error_metrics(sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` from any number of ``error_sums`` rows per group and day."""
    return merge_error_sums(sums, group_cols).select(
        *group_cols,
        "observed_day",
        "n",
        sqrt(col("squared_error") / col("n")).alias("rmse"),
        (col("absolute_error") / col("n")).alias("mae"),
    )


def _find_skewed_keys(
    forecasts: DataFrame, labels: DataFrame, key: str, max_pairs: int
) -> DataFrame:
    events = forecasts.select(key, lit(False).alias("is_label")).union(
        labels.select(key, lit(True))
    )
    n_pairs = count_if("is_label").cast("double") * count_if(~col("is_label"))
    return (
        events.groupBy(key)
        .agg(n_pairs.alias("n_pairs"))
        .filter(col("n_pairs") > max_pairs)
        .select(key)
    )


def _errors_via_join(
    forecasts: DataFrame,
    labels: DataFrame,
    key: str,
    group_cols: Sequence[str],
    horizon: timedelta,
) -> DataFrame:
    observed_at = col("observed_at")
    scored_at = col("scored_at")
    pairs = forecasts.join(labels, key).filter(
        (observed_at >= scored_at) & (observed_at < scored_at + lit(horizon))
    )
    error = col("prediction") - col("label")
    return pairs.select(
        *group_cols,
        to_date(observed_at).alias("observed_day"),
        lit(1).cast("long").alias("n"),
        (error * error).alias("squared_error"),
        F.abs(error).alias("absolute_error"),
    )


def _errors_via_index(
    forecasts: DataFrame,
    labels: DataFrame,
    key: str,
    group_cols: Sequence[str],
    horizon: timedelta,
    labels_per_index: int,
) -> DataFrame:
    join_keys = [key, "observed_day"]
    labels = labels.withColumn("observed_day", to_date("observed_at"))
    shard_counts = materialize(
        labels.groupBy(*join_keys).agg(
            ceil(count("*") / labels_per_index).alias("n_shards")
        )
    )
    examples = labels.join(shard_counts, join_keys).select(
        *join_keys,
        pmod(xxhash64("label_id"), "n_shards").alias("shard"),
        col("label_id").alias("example_id"),
        array(microseconds_between("observed_day", "observed_at").cast("double")).alias(
            "features"
        ),
        "label",
    )
    queries = (
        forecasts.withColumn("until", col("scored_at") + lit(horizon))
        .withColumn(
            "observed_day", explode(sequence(to_date("scored_at"), to_date("until")))
        )
        .join(shard_counts, join_keys)
        .withColumn("shard", explode(sequence(lit(0), col("n_shards") - 1)))
    )
    window_bounds = [
        microseconds_between("observed_day", time_col).cast("double")
        for time_col in ("scored_at", "until")
    ]
    passthrough_cols = ["forecast_id", *group_cols, "observed_day"]
    partial_sums = score_groups(
        queries,
        examples,
        WindowErrors(),
        array("prediction", *window_bounds),
        [*join_keys, "shard"],
        passthrough_cols,
    )
    return partial_sums.drop("forecast_id")
