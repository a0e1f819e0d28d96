"""Point-in-time backtesting of context swap schedules by replaying a label feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    to_date,
    transform,
    trunc,
)

from tablecontext.functions.calendar import month_start, week_start
from tablecontext.operators.evaluation import root_mean_square
from tablecontext.operators.observations import RECENCY_ORDER, build_latest_contexts
from tablecontext.operators.sampling import CONTEXT_SIZE
from tablecontext.operators.scoring import Scorer, as_examples
from tablecontext.predictors.kernel import KernelRegressor, WithContextSize
from tablecontext.signature import Layout
from tablecontext.sources.store import materialize

SCHEDULES = {"daily": col, "weekly": week_start, "monthly": month_start}


def _explode_latest_swaps(date_col: str) -> Column:
    swaps = [
        struct(lit(name).alias("schedule"), start(date_col).alias("swap_day"))
        for name, start in SCHEDULES.items()
    ]
    return inline(array(*swaps))


def _contexts_at_swaps(updates: DataFrame, key: str, size: int) -> DataFrame:
    """For each ``swap_day``, return the latest examples among the updates received before that day.

    The top N of a union can be computed from the top N of its parts. The feed is therefore scanned once for each
    day's latest examples, and each swap merges the previous months with the earlier days of its own month.
    """
    daily = materialize(
        build_latest_contexts(updates, key, "received_day", size).drop("pos")
    )
    daily = daily.withColumn("month", month_start("received_day"))
    # The collected set is bounded: at most one element per calendar day.
    swap_days = (
        daily.select(_explode_latest_swaps("received_day"))
        .agg(collect_set("swap_day"))
        .scalar()
    )

    def explode_swap_days(df: DataFrame, days: Column) -> DataFrame:
        return (
            df.withColumn("_days", swap_days)
            .withColumn("swap_day", explode(days))
            .drop("_days")
        )

    def is_same_month(day: Column) -> Column:
        return trunc(day, "month") == col("month")

    months = array_distinct(transform("_days", lambda day: trunc(day, "month")))
    monthly = build_latest_contexts(daily, key, "month", size).drop("pos")
    snapshots = explode_swap_days(
        monthly, F.filter(months, lambda month: month > col("month"))
    )
    snapshots = build_latest_contexts(snapshots, key, "swap_day", size).withColumn(
        "month", col("swap_day")
    )
    history = daily.unionByName(snapshots.drop("pos", "swap_day"))
    candidates = explode_swap_days(
        history,
        F.filter("_days", lambda day: is_same_month(day) & (day > col("received_day"))),
    )
    return build_latest_contexts(candidates, key, "swap_day", size)


def backtest_swaps(
    feed: DataFrame, layout: Layout, context_size: int = CONTEXT_SIZE
) -> DataFrame:
    """Compute ``n`` and ``rmse`` per ``schedule`` and ``received_day``, using the most recent swap's context.

    Updates are deduplicated. Days whose context is still empty are excluded.
    """
    columns = [
        layout.key,
        *RECENCY_ORDER,
        *layout.features,
        layout.target,
        to_date("received_at").alias("received_day"),
    ]
    updates = feed.filter(layout.can_teach()).select(*columns)
    contexts = _contexts_at_swaps(updates, layout.key, context_size)
    examples = as_examples(
        contexts, RECENCY_ORDER[-1], layout.features, layout.target, ["swap_day"]
    )
    scorer = Scorer(
        examples, WithContextSize(KernelRegressor()), layout.features, ["swap_day"]
    )
    scored = scorer.score(
        updates.distinct().select("*", _explode_latest_swaps("received_day"))
    )
    metrics = scored.groupBy("schedule", "received_day").agg(
        F.max("n_context").alias("n_context"),
        count("prediction").alias("n"),
        root_mean_square(col("prediction") - col(layout.target)).alias("rmse"),
    )
    return metrics.filter("n > 0")
