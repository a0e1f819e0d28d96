"""Compare model versions and track their lineage and usage."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    nullifzero,
    row_number,
    struct,
    when,
)

from tablecontext.lifecycle.deployment import served_versions
from tablecontext.lifecycle.registry import VERSION_KEY, Registry
from tablecontext.operators.evaluation import regression_metrics


def signature_changes(versions: DataFrame) -> DataFrame:
    """Return one row per feature that was added, removed, retyped or moved since the model's previous version."""
    version_window = Window.partitionBy("model_name").orderBy("model_version")
    version_pairs_df = versions.select(
        *VERSION_KEY,
        lag("model_version").over(version_window).alias("previous_version"),
        lag("signature").over(version_window).alias("old"),
        col("signature").alias("new"),
    ).filter(isnotnull("previous_version"))

    def get_position(side: str) -> Column:
        return (nullifzero(array_position(f"{side}.feature", col("feature"))) - 1).cast(
            "int"
        )

    change_kind = (
        when(isnull("old_pos"), "added")
        .when(isnull("new_pos"), "removed")
        .when(col("old_type") != col("new_type"), "retyped")
        .when(col("old_pos") != col("new_pos"), "moved")
    )
    return (
        version_pairs_df.withColumn(
            "feature", explode(array_union("old.feature", "new.feature"))
        )
        .withColumns({f"{side}_pos": get_position(side) for side in ("old", "new")})
        .withColumns(
            {
                f"{side}_type": get(f"{side}.dtype", f"{side}_pos")
                for side in ("old", "new")
            }
        )
        .withColumn("change_kind", change_kind)
        .filter(isnotnull("change_kind"))
        .select(
            *VERSION_KEY,
            "feature",
            "previous_version",
            "change_kind",
            "old_pos",
            "new_pos",
            "old_type",
            "new_type",
        )
    )


def compare_versions(
    holdout: DataFrame, registry: Registry, model_name: str
) -> DataFrame:
    """Evaluate each model version that has a context in a single pass over the holdout set.

    ``degraded`` flags a higher RMSE than the previous version's. ``is_best`` flags the lowest RMSE, with
    ties broken by the latest version.
    """
    layout, metric_dfs = registry.layout, []
    for _, scorer in registry.broadcast_scorers(
        registry.versions.filter(col("model_name") == model_name)
    ):
        scored_df = scorer.score_with_each(holdout)
        metric_dfs.append(
            regression_metrics(scored_df, layout.target, [*VERSION_KEY, "n_context"])
        )
    # Round off floating-point error from distributed sums so that identical contexts compare equal.
    rounded_rmse = F.round("rmse", 12)
    window = Window.partitionBy("model_name")
    return (
        reduce(DataFrame.unionByName, metric_dfs)
        .withColumn(
            "degraded",
            coalesce(
                rounded_rmse > lag(rounded_rmse).over(window.orderBy("model_version")),
                lit(False),
            ),
        )
        .withColumn(
            "is_best",
            row_number().over(window.orderBy(rounded_rmse, desc("model_version"))) == 1,
        )
        .select("model_version", "n_context", "n", "rmse", "r2", "degraded", "is_best")
    )


def version_lineage(
    registry: Registry,
    run_entries: DataFrame,
    endpoints: DataFrame,
    forecasts: DataFrame,
    calls: DataFrame,
) -> DataFrame:
    """Return each registered version with counts of its context rows, runs, endpoints, scored rows and requests.

    Each large table is aggregated to one row per version before it is joined to the versions.
    """
    run_stats_df = (
        run_entries.groupBy("run_id", *VERSION_KEY)
        .agg(F.min(struct("logged_at", "entry_id")).alias("began"))
        .groupBy(*VERSION_KEY)
        .agg(
            count("*").alias("n_runs"), min_by("run_id", "began").alias("first_run_id")
        )
    )
    request_stats_df = (
        calls.groupBy("endpoint_name", "model_version")
        .agg(
            count_distinct("request_id").alias("n"), F.max("requested_at").alias("last")
        )
        .join(endpoints.select("endpoint_name", "model_name"), "endpoint_name")
        .groupBy(*VERSION_KEY)
        .agg(F.sum("n").alias("n_requests"), F.max("last").alias("last_requested_at"))
    )
    stats_dfs = [
        registry.contexts.groupBy(*VERSION_KEY).agg(count("*").alias("n_context")),
        run_stats_df,
        served_versions(endpoints)
        .groupBy(*VERSION_KEY)
        .agg(count("*").alias("n_endpoints")),
        forecasts.groupBy(*VERSION_KEY).agg(
            count_distinct(registry.layout.key).alias("n_scored")
        ),
        request_stats_df,
    ]
    lineage_df = reduce(
        lambda acc, df: acc.join(df, VERSION_KEY, "left"),
        stats_dfs,
        registry.versions.select(*VERSION_KEY),
    )
    return lineage_df.fillna(
        0, ["n_context", "n_runs", "n_endpoints", "n_scored", "n_requests"]
    )


def latest_version_coverage(
    registry: Registry, forecasts: DataFrame, df: DataFrame
) -> DataFrame:
    """For each model, count the rows scored by its latest version, scored only by other versions, and unscored.

    Forecasts whose key is not in ``df`` are ignored.
    """
    latest_df = registry.latest_versions()
    coverage_df = (
        forecasts.join(latest_df, "model_name")
        .groupBy(registry.layout.key, "model_name")
        .agg(bool_or(col("model_version") == col("latest_version")).alias("is_current"))
        .join(df, registry.layout.key, "left_semi")
        .groupBy("model_name")
        .agg(
            count_if("is_current").alias("n_current"),
            count_if(~col("is_current")).alias("n_stale"),
        )
    )
    counts_df = latest_df.join(coverage_df, "model_name", "left").fillna(
        0, ["n_current", "n_stale"]
    )
    return counts_df.withColumn(
        "n_unscored", df.agg(count("*")).scalar() - col("n_current") - col("n_stale")
    )
