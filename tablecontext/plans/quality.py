"""Prediction quality jobs: evaluation against labels, range checks and completeness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tablecontext.lifecycle.registry import VERSION_KEY, context_statistics
from tablecontext.operators import checks, evaluation, forecasts
from tablecontext.operators.drift import count_out_of_range
from tablecontext.operators.joins import join_skewed
from tablecontext.operators.ranking import get_top_k_per_group
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    DWELLING_TYPE,
    FEATURES,
    read_blocks,
    read_house_value_forecasts,
    read_registry,
)
from tablecontext.predictors.kernel import KernelClassifier
from tablecontext.sources.tables import read_table


def _read_labelled_predictions(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    history = read_table(spark, tables, "stored_forecasts")
    blocks = read_blocks(spark, tables, store)
    return forecasts.join_labels(history, blocks, BLOCK_LAYOUT, VERSION_KEY)


def align_predictions(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Left-join each block group's label to its latest house-value forecast and compute the residual."""
    blocks = read_blocks(spark, tables, store)
    history = read_house_value_forecasts(spark, tables)
    aligned = forecasts.join_latest_forecasts(blocks, history, BLOCK_LAYOUT)
    return aligned.select(
        "block_id",
        "medhouseval",
        "forecast_id",
        "model_version",
        "prediction",
        "residual",
    )


def rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model version's root mean squared error from its latest stored forecast per block group."""
    return evaluation.regression_metrics(
        _read_labelled_predictions(spark, tables), BLOCK_LAYOUT.target, VERSION_KEY
    ).drop("r2")


def r2(spark: SparkSession, tables: str) -> DataFrame:
    """Compute R-squared, the fraction of label variance explained, for each model version's stored forecasts."""
    metrics = evaluation.regression_metrics(
        _read_labelled_predictions(spark, tables), BLOCK_LAYOUT.target, VERSION_KEY
    )
    return metrics.select(*VERSION_KEY, "n", "r2")


def approx_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model version's approximate p50, p90 and p99 error as a measure of its reliability."""
    return evaluation.error_quantiles(
        _read_labelled_predictions(spark, tables), BLOCK_LAYOUT.target, VERSION_KEY
    )


def worst_misses(
    spark: SparkSession, tables: str, k: int = 10, store: str | None = None
) -> DataFrame:
    """Find the k largest house-value errors in each district, which show where a context lacks examples."""
    latest_predictions = forecasts.get_latest_predictions(
        read_house_value_forecasts(spark, tables), ["block_id"]
    )
    scored_blocks = read_blocks(spark, tables, store).join(
        latest_predictions, "block_id"
    )
    errors = evaluation.absolute_errors(scored_blocks, BLOCK_LAYOUT.target)
    largest_errors = get_top_k_per_group(
        errors, ["district_id"], [desc("abs_error"), "block_id"], k
    )
    return largest_errors.select(
        "block_id", "district_id", "place", "medhouseval", "prediction", "abs_error"
    )


def range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Mark each check case OK if its latest stored forecast is within its bounds, otherwise WARN."""
    join_keys = ["block_id", "model_name"]
    cases = read_table(spark, tables, "check_cases").select(
        "case_id", *join_keys, "lo", "hi"
    )
    scored_cases = join_skewed(
        cases,
        forecasts.get_latest_predictions(
            read_table(spark, tables, "stored_forecasts"), join_keys
        ),
        join_keys,
    )
    return checks.check_ranges(scored_cases, "case_id").select(
        "case_id", "prediction", "status", "report"
    )


def cardinality_check(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Audit batch scoring by counting missing, unknown and duplicate block groups per model version."""
    blocks = read_blocks(spark, tables, store)
    history = read_table(spark, tables, "stored_forecasts")
    return checks.check_cardinality(blocks, history, "block_id", VERSION_KEY)


def class_confusion(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Compute the dwelling-type confusion matrix; the shares on the diagonal are recall and precision."""
    registry = read_registry(spark, tables, store)
    scorer = registry.scorer(registry.entry(DWELLING_TYPE), KernelClassifier())
    return evaluation.confusion_matrix(
        scorer.score(read_blocks(spark, tables, store)), BLOCK_LAYOUT.class_label
    )


def context_coverage(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Count block groups outside the context's range per version and feature, since the model cannot extrapolate."""
    registry = read_registry(spark, tables, store)
    statistics = context_statistics(
        registry.context_rows(registry.versions), BLOCK_LAYOUT
    )
    ranges = statistics.select(*VERSION_KEY, "feature", "context_min", "context_max")
    return count_out_of_range(read_blocks(spark, tables, store), ranges, FEATURES)
