"""Evaluation metrics. Each is an aggregation, so only partial aggregates are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tablecontext.functions.numeric import all_finite, population_variance

# Limits the rank error of an approximate quantile to 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def approximate_quantiles(
    column: Column | str, quantiles: dict[str, float]
) -> list[Column]:
    """Return an aggregate expression for each named quantile, all computed from one mergeable sketch."""
    sketch = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def regression_metrics(
    scored: DataFrame,
    label: str,
    by: Sequence[str] = (),
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``rmse`` and ``r2`` over the ``n`` rows with finite label and prediction; ``n_skipped`` counts the rest.

    R-squared is 1 - MSE / label variance, not the squared correlation returned by ``regr_r2``.
    It can be negative, and is null if the labels are constant.
    """
    actual = when(all_finite([label, prediction]), col(label))
    residuals = scored.select(
        *by, actual.alias("truth"), (actual - col(prediction)).alias("error")
    )
    error = col("error")
    return residuals.groupBy(*by).agg(
        count("truth").alias("n"),
        count_if(isnull("truth")).alias("n_skipped"),
        root_mean_square(error).alias("rmse"),
        (1 - try_divide(avg(error * error), population_variance("truth"))).alias("r2"),
    )


def accuracy(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute classification accuracy over the ``n`` rows with a non-null label and ``predicted_class``."""
    correct = (col(label) == col("predicted_class")).cast("double")
    return scored.groupBy(*by).agg(
        count(correct).alias("n"),
        count_if(correct.isNull()).alias("n_skipped"),
        avg(correct).alias("accuracy"),
    )


def confusion_matrix(scored: DataFrame, label: str) -> DataFrame:
    """Count rows per actual and predicted class. On the diagonal, the share columns are recall and precision."""
    # Drop unclassified rows after aggregating: filtering on the prediction would score every row twice.
    counts = (
        scored.filter(isnotnull(label))
        .groupBy(col(label).alias("actual_class"), "predicted_class")
        .agg(count("predicted_class").alias("n"))
        .filter(col("n") > 0)
    )
    return counts.withColumns(
        {
            f"share_of_{axis}": col("n")
            / F.sum("n").over(Window.partitionBy(f"{axis}_class"))
            for axis in ("actual", "predicted")
        }
    )


def absolute_errors(scored: DataFrame, label: str) -> DataFrame:
    """Filter to rows with a finite label and prediction, and add ``abs_error``."""
    valid_df = scored.filter(all_finite([label, "prediction"]))
    return valid_df.withColumn("abs_error", F.abs(col(label) - col("prediction")))


def error_quantiles(scored: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact count and maximum of the absolute errors, and their approximate p50, p90 and p99."""
    quantiles = approximate_quantiles(
        "abs_error", {"p50_error": 0.5, "p90_error": 0.9, "p99_error": 0.99}
    )
    errors = absolute_errors(scored, label).groupBy(*by)
    return errors.agg(
        count("*").alias("n"), F.max("abs_error").alias("max_error"), *quantiles
    )
