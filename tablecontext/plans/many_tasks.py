"""Jobs that process thousands of independent prediction tasks at once, each with its own schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tablecontext.functions.numeric import is_finite
from tablecontext.operators import tasks
from tablecontext.operators.evaluation import accuracy, regression_metrics
from tablecontext.operators.execution import run_concurrently
from tablecontext.predictors.kernel import KernelClassifier
from tablecontext.predictors.methods import choose_predictor
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_table


def infer_task_signatures(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each task's most common feature count and output type, and flag whether the task is supported."""
    return tasks.infer_signatures(read_table(spark, tables, "task_rows"))


def approx_feature_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each task's features by position: finite and non-finite counts, range and approximate quartiles."""
    return tasks.profile_features(read_table(spark, tables, "task_rows"))


def predict_any_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each unlabelled row from the 100 most recently loaded labelled rows with the same task and feature count.

    ``n_context`` is the number of examples used. The prediction is null if there are none or the feature array is invalid.
    """
    return tasks.predict_unlabelled(read_table(spark, tables, "task_rows"))


def regress_many_tasks(
    spark: SparkSession, tables: str, store: str | None = None, method: str = "kernel"
) -> DataFrame:
    """Benchmark one untuned regressor on every regression task, and store each task's test metrics.

    Returns each usable row with its prediction. Tasks with over 500 features are recorded in ``refused_tasks``.
    """
    task_rows = read_table(spark, tables, "task_rows")
    scored = tasks.benchmark_tasks(
        task_rows, "target_value", is_finite("target_value"), choose_predictor(method)
    )
    stored_predictions = _store_benchmark(
        Store(spark, store),
        "task_regression",
        task_rows,
        scored,
        "target_value",
        regression_metrics,
    )
    return stored_predictions.select(
        "row_id", "task_id", "used_as", "n_context", "prediction"
    )


def classify_many_tasks(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Benchmark one untuned classifier on every classification task, and store each task's test accuracy.

    Returns each usable row with its predicted class. Tasks with over 500 features are recorded in ``refused_tasks``.
    """
    task_rows = read_table(spark, tables, "task_rows")
    scored = tasks.benchmark_tasks(
        task_rows, "target_class", isnotnull("target_class"), KernelClassifier()
    )
    stored_predictions = _store_benchmark(
        Store(spark, store),
        "task_classification",
        task_rows,
        scored,
        "target_class",
        accuracy,
    )
    return stored_predictions.select(
        "row_id", "task_id", "used_as", "n_context", "predicted_class"
    )


def _store_benchmark(
    store: Store,
    name: str,
    task_rows: DataFrame,
    scored: DataFrame,
    label: str,
    compute_metrics: Callable[..., DataFrame],
) -> DataFrame:
    """Upsert the predictions, per-task test metrics and rejected tasks, and return the stored predictions."""

    def store_results() -> DataFrame:
        stored_predictions = store.keyed_table(
            f"{name}_predictions", ["task_id"]
        ).upsert(scored)
        metrics = compute_metrics(
            stored_predictions.filter("used_as = 'test'"), label, ["task_id"]
        )
        n_test = col("n") + col("n_skipped")
        store.keyed_table(f"{name}_figures", ["task_id"]).upsert(
            metrics.withColumn("n_test", n_test)
        )
        return stored_predictions

    rejected_table = store.keyed_table("refused_tasks", ["task_id"])
    predictions, _ = run_concurrently(
        store.spark,
        store_results,
        lambda: rejected_table.upsert(tasks.find_oversized_tasks(task_rows)),
    )
    return predictions
