"""Jobs that evaluate the quality of in-context prediction and ways to reduce its cost."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from tablecontext.functions.numeric import is_finite
from tablecontext.lifecycle.runs import Run, log_runs
from tablecontext.ml import ContextClassifier, ContextRegressor
from tablecontext.operators import holdout, sampling, tuning
from tablecontext.operators.backtest import backtest_swaps
from tablecontext.operators.evaluation import accuracy, regression_metrics
from tablecontext.operators.execution import spread
from tablecontext.operators.scoring import Scorer
from tablecontext.operators.trees import tune_boosted_trees
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    HOUSE_VALUE,
    HOUSE_VALUE_BAGGED,
    read_blocks,
    read_registry,
)
from tablecontext.predictors.kernel import KernelEnsemble
from tablecontext.predictors.methods import choose_predictor
from tablecontext.sources.local import materialise_locally
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_table

# Context size and number of estimators.
PARAM_GRID = ((50, 2), (100, 2), (500, 2), (500, 4), (500, 8))

logger = logging.getLogger(__name__)


def _log_experiment_runs(spark: SparkSession, store: str | None, *runs: Run) -> None:
    for run in runs:
        logger.info("%s: %s with %s", run.name, run.metrics, run.params)
    log_runs(Store(spark, store), *runs)


def _get_split_sizes(split: sampling.TrainTestSplit) -> dict[str, int]:
    return {
        "n_train": split.n_train,
        "n_test": split.n_test,
        "context_samples": sampling.CONTEXT_SIZE,
    }


def _build_house_value_regressor(prediction: str = "prediction") -> ContextRegressor:
    return ContextRegressor(
        idCol=BLOCK_LAYOUT.key,
        inputCols=FEATURES,
        labelCol=BLOCK_LAYOUT.target,
        predictionCol=prediction,
        method="process",
    )


def holdout_regression(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict house values from 100 sampled examples, and log ``rmse`` and ``r2`` on a 20% holdout set.

    Returns every block group with finite features, labelled or not, with its split assignment in ``used_as``.
    """
    blocks = read_blocks(spark, tables, store).filter(BLOCK_LAYOUT.can_score())
    scored, split = holdout.predict_with_holdout(
        blocks, is_finite(BLOCK_LAYOUT.target), _build_house_value_regressor()
    )
    metrics = regression_metrics(
        scored.filter("used_as = 'test'"), BLOCK_LAYOUT.target
    ).first()
    _log_experiment_runs(
        spark,
        store,
        Run(
            "holdout regression",
            {"rmse": metrics.rmse, "r2": metrics.r2},
            _get_split_sizes(split),
        ),
    )
    return scored.select("block_id", "used_as", "medhouseval", "prediction")


def holdout_classification(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict dwelling types from 100 sampled examples, and log the accuracy on a 20% holdout set.

    Returns every block group with finite features, labelled or not, with its split assignment in ``used_as``.
    """
    classifier = ContextClassifier(
        idCol=BLOCK_LAYOUT.key,
        inputCols=FEATURES,
        labelCol=BLOCK_LAYOUT.class_label,
        predictionCol="predicted_class",
        method="robust_kernel",
    )
    blocks = read_blocks(spark, tables, store).filter(BLOCK_LAYOUT.can_score())
    scored, split = holdout.predict_with_holdout(
        blocks, isnotnull(BLOCK_LAYOUT.class_label), classifier
    )
    metrics = accuracy(
        scored.filter("used_as = 'test'"), BLOCK_LAYOUT.class_label
    ).first()
    _log_experiment_runs(
        spark,
        store,
        Run(
            "holdout classification",
            {"accuracy": metrics.accuracy},
            _get_split_sizes(split),
        ),
    )
    return scored.select(
        "block_id", "used_as", "dwelling", "predicted_class", "probability"
    )


def predict_by_task(
    spark: SparkSession, tables: str, method: str = "process", store: str | None = None
) -> DataFrame:
    """Score each district with its own test set and context, since price levels differ between districts.

    Returns every block group. Those without a district have no context and a null prediction.
    """
    blocks = read_blocks(spark, tables, store)
    used_as = col("used_as")
    scored = holdout.predict_per_group(
        blocks, BLOCK_LAYOUT, "district_id", choose_predictor(method)
    )
    return scored.withColumn(
        "used_as", when(used_as.isin("test", "context"), used_as).otherwise("other")
    )


def context_and_ensemble_grid(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    grid: Sequence[tuple[int, int]] = PARAM_GRID,
) -> DataFrame:
    """Evaluate a grid of context sizes and estimator counts on the same test set.

    Returns one row per combination. Each is logged as a run, and its predictions are upserted into ``grid_predictions``.
    """
    output_store = Store(spark, store)
    usable_blocks = BLOCK_LAYOUT.usable(read_blocks(spark, tables, store))
    predictions = holdout.predict_over_grid(usable_blocks, BLOCK_LAYOUT, grid)
    stored_predictions = output_store.keyed_table(
        "grid_predictions", holdout.HYPERPARAMETER_COLUMNS
    ).upsert(predictions)
    metrics = materialise_locally(
        regression_metrics(
            stored_predictions,
            BLOCK_LAYOUT.target,
            [*holdout.HYPERPARAMETER_COLUMNS, "n_context"],
        ),
        len(grid),
    )
    _log_experiment_runs(
        spark, output_store.root, *map(_build_grid_run, metrics.collect())
    )
    return metrics.select(
        *holdout.HYPERPARAMETER_COLUMNS,
        col("n_context").cast("int"),
        col("n").alias("n_test"),
        "rmse",
        "r2",
    )


def _build_grid_run(figures: Row) -> Run:
    params = {
        "context_samples": figures.n_context,
        "n_estimators": figures.n_estimators,
    }
    name = f"grid {figures.context_size} x {figures.n_estimators}"
    return Run(name, {"rmse": figures.rmse, "r2": figures.r2}, params)


def boosted_trees_baseline(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Compare in-context prediction from 100 examples with boosted trees fitted on the full training set.

    Returns each usable block group with both predictions, and logs one run per approach.
    """
    usable_blocks = BLOCK_LAYOUT.usable(read_blocks(spark, tables, store))
    context_predictions, split = holdout.predict_with_holdout(
        usable_blocks, lit(True), _build_house_value_regressor("context_prediction")
    )
    tree_model = tune_boosted_trees(
        usable_blocks.filter(~split.is_test()), BLOCK_LAYOUT
    )
    scored = tree_model.score(context_predictions, "tree_prediction")

    params_by_approach = {
        "tree_prediction": tree_model.settings,
        "context_prediction": _get_split_sizes(split),
    }
    test_predictions = scored.filter(split.is_test()).unpivot(
        BLOCK_LAYOUT.target, list(params_by_approach), "approach", "prediction"
    )
    metrics = regression_metrics(
        test_predictions, BLOCK_LAYOUT.target, ["approach"]
    ).collect()
    runs = [
        Run(
            row.approach,
            {"rmse": row.rmse, "r2": row.r2},
            params_by_approach[row.approach],
        )
        for row in metrics
    ]
    _log_experiment_runs(spark, store, *runs)
    return scored.select("block_id", "used_as", "medhouseval", *params_by_approach)


def backtest_context_swaps(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest daily, weekly and monthly context swap schedules by replaying the label feed.

    Each update is predicted from the 100 most recent labels received before the last swap. Returns the daily error.
    """
    return backtest_swaps(read_table(spark, tables, "block_updates"), BLOCK_LAYOUT)


def _load_holdout_and_context(
    spark: SparkSession, tables: str, store: str | None, model: str
) -> tuple[DataFrame, Scorer]:
    """Load the holdout set and scorer. Stored examples predate the labelled table, so all usable rows are held out."""
    registry = read_registry(spark, tables, store)
    holdout_blocks = spread(
        BLOCK_LAYOUT.usable(read_blocks(spark, tables, store)), BLOCK_LAYOUT.key
    )
    return holdout_blocks, registry.scorer(registry.entry(model), KernelEnsemble())


def grow_context_until_flat(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Tune the context size by adding 50 of the bagged model's examples per step until the error improves by under 1%.

    Returns one row per step, with the lowest-error step flagged as ``chosen``.
    """
    holdout_blocks, scorer = _load_holdout_and_context(
        spark, tables, store, HOUSE_VALUE_BAGGED
    )
    return tuning.grow_context_until_plateau(holdout_blocks, BLOCK_LAYOUT, scorer)


def trim_ensemble(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Greedily select up to four members of the bagged model to minimise the error of their mean prediction."""
    holdout_blocks, scorer = _load_holdout_and_context(
        spark, tables, store, HOUSE_VALUE_BAGGED
    )
    return tuning.prune_ensemble(holdout_blocks, BLOCK_LAYOUT, scorer)


def shrink_context(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Prune the latest house-value context to 50 examples by backward elimination to reduce scoring cost.

    Returns every example, with the step that removed it and the error after its removal.
    """
    holdout_blocks, scorer = _load_holdout_and_context(
        spark, tables, store, HOUSE_VALUE
    )
    return tuning.prune_context(holdout_blocks, BLOCK_LAYOUT, scorer)
