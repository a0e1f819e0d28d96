"""Train and register model versions from a random sample of the labelled table or from its latest rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from tablecontext.functions.numeric import is_finite
from tablecontext.lifecycle.registry import N_ESTIMATORS, ModelStore, ModelVersion
from tablecontext.lifecycle.runs import Run, log_runs, run_id_for
from tablecontext.operators import sampling
from tablecontext.operators.checks import require
from tablecontext.operators.evaluation import regression_metrics
from tablecontext.operators.execution import run_concurrently
from tablecontext.operators.scoring import Scorer, as_examples
from tablecontext.predictors.registered import build_version_predictor
from tablecontext.signature import Layout
from tablecontext.sources.local import create_local_df, materialise_locally
from tablecontext.sources.store import materialize

N_EVALUATED = 100

_N_VERIFIED = 5
_COMPARISON_SCHEMA = (
    "contender string, n bigint, rmse double, chosen boolean, final_version int"
)


@dataclass(frozen=True)
class TrainingResult:
    """A new version with its data and metrics. ``context`` and ``evaluated`` have a ``pos`` column."""

    entry: ModelVersion
    split: sampling.TrainTestSplit
    context: DataFrame
    evaluated: DataFrame
    rmse: float | None
    r2: float | None


@dataclass(frozen=True)
class Settings:
    """Sampling and prediction settings for a version. See ``ModelStore.save`` for ``method``."""

    context_size: int = sampling.CONTEXT_SIZE
    n_estimators: int = N_ESTIMATORS
    seed: int = sampling.SEED
    method: str | None = None

    def for_saving(self) -> dict[str, object]:
        return {
            "n_estimators": self.n_estimators,
            "seed": self.seed,
            "method": self.method,
        }


def _build_candidate_scorer(
    context: DataFrame, layout: Layout, example_id: str, settings: Settings = Settings()
) -> Scorer:
    examples = as_examples(context, example_id, layout.features, layout.target)
    if settings.method:
        examples = sampling.assign_ensemble_members(
            examples, "example_id", lit(settings.n_estimators), seed=settings.seed
        )
    return Scorer(examples, build_version_predictor(settings.method), layout.features)


def _build_registration_run(
    entry: ModelVersion, settings: Settings, test_metrics: Row, run_id: int
) -> Run:
    params = settings.for_saving() | {
        "model_source": "tablecontext",
        "model_type": "in_context_regression",
        "architecture": settings.method
        or "one softmax attention step over the context",
        "context_samples": settings.context_size,
        "n_features": len(entry.signature.columns),
        "features": ",".join(entry.signature.columns),
        "target": entry.target,
    }
    metrics = {"rmse": test_metrics.rmse, "r2": test_metrics.r2}
    run_metadata = (entry.name, entry.version, run_id)
    return Run(f"register {entry.name}", metrics, params, {}, *run_metadata)


def train_and_register(
    labelled: DataFrame,
    model_store: ModelStore,
    name: str,
    settings: Settings = Settings(),
    layout: Layout | None = None,
    n_evaluated: int = N_EVALUATED,
    run_id: int | None = None,
) -> TrainingResult:
    """Split the table, sample a context, evaluate it on a sample of the test set, and register it.

    The saved version is reloaded and must reproduce the first few predictions. Registration is
    idempotent for a given ``run_id``.
    """
    layout, run_id, seed = (
        layout or model_store.layout,
        run_id or run_id_for(),
        settings.seed,
    )
    valid_df = layout.usable(labelled)
    # The context and test set come from opposite ends of one random ordering, so sampling need not wait for the split.
    split, context, sample_df = run_concurrently(
        labelled.sparkSession,
        lambda: sampling.split(valid_df, layout.key, seed=seed),
        lambda: sampling.sample_context(
            valid_df, layout.key, settings.context_size, seed
        ),
        lambda: sampling.take_random(valid_df, layout.key, n_evaluated, seed),
    )
    if split.n_train < settings.context_size:
        raise sampling.TooFewRows(
            f"cannot draw {settings.context_size} distinct rows from {split.n_train}"
        )
    test_sample = sample_df.filter(split.is_test())
    scorer = _build_candidate_scorer(context, layout, layout.key, settings)
    scored = materialise_locally(
        scorer.score(test_sample.coalesce(1)), n_evaluated
    ).coalesce(1)
    test_metrics = regression_metrics(scored, layout.target).first()

    entry = model_store.save(
        name,
        context,
        test_sample,
        run_id=run_id,
        layout=layout,
        **settings.for_saving(),
    )
    run = _build_registration_run(entry, settings, test_metrics, run_id)
    run_concurrently(
        labelled.sparkSession,
        lambda: log_runs(model_store.store, run),
        lambda: _verify_reload(model_store, entry, scored),
    )
    return TrainingResult(
        entry, split, context, scored, test_metrics.rmse, test_metrics.r2
    )


def register_task(
    df: DataFrame,
    model_store: ModelStore,
    name: str,
    layout: Layout,
    settings: Settings,
) -> tuple[ModelVersion, DataFrame]:
    """Register a version for any target and features, and log its metrics on the full test set.

    For small tables, all training rows become the context. Returns the version and all rows with finite
    features, scored by the saved version and tagged with their role in ``used_as``.
    """
    df = layout.select(df).filter(layout.can_score())
    is_labelled = is_finite(layout.target)
    run_id = run_id_for()
    split = sampling.split(df.filter(is_labelled), layout.key, seed=settings.seed)
    train_df = df.filter(is_labelled & ~split.is_test())
    context_size = max(min(settings.context_size, split.n_train), 1)
    context = sampling.sample_context(train_df, layout.key, context_size, settings.seed)
    entry = model_store.save(
        name, context, context, run_id=run_id, layout=layout, **settings.for_saving()
    )

    used_as = when(is_labelled, split.role(context, layout.key)).otherwise("unlabelled")
    scored = (
        model_store.registry().scorer(entry).score(df.withColumn("used_as", used_as))
    )
    test_metrics = regression_metrics(
        scored.filter("used_as = 'test'"), layout.target
    ).first()
    log_runs(
        model_store.store,
        _build_registration_run(entry, settings, test_metrics, run_id),
    )
    return entry, scored


def _verify_reload(
    model_store: ModelStore, entry: ModelVersion, scored: DataFrame
) -> None:
    rescored = (
        model_store.registry()
        .scorer(entry)
        .score(scored.filter(col("pos") < _N_VERIFIED), "reloaded")
    )
    pairs = rescored.select("prediction", "reloaded").collect()
    predictions_match = all(
        actual is not None and math.isclose(expected, actual)
        for expected, actual in pairs
    )
    require(
        predictions_match,
        f"version {entry.version} of '{entry.name}' predicts differently once stored",
    )


def register_latest_context(
    labelled: DataFrame,
    order_by: Sequence[str],
    model_store: ModelStore,
    name: str,
    only_if_new: bool = False,
) -> ModelVersion | None:
    """Register the most recent rows as a context, using the latest three as the input example.

    The last ``order_by`` column must be unique; it becomes the example ID. Empty input returns None without saving.
    With ``only_if_new``, returns the existing version if the same rows were already registered with this option.
    """
    context = sampling.take_latest(labelled, order_by)
    example_ids = [
        example_id for (example_id,) in context.select(order_by[-1]).collect()
    ]
    run_id = run_id_for(f"{name} from {example_ids}") if only_if_new else None
    return (
        model_store.save(name, context, context, example_id=order_by[-1], run_id=run_id)
        if example_ids
        else None
    )


def promote_if_better(
    labelled: DataFrame, order_by: Sequence[str], model_store: ModelStore, name: str
) -> DataFrame:
    """Register the most recent rows as a new version if they improve on the current RMSE over the remaining rows.

    Returns one row each for 'current' and 'candidate', or an empty DataFrame if the holdout set is empty.
    """
    layout = model_store.layout
    example_id = order_by[-1]
    registry = model_store.registry()
    current = registry.entry(name)
    labelled = materialize(labelled)
    candidate = sampling.take_latest(labelled, order_by)
    scorers = {
        "current": registry.scorer(current),
        "candidate": _build_candidate_scorer(candidate, layout, example_id),
    }
    metrics = _evaluate_scorers(
        scorers,
        labelled.join(candidate.select(example_id), example_id, "left_anti"),
        layout.target,
    )
    if not metrics:
        return create_local_df(labelled.sparkSession, [], _COMPARISON_SCHEMA)

    is_better = (
        metrics["current"].rmse is None
        or metrics["candidate"].rmse < metrics["current"].rmse
    )
    versions = {"current": current.version}
    run_ids = {variant: run_id_for() for variant in scorers}
    if is_better:
        promoted = model_store.save(
            name, candidate, candidate, example_id, run_id=run_ids["candidate"]
        )
        versions["candidate"] = promoted.version
    runs = [
        Run(
            f"{variant} context of {name}",
            metrics={"rmse": row.rmse, "r2": row.r2},
            model_name=name,
            model_version=versions.get(variant),
            run_id=run_ids[variant],
        )
        for variant, row in metrics.items()
    ]
    log_runs(model_store.store, *runs)
    selected = "candidate" if is_better else "current"
    n = metrics["candidate"].n
    comparison = [
        (variant, n, row.rmse, variant == selected, versions[selected])
        for variant, row in metrics.items()
    ]
    return create_local_df(labelled.sparkSession, comparison, _COMPARISON_SCHEMA)


def _evaluate_scorers(
    scorers: Mapping[str, Scorer], holdout: DataFrame, target: str
) -> dict[str, Row]:
    """Compute ``regression_metrics`` for each scorer in a single pass over the holdout set."""
    for variant, scorer in scorers.items():
        holdout = scorer.score(holdout, variant)
    predictions = holdout.unpivot(target, list(scorers), "contender", "prediction")
    return {
        row.contender: row
        for row in regression_metrics(predictions, target, ["contender"]).collect()
    }
