"""Model release jobs: registration, deployment, validation and rollback."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablecontext.lifecycle.deployment import (
    Deployments,
    updatable_endpoints,
    replay_on_latest,
)
from tablecontext.lifecycle.release import Release
from tablecontext.lifecycle.sql_functions import publish
from tablecontext.lifecycle.training import Settings, register_task, train_and_register
from tablecontext.lifecycle.validation import validate_description, validate_deployments
from tablecontext.operators.execution import spread
from tablecontext.operators.least_squares import fit_least_squares
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    HOUSE_VALUE,
    LABELLED_COLUMNS,
    build_block_layout,
    open_model_store,
    read_blocks,
    read_endpoints,
    read_registry,
)
from tablecontext.plans.prediction import rescore_stale
from tablecontext.plans.preparation import merge_block_updates
from tablecontext.plans.versions import register_merged_labels
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_optional, read_table

TASKS = (
    {
        "name": "income_level",
        "target": "medinc",
        "features": ["medhouseval", "averooms", "houseage"],
        "context_size": 500,
        "n_estimators": 8,
        "seed": 7,
    },
    {
        "name": "house_value_compact",
        "target": "medhouseval",
        "features": ["houseage", "medinc"],
        "context_size": 50,
    },
)


def train_and_register_model(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    name: str = HOUSE_VALUE,
    features: Sequence[str] = tuple(FEATURES),
    target: str = BLOCK_LAYOUT.target,
    context_size: int = Settings.context_size,
    n_estimators: int = Settings.n_estimators,
    seed: int = Settings.seed,
    method: str | None = None,
) -> DataFrame:
    """Train and register a model's next version on a random sample of block groups (default: house value, 100 rows).

    The context is evaluated on the first 100 test rows and the run is logged. Returns the context rows and
    the evaluated rows, each with the train and test sizes, the new version number, ``rmse`` and ``r2``.
    """
    layout = build_block_layout(features, target)
    settings = Settings(context_size, n_estimators, seed, method)
    labelled = read_blocks(spark, tables, store, [*features, target])
    result = train_and_register(
        labelled, open_model_store(spark, tables, store), name, settings, layout
    )
    rows = result.context.withColumn("used_as", lit("context")).unionByName(
        result.evaluated.withColumn("used_as", lit("evaluated")),
        allowMissingColumns=True,
    )
    return rows.select(
        "used_as",
        "pos",
        "block_id",
        "medhouseval",
        "prediction",
        lit(result.split.n_train).cast("long").alias("n_train"),
        lit(result.split.n_test).cast("long").alias("n_test"),
        lit(result.entry.version).alias("new_version"),
        lit(result.rmse).cast("double").alias("rmse"),
        lit(result.r2).cast("double").alias("r2"),
    )


def deploy_latest_versions(
    spark: SparkSession, tables: str, store: str | None = None, name: str | None = None
) -> DataFrame:
    """Deploy each model's latest registered version to its endpoints.

    Returns one row per endpoint with its ``action`` ('create', 'update', 'wait', 'skip', or 'no_version'
    for an unregistered model) and its resulting state. Pass ``name`` to restrict the job to one model.
    """
    deployments = Deployments(Store(spark, store), read_endpoints(spark, tables))
    return deployments.deploy_latest(
        read_registry(spark, tables, store, optional="model_contexts"), name
    ).select(
        "model_name",
        "endpoint_name",
        "latest_version",
        "action",
        "served_version",
        "workload_size",
        "scale_to_zero",
    )


def validate_release(
    spark: SparkSession, tables: str, store: str | None = None, name: str | None = None
) -> DataFrame:
    """Validate every endpoint against its model's check cases before callers rely on it.

    An endpoint has ``passed`` if its model is registered, it is ready, and it returned a prediction for each
    case with finite features. Out-of-range predictions are counted in ``n_warn`` but do not fail validation.
    Pass ``name`` to restrict the job to one model.
    """
    endpoints = read_endpoints(spark, tables, store)
    if name is not None:
        endpoints = endpoints.filter(col("model_name") == name)
    cases = spread(read_table(spark, tables, "check_cases"), "case_id")
    report = validate_deployments(
        endpoints, cases, read_registry(spark, tables, store), Store(spark, store)
    )
    return report.select(
        "endpoint_name",
        "model_name",
        "latest_version",
        "is_ready",
        "n_cases",
        "n_answered",
        "n_ok",
        "n_warn",
        "passed",
    )


def _run_release(
    spark: SparkSession, tables: str, store: str | None, label: str, **how: object
) -> DataFrame:
    release = Release(
        open_model_store(spark, tables, store),
        HOUSE_VALUE,
        label,
        labelled=read_blocks(spark, tables, store, LABELLED_COLUMNS),
        endpoints=read_endpoints(spark, tables, store),
        cases=read_table(spark, tables, "check_cases"),
        **how,
    )
    new_version = col("model_version").alias("new_version")
    return release.run().select(
        "case_id", new_version, "n_updated", "prediction", "sql_prediction", "status"
    )


def release_end_to_end(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    label: str = "first",
    context_size: int = Settings.context_size,
    n_estimators: int = Settings.n_estimators,
    seed: int = Settings.seed,
    method: str | None = None,
) -> DataFrame:
    """Run an end-to-end house-value release: register, deploy, publish, attach and validate.

    Reusing the same store and ``label`` resumes an interrupted release; a new label starts a new release.
    Returns each check case with the new version's predictions from both record scoring and SQL.
    """
    return _run_release(
        spark,
        tables,
        store,
        label,
        settings=Settings(context_size, n_estimators, seed, method),
    )


def release_own_model(
    spark: SparkSession, tables: str, store: str | None = None, label: str = "own"
) -> DataFrame:
    """Release a custom model with no context, here a least-squares fit on all labels, as the next house-value version.

    Runs the standard release stages. Returns each check case with both predictions and the training size, ``n_fitted``.
    """
    labelled = BLOCK_LAYOUT.usable(read_blocks(spark, tables, store, LABELLED_COLUMNS))
    report = _run_release(
        spark, tables, store, label, own_model=fit_least_squares(labelled, BLOCK_LAYOUT)
    )
    n_fitted = lit(labelled.count()).cast("long").alias("n_fitted")
    return report.select(
        "case_id",
        "new_version",
        n_fitted,
        "n_updated",
        "prediction",
        "sql_prediction",
        "status",
    )


def release_tasks_from_settings(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    tasks: Sequence[Mapping] = TASKS,
) -> DataFrame:
    """Register, deploy and publish one model for each task, using only its settings.

    A task has a ``name``, a ``target`` and ``features``, and may set ``context_size``, ``n_estimators``, ``seed`` and
    ``method``. Returns each task's prediction and ``used_as`` role for every block group with finite features.
    """
    model_store = open_model_store(spark, tables, store)
    deployments = Deployments(
        model_store.store, read_optional(spark, tables, "endpoints")
    )

    def release_task(
        name: str,
        target: str,
        features: Sequence[str],
        method: str = "process",
        **training_kwargs: int
    ) -> DataFrame:
        layout = build_block_layout(features, target)
        blocks = read_blocks(spark, tables, store, [*features, target])
        entry, scored = register_task(
            blocks,
            model_store,
            name,
            layout,
            Settings(method=method, **training_kwargs),
        )
        registry = model_store.registry()
        deployments.deploy_latest(registry, name)
        validate_description(publish(registry, entry))
        key_columns = (
            lit(name).alias("model_name"),
            "block_id",
            lit(entry.version).alias("model_version"),
        )
        return scored.select(
            *key_columns,
            "used_as",
            col(target).cast("double").alias("label"),
            "prediction",
        )

    return reduce(DataFrame.union, [release_task(**task) for task in tasks])


def refresh_through_store(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Ingest new labels: merge, register, deploy, validate and rescore, as five jobs that share only the store.

    Returns every merged block group with its stored forecast. Rerunning leaves the forecasts unchanged.
    """
    store = Store(spark, store).root
    n_updated = updatable_endpoints(
        read_endpoints(spark, tables, store), HOUSE_VALUE
    ).count()
    merge_block_updates(spark, tables, store)
    register_merged_labels(spark, tables, store)
    deploy_latest_versions(spark, tables, store, HOUSE_VALUE)
    validate_release(spark, tables, store, HOUSE_VALUE)
    summary_columns = col("model_version").alias("new_version"), lit(n_updated).cast(
        "long"
    ).alias("n_updated")
    return rescore_stale(spark, tables, store).select(
        "block_id", *summary_columns, "action", "prediction"
    )


def replay_traffic_on_latest(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Replay logged requests against the latest version to preview how an update would change predictions.

    Returns one row per outdated endpoint, with the mean and maximum absolute change over its logged records.
    """
    serving_log = spread(read_table(spark, tables, "serving_log"), "request_id")
    return replay_on_latest(
        serving_log,
        read_endpoints(spark, tables, store),
        read_registry(spark, tables, store),
    )


def rollback_degraded_endpoints(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Roll back deployments that increased prediction error.

    Each served version is compared with its predecessor on the labelled block groups that both have stored
    forecasts for. Returns one row per serving endpoint, with both RMSE values and 'rollback' or 'keep'.
    """
    deployments = Deployments(Store(spark, store), read_endpoints(spark, tables))
    history = read_table(spark, tables, "stored_forecasts")
    blocks = read_blocks(spark, tables, store)
    registry = read_registry(spark, tables, store, optional="model_contexts")
    decisions = deployments.roll_back_degraded(registry, history, blocks)
    metric_columns = ["n", "served_rmse", "previous_rmse"]
    return decisions.select(
        "endpoint_name",
        "served_version",
        "previous_version",
        *metric_columns,
        "action",
        "final_version",
    )
