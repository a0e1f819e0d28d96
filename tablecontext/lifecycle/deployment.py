"""Manage the deployments table, which tracks the model version served by each endpoint."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    translate,
    try_divide,
    when,
    zip_with,
)

from tablecontext.functions.numeric import all_finite, count_and_total, is_finite
from tablecontext.lifecycle.registry import VERSION_KEY, Registry
from tablecontext.operators.checks import require
from tablecontext.operators.evaluation import root_mean_square
from tablecontext.operators.forecasts import RECENCY_COLUMNS
from tablecontext.operators.requests import deduplicate_requests, parse_feature_vectors
from tablecontext.sources.local import MAX_LOCAL_ROWS, materialise_locally
from tablecontext.sources.store import KeyedTable, Store

READY = "READY"

# Settings applied when an endpoint is created or updated.
WORKLOAD_SIZE = "Small"
SCALE_TO_ZERO = True

_ROLLBACK_MARGIN = 1e-9
_DEPLOYMENT_KEY = ["model_name", "endpoint_name"]
_DEPLOYMENT_COLUMNS = [
    *_DEPLOYMENT_KEY,
    "served_version",
    "pending_version",
    "ready_state",
    "workload_size",
    "scale_to_zero",
]

logger = logging.getLogger(__name__)


def served_versions(endpoints: DataFrame) -> DataFrame:
    """Return the ``model_name`` and ``model_version`` served by each endpoint."""
    return endpoints.select(
        "endpoint_name", "model_name", col("served_version").alias("model_version")
    )


def plan_deployments(endpoints: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Return each endpoint's ``action`` and resulting state, adding an endpoint for each model that has none.

    An in-progress update is allowed to finish ('wait'); the next run upgrades that endpoint.
    """
    action = (
        when(col("latest_version").isNull(), "no_version")
        .when(col("endpoint_name").isNull(), "create")
        .when(col("served_version") == col("latest_version"), "skip")
        .when(col("pending_version").isNotNull(), "wait")
        .otherwise("update")
    )
    is_deployed = col("action").isin("create", "update")
    is_waiting = col("action") == "wait"

    def when_deployed(value: object, otherwise: Column) -> Column:
        return when(is_deployed, value).otherwise(otherwise)

    default_name = concat(translate("model_name", "_", "-"), lit("-endpoint"))
    version_after_wait = when(is_waiting, col("pending_version")).otherwise(
        col("served_version")
    )
    actions_df = endpoints.join(latest_versions, "model_name", "full").withColumn(
        "action", action
    )
    return actions_df.withColumns(
        {
            "endpoint_name": coalesce("endpoint_name", default_name),
            "served_version": when_deployed(col("latest_version"), version_after_wait),
            "pending_version": when(~is_waiting, col("pending_version")),
            "ready_state": when(is_deployed | is_waiting, READY).otherwise(
                col("ready_state")
            ),
            "workload_size": when_deployed(WORKLOAD_SIZE, col("workload_size")),
            "scale_to_zero": when_deployed(SCALE_TO_ZERO, col("scale_to_zero")),
        }
    )


def plan_rollbacks(
    endpoints: DataFrame, registry: Registry, forecasts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Plan rollbacks by comparing the RMSE of the served and previous versions on labelled rows scored by both."""
    key = registry.layout.key
    target = registry.layout.target
    served_key = ["model_name", "served_version"]
    serving_df = endpoints.filter(col("served_version").isNotNull()).select(
        "endpoint_name", *served_key
    )
    earlier_version = when(
        col("model_version") < col("served_version"), col("model_version")
    )
    version_pairs_df = (
        serving_df.select(*served_key)
        .distinct()
        .join(registry.versions.select(*VERSION_KEY), "model_name", "left")
        .groupBy(*served_key)
        .agg(F.max(earlier_version).alias("previous_version"))
    )
    candidates_df = version_pairs_df.filter(col("previous_version").isNotNull()).select(
        *served_key,
        explode(array("served_version", "previous_version")).alias("model_version"),
    )
    is_served = col("model_version") == col("served_version")
    recency = struct(*RECENCY_COLUMNS)
    paired_predictions_df = (
        forecasts.join(candidates_df, VERSION_KEY)
        .groupBy(key, *served_key)
        .agg(
            max_by("prediction", when(is_served, recency)).alias("served"),
            max_by("prediction", when(~is_served, recency)).alias("previous"),
        )
        .filter(all_finite(["served", "previous"]))
        .join(labels.filter(is_finite(target)).select(key, target), key)
    )
    metrics_df = paired_predictions_df.groupBy(*served_key).agg(
        count("*").alias("n"),
        root_mean_square(col("served") - col(target)).alias("served_rmse"),
        root_mean_square(col("previous") - col(target)).alias("previous_rmse"),
    )
    is_degraded = col("served_rmse") - col("previous_rmse") > _ROLLBACK_MARGIN
    comparison_df = (
        serving_df.join(version_pairs_df, served_key)
        .join(metrics_df, served_key, "left")
        .fillna({"n": 0})
    )
    return comparison_df.withColumns(
        {
            "action": when(is_degraded, "rollback").otherwise("keep"),
            "final_version": when(is_degraded, col("previous_version")).otherwise(
                col("served_version")
            ),
        }
    )


def replay_on_latest(
    request_log: DataFrame, endpoints: DataFrame, registry: Registry
) -> DataFrame:
    """Replay each outdated endpoint's logged requests and measure how the latest version changes the predictions.

    Changes are summarised per request before deduplication to avoid shuffling request bodies.
    """
    # Materialise so that Spark knows the size and broadcasts this side instead of shuffling the request log.
    outdated_df = materialise_locally(
        endpoints.join(registry.latest_versions(), "model_name")
        .filter(col("served_version") < col("latest_version"))
        .select("endpoint_name", "model_name", "served_version", "latest_version"),
        MAX_LOCAL_ROWS,
    )
    model_version = explode(array("served_version", "latest_version")).alias(
        "model_version"
    )
    scorer = registry.scorer(outdated_df.select("model_name", model_version))
    vectors = parse_feature_vectors(registry.layout.signature, scorer.features).alias(
        "vectors"
    )
    requests_df = request_log.join(outdated_df, "endpoint_name").select(
        "request_id", *outdated_df.columns, vectors
    )
    version_cols = ("served_version", "latest_version")
    scored_df = requests_df.withColumns(
        {c: scorer.list_udf(struct("vectors", "model_name", c)) for c in version_cols}
    )
    deltas_df = scored_df.withColumn(
        "changes", zip_with(*version_cols, lambda old, new: F.abs(new - old))
    ).withColumns(
        {"sums": count_and_total(col("changes")), "greatest": array_max("changes")}
    )
    by_endpoint = deduplicate_requests(
        deltas_df, "endpoint_name", "sums", "greatest"
    ).groupBy("endpoint_name")
    change_stats_df = by_endpoint.agg(
        F.sum("sums.n").alias("n"),
        try_divide(F.sum("sums.total"), F.sum("sums.n")).alias("mean_change"),
        F.max("greatest").alias("max_change"),
    )
    return (
        outdated_df.drop("model_name")
        .join(change_stats_df, "endpoint_name", "left")
        .fillna({"n": 0})
    )


def deployment_table(store: Store) -> KeyedTable:
    return store.keyed_table("deployments", _DEPLOYMENT_KEY)


def updatable_endpoints(endpoints: DataFrame, model_name: str) -> DataFrame:
    """Return a model's endpoints that have no pending update and can be updated immediately."""
    return endpoints.filter(
        (col("model_name") == model_name) & isnull("pending_version")
    ).select(*_DEPLOYMENT_KEY)


class Deployments:
    """The persisted deployments table, seeded with the given endpoints if it does not exist."""

    def __init__(self, store: Store, endpoints: DataFrame):
        self._store = store
        self._table = deployment_table(store)
        self._table.create_if_absent(endpoints.select(*_DEPLOYMENT_COLUMNS))

    def read(self) -> DataFrame:
        return self._table.read()

    def deploy_latest(
        self, registry: Registry, model_name: str | None = None
    ) -> DataFrame:
        """Deploy the latest version of one model, or of all models, and return the ``plan_deployments`` result."""
        in_scope = lit(True) if model_name is None else col("model_name") == model_name
        plan_df = plan_deployments(
            self.read().filter(in_scope), registry.latest_versions().filter(in_scope)
        )
        self._table.upsert(
            plan_df.filter(col("action").isin("create", "update", "wait")).select(
                *_DEPLOYMENT_COLUMNS
            )
        )

        stored_df = self.read().select(
            *_DEPLOYMENT_KEY, col("served_version").alias("stored_version")
        )
        is_outdated = ~col("stored_version").eqNullSafe(col("latest_version"))
        unregistered_model = when(col("action") == "no_version", col("model_name"))
        n_outdated, n_unregistered, example_model = (
            plan_df.join(stored_df, _DEPLOYMENT_KEY, "left")
            .agg(
                count_if(col("action").isin("create", "update") & is_outdated),
                count(unregistered_model),
                F.min(unregistered_model),
            )
            .first()
        )
        require(
            n_outdated == 0,
            f"{n_outdated} deployed endpoints do not serve their model's latest version",
        )
        if n_unregistered:
            logger.error(
                "%d endpoint(s) name an unregistered model, such as '%s'",
                n_unregistered,
                example_model,
            )
        return plan_df

    def roll_back_degraded(
        self, registry: Registry, forecasts: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Apply and return the ``plan_rollbacks`` result. Only deployments change; all versions stay registered."""
        endpoints = self.read()
        decisions_table = self._store.keyed_table("rollback_decisions", _DEPLOYMENT_KEY)
        plan_df = decisions_table.upsert(
            plan_rollbacks(endpoints, registry, forecasts, labels)
        )
        updates_df = plan_df.select(
            *_DEPLOYMENT_KEY, col("final_version").alias("served_version")
        )
        self._table.upsert(
            endpoints.drop("served_version")
            .join(updates_df, _DEPLOYMENT_KEY)
            .select(*_DEPLOYMENT_COLUMNS)
        )
        return plan_df
