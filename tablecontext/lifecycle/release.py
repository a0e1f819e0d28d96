"""Model release pipeline: register, deploy, publish, attach, validate."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tablecontext.lifecycle.agent import attach_tool
from tablecontext.lifecycle.deployment import Deployments, updatable_endpoints
from tablecontext.lifecycle.registry import ModelStore, ModelVersion, Registry
from tablecontext.lifecycle.runs import run_id_for
from tablecontext.lifecycle.sql_functions import SqlFunction, has_sql_formula, publish
from tablecontext.lifecycle.training import Settings, train_and_register
from tablecontext.lifecycle.validation import (
    case_report_table,
    validate_predictions_match,
    report_cases,
)
from tablecontext.operators.checks import require
from tablecontext.operators.sampling import take_random
from tablecontext.predictors.external import BatchModel

logger = logging.getLogger(__name__)


class Release:
    """A resumable model release, identified in its store by a label.

    The new version is a context sampled from the labelled rows, or ``own_model`` if provided.

    A failed stage aborts the pipeline. Rerunning with the same label skips completed stages and
    never registers a second version; a new label starts a new release.
    """

    def __init__(
        self,
        model_store: ModelStore,
        name: str,
        label: str,
        labelled: DataFrame,
        endpoints: DataFrame,
        cases: DataFrame,
        settings: Settings = Settings(),
        own_model: BatchModel | None = None,
    ):
        self._models = model_store
        self._store = model_store.store
        self._name = name
        self._id = f"{name}/{label}"
        self._labelled = labelled
        self._settings = settings
        self._own_model = own_model
        self._deployments = Deployments(self._store, endpoints)
        # Snapshot at the start of the release, because deploying changes which endpoints are updatable.
        endpoint_snapshot = self._store.keyed_table(
            f"releases/{self._id}/free_endpoints", ["endpoint_name"]
        )
        endpoint_snapshot.create_if_absent(
            updatable_endpoints(self._deployments.read(), name)
        )
        self._free_endpoints = endpoint_snapshot.read()
        self._cases = cases.filter(col("model_name") == name)

    def run(self) -> DataFrame:
        """Run the pending stages and return the validation report, with the updated endpoint count in ``n_updated``."""
        for stage in (
            self.register,
            self.deploy,
            self.publish,
            self.attach,
            self.validate,
        ):
            stage_id = f"{self._id}/{stage.__name__}"
            if self._store.is_marked(stage_id):
                logger.info("%s: finished earlier", stage_id)
                continue
            stage()
            self._store.mark(stage_id)
            logger.info("%s: finished", stage_id)
        is_released_version = (col("model_name") == self._name) & (
            col("model_version") == self.entry.version
        )
        n_updated = self._free_endpoints.agg(count("*")).scalar()
        return (
            case_report_table(self._store)
            .read()
            .filter(is_released_version)
            .withColumn("n_updated", n_updated)
        )

    def register(self) -> None:
        model_store = self._models
        run_id = run_id_for(self._id)
        if self._own_model is None:
            self.entry = train_and_register(
                self._labelled, model_store, self._name, self._settings, run_id=run_id
            ).entry
        else:
            input_example = take_random(
                model_store.layout.usable(self._labelled), model_store.layout.key, 3
            )
            self.entry = model_store.save_own(
                self._name, self._own_model, input_example, run_id
            )

    def deploy(self) -> None:
        self._deployments.deploy_latest(self._registry, self._name)

    def publish(self) -> None:
        """Publish a temporary function and, if the model is expressible in SQL, a persistent one for other clients.

        Otherwise, any earlier persistent function is left in place; its comment identifies the version it serves.
        """
        session_function = self._session_function
        if has_sql_formula(self.entry):
            persistent_function = publish(
                self._registry,
                self.entry,
                self._models.layout.signature,
                self._models.namespace,
            )
            validate_predictions_match(
                persistent_function, session_function, self.entry.input_example
            )

    def attach(self) -> None:
        attach_tool(
            self._session_function, self._store, run_id=run_id_for(f"{self._id}/agent")
        )

    def validate(self) -> None:
        deployed = self._deployments.read().filter(
            col("served_version") == self.entry.version
        )
        stale_endpoint = self._free_endpoints.join(
            deployed, ["model_name", "endpoint_name"], "left_anti"
        ).first()
        require(
            stale_endpoint is None,
            f"an endpoint does not serve version {self.entry.version}: {stale_endpoint}",
        )
        cases = self._cases.withColumn("model_version", lit(self.entry.version))
        scorer = self._registry.scorer(self.entry)
        report_cases(
            cases, self._models.layout, scorer, self._session_function, self._store
        )

    @cached_property
    def entry(self) -> ModelVersion:
        """The version that this release registered."""
        row = self._registry.versions.filter(
            col("run_id") == run_id_for(self._id)
        ).first()
        require(row is not None, f"release {self._id} has no registered version")
        return ModelVersion.from_row(row)

    @cached_property
    def _registry(self) -> Registry:
        """The registry, loaded lazily on first use after the ``register`` stage."""
        return self._models.registry()

    @cached_property
    def _session_function(self) -> SqlFunction:
        """The temporary SQL function, created lazily because a release may resume in a new session."""
        return publish(self._registry, self.entry, self._models.layout.signature)
