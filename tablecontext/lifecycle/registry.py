"""Table-backed registry of model versions and their contexts.

A version is committed once it has a row in the versions table. Context rows without one are orphans
from an interrupted save. A version's flavor is 'context' if it predicts from examples, 'custom' if it is
a user-supplied pickled model, and 'linear' if its row holds weights.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    length,
    lit,
    size,
    sqrt,
    when,
)

from tablecontext.functions.numeric import population_variance
from tablecontext.operators.sampling import SEED, assign_ensemble_members
from tablecontext.operators.scoring import MAX_BROADCAST_VALUES, Scorer, feature_vector
from tablecontext.predictors.base import Context, Predictor
from tablecontext.predictors.external import BatchModel
from tablecontext.predictors.kernel import (
    KernelClassifier,
    KernelEnsemble,
    KernelRegressor,
)
from tablecontext.predictors.registered import (
    RegisteredVersionPredictor,
    build_version_predictor,
)
from tablecontext.signature import Layout, Signature, SignatureError
from tablecontext.sources.local import (
    MAX_LOCAL_ROWS,
    create_local_df,
    bisect_until_success,
    utc_now,
)
from tablecontext.sources.store import KeyedTable, Store

VERSION_KEY = ["model_name", "model_version"]
N_ESTIMATORS = 2

_VERSIONS_SCHEMA = """
    model_name string, model_version int, created_at timestamp_ntz, flavor string,
    signature array<struct<feature: string, dtype: string, about: string>>, n_estimators int,
    intercept double, weights array<double>, remark string, run_id bigint, input_example string,
    target string, method string, context_size bigint, seed int"""
ARTIFACT_SCHEMA = (
    "model_name string, model_version int, inputs array<string>, pickled binary"
)


class ModelNotFound(LookupError):
    """Raised when a model or version is not in the registry."""


@dataclass(frozen=True)
class ModelVersion:
    """One row of the versions table. ``target`` is only set for versions saved in a store."""

    name: str
    version: int
    flavor: str
    signature: Signature
    intercept: float | None = None
    weights: list[float | None] | None = None
    input_example: list[dict] | None = None
    target: str | None = None
    method: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> "ModelVersion":
        example_json, target, method = map(
            row.asDict().get, ("input_example", "target", "method")
        )
        return cls(
            row.model_name,
            row.model_version,
            row.flavor,
            Signature.from_entries(row.signature),
            row.intercept,
            row.weights,
            example_json and json.loads(example_json),
            target,
            method,
        )


def _filter_by_versions(
    df: DataFrame, selection: ModelVersion | DataFrame
) -> DataFrame:
    if isinstance(selection, ModelVersion):
        return df.where(
            (col("model_name") == selection.name)
            & (col("model_version") == selection.version)
        )
    return df.join(selection.select(*VERSION_KEY), VERSION_KEY, "left_semi")


@dataclass(frozen=True)
class Registry:
    """A read-only view of the versions and contexts of models that share one table layout."""

    versions: DataFrame
    contexts: DataFrame
    layout: Layout
    scales: DataFrame | None = None
    artifacts: DataFrame | None = None
    max_broadcast_values: int = MAX_BROADCAST_VALUES

    def latest_versions(self) -> DataFrame:
        """Return the ``latest_version`` for each ``model_name``."""
        return self.versions.groupBy("model_name").agg(
            F.max("model_version").alias("latest_version")
        )

    def entry(self, name: str, version: int | None = None) -> ModelVersion:
        """Look up a model version, defaulting to the latest."""
        matches = self.versions.where(col("model_name") == name)
        if version is not None:
            matches = matches.where(col("model_version") == version)
        row = matches.drop("remark").orderBy(desc("model_version")).first()
        if row is None:
            raise ModelNotFound(
                f"model '{name}' has no registered version {version or 'at all'}"
            )
        return ModelVersion.from_row(row)

    def context_rows(self, selection: ModelVersion | DataFrame) -> DataFrame:
        """Return the context rows for a single version or a DataFrame of versions."""
        return _filter_by_versions(self.contexts, selection)

    def scorer(
        self, selection: ModelVersion | DataFrame, predictor: Predictor | None = None
    ) -> Scorer:
        """Build a single-version scorer, or a multi-version scorer that routes rows by model name and version.

        By default, each version uses its registered predictor. A single version uses its own features;
        multiple versions use the layout's, and any version that requires other features predicts null.
        """
        is_single_version = isinstance(selection, ModelVersion)
        is_saved = (
            selection.target is not None
            if is_single_version
            else "target" in self.versions.columns
        )
        features = (
            selection.signature.columns
            if is_single_version and is_saved
            else self.layout.features
        )
        predictor = predictor or (
            RegisteredVersionPredictor(tuple(features))
            if is_saved
            else KernelRegressor()
        )
        context_df = self.context_rows(selection)
        broadcast_limit = self.max_broadcast_values
        if isinstance(predictor, RegisteredVersionPredictor):
            context_df, n_model_bytes = self._with_own_models(context_df, selection)
            broadcast_limit = max(broadcast_limit - n_model_bytes // 8, 0)
        examples = self._examples(context_df, predictor, is_saved)
        keys = [] if is_single_version else VERSION_KEY
        return Scorer(
            examples if keys else examples.drop(*VERSION_KEY),
            predictor,
            features,
            keys,
            broadcast_limit,
        )

    def context(self, entry: ModelVersion) -> Context | None:
        """Load a version's examples and their ensemble members into memory. Return None if there are no examples."""
        return self.scorer(entry, KernelEnsemble()).contexts.get(())

    def broadcast_scorers(
        self, versions: DataFrame
    ) -> Iterator[tuple[DataFrame, Scorer]]:
        """Yield (batch, scorer) pairs, splitting versions until each batch can be broadcast or has one version."""

        def try_build_scorer(batch: DataFrame) -> Scorer | None:
            scorer = self.scorer(batch)
            return (
                scorer
                if scorer.is_broadcast
                or batch.select(*VERSION_KEY).distinct().count() == 1
                else None
            )

        return bisect_until_success(versions, VERSION_KEY, try_build_scorer)

    def score_named_versions(self, df: DataFrame) -> DataFrame:
        """Score each row with the model version it references, adding ``is_registered`` and ``prediction``."""
        missing_features = array_except("signature.feature", lit(df.columns)).alias(
            "lacking"
        )
        incompatible = self.versions.select(*VERSION_KEY, missing_features).where(
            size("lacking") > 0
        )
        if not incompatible.isEmpty() and (
            row := incompatible.join(df, VERSION_KEY, "left_semi").first()
        ):
            raise SignatureError(
                f"version {row.model_version} of '{row.model_name}' needs {row.lacking}"
            )
        registered = self.versions.select(
            *VERSION_KEY, lit(True).alias("is_registered")
        )
        flagged = df.join(registered, VERSION_KEY, "left").fillna(
            {"is_registered": False}
        )
        return self.scorer(self.versions).score(flagged)

    def _examples(
        self, df: DataFrame, predictor: Predictor, is_saved: bool
    ) -> DataFrame:
        """Select the context columns a predictor needs. Saved versions use their own features and label."""
        columns = {
            "features": feature_vector(self.layout.features),
            "label": col(self.layout.target),
        }
        inputs = default_inputs = lit(self.layout.features)
        if is_saved:
            saved_inputs = when(
                isnotnull("target"), col("signature.feature")
            ).otherwise(default_inputs)
            metadata = self.versions.select(
                *VERSION_KEY,
                saved_inputs.alias("_inputs"),
                col("method").alias("_method"),
            )
            df = df.join(metadata, VERSION_KEY)
            inputs = col("_inputs")
            columns = {
                name: coalesce(f"own_{name}", column)
                for name, column in columns.items()
            }
        if isinstance(predictor, RegisteredVersionPredictor):
            columns["version"] = expr(
                "named_struct('inputs', _inputs, 'method', _method, 'pickled', _pickled)"
            )
        if isinstance(predictor, KernelEnsemble | RegisteredVersionPredictor):
            columns["members"] = col("members")
        if isinstance(predictor, KernelClassifier):
            columns["label"] = col(self.layout.class_label)
        if self.scales is not None:
            df = df.join(self._scale_vectors(), VERSION_KEY, "left")
            columns["scales"] = when(inputs == default_inputs, col("scales"))
        return df.select(
            *VERSION_KEY,
            "example_id",
            *[column.alias(name) for name, column in columns.items()],
        )

    def _with_own_models(
        self, contexts: DataFrame, selection: ModelVersion | DataFrame
    ) -> tuple[DataFrame, int]:
        """Append a placeholder row holding each pickled model. Return the rows and the total model size in bytes."""
        if self.artifacts is None:
            return contexts.withColumn("_pickled", lit(None).cast("binary")), 0
        models = _filter_by_versions(self.artifacts, selection)
        placeholders = models.selectExpr(
            *VERSION_KEY,
            "0L AS example_id",
            "array(0D) AS own_features",
            "pickled AS _pickled",
        )
        n_bytes = models.agg(F.sum(length("pickled"))).first()[0] or 0
        return contexts.unionByName(placeholders, allowMissingColumns=True), n_bytes

    def _scale_vectors(self) -> DataFrame:
        ordered_scales = [
            F.max(when(col("feature") == name, col("scale")))
            for name in self.layout.features
        ]
        return self.scales.groupBy(*VERSION_KEY).agg(
            array(*ordered_scales).alias("scales")
        )


def context_statistics(contexts: DataFrame, layout: Layout) -> DataFrame:
    """Compute the context row count, mean, standard deviation and range per version and feature."""
    unpivoted = contexts.unpivot(VERSION_KEY, layout.features, "feature", "value")
    return unpivoted.groupBy(*VERSION_KEY, "feature").agg(
        count("*").alias("n_context"),
        avg("value").alias("mean_value"),
        sqrt(population_variance("value")).alias("scale"),
        (F.min("value") == F.max("value")).alias("is_constant"),
        F.min("value").alias("context_min"),
        F.max("value").alias("context_max"),
    )


def artifact_table(store: Store) -> KeyedTable:
    return store.keyed_table("model_artifacts", VERSION_KEY)


def load_registry(store: Store, layout: Layout) -> Registry | None:
    """Load the current registry from a store, or return None if it does not exist."""
    tables = [
        store.keyed_table(name, VERSION_KEY)
        for name in ("model_versions", "model_contexts", "context_scales")
    ]
    tables.append(artifact_table(store))
    versions, contexts, scales, artifacts = [
        table.read() if table.exists() else None for table in tables
    ]
    if versions is None:
        return None
    if artifacts is not None:
        # Exclude orphaned rows from an interrupted save of a different flavor with the same version number.
        custom_keys = versions.where("flavor = 'custom'").select(*VERSION_KEY)
        contexts = contexts.join(custom_keys, VERSION_KEY, "left_anti")
        artifacts = _filter_by_versions(artifacts, custom_keys)
    return Registry(versions, contexts, layout, scales, artifacts)


class ModelStore:
    """A writable registry. Creates its SQL namespace and tables on initialization if they do not exist.

    Pass ``start_from`` to seed a new store with the rows of an existing registry.
    """

    def __init__(
        self, store: Store, layout: Layout, start_from: Registry | None = None
    ):
        self.store = store
        self.layout = layout
        self.namespace = store.create_namespace()
        self._versions = store.keyed_table("model_versions", VERSION_KEY)
        self._contexts = store.keyed_table("model_contexts", VERSION_KEY)
        self._scales = store.keyed_table("context_scales", VERSION_KEY)
        versions = create_local_df(store.spark, [], _VERSIONS_SCHEMA)
        contexts = self._no_contexts()
        if start_from is not None:
            versions = versions.unionByName(
                start_from.versions, allowMissingColumns=True
            )
            contexts = contexts.unionByName(
                start_from.contexts, allowMissingColumns=True
            )
        self._contexts.create_if_absent(contexts)
        self._versions.create_if_absent(versions)

    def registry(self) -> Registry:
        return load_registry(self.store, self.layout)

    def save(
        self,
        name: str,
        context: DataFrame,
        input_example: DataFrame,
        example_id: str | None = None,
        n_estimators: int = N_ESTIMATORS,
        run_id: int | None = None,
        layout: Layout | None = None,
        method: str | None = None,
        seed: int = SEED,
    ) -> ModelVersion:
        """Register a context of any size as the model's next version.

        ``layout`` overrides the store's features and target. If ``method`` is set, the version averages estimators
        that use that method; otherwise it predicts the kernel-weighted mean over the whole context.
        """
        layout = layout or self.layout
        build_version_predictor(method)
        n_rows, n_valid = context.agg(count("*"), count_if(layout.can_teach())).first()
        if n_valid < n_rows:
            raise ValueError("a context row has a value that is not finite")
        if n_estimators < 1:
            raise ValueError("a version needs at least one estimator")

        def write_context(version: int) -> None:
            df = (
                context.coalesce(1) if n_rows <= MAX_LOCAL_ROWS else context
            ).withColumns(
                {
                    "model_name": lit(name),
                    "model_version": lit(version),
                    "example_id": col(example_id or layout.key),
                    "own_features": feature_vector(layout.features),
                    "own_label": col(layout.target),
                }
            )
            df = assign_ensemble_members(
                df.drop("members"), "example_id", lit(n_estimators), seed=seed
            )
            self._contexts.upsert(df.to(self._no_contexts().schema))

        settings = {
            "n_estimators": n_estimators,
            "method": method,
            "context_size": n_rows,
            "seed": seed,
        }
        return self._register(
            name,
            layout,
            input_example,
            run_id,
            write_context,
            flavor="context",
            **settings,
        )

    def save_own(
        self,
        name: str,
        model: BatchModel,
        input_example: DataFrame,
        run_id: int | None = None,
    ) -> ModelVersion:
        """Register a custom model as the next version. It must be picklable and score a pandas feature DataFrame."""

        def write_artifact(version: int) -> None:
            row = (name, version, self.layout.features, cloudpickle.dumps(model))
            artifact_table(self.store).upsert(
                create_local_df(self.store.spark, [row], ARTIFACT_SCHEMA)
            )

        return self._register(
            name, self.layout, input_example, run_id, write_artifact, flavor="custom"
        )

    def _register(
        self,
        name: str,
        layout: Layout,
        input_example: DataFrame,
        run_id: int | None,
        write_data: Callable[[int], None],
        **metadata: object,
    ) -> ModelVersion:
        """Register the next version, or return the one already registered for ``run_id``.

        Model data is written first, overwriting any interrupted save with the same version number. The version
        row is committed last. The signature is inferred from the first three rows of the input example.
        """
        run_version = when(col("run_id") == lit(run_id), col("model_version"))
        model_versions = self._versions.read().where(col("model_name") == name)
        latest_version, existing_version = model_versions.agg(
            F.max("model_version"), F.max(run_version)
        ).first()
        if existing_version is not None:
            return self.registry().entry(name, existing_version)
        example_df = input_example.select(layout.key, *layout.features)
        row = metadata | {
            "model_name": name,
            "model_version": (latest_version or 0) + 1,
            "created_at": utc_now(),
            "signature": layout.signature.infer(example_df).to_entries(),
            "target": layout.target,
            "run_id": run_id,
            "input_example": json.dumps(
                [record.asDict() for record in example_df.take(3)], default=float
            ),
        }
        write_data(row["model_version"])
        upserted = self._versions.upsert(
            create_local_df(self.store.spark, [row], _VERSIONS_SCHEMA)
        )
        return ModelVersion.from_row(upserted.first())

    def fit_scales(self) -> DataFrame:
        """Upsert ``context_statistics`` for all registered versions. Later scorers use the stored feature scales."""
        registry = self.registry()
        return self._scales.upsert(
            context_statistics(registry.context_rows(registry.versions), self.layout)
        )

    def _no_contexts(self) -> DataFrame:
        columns = {
            "model_name": "string",
            "model_version": "int",
            "example_id": "bigint",
        }
        columns[self.layout.key] = "bigint"
        columns |= dict.fromkeys([*self.layout.features, self.layout.target], "double")
        if self.layout.class_label:
            columns[self.layout.class_label] = "string"
        columns |= {
            "members": "array<int>",
            "own_features": "array<double>",
            "own_label": "double",
        }
        return create_local_df(
            self.store.spark,
            [],
            ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items()),
        )
