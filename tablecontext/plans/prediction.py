"""Jobs that batch-score tables with registered models and refresh stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnull, lit, when

from tablecontext.functions.numeric import is_finite
from tablecontext.lifecycle.custom_models import PackagedModel
from tablecontext.operators.checks import conform_to_signature, rejected_rows
from tablecontext.operators.execution import spread, run_concurrently
from tablecontext.operators.forecasts import CurrentForecasts
from tablecontext.operators.neighbours import explode_nearest, nearest_neighbours
from tablecontext.operators.observations import RECENCY_ORDER, get_latest_observations
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    DWELLING_TYPE,
    FEATURES,
    HOUSE_VALUE,
    HOUSE_VALUE_BAGGED,
    HOUSE_VALUE_LINEAR,
    SIGNATURE,
    read_blocks,
    read_house_value_forecasts,
    read_registry,
)
from tablecontext.predictors.kernel import KernelClassifier, KernelEnsemble
from tablecontext.predictors.linear import LinearModel
from tablecontext.predictors.neighbours import NearestExamples
from tablecontext.predictors.network import FrozenNetwork
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_validated_table, read_table


def predict_regression(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict each block group's house value with the latest model version; null unless all features are finite."""
    registry = read_registry(spark, tables, store)
    entry = registry.entry(HOUSE_VALUE)
    scored = registry.scorer(entry).score(read_blocks(spark, tables, store))
    return scored.select(
        "block_id", lit(entry.version).alias("model_version"), "prediction"
    )


def predict_ensemble(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict house values with the bagged model, whose members each use a subset of the context.

    Returns every block group with the mean, ``lowest`` and ``highest`` of the member predictions.
    """
    registry = read_registry(spark, tables, store)
    scorer = registry.scorer(registry.entry(HOUSE_VALUE_BAGGED), KernelEnsemble())
    n_members = len(scorer.members())
    scored = scorer.score(spread(read_blocks(spark, tables, store), "block_id"))
    return scored.select(
        "block_id", lit(n_members).alias("n_members"), "prediction", "lowest", "highest"
    )


def predict_classification(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict each block group's dwelling type, with the class's share of the kernel weight as its probability."""
    registry = read_registry(spark, tables, store)
    scorer = registry.scorer(registry.entry(DWELLING_TYPE), KernelClassifier())
    return scorer.score(read_blocks(spark, tables, store)).select(
        "block_id", "predicted_class", "probability"
    )


def score_with_pretrained_network(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Score every block group with a small frozen network, conditioned on the latest house-value context.

    The weights are loaded from the ``network_weights`` table and used without fine-tuning.
    """
    network = FrozenNetwork.load(read_table(spark, tables, "network_weights"))
    registry = read_registry(spark, tables, store)
    entry = registry.entry(HOUSE_VALUE)
    scored = registry.scorer(entry, network).score(read_blocks(spark, tables, store))
    return scored.select(
        "block_id", lit(entry.version).alias("model_version"), "prediction"
    )


def nearest_context_examples(
    spark: SparkSession, tables: str, k: int = 3, store: str | None = None
) -> DataFrame:
    """Return each block group's k nearest examples in the latest context to explain its prediction."""
    registry = read_registry(spark, tables, store)
    scorer = registry.scorer(registry.entry(HOUSE_VALUE), NearestExamples(k))
    neighbours = explode_nearest(
        scorer.score(read_blocks(spark, tables, store)), "block_id"
    )
    return neighbours.withColumnRenamed("label", "example_value")


def retrieve_nearest_context(
    spark: SparkSession, tables: str, k: int = 50, store: str | None = None
) -> DataFrame:
    """Find each unlabelled block group's exact k nearest labelled neighbours to use as its context.

    Uses squared Euclidean distance on features scaled by the labelled rows' standard deviation. Ties go to the lowest ID.
    """
    blocks = BLOCK_LAYOUT.select(read_blocks(spark, tables, store))
    unlabelled = blocks.filter(
        BLOCK_LAYOUT.can_score() & ~is_finite(BLOCK_LAYOUT.target)
    )
    neighbours = nearest_neighbours(
        unlabelled, BLOCK_LAYOUT.usable(blocks), BLOCK_LAYOUT, k
    )
    return neighbours.withColumnsRenamed(
        {"example_id": "neighbour_id", "label": "neighbour_value"}
    )


def batch_model_udf(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Save a custom model, reload it and call it as a SQL UDF.

    Uses the latest linear model in the registry. Returns every block group's prediction.
    """
    registry = read_registry(spark, tables, store, optional="model_contexts")
    entry = registry.entry(HOUSE_VALUE_LINEAR)
    output_store = Store(spark, store)
    custom_model = LinearModel(entry.intercept, entry.weights)
    PackagedModel.of(spark, custom_model, entry.signature.columns).save(
        output_store, entry.name, entry.version
    )

    model = PackagedModel.load(output_store, entry.name, entry.version)
    udf_name = f"predict_{entry.name}"
    model.register(udf_name)
    return read_blocks(spark, tables, store, model.inputs).select(
        "block_id",
        lit(entry.version).alias("model_version"),
        call_function(udf_name, *model.inputs).alias("prediction"),
    )


def score_uploaded_rows(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Score uploaded spreadsheet rows and return the stored forecasts.

    Rows with a feature that is not a finite number are written unchanged to ``upload_quarantine`` with a reject reason.
    """
    output_store = Store(spark, store)
    registry = read_registry(spark, tables, store)
    uploads = read_validated_table(
        spark, tables, "upload_rows", FEATURES, numeric=False
    )

    def store_forecasts() -> DataFrame:
        entry = registry.entry(HOUSE_VALUE)
        scored = registry.scorer(entry).score(
            conform_to_signature(uploads, SIGNATURE).filter(isnull("reject_reason"))
        )
        forecasts = scored.select(
            "row_id",
            "file_name",
            lit(entry.version).alias("model_version"),
            "prediction",
        )
        return output_store.keyed_table("upload_forecasts", ["row_id"]).upsert(
            forecasts
        )

    quarantine = output_store.keyed_table("upload_quarantine", ["row_id"])
    stored_forecasts, _ = run_concurrently(
        spark,
        store_forecasts,
        lambda: quarantine.upsert(rejected_rows(uploads, SIGNATURE)),
    )
    return stored_forecasts


def rescore_stale(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """After a release, score only the block groups that have no forecast from the latest model version.

    Returns every block group with its current prediction and an ``action`` of 'create', 'update' or 'skip'.
    """
    registry = read_registry(spark, tables, store)
    entry = registry.entry(HOUSE_VALUE)
    history = read_house_value_forecasts(spark, tables)
    # The history may contain unregistered version numbers that collide with versions assigned by the store.
    registered_versions = read_table(spark, tables, "model_versions").filter(
        col("model_name") == HOUSE_VALUE
    )
    in_registered_range = (
        col("model_version") <= registered_versions.agg(F.max("model_version")).scalar()
    )
    history = history.withColumn(
        "model_version", when(in_registered_range, col("model_version"))
    )
    current_forecasts = CurrentForecasts(
        Store(spark, store), "forecasts_by_version", "block_id", history, entry.version
    )
    refreshed = current_forecasts.rescore_stale(
        read_blocks(spark, tables, store), registry.scorer(entry), entry.version
    )
    return refreshed.select("block_id", "action", "model_version", "prediction")


def rescore_changed_rows(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Score and return only the block groups that have not been scored since their latest observation arrived."""
    registry = read_registry(spark, tables, store)
    entry = registry.entry(HOUSE_VALUE)
    history = read_house_value_forecasts(spark, tables)
    updates = read_table(spark, tables, "block_updates").select(
        "block_id", "received_at", *RECENCY_ORDER, *FEATURES
    )
    current_forecasts = CurrentForecasts(
        Store(spark, store), "forecasts_by_change", "block_id", history
    )
    rescored = current_forecasts.rescore_changed(
        get_latest_observations(updates, "block_id"),
        "update_id",
        "received_at",
        registry.scorer(entry),
        entry.version,
    )
    return rescored.select(
        "block_id", col("change_id").alias("update_id"), "last_scored_at", "prediction"
    )
