"""Table layout, model names and readers shared by the house-value jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecontext.functions.questions import FeaturePatterns
from tablecontext.lifecycle.deployment import deployment_table
from tablecontext.lifecycle.registry import ModelStore, Registry, load_registry
from tablecontext.operators.observations import RECENCY_ORDER
from tablecontext.signature import Feature, Layout, Signature, require_columns
from tablecontext.sources.store import KeyedTable, Store
from tablecontext.sources.tables import read_validated_table, read_optional, read_table

SIGNATURE = Signature(
    (
        Feature(
            "medinc",
            alias="MedInc",
            about="Middle household income, in units of 10,000",
        ),
        Feature(
            "houseage", alias="HouseAge", about="Typical age of the homes, in years"
        ),
        Feature("averooms", alias="AveRooms", about="Rooms in an average home"),
        Feature("aveoccup", alias="AveOccup", about="People in an average home"),
    )
)
BLOCK_LAYOUT = Layout(
    key="block_id", signature=SIGNATURE, target="medhouseval", class_label="dwelling"
)
FEATURES = BLOCK_LAYOUT.features
LABELLED_COLUMNS = (*FEATURES, BLOCK_LAYOUT.target)

HOUSE_VALUE = "house_value"
HOUSE_VALUE_BAGGED = "house_value_bagged"
HOUSE_VALUE_LINEAR = "house_value_linear"
DWELLING_TYPE = "dwelling_type"

# Regex patterns that match feature mentions in English and German user questions.
QUESTION_CUES = {
    "medinc": FeaturePatterns(
        ("incomes?", "earn(?:s|ings?)?", "einkommen", "medinc"), unit=10_000
    ),
    "houseage": FeaturePatterns(
        (
            "years?+(?! ago)",
            "yrs?+(?! ago)",
            "yo",
            "aged?",
            "jahren?",
            "alter",
            "houseage",
        )
    ),
    "averooms": FeaturePatterns(("rooms?", "räumen?", "zimmern?", "averooms")),
    "aveoccup": FeaturePatterns(
        (
            "people",
            "persons?",
            "occupants?",
            "residents?",
            "bewohnern?",
            "personen",
            "aveoccup",
        )
    ),
}


def build_block_layout(features: Sequence[str], target: str) -> Layout:
    """Build a layout for the given feature and target columns, reusing the ``SIGNATURE`` definitions where available."""
    features_by_column = {feature.column: feature for feature in SIGNATURE}
    return Layout(
        BLOCK_LAYOUT.key,
        Signature(
            tuple(features_by_column.get(name, Feature(name)) for name in features)
        ),
        target,
    )


def open_merged_blocks(store: Store) -> KeyedTable:
    return store.keyed_table("block_groups", [BLOCK_LAYOUT.key])


def read_blocks(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the labelled table with any updates merged in the store. Raise if a required column is missing or non-numeric."""
    if store and (merged_table := open_merged_blocks(Store(spark, store))).exists():
        blocks = merged_table.read().drop(*RECENCY_ORDER, "action")
        require_columns(blocks.schema, required_columns)
        return blocks
    if required_columns:
        return read_validated_table(spark, tables, "block_groups", required_columns)
    return read_table(spark, tables, "block_groups")


def read_endpoints(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Read deployments from the store, falling back to the ``endpoints`` input table."""
    if store and (deployments := deployment_table(Store(spark, store))).exists():
        return deployments.read()
    return read_table(spark, tables, "endpoints")


def read_registry(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    optional: str | None = None,
) -> Registry:
    """Read the registry from the store, falling back to the input tables. The ``optional`` table may be missing."""
    if store and (stored_registry := load_registry(Store(spark, store), BLOCK_LAYOUT)):
        return stored_registry
    readers = {
        name: read_optional if name == optional else read_table
        for name in ("model_versions", "model_contexts")
    }
    return Registry(
        *[read(spark, tables, name) for name, read in readers.items()], BLOCK_LAYOUT
    )


def open_model_store(spark: SparkSession, tables: str, store: str | None) -> ModelStore:
    """Open the model store. A new store is seeded from the registry in the input tables."""
    return ModelStore(
        Store(spark, store),
        BLOCK_LAYOUT,
        start_from=read_registry(spark, tables, optional="model_contexts"),
    )


def read_house_value_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_table(spark, tables, "stored_forecasts")
        .filter(col("model_name") == HOUSE_VALUE)
        .drop("model_name")
    )
