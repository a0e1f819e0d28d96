"""Jobs for saving, loading and comparing model versions, and for tracking their runs and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tablecontext.lifecycle import lineage, training
from tablecontext.lifecycle.registry import VERSION_KEY
from tablecontext.lifecycle.runs import merge_entries
from tablecontext.operators.execution import spread
from tablecontext.operators.observations import RECENCY_ORDER, get_latest_examples
from tablecontext.operators.sampling import TooFewRows
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    HOUSE_VALUE,
    LABELLED_COLUMNS,
    open_merged_blocks,
    open_model_store,
    read_blocks,
    read_endpoints,
    read_registry,
)
from tablecontext.plans.preparation import merge_block_updates
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_table


def model_save(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Register the next house-value version from the 100 most recently observed labels.

    Returns the new context as read back from the store. Its three newest rows are the input example.
    """
    model_store = open_model_store(spark, tables, store)
    examples_df = get_latest_examples(
        read_table(spark, tables, "block_updates"), BLOCK_LAYOUT
    )
    entry = training.register_latest_context(
        examples_df, RECENCY_ORDER, model_store, HOUSE_VALUE
    )
    registry = model_store.registry()
    context_df = (
        registry.context_rows(entry) if entry else registry.contexts.filter(lit(False))
    )
    input_example_ids = (
        [record["block_id"] for record in entry.input_example] if entry else []
    )
    return context_df.select(
        col("example_id").alias("update_id"),
        "model_version",
        "block_id",
        *FEATURES,
        "medhouseval",
        col("block_id").isin(input_example_ids).alias("in_example"),
    )


def register_merged_labels(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Register the next house-value version from the 100 most recently observed rows of the merged table.

    Merges the updates first if that table does not exist, and skips registration if the rows are already
    registered. Returns the version's context, or raises ``TooFewRows`` if there are no usable rows.
    """
    model_store = open_model_store(spark, tables, store)
    if not open_merged_blocks(model_store.store).exists():
        merge_block_updates(spark, tables, model_store.store.root)
    updated_df = (
        open_merged_blocks(model_store.store)
        .read()
        .filter(isnotnull("update_id") & BLOCK_LAYOUT.can_teach())
    )
    entry = training.register_latest_context(
        updated_df, RECENCY_ORDER, model_store, HOUSE_VALUE, only_if_new=True
    )
    if entry is None:
        raise TooFewRows("no block group's newest update can serve as an example")
    return (
        model_store.registry()
        .context_rows(entry)
        .select("model_version", "block_id", *LABELLED_COLUMNS)
    )


def model_load(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Reproduce past forecasts by scoring each block group with the versions that originally scored it.

    Returns one row per block group, model and version. The prediction is null for unregistered versions.
    """
    forecast_keys_df = (
        read_table(spark, tables, "stored_forecasts")
        .select("block_id", *VERSION_KEY)
        .distinct()
    )
    features_df = forecast_keys_df.join(
        read_blocks(spark, tables, store, FEATURES), "block_id"
    )
    scored_df = read_registry(spark, tables, store).score_named_versions(features_df)
    return scored_df.select("block_id", *VERSION_KEY, "is_registered", "prediction")


def fit_context(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Save each registered context's feature means and scales for reuse when scoring from the same store.

    Returns one row per version and feature. A constant feature has a scale of exactly 0.
    """
    scales_df = open_model_store(spark, tables, store).fit_scales()
    return scales_df.select(
        *VERSION_KEY, "feature", "n_context", "mean_value", "scale", "is_constant"
    )


def swap_context_if_better(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Compare a candidate context of the 100 most recent labels with the latest house-value version.

    All older labels form the holdout set, and the candidate is registered only if its error is strictly lower.
    Returns one row for the current version and one for the candidate.
    """
    examples_df = get_latest_examples(
        read_table(spark, tables, "block_updates"), BLOCK_LAYOUT
    )
    return training.promote_if_better(
        examples_df, RECENCY_ORDER, open_model_store(spark, tables, store), HOUSE_VALUE
    )


def run_log(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Merge logged metric and parameter entries into a stored table with one row per run.

    The raw entries are stored too, so a late-arriving entry updates its run without losing earlier entries.
    """
    return merge_entries(Store(spark, store), read_table(spark, tables, "run_entries"))


def latest_version(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Return each model's latest version, with counts of block groups that have current, stale or no forecasts."""
    forecasts_df = read_table(spark, tables, "stored_forecasts")
    blocks_df = read_blocks(spark, tables, store)
    return lineage.latest_version_coverage(
        read_registry(spark, tables, store), forecasts_df, blocks_df
    )


def compare_versions(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Rank the house-value versions by their error on all labelled block groups.

    Returns one row per version that has a context, flagging the best and those worse than their predecessor.
    """
    holdout_df = spread(
        BLOCK_LAYOUT.usable(read_blocks(spark, tables, store)), "block_id"
    )
    return lineage.compare_versions(
        holdout_df, read_registry(spark, tables, store), HOUSE_VALUE
    )


def signature_changes(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """List the inputs that each version added, removed, retyped or moved, since those can break callers."""
    return lineage.signature_changes(
        read_registry(spark, tables, store, optional="model_contexts").versions
    )


def version_lineage(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Report each registered version's lineage and downstream usage, for instance before retiring it.

    Returns one row per version, counting its examples, runs, endpoints, scored block groups and requests.
    """
    lineage_df = lineage.version_lineage(
        read_registry(spark, tables, store),
        run_entries=read_table(spark, tables, "run_entries"),
        endpoints=read_endpoints(spark, tables, store),
        forecasts=read_table(spark, tables, "stored_forecasts"),
        calls=read_table(spark, tables, "serving_log"),
    )
    return lineage_df.withColumnRenamed("n_scored", "n_blocks")
