"""Process a change feed of observations for a labelled table, allowing for late and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tablecontext.operators.ranking import get_latest_per_group, get_top_k_per_group
from tablecontext.signature import Layout
from tablecontext.sources.store import KeyedTable

RECENCY_ORDER = ["observed_at", "update_id"]


def get_latest_observations(feed_df: DataFrame, key: str) -> DataFrame:
    """Return the latest observation for each key by event time, regardless of arrival order."""
    return get_latest_per_group(feed_df, [key], RECENCY_ORDER)


def get_latest_examples(feed_df: DataFrame, layout: Layout) -> DataFrame:
    """For each key, return the latest observation that is usable as a training example."""
    usable_df = feed_df.filter(layout.can_teach()).select(
        layout.key, *RECENCY_ORDER, *layout.features, layout.target
    )
    return get_latest_observations(usable_df, layout.key)


def build_latest_contexts(
    examples: DataFrame, key: str, group_col: str, context_size: int
) -> DataFrame:
    """Return the latest ``context_size`` rows per group, deduplicated by key, with a 0-based ``pos``."""
    latest_df = get_latest_per_group(examples, [key, group_col], RECENCY_ORDER)
    ranked_df = get_top_k_per_group(
        latest_df,
        [group_col],
        [desc(name) for name in RECENCY_ORDER],
        context_size,
        "pos",
    )
    return ranked_df.withColumn("pos", col("pos") - 1)


def merge_observations(
    table: KeyedTable, original_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Upsert a feed into a stored copy of the original table, and return that copy.

    Each row stores its ``observed_at`` and ``update_id`` and is overwritten only by a newer observation, so
    the merge is idempotent and batches can be applied in any order. Columns missing from the feed are
    preserved. ``action`` records the change relative to the original: 'keep', 'update' or 'insert'.
    """
    (key,) = table.key
    null_version_cols = {
        name: lit(None).cast(feed_df.schema[name].dataType) for name in RECENCY_ORDER
    }
    table.create_if_absent(
        original_df.withColumns(null_version_cols | {"action": lit("keep")})
    )

    target_df = table.read()
    latest_df = get_latest_observations(
        feed_df.select([name for name in feed_df.columns if name in target_df.columns]),
        key,
    )
    preserved_cols = [
        name for name in target_df.columns if name not in latest_df.columns
    ]
    existing_df = target_df.select(
        key, struct(*RECENCY_ORDER).alias("_held"), *preserved_cols
    )
    action = when(col("action").isin("keep", "update"), "update").otherwise("insert")
    changes = latest_df.join(existing_df, key, "left").filter(
        isnull("_held") | (struct(*RECENCY_ORDER) > col("_held"))
    )
    table.upsert(changes.withColumn("action", action).select(*target_df.columns))
    return table.read()
