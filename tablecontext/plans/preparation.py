"""Data preparation jobs for the labelled table: feature selection, splitting, sampling, validation and merging."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tablecontext.lifecycle.training import N_EVALUATED
from tablecontext.operators import sampling
from tablecontext.operators.checks import conform_to_signature
from tablecontext.operators.observations import merge_observations
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    LABELLED_COLUMNS,
    SIGNATURE,
    build_block_layout,
    open_merged_blocks,
    read_blocks,
)
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_validated_table, read_table

logger = logging.getLogger(__name__)


def _read_usable_blocks(
    spark: SparkSession, tables: str, store: str | None
) -> DataFrame:
    return BLOCK_LAYOUT.usable(read_blocks(spark, tables, store))


def labeled_scan(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Read the labelled table's features and target unchanged, and flag rows valid for scoring and training.

    ``can_score`` requires finite features; ``can_teach`` also requires a finite target. Raises an error
    if a column is missing or non-numeric.
    """
    blocks = BLOCK_LAYOUT.select(read_blocks(spark, tables, store, LABELLED_COLUMNS))
    return blocks.withColumns(
        {"can_score": BLOCK_LAYOUT.can_score(), "can_teach": BLOCK_LAYOUT.can_teach()}
    )


def select_features(
    spark: SparkSession,
    tables: str,
    features: Sequence[str] = ("averooms", "medinc"),
    target: str = BLOCK_LAYOUT.target,
    store: str | None = None,
) -> DataFrame:
    """Read only the given feature columns, in the given order, and the target column."""
    return build_block_layout(features, target).select(
        read_blocks(spark, tables, store, [*features, target])
    )


def pack_features(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Pack each block group's features into a struct that uses the request payload's field names."""
    return read_blocks(spark, tables, store).select(
        "block_id", SIGNATURE.pack().alias("payload")
    )


def train_test_split(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Deterministically assign each usable block group to 'train' or 'test'.

    The test set is exactly 20% of the rows, rounded up.
    """
    usable_blocks = _read_usable_blocks(spark, tables, store)
    split = sampling.split(usable_blocks, "block_id")
    logger.info("%d training rows and %d test rows", split.n_train, split.n_test)
    return usable_blocks.select("block_id", split.side().alias("split"))


def split_counts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Return the row count and mean label of the test, context and remaining rows, to detect an unrepresentative sample."""
    usable_blocks = _read_usable_blocks(spark, tables, store)
    split = sampling.split(usable_blocks, "block_id")
    context = sampling.sample_context(
        usable_blocks.filter(~split.is_test()), "block_id"
    )
    by_split = usable_blocks.groupBy(split.role(context, "block_id").alias("split"))
    return by_split.agg(count("*").alias("n"), avg("medhouseval").alias("mean_label"))


def sample_context(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Deterministically sample 100 usable block groups as context examples; raise an error if there are fewer."""
    return sampling.sample_context(
        _read_usable_blocks(spark, tables, store), "block_id"
    )


def eval_head(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Return the first 100 rows of the test set, used to evaluate a new version before registration."""
    usable_blocks = _read_usable_blocks(spark, tables, store)
    return sampling.take_random(
        usable_blocks,
        "block_id",
        min(N_EVALUATED, sampling.get_holdout_count(usable_blocks.count())),
    )


def signature_check(spark: SparkSession, tables: str) -> DataFrame:
    """Cast uploaded strings to the model's numeric input types without failing on invalid values.

    Returns every row. ``reject_reason`` identifies the row's first empty, non-numeric or non-finite value.
    """
    uploads = read_validated_table(
        spark, tables, "upload_rows", FEATURES, numeric=False
    )
    return conform_to_signature(uploads.select("row_id", *FEATURES), SIGNATURE)


def merge_block_updates(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Upsert the observation feed into the store's copy of the labelled table, so contexts use up-to-date labels.

    The latest observation of each block group is chosen by event time, regardless of arrival order.
    Returns all block groups, marked 'keep', 'update' or 'insert'.
    """
    merged = merge_observations(
        open_merged_blocks(Store(spark, store)),
        read_blocks(spark, tables),
        read_table(spark, tables, "block_updates"),
    )
    return merged.select(
        "block_id", "action", "update_id", "district_id", *FEATURES, "medhouseval"
    )
