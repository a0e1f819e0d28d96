"""Join stored predictions to labels and maintain one current prediction per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from tablecontext.functions.numeric import all_finite
from tablecontext.operators.execution import shuffle_partitions
from tablecontext.operators.joins import split_hot_keys
from tablecontext.operators.ranking import get_latest_per_group
from tablecontext.operators.scoring import Scorer
from tablecontext.signature import Layout
from tablecontext.sources.local import utc_now
from tablecontext.sources.store import Store

RECENCY_COLUMNS = ["scored_at", "forecast_id"]


def get_latest_predictions(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest ``prediction`` for each group, even if it is null or non-finite."""
    return history.groupBy(*by).agg(
        max_by("prediction", struct(*RECENCY_COLUMNS)).alias("prediction")
    )


def join_labels(
    history: DataFrame, labelled: DataFrame, layout: Layout, by: Sequence[str]
) -> DataFrame:
    """Join the latest prediction per key and group to its target. The target is null for unmatched keys.

    Deduplication and the join share a single shuffle by key. Hot keys are first pre-aggregated to their latest
    forecasts across all tasks, so that no single task receives a hot key's entire history.
    """
    group_cols = [layout.key, *by]
    regular_df, hot_df = split_hot_keys(
        history.select(*group_cols, "prediction", *RECENCY_COLUMNS), [layout.key]
    )
    candidates = (
        regular_df
        if hot_df is None
        else regular_df.unionByName(
            get_latest_per_group(hot_df, group_cols, RECENCY_COLUMNS)
        )
    )
    # Join tasks sort full forecast rows as well as the labels, so double the partition count to keep tasks small.
    candidates = candidates.repartition(
        2 * shuffle_partitions(history.sparkSession), layout.key
    )
    labels = labelled.select(layout.key, layout.target)
    return get_latest_predictions(candidates, group_cols).join(
        labels, layout.key, "left"
    )


def join_latest_forecasts(
    labelled: DataFrame, history: DataFrame, layout: Layout
) -> DataFrame:
    """Left join each row to its latest forecast, adding ``residual`` where target and prediction are finite."""
    residual = when(
        all_finite([layout.target, "prediction"]),
        col(layout.target) - col("prediction"),
    )
    return labelled.join(
        get_latest_per_group(history, [layout.key], RECENCY_COLUMNS), layout.key, "left"
    ).withColumn("residual", residual)


class CurrentForecasts:
    """A stored table with one prediction per key. Refreshes score and upsert only new or stale rows.

    A new table is initialized from a model's forecast history with the latest forecast per key. Forecasts from
    ``prefer_version`` take precedence, since runs of old versions sometimes finish after newer ones.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: str,
        history: DataFrame,
        prefer_version: int | None = None,
    ):
        self._key = key
        self._table = store.keyed_table(name, [key])
        version_order = (
            [] if prefer_version is None else [col("model_version") == prefer_version]
        )
        initial_df = get_latest_per_group(
            history.select(key, "model_version", "prediction", *RECENCY_COLUMNS),
            [key],
            version_order + RECENCY_COLUMNS,
        )
        self._table.create_if_absent(
            self._stored(initial_df, col("model_version"), col("scored_at"), lit(None))
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def rescore_stale(self, df: DataFrame, scorer: Scorer, version: int) -> DataFrame:
        """Score and upsert rows that are not at ``version``. Return all rows with the ``action`` taken on each."""
        existing = self.read()
        is_current = col("model_version").eqNullSafe(version)
        stale = df.join(existing.drop("prediction"), self._key, "left").filter(
            ~is_current
        )
        now = lit(utc_now().isoformat())
        upserted = self._table.upsert(
            self._stored(scorer.score(stale), lit(version), now, col("scored_at"))
        )
        action = when(isnull("last_scored_at"), "create").otherwise("update")
        skipped = (
            existing.filter(is_current)
            .join(df, self._key, "left_semi")
            .withColumn("action", lit("skip"))
        )
        return skipped.unionByName(upserted.withColumn("action", action))

    def rescore_changed(
        self,
        changes: DataFrame,
        change_id: str,
        changed_at: str,
        scorer: Scorer,
        version: int,
    ) -> DataFrame:
        """Score, upsert and return the changes (at most one per key) made since their key was last scored.

        ``scored_at`` is set to the change's event time rather than processing time, so a late-arriving
        change delivered after this run still counts as newer.
        """
        joined = changes.join(
            self.read().select(self._key, "scored_at"), self._key, "left"
        )
        scored = scorer.score(
            joined.filter(isnull("scored_at") | (col("scored_at") < col(changed_at)))
        )
        return self._table.upsert(
            self._stored(
                scored, lit(version), col(changed_at), col("scored_at"), change_id
            )
        )

    def _stored(
        self,
        df: DataFrame,
        version: Column,
        scored_at: Column,
        last_scored_at: Column,
        change_id: str | None = None,
    ) -> DataFrame:
        return df.select(
            self._key,
            version.alias("model_version"),
            "prediction",
            scored_at.cast("timestamp_ntz").alias("scored_at"),
            last_scored_at.cast("timestamp_ntz").alias("last_scored_at"),
            (col(change_id) if change_id else lit(None))
            .cast("long")
            .alias("change_id"),
        )
