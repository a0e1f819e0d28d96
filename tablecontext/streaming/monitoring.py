"""Metrics tables that are updated incrementally from a stream and corrected when late data arrives."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, to_date, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tablecontext.functions.numeric import is_finite
from tablecontext.lifecycle.registry import VERSION_KEY
from tablecontext.operators.execution import shuffle_partitions
from tablecontext.operators.label_errors import (
    HORIZON,
    merge_error_sums,
    compute_error_metrics,
    error_sums,
)
from tablecontext.operators.traffic import aggregate_hourly_health
from tablecontext.signature import Layout
from tablecontext.sources.store import KeyedTable, Store, materialize, temporary_tables
from tablecontext.streaming.copies import deduplicate_stream, deduplicate_within_batches
from tablecontext.streaming.runner import start


def track_endpoint_health(
    calls: DataFrame, metrics_table: KeyedTable, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly health metrics keyed by endpoint and hour. Each batch upserts only the hours it changed."""
    projected = calls.select(
        "request_id", "endpoint_name", "requested_at", "status_code", "latency_ms"
    )
    writer = aggregate_hourly_health(
        deduplicate_stream(projected, "request_id")
    ).writeStream.outputMode("update")
    return start(
        writer.foreachBatch(lambda batch, _: metrics_table.upsert(batch)),
        store,
        "endpoint_health",
        every,
    )


def track_label_quality(
    forecasts: DataFrame,
    feed: DataFrame,
    layout: Layout,
    metrics_table: KeyedTable,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain forecast error metrics against later labels in a table keyed by model version and day.

    A stream-stream join would emit every forecast-label pair, with all pairs for one key in a single task.
    Instead, deduplicated events are stored partitioned by day, and each batch adds the ``error_sums`` of its
    newly matched pairs to running totals. A batch reads only the days within the horizon of its own events,
    regardless of how long the stream has been running.
    """
    key = layout.key
    events_table = store.batch_table("label_quality_events", partition_by=["day"])
    manifest = store.keyed_table("label_quality_state/files", ["batch_id"])
    totals = store.keyed_table("label_quality_state/sums", metrics_table.key)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = events_table.append(_repartition_by_day(batch), batch_id)
        with temporary_tables():
            batch_sums = _completed_sums(
                new_events, _read_prior_events(new_events, manifest, batch_id), key
            )
            new_files = new_events.select(
                lit(batch_id).cast("long").alias("batch_id"),
                "day",
                "_metadata.file_path",
            )
            manifest.upsert(new_files.distinct())
            metrics_table.upsert(
                compute_error_metrics(
                    _add_once(totals, batch_sums, batch_id), VERSION_KEY
                )
            )

    predictions = forecasts.selectExpr(
        "forecast_id AS id",
        "scored_at AS moment",
        "prediction AS value",
        key,
        *VERSION_KEY,
    )
    labels = feed.selectExpr(
        "update_id AS id", "observed_at AS moment", f"{layout.target} AS value", key
    )
    events = _as_events(predictions, "forecast").unionByName(
        _as_events(labels, "label"), allowMissingColumns=True
    )
    writer = events.dropDuplicates(["kind", "id"]).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, store, "label_quality", every)


def _as_events(df: DataFrame, kind: str) -> DataFrame:
    return deduplicate_within_batches(df.filter(is_finite("value")), "id").withColumn(
        "kind", lit(kind)
    )


def _repartition_by_day(events: DataFrame) -> DataFrame:
    """Salt each day across an eighth of the shuffle partitions, to avoid writing a file per day in every task."""
    salt = pmod(
        xxhash64("id"), lit(max(shuffle_partitions(events.sparkSession) // 8, 1))
    )
    return events.withColumn("day", to_date("moment")).repartition("day", salt)


def _completed_sums(new: DataFrame, earlier: DataFrame | None, key: str) -> DataFrame:
    """Compute error sums for new forecasts against all labels, and for earlier forecasts against new labels."""
    if earlier is None:
        return _compute_error_sums(new, new, key)
    return _compute_error_sums(new, earlier.unionByName(new), key).unionByName(
        _compute_error_sums(earlier, new, key)
    )


def _compute_error_sums(
    forecast_source: DataFrame, label_source: DataFrame, key: str
) -> DataFrame:
    forecasts = forecast_source.filter("kind = 'forecast'").selectExpr(
        "id AS forecast_id",
        "moment AS scored_at",
        "value AS prediction",
        key,
        *VERSION_KEY,
    )
    labels = label_source.filter("kind = 'label'").selectExpr(
        "id AS label_id", "moment AS observed_at", "value AS label", key
    )
    return error_sums(forecasts, labels, key, VERSION_KEY)


def _read_prior_events(
    new: DataFrame, manifest: KeyedTable, batch_id: int
) -> DataFrame | None:
    """Read earlier batches' events for days within the horizon of the new events. Return None if there are none."""
    if not manifest.exists():
        return None
    horizon_days = explode(
        sequence(col("day") - HORIZON.days, col("day") + HORIZON.days)
    ).alias("day")
    days = new.select("day").distinct().select(horizon_days)
    matching_files = (
        manifest.read()
        .filter(col("batch_id") < batch_id)
        .join(days, "day", "left_semi")
    )
    paths = [unquote(row.file_path) for row in matching_files.collect()]
    return new.sparkSession.read.schema(new.schema).parquet(*paths) if paths else None


def _add_once(totals: KeyedTable, sums: DataFrame, batch_id: int) -> DataFrame:
    """Add a batch's sums to the running totals and return the updated rows. Idempotent if the batch is retried."""
    if totals.exists():
        stored = totals.read()
        already_applied = stored.filter(col("batch_id") == batch_id)
        if not already_applied.isEmpty():
            return already_applied
        sums = materialize(sums)
        sums = sums.unionByName(
            stored.join(sums, totals.key, "left_semi").drop("batch_id")
        )
    return totals.upsert(
        merge_error_sums(sums, VERSION_KEY).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
    )
