"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run in the same store, stops, and returns
its output table. To run continuously, call the underlying ``streaming`` function with ``every``.
"""

from pyspark.sql import DataFrame, SparkSession

from tablecontext.lifecycle.registry import VERSION_KEY
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    HOUSE_VALUE,
    read_endpoints,
    read_registry,
)
from tablecontext.sources.store import Store
from tablecontext.sources.tables import stream_table
from tablecontext.streaming import contexts, monitoring, scoring


def score_stream(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Append a prediction for every incoming observation, including duplicates.

    The latest model version is pinned when the stream first starts, and stays pinned across restarts.
    """
    data_store = Store(spark, store)
    update_stream = stream_table(spark, tables, "block_updates")
    registry = read_registry(spark, tables, store)
    scoring.score_with_pinned_version(
        update_stream, ["update_id", "block_id"], registry, HOUSE_VALUE, data_store
    ).awaitTermination()
    return scoring.read_pinned_predictions(data_store)


def stream_version_switch(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Score each distinct observation with the latest version as of its ``received_at``, without restarts."""
    data_store = Store(spark, store)
    update_stream = stream_table(spark, tables, "block_updates")
    predictions_table = data_store.batch_table("predictions_by_arrival")
    scoring.score_as_of_arrival(
        update_stream,
        lambda: read_registry(spark, tables, store),
        HOUSE_VALUE,
        predictions_table,
        data_store,
    ).awaitTermination()
    return predictions_table.read()


def stream_current_forecasts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain the latest forecast per block group; a late-arriving observation never overwrites a newer one."""
    data_store = Store(spark, store)
    update_stream = stream_table(spark, tables, "block_updates")
    forecasts_table = data_store.keyed_table("live_forecasts", ["block_id"])
    registry = read_registry(spark, tables, store)
    scoring.maintain_latest_forecasts(
        update_stream, registry, HOUSE_VALUE, forecasts_table, data_store
    ).awaitTermination()
    return forecasts_table.read().select(
        "block_id", "update_id", "observed_at", "prediction"
    )


def serve_request_stream(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Score a stream of requests with each endpoint's served version, producing one prediction per record.

    Malformed requests, and those to an endpoint that is not ready, go to ``request_quarantine``.
    """
    data_store = Store(spark, store)
    request_stream = stream_table(spark, tables, "serving_log")
    predictions_table = data_store.batch_table("served_answers")
    quarantine_table = data_store.batch_table("request_quarantine")
    endpoints = read_endpoints(spark, tables, store)
    registry = read_registry(spark, tables, store)
    scoring.serve_requests(
        request_stream,
        endpoints,
        registry,
        predictions_table,
        quarantine_table,
        data_store,
    ).awaitTermination()
    return predictions_table.read().withColumnRenamed("model_version", "served_version")


def stream_label_quality(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain each version's daily ``rmse`` and ``mae`` against labels observed within a week of a forecast."""
    data_store = Store(spark, store)
    metrics_table = data_store.keyed_table(
        "label_quality", [*VERSION_KEY, "observed_day"]
    )
    forecast_stream = stream_table(spark, tables, "stored_forecasts")
    update_stream = stream_table(spark, tables, "block_updates")
    monitoring.track_label_quality(
        forecast_stream, update_stream, BLOCK_LAYOUT, metrics_table, data_store
    ).awaitTermination()
    return metrics_table.read()


def stream_endpoint_health(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain counts of requests, failures and cold starts, and the mean warm latency, by endpoint and hour."""
    data_store = Store(spark, store)
    metrics_table = data_store.keyed_table(
        "endpoint_health", ["endpoint_name", "hour_start"]
    )
    monitoring.track_endpoint_health(
        stream_table(spark, tables, "serving_log"), metrics_table, data_store
    ).awaitTermination()
    return metrics_table.read()


def stream_context_refresh(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain a context of the 100 most recently observed block groups per district from the label stream."""
    data_store = Store(spark, store)
    contexts_table = data_store.keyed_table("district_contexts", ["district_id"])
    contexts.maintain_latest_contexts(
        stream_table(spark, tables, "block_updates"),
        BLOCK_LAYOUT,
        contexts_table,
        data_store,
    ).awaitTermination()
    return contexts_table.read().select(
        "district_id",
        "pos",
        "update_id",
        "block_id",
        "observed_at",
        *FEATURES,
        "medhouseval"
    )
