"""Score rows and requests as they arrive. Every query writes each result exactly once across restarts."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tablecontext.functions.calendar import epoch_microseconds
from tablecontext.functions.payloads import parse_request
from tablecontext.lifecycle.deployment import READY, served_versions
from tablecontext.lifecycle.registry import VERSION_KEY, ModelVersion, Registry
from tablecontext.operators.buckets import bucket_edges, bucketize
from tablecontext.operators.execution import cached
from tablecontext.operators.observations import RECENCY_ORDER, get_latest_observations
from tablecontext.sources.local import (
    collect_within_limit,
    create_local_df,
    bisect_until_success,
)
from tablecontext.sources.store import BatchTable, KeyedTable, Store
from tablecontext.streaming.copies import deduplicate_stream
from tablecontext.streaming.runner import start

VERSIONS_PER_SEARCH = 100_000


def get_pinned_version(
    registry: Registry, model_name: str, store: Store, query_name: str
) -> ModelVersion:
    """Return the model version pinned for the query in this store, pinning the latest version on the first call."""
    pin_table = store.keyed_table(f"pins/{query_name}", ["model_name"])
    if pin_table.exists():
        return registry.entry(*pin_table.read().select(*VERSION_KEY).first())
    entry = registry.entry(model_name)
    pin_table.upsert(
        create_local_df(
            store.spark,
            [(model_name, entry.version)],
            "model_name string, model_version int",
        )
    )
    return entry


def score_with_pinned_version(
    stream: DataFrame,
    keep_columns: Sequence[str],
    registry: Registry,
    model_name: str,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per row to the ``pinned_predictions`` table, always using the pinned model version."""
    entry = get_pinned_version(registry, model_name, store, "score_pinned")
    scored = registry.scorer(entry).score(stream)
    output = scored.select(
        *keep_columns, lit(entry.version).alias("model_version"), "prediction"
    )
    writer = output.writeStream.format("parquet").option(
        "path", store.path("pinned_predictions")
    )
    return start(writer, store, "score_pinned", every)


def read_pinned_predictions(store: Store) -> DataFrame:
    return store.spark.read.parquet(store.path("pinned_predictions"))


def with_version_as_of(
    df: DataFrame,
    timestamp_column: str,
    versions: DataFrame,
    versions_per_search: int = VERSIONS_PER_SEARCH,
) -> DataFrame:
    """Add ``model_version``: the highest version of a single model as of each row's timestamp, or null.

    Version creation times define time buckets, and each row is assigned to one by binary search. A history
    longer than ``versions_per_search`` is searched in chunks.
    """
    history = versions.select(epoch_microseconds("created_at"), "model_version")
    df = df.withColumn("model_version", lit(None).cast("int"))
    for _, chunk in bisect_until_success(
        history,
        ["model_version"],
        lambda subset: collect_within_limit(subset, versions_per_search),
    ):
        version_by_time = dict(
            sorted(zip(*[column.to_pylist() for column in chunk.columns]))
        )
        edges = bucket_edges(version_by_time)
        effective_versions = accumulate(
            (version_by_time.get(edge, 0) for edge in edges), max
        )
        version_lookup = create_local_df(
            df.sparkSession, enumerate(effective_versions), "_era int, _version int"
        ).filter("_version > 0")
        bucketed = bucketize(
            df.withColumn("_era", epoch_microseconds(timestamp_column)), {"_era": edges}
        )
        joined = bucketed.join(broadcast(version_lookup), "_era", "left")
        df = joined.withColumn(
            "model_version", greatest("model_version", "_version")
        ).drop("_era", "_version")
    return df


def score_as_of_arrival(
    feed: DataFrame,
    read_registry: Callable[[], Registry],
    model_name: str,
    predictions: BatchTable,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Score each distinct observation with the latest model version as of the time it was received.

    The registry is reloaded for every batch, so a new version takes effect without a restart.
    """
    layout = read_registry().layout

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        registry = read_registry()
        versions = registry.versions.filter(col("model_name") == model_name)
        versioned = with_version_as_of(
            batch.withColumn("model_name", lit(model_name)), "received_at", versions
        )
        scored = registry.scorer(versions).score(versioned)
        predictions.append(
            scored.select("update_id", layout.key, "model_version", "prediction"),
            batch_id,
        )

    deduplicated = deduplicate_stream(
        feed.select("update_id", "received_at", layout.key, *layout.features),
        "update_id",
    )
    return start(
        deduplicated.writeStream.foreachBatch(score_batch),
        store,
        "version_of_arrival",
        every,
    )


def maintain_latest_forecasts(
    feed: DataFrame,
    registry: Registry,
    model_name: str,
    forecasts: KeyedTable,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one forecast per key, scoring its latest observation with the pinned model version.

    The latest observation is kept in streaming state, so an older one that arrives late cannot overwrite it
    and no batch has to read the table.
    """
    layout = registry.layout
    scorer = registry.scorer(
        get_pinned_version(registry, model_name, store, "current_forecasts")
    )

    def score_batch(batch: DataFrame, _batch_id: int) -> None:
        forecasts.upsert(scorer.score(batch).drop(*layout.features))

    latest = get_latest_observations(
        feed.select(layout.key, *RECENCY_ORDER, *layout.features), layout.key
    )
    return start(
        latest.writeStream.outputMode("update").foreachBatch(score_batch),
        store,
        "current_forecasts",
        every,
    )


def serve_requests(
    requests: DataFrame,
    endpoints: DataFrame,
    registry: Registry,
    responses: BatchTable,
    quarantine: BatchTable,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Score each distinct request with the model version its endpoint served when the query first started.

    A request is quarantined if its body is 'unreadable' or its endpoint is 'not_served'.
    """
    pin_table = store.keyed_table("pins/serve_requests", ["endpoint_name"])
    pin_table.create_if_absent(
        served_versions(endpoints.filter(col("ready_state") == READY)).dropna()
    )
    pinned_versions = pin_table.read()
    signature = registry.layout.signature
    scorer = registry.scorer(pinned_versions)
    reason = when(isnull("records"), "unreadable").when(
        isnull("model_version"), "not_served"
    )

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        routed = batch.join(pinned_versions, "endpoint_name", "left")
        validated = routed.withColumn(
            "records", parse_request("request_body", signature)
        ).withColumn("reason", reason)
        is_rejected = isnotnull("reason")
        exploded = validated.withColumn(
            "request_body", when(is_rejected, col("request_body"))
        ).select(
            "*",
            posexplode_outer(when(~is_rejected, col("records"))).alias("pos", "record"),
        )
        scored = scorer.score(exploded.select("*", "record.*")).drop(
            "records", "record", *signature.columns
        )
        with cached(scored):
            predictions = scored.filter(isnotnull("pos")).select(
                "request_id", "pos", *VERSION_KEY, "prediction"
            )
            responses.append(predictions, batch_id)
            quarantine.append(
                scored.filter(is_rejected).select(*batch.columns, "reason"), batch_id
            )

    deduplicated = deduplicate_stream(
        requests.select("request_id", "endpoint_name", "request_body"), "request_id"
    )
    return start(
        deduplicated.writeStream.foreachBatch(serve_batch),
        store,
        "serve_requests",
        every,
    )
