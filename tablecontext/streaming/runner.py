"""Start streaming queries that resume from their checkpoints in a store."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablecontext.operators.execution import is_single_machine
from tablecontext.sources.store import Store

# State grows with the number of keys seen, so it is kept in RocksDB rather than on the executors' heaps.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, store: Store, query_name: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval. Without one, process the available data and stop."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    settings = dict(_ROCKSDB_STATE_CONF)
    if is_single_machine(store.spark):
        # Each shuffle partition has its own state store, and AQE cannot coalesce Spark's default of 200.
        settings["spark.sql.shuffle.partitions"] = str(
            store.spark.sparkContext.defaultParallelism
        )
    # The query copies the session configuration when it starts.
    with _temporary_conf_defaults(store.spark, settings):
        return writer.option(
            "checkpointLocation", store.path(f"checkpoints/{query_name}")
        ).start()
