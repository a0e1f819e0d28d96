"""Run tracking: log evaluation metrics, parameters and configuration as one entry per value."""

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tablecontext.functions.cells import parse_count
from tablecontext.sources.local import create_local_df, utc_now
from tablecontext.sources.store import KeyedTable, Store

_ENTRY_SCHEMA = """
    entry_id bigint, run_id bigint, run_name string, model_name string, model_version int, kind string,
    entry_key string, metric_value double, text_value string, logged_at timestamp_ntz"""


def run_id_for(name: str | None = None) -> int:
    """Hash ``name`` into a deterministic run ID so retries overwrite the same run. Without a name, the ID is random."""
    digest = hashlib.sha256((name or uuid.uuid4().hex).encode()).digest()
    return int.from_bytes(digest[:8]) >> 2


@dataclass(frozen=True)
class Run:
    """Tracking data for one evaluation or agent run. ``documents`` are logged as JSON, keyed by name."""

    name: str
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    params: Mapping[str, object] = field(default_factory=dict)
    documents: Mapping[str, object] = field(default_factory=dict)
    model_name: str | None = None
    model_version: int | None = None
    run_id: int = field(default_factory=run_id_for)

    def entries(self) -> Iterator[tuple]:
        values = [("metric", key, value, None) for key, value in self.metrics.items()]
        values += [
            ("param", key, None, str(value)) for key, value in self.params.items()
        ]
        values += [
            ("config", key, None, json.dumps(value))
            for key, value in self.documents.items()
        ]
        run_metadata = (self.run_id, self.name, self.model_name, self.model_version)
        logged_at = utc_now()
        for index, value in enumerate(values):
            yield self.run_id + index, *run_metadata, *value, logged_at


def entry_table(store: Store) -> KeyedTable:
    """Return the table of logged entries, which ``collect_runs`` aggregates into runs."""
    return store.keyed_table("run_entries", ["run_id"])


def log_runs(store: Store, *runs: Run) -> None:
    entries = create_local_df(
        store.spark, [entry for run in runs for entry in run.entries()], _ENTRY_SCHEMA
    )
    entry_table(store).upsert(entries.coalesce(1))


def merge_entries(store: Store, entries: DataFrame) -> DataFrame:
    """Merge entries into the store, recompute the affected runs, and return all stored runs.

    A run's entries may arrive across multiple batches, out of order, or with duplicates.
    """
    entries_table = entry_table(store)
    runs_table = store.keyed_table("runs", ["run_id"])
    if entries_table.exists():
        entries = entries.unionByName(
            entries_table.read().join(entries, "run_id", "left_semi")
        )
    runs_table.upsert(
        collect_runs(entries_table.upsert(entries.dropDuplicates(["entry_id"])))
    )
    return runs_table.read()


def collect_runs(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one row per run, keeping the latest value of each field even if it is null."""
    sort_key = struct("logged_at", "entry_id")

    def get_latest_value(column: str, kind: str, key: str | None = None) -> Column:
        condition = col("kind") == kind
        if key is not None:
            condition &= col("entry_key") == key
        return max_by(column, when(condition, sort_key))

    def get_param(key: str) -> Column:
        return get_latest_value("text_value", "param", key)

    deduplicated = entries.drop("model_name", "model_version").distinct()
    return deduplicated.groupBy("run_id").agg(
        max_by("run_name", sort_key).alias("run_name"),
        F.min("logged_at").alias("started_at"),
        count("*").alias("n_entries"),
        *[
            get_latest_value("metric_value", "metric", key).alias(key)
            for key in ("rmse", "r2")
        ],
        *[
            parse_count(get_param(key)).alias(key)
            for key in ("context_samples", "n_features")
        ],
        *[
            get_param(key).alias(key)
            for key in ("model_source", "model_type", "architecture")
        ],
        get_latest_value("text_value", "config").alias("config"),
    )
