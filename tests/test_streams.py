"""Tests for streaming jobs, covering incremental input, mid-batch failures and restarts."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablecontext.plans import streams, streams_sql
from tablecontext.plans.housing import FEATURES, HOUSE_VALUE, SIGNATURE, read_registry
from tablecontext.sources.local import create_local_df
from tablecontext.sources.store import BatchTable, KeyedTable
from tablecontext.sources.tables import stream_table
from tablecontext.streaming import monitoring
from tablecontext.streaming.scoring import score_as_of_arrival, with_version_as_of
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_arrow_table,
)

STREAM_SOURCE_TABLES = ("block_updates", "serving_log", "stored_forecasts")
LATER_TIMESTAMP = datetime(2026, 1, 1)
ALL_ONES_FEATURES = dict.fromkeys(FEATURES, 1.0)
EMPTY_REQUEST_BODY = '{"dataframe_records":[]}'
SINGLE_RECORD_REQUEST_BODY = (
    '{"dataframe_records":[{"MedInc":1,"HouseAge":1,"AveRooms":1,"AveOccup":1}]}'
)


@pytest.fixture
def landing(awkward, tmp_path) -> Path:
    """Create a landing directory with the model and endpoint tables. Tests add their own streaming input."""
    landing_dir = tmp_path / "landing"
    for table_name in ("model_versions", "model_contexts", "endpoints"):
        add_rows(landing_dir, table_name, read_arrow_table(awkward, table_name))
    return landing_dir


def append_block_update(landing_dir: Path, update_id: int) -> None:
    add_rows(
        landing_dir,
        "block_updates",
        [
            ALL_ONES_FEATURES
            | {"update_id": update_id, "block_id": 1, "received_at": LATER_TIMESTAMP}
        ],
    )


def register_version_20(landing_dir: Path) -> None:
    version_key = {"model_name": HOUSE_VALUE, "model_version": "20"}
    add_rows(
        landing_dir,
        "model_contexts",
        [version_key | ALL_ONES_FEATURES | {"example_id": 5000, "medhouseval": 77.0}],
    )
    metadata = {
        "created_at": LATER_TIMESTAMP,
        "flavor": "context",
        "signature": SIGNATURE.to_entries(),
    }
    add_rows(landing_dir, "model_versions", [version_key | metadata])


def inject_failure_after_write(monkeypatch, target, method_name: str) -> None:
    original_write = getattr(target, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    monkeypatch.setattr(target, method_name, write_then_fail)


@pytest.mark.parametrize(
    ("job", "statement", "last_write"),
    [
        (streams.score_stream, streams_sql.SCORED_UPDATES, None),
        (
            streams.stream_version_switch,
            streams_sql.PREDICTIONS_BY_ARRIVAL,
            (BatchTable, "append"),
        ),
        (
            streams.stream_current_forecasts,
            streams_sql.LIVE_FORECASTS,
            (KeyedTable, "upsert"),
        ),
        (
            streams.serve_request_stream,
            streams_sql.SERVED_ANSWERS,
            (BatchTable, "append"),
        ),
        (
            streams.stream_label_quality,
            streams_sql.DAILY_LABEL_ERRORS,
            (KeyedTable, "upsert"),
        ),
        (
            streams.stream_label_quality,
            streams_sql.DAILY_LABEL_ERRORS,
            (monitoring, "_add_once"),
        ),
        (
            streams.stream_endpoint_health,
            streams_sql.HOURLY_HEALTH,
            (KeyedTable, "upsert"),
        ),
        (
            streams.stream_context_refresh,
            streams_sql.DISTRICT_CONTEXTS,
            (KeyedTable, "upsert"),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incremental_runs_with_failure_recovery_match_reference_sql(
    spark, awkward, landing, store, monkeypatch, job, statement, last_write
):
    for chunk_index in range(3):
        for table_name in STREAM_SOURCE_TABLES:
            rows = read_arrow_table(awkward, table_name)
            add_rows(
                landing,
                table_name,
                rows.take(
                    random.Random(0).sample(range(len(rows)), len(rows))[chunk_index::3]
                ),
            )
        if chunk_index == 1 and last_write:
            with monkeypatch.context() as scoped_patch, pytest.raises(
                StreamingQueryException
            ):
                inject_failure_after_write(scoped_patch, *last_write)
                job(spark, str(landing), store.root)
        else:
            job(spark, str(landing), store.root)
    assert_matches_sql(job(spark, str(landing), store.root), awkward, statement)


def test_multi_batch_backlog_matches_reference_sql_after_compaction(
    spark, awkward, landing, store, monkeypatch
):
    updates = read_arrow_table(awkward, "block_updates")
    n_files = KeyedTable.MAX_PARTS + 3
    for file_index in range(n_files):
        add_rows(landing, "block_updates", updates[file_index::n_files])
    monkeypatch.setattr(streams, "stream_table", partial(stream_table, batch_bytes=1))
    result_df = streams.stream_current_forecasts(spark, str(landing), store.root)
    assert store.keyed_table("live_forecasts", ["block_id"]).superseded_paths()
    assert_matches_sql(result_df, awkward, streams_sql.LIVE_FORECASTS)


def test_pinned_model_version_persists_across_restarts(spark, landing, store):
    append_block_update(landing, 1)
    streams.score_stream(spark, str(landing), store.root)
    register_version_20(landing)
    append_block_update(landing, 2)
    scored_df = streams.score_stream(spark, str(landing), store.root)
    assert_rows_equal(
        scored_df.select("update_id", "model_version"), [(1, 10), (2, 10)]
    )


def test_running_stream_picks_up_new_model_version(spark, landing, store):
    append_block_update(landing, 1)
    stream_df = stream_table(spark, str(landing), "block_updates")
    predictions_table = store.batch_table("predictions")
    query = score_as_of_arrival(
        stream_df,
        lambda: read_registry(spark, str(landing)),
        HOUSE_VALUE,
        predictions_table,
        store,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        register_version_20(landing)
        append_block_update(landing, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    scored_df = predictions_table.read().selectExpr(
        "update_id", "model_version", "prediction = 77"
    )
    assert_rows_equal(scored_df, [(1, 10, False), (2, 20, True)])


def test_malformed_and_unservable_requests_are_quarantined(spark, landing, store):
    requests = [
        ("current", SINGLE_RECORD_REQUEST_BODY),
        ("current", "ping"),
        ("first", SINGLE_RECORD_REQUEST_BODY),
        ("current", EMPTY_REQUEST_BODY),
    ]
    rows = [
        {"request_id": i, "endpoint_name": endpoint, "request_body": body}
        for i, (endpoint, body) in enumerate(requests)
    ]
    add_rows(landing, "serving_log", rows * 2)
    assert_rows_equal(
        streams.serve_request_stream(spark, str(landing), store.root).select(
            "request_id"
        ),
        [(0,)],
    )
    quarantine_df = store.batch_table("request_quarantine").read()
    assert_rows_equal(
        quarantine_df,
        [
            (1, "current", "ping", "unreadable"),
            (2, "first", SINGLE_RECORD_REQUEST_BODY, "not_served"),
        ],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_label_quality_batch_reads_only_recent_history(
    spark, landing, store, monkeypatch, new_scratch
):
    original_completed_sums = monitoring._completed_sums
    history_row_counts = []

    def spy_completed_sums(new_df, history_df, key):
        history_row_counts.append(history_df.count() if history_df else 0)
        return original_completed_sums(new_df, history_df, key)

    monkeypatch.setattr(monitoring, "_completed_sums", spy_completed_sums)
    for i in range(5):
        event_time = LATER_TIMESTAMP + timedelta(days=5 * i)
        forecast_fields = {"model_name": "m", "model_version": "1", "prediction": 3.0}
        add_rows(
            landing,
            "stored_forecasts",
            [
                forecast_fields
                | {"forecast_id": i, "block_id": 1, "scored_at": event_time}
            ],
        )
        add_rows(
            landing,
            "block_updates",
            [
                {
                    "update_id": i,
                    "block_id": 1,
                    "observed_at": event_time,
                    "medhouseval": 1.0,
                }
            ],
        )
        metrics_df = streams.stream_label_quality(spark, str(landing), store.root)
    assert history_row_counts == [0, 2, 2, 2, 2]
    assert not new_scratch()
    assert_rows_equal(metrics_df.select("n", "rmse"), [(1, 2.0)] + [(2, 2.0)] * 4)


def test_as_of_lookup_searches_long_version_history_in_chunks(spark):
    timestamps = [LATER_TIMESTAMP + timedelta(days=i) for i in range(7)]
    history_df = create_local_df(
        spark,
        zip([1, 2, 5, 3, 6, 4], timestamps[1:]),
        "model_version int, created_at timestamp_ntz",
    )
    events_df = create_local_df(spark, zip(timestamps), "moment timestamp_ntz")
    assert_rows_equal(
        with_version_as_of(events_df, "moment", history_df, versions_per_search=2),
        zip(timestamps, [None, 1, 2, 5, 5, 6, 6]),
    )
