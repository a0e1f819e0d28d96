"""Test reports against manually calculated expected values."""

from datetime import date, datetime, timedelta

from tablecontext.plans import quality, traffic, versions
from tablecontext.plans.traffic_sql import DAILY_ACTIVITY
from tests.support import add_rows, assert_matches_sql, assert_rows_equal


def log_calls(tables_dir, *calls: tuple[datetime, int | None]) -> None:
    rows = [
        {
            "request_id": request_id,
            "endpoint_name": "busy",
            "requested_at": requested_at,
            "latency_ms": latency_ms,
        }
        for request_id, (requested_at, latency_ms) in enumerate(calls)
    ]
    add_rows(tables_dir, "serving_log", rows * 2)


def test_serving_costs_include_idle_endpoints_and_cover_only_log_date_range(
    spark, tmp_path
):
    sizes = {"busy": "Small", "idle": "Medium"}
    add_rows(
        tmp_path,
        "endpoints",
        [
            {"endpoint_name": name, "workload_size": size}
            for name, size in sizes.items()
        ],
    )
    log_calls(
        tmp_path, (datetime(2025, 2, 27, 12), 1), (datetime(2025, 3, 31, 23, 54), 1)
    )
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    expected = [
        ("busy", february, 1, 0.5, "Small", 0.035, 3.36),
        ("busy", march, 1, 0.1, "Small", 0.007, 52.08),
        ("idle", february, 0, 0.0, "Medium", 0.0, 6.72),
        ("idle", march, 0, 0.0, "Medium", 0.0, 104.16),
    ]
    assert_rows_equal(traffic.compare_serving_costs(spark, str(tmp_path)), expected)


def test_peak_load_across_minute_and_day_boundaries(spark, tmp_path):
    midnight = datetime(2025, 3, 9)
    timings_s = [
        (-100, 130),
        (-100, 100),
        (-10, 20),
        (30, 60),
        (200, 0),
        (200, None),
        (9000, 0.5),
    ]
    log_calls(
        tmp_path,
        *[
            (midnight + timedelta(seconds=offset), latency and int(latency * 1000))
            for offset, latency in timings_s
        ],
    )
    expected = [
        ("busy", date(2025, 3, 8), 3, 3, midnight - timedelta(seconds=10), 100.0),
        ("busy", date(2025, 3, 9), 4, 2, midnight, 90.5),
    ]
    assert_rows_equal(traffic.endpoint_peak_load(spark, str(tmp_path)), expected)


def test_peak_load_with_nulls_duplicate_ids_and_tied_timestamps(spark, tmp_path):
    noon = datetime(2025, 3, 1, 12)
    second = timedelta(seconds=1)
    calls = [
        (1, "a", noon, 1_000),
        (1, "a", noon, 150_000),
        (1, "a", noon, 151_000),
        (2, "a", noon, 1_000),
        (3, "a", noon + second, 500),
        (4, "a", None, 1_000),
        (None, None, noon, 2_000),
        (1, None, noon + second, 2_000),
        (5, "", noon + 59 * second, 1_000),
        (6, "b", noon, -5),
    ]
    columns = ("request_id", "endpoint_name", "requested_at", "latency_ms")
    add_rows(tmp_path, "serving_log", [dict(zip(columns, call)) for call in calls * 2])
    expected = [
        ("a", noon.date(), 5, 4, noon, 151.0),
        (None, noon.date(), 2, 2, noon + second, 3.0),
        ("", noon.date(), 1, 1, noon + 59 * second, 1.0),
    ]
    assert_rows_equal(traffic.endpoint_peak_load(spark, str(tmp_path)), expected)


def test_rmse_with_nulls_ties_and_duplicate_blocks(spark, tmp_path):
    labels = [(1, 1.0), (2, 2.0), (2, 2.0), (3, None), (3, None), (4, 4.0), (None, 5.0)]
    add_rows(
        tmp_path,
        "block_groups",
        [{"block_id": block_id, "medhouseval": label} for block_id, label in labels],
    )
    early = datetime(2025, 3, 1)
    late = datetime(2025, 3, 2)
    forecasts = [
        (3, 1, "m", "1", early, 50.0),
        (1, 1, "m", "1", late, 60.0),
        (2, 1, "m", "1", late, 6.0),
        (4, 2, "m", "1", late, 3.0),
        (5, 3, "m", "1", late, 3.0),
        (6, 4, "m", "1", early, 4.0),
        (7, 4, "m", "1", late, None),
        (8, None, "m", "1", early, 5.0),
        (9, None, "m", "1", late, 5.0),
        (10, 99, "m", "2", late, 1.0),
        (11, 1, "m", "2", late, float("nan")),
        (11, 1, None, None, None, 3.0),
    ]
    columns = (
        "forecast_id",
        "block_id",
        "model_name",
        "model_version",
        "scored_at",
        "prediction",
    )
    add_rows(
        tmp_path,
        "stored_forecasts",
        [dict(zip(columns, forecast)) for forecast in forecasts * 2],
    )
    expected = [("m", 1, 3, 4, 3.0), ("m", 2, 0, 2, None), (None, None, 1, 0, 2.0)]
    assert_rows_equal(quality.rmse(spark, str(tmp_path)), expected)


def test_only_known_block_groups_count_as_scored(spark, tmp_path):
    add_rows(
        tmp_path, "block_groups", [{"block_id": block_id} for block_id in range(6)]
    )
    add_rows(
        tmp_path,
        "model_versions",
        [{"model_name": "m", "model_version": version} for version in ("9", "10")],
    )
    add_rows(tmp_path, "model_contexts", [])
    scored = [(0, "10"), (0, "9"), (1, "9"), (2, "11"), (98, "10"), (99, "9")]
    add_rows(
        tmp_path,
        "stored_forecasts",
        [{"block_id": b, "model_name": "m", "model_version": v} for b, v in scored],
    )
    assert_rows_equal(
        versions.latest_version(spark, str(tmp_path)), [("m", 10, 1, 2, 3)]
    )


def test_late_arriving_entry_is_merged_into_stored_run(spark, tmp_path, store):
    for i, key in enumerate(["rmse", "r2"]):
        entry = {
            "entry_id": i,
            "run_id": 1,
            "kind": "metric",
            "entry_key": key,
            "metric_value": 0.5 + i,
        }
        add_rows(
            tmp_path / key, "run_entries", [entry | {"logged_at": datetime(2025, 1, 1)}]
        )
        runs_df = versions.run_log(spark, str(tmp_path / key), store.root)
    assert_rows_equal(runs_df.select("n_entries", "rmse", "r2"), [(2, 0.5, 1.5)])


def test_reloading_store_does_not_double_count_activity(spark, awkward, store):
    traffic.sql_store_report(spark, awkward, store.root)
    assert_matches_sql(
        traffic.sql_store_report(spark, awkward, store.root), awkward, DAILY_ACTIVITY
    )
    table_names = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {store.namespace}").collect()
    }
    assert {"model_versions", "deployments", "runs", "calls"} <= table_names
