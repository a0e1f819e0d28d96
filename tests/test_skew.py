"""Test that operators return exact results and distribute their work under key skew."""

import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tablecontext.operators.drift import count_out_of_range
from tablecontext.operators.forecasts import join_labels
from tablecontext.operators.joins import (
    SALT_COLUMN,
    join_skewed,
    salt_hot_keys,
    split_hot_keys,
)
from tablecontext.operators.label_errors import error_sums
from tablecontext.operators.neighbours import nearest_neighbours
from tablecontext.operators.ranking import (
    exact_quantiles,
    add_row_numbers_bucketed,
    get_top_k_per_group,
)
from tablecontext.operators.traffic import compute_peak_load
from tablecontext.signature import Layout, Signature
from tablecontext.sources.local import create_local_df
from tests.support import assert_rows_equal, configured, get_physical_plan, to_tuples

POINT_LAYOUT = Layout("id", Signature.of("x", "y", "z"), "label")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, a third a null key, and the rest form small groups."""
    return spark.range(150_000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 30 END")
    )


def test_only_hot_keys_are_salted(spark, lopsided):
    salted_df, replicated_df = salt_hot_keys(
        lopsided, spark.range(3).toDF("key"), ["key"], rows_per_slice=5_000
    )
    assert salted_df.count() == 150_000
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 5_500
    )
    assert dict(to_tuples(replicated_df.groupBy("key").count())) == {0: 11, 1: 1, 2: 1}


def test_split_hot_keys_isolates_all_hot_key_rows(lopsided):
    regular_df, hot_df = split_hot_keys(lopsided, ["key"])
    assert dict(to_tuples(hot_df.groupBy("key").count())) == {0: 50_010, None: 50_000}
    assert set(to_tuples(regular_df)) == set(to_tuples(lopsided.filter("key > 0")))


@pytest.mark.parametrize("n_rows", [0, 50_000])
def test_split_hot_keys_is_noop_without_skew(spark, n_rows):
    regular_df, hot_df = split_hot_keys(spark.range(n_rows), ["id"])
    assert (regular_df.count(), hot_df) == (n_rows, None)


@pytest.mark.parametrize("is_adaptive", [True, False])
def test_peak_load_preaggregates_hot_minute_and_counts_overlapping_requests(
    spark, is_adaptive
):
    midnight = datetime(2025, 3, 9)
    second = timedelta(seconds=1)
    burst = [
        (request_id, "busy", midnight - second, 1_000 * (1 + request_id % 2))
        for request_id in range(30_000)
    ]
    other_requests = [
        (-1, "busy", midnight - 90 * second, 100_000),
        (-2, "busy", midnight + second / 2, 100),
    ]
    schema = "request_id long, endpoint_name string, requested_at timestamp_ntz, latency_ms int"
    expected = [
        ("busy", date(2025, 3, 8), 30_001, 30_001, midnight - second, 90.0),
        ("busy", date(2025, 3, 9), 15_002, 15_002, midnight + second / 2, 10.0),
    ]
    with configured(spark, "spark.sql.adaptive.enabled", is_adaptive):
        peak_load_df = compute_peak_load(
            create_local_df(spark, (burst + other_requests) * 2, schema)
        )
        plan = get_physical_plan(peak_load_df)
        assert_rows_equal(peak_load_df, expected)
    # Three shuffles apply only to the burst; combining it with the other requests does not reshuffle them.
    assert "partial_sum(change" in plan and plan.count("Exchange ") == 5


def test_hot_key_forecasts_are_deduplicated_before_label_join(spark, lopsided):
    scored_at = "TIMESTAMP_NTZ '2025-03-01' AS scored_at"
    history_df = lopsided.selectExpr(
        "key",
        "id % 2 AS version",
        "id AS forecast_id",
        scored_at,
        "id / 2 AS prediction",
    )
    labels_df = spark.range(100).selectExpr("id AS key", "id / 4 AS label")
    joined_df = join_labels(
        history_df,
        labels_df,
        Layout("key", POINT_LAYOUT.signature, "label"),
        ["version"],
    )
    plan = get_physical_plan(joined_df)
    latest = {
        (key, forecast_id % 2): forecast_id / 2
        for forecast_id, key in to_tuples(lopsided.orderBy("id"))
    }
    labels = dict(to_tuples(labels_df))
    assert_rows_equal(
        joined_df,
        [
            (key, version, value, labels.get(key))
            for (key, version), value in latest.items()
        ],
    )
    assert re.search(r"REPARTITION_BY_NUM.*Union.*partial_max_by", plan, re.DOTALL)


def test_skewed_join_matches_standard_left_join(spark, lopsided):
    right_df = spark.range(0, 5_000, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )
    assert set(to_tuples(join_skewed(lopsided, right_df, ["key"]))) == set(
        to_tuples(lopsided.join(right_df, "key", "left"))
    )


def test_bucketed_row_numbers_match_window_row_numbers(lopsided):
    numbered_df = add_row_numbers_bucketed(
        lopsided.withColumn("band", expr("id DIV 7001")), ["key"], ["id"], "band"
    )
    expected_df = lopsided.select(
        "id", row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    assert dict(to_tuples(numbered_df.select("id", "position"))) == dict(
        to_tuples(expected_df)
    )


def test_quantiles_are_exact_on_skewed_values(lopsided):
    non_null_df = lopsided.filter("key IS NOT NULL")
    values = np.sort(non_null_df.toArrow()["key"])
    ranks = [-(-decile * (len(values) + 1) // 10) for decile in range(1, 10)]
    assert exact_quantiles(non_null_df, "key", 10) == sorted(
        {values[rank - 1] for rank in ranks}
    )


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    assert "100, Partial" in get_physical_plan(
        get_top_k_per_group(lopsided, ["key"], ["id"], 100)
    )


def test_top_k_is_exact_above_window_group_limit_threshold(lopsided):
    top_k_df = get_top_k_per_group(lopsided, ["key"], [desc("id")], 1_500).filter(
        "key IS NULL"
    )
    assert dict(to_tuples(top_k_df.select("place", "id"))) == {
        n + 1: 149_999 - 3 * n for n in range(1_500)
    }


@pytest.mark.parametrize(
    ("n_candidates", "cells_per_tree"), [(3, 100), (3_000, 100), (3_000, 6)]
)
def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(
    spark, n_candidates, cells_per_tree
):
    rng = np.random.default_rng(3)
    n = n_candidates + 150
    points = np.column_stack(
        [rng.integers(0, 9, n), rng.standard_cauchy(n), np.full(n, 0.1)]
    )
    points[::3] = points[0]
    rows = [(key, *point, key / 2) for key, point in enumerate(points)]
    df = create_local_df(
        spark, rows, "id long, x double, y double, z double, label double"
    )
    is_candidate = col("id") < n_candidates
    result_df = nearest_neighbours(
        df.filter(~is_candidate),
        df.filter(is_candidate),
        POINT_LAYOUT,
        5,
        40,
        cells_per_tree,
    )

    candidates = points[:n_candidates, :2]
    expected = []
    for key in range(n_candidates, n):
        distances = (
            np.square(candidates - points[key, :2]) / candidates.var(axis=0)
        ).sum(axis=1)
        nearest = np.argsort(distances, kind="stable")[:5].tolist()
        expected += [
            (key, rank, neighbour, distances[neighbour], neighbour / 2)
            for rank, neighbour in enumerate(nearest, 1)
        ]
    assert_rows_equal(result_df, expected)


def make_collinear_points(spark, start: int, end: int):
    return spark.range(start, end, 2).selectExpr(
        "id", "double(id) AS x", "0D AS y", "0D AS z", "0D AS label"
    )


def get_cell_shuffle_partition_counts(df) -> list[int]:
    """Return the partition counts of the shuffles keyed by cell that AQE cannot coalesce."""
    return list(
        map(
            int,
            re.findall(
                r"hashpartitioning\(cell.*, (\d+)\), REPARTITION_BY_NUM",
                get_physical_plan(df),
            ),
        )
    )


def test_search_task_count_scales_with_output_pairs(spark):
    with configured(spark, "spark.sql.shuffle.partitions", 2):
        result_df = nearest_neighbours(
            make_collinear_points(spark, 1, 6_000),
            make_collinear_points(spark, 0, 2_000),
            POINT_LAYOUT,
            1_000,
        )
        [n_tasks] = get_cell_shuffle_partition_counts(result_df)
    assert 3_000 * 1_000 / n_tasks <= 1_000_000
    assert "1000, Partial" in get_physical_plan(result_df)


@pytest.mark.parametrize(("rows_per_task", "least_tasks"), [(100, 24), (1, 200)])
def test_nearest_neighbours_are_exact_regardless_of_task_count(
    spark, rows_per_task, least_tasks
):
    queries_df = make_collinear_points(spark, 3, 803)
    candidates_df = make_collinear_points(spark, 0, 806)
    result_df = nearest_neighbours(
        queries_df, candidates_df, POINT_LAYOUT, 4, 40, rows_per_task=rows_per_task
    )
    [n_tasks] = get_cell_shuffle_partition_counts(result_df)
    assert least_tasks <= n_tasks <= 200
    expected = [
        (key, rank, key + offset)
        for key in range(3, 803, 2)
        for rank, offset in enumerate((-1, 1, -3, 3), 1)
    ]
    assert_rows_equal(result_df.select("id", "place", "example_id"), expected)


def test_error_sums_with_indexed_labels_match_brute_force(spark):
    rng = random.Random(4)

    def make_event(event_id: int) -> tuple:
        offset = timedelta(
            hours=6 * rng.randrange(60), microseconds=rng.choice((0, 0, 1, -1))
        )
        return (
            event_id,
            rng.choice((1, 1, 2, rng.randrange(40))),
            datetime(2025, 3, 1) + offset,
            rng.randrange(40) / 8,
        )

    forecasts = list(map(make_event, range(400)))
    labels = list(map(make_event, range(500)))
    expected = {}
    for forecast_id, key, scored_at, prediction in forecasts:
        for _, label_key, observed_at, label in labels:
            if key == label_key and scored_at <= observed_at < scored_at + timedelta(
                days=7
            ):
                expected.setdefault((forecast_id % 2, observed_at.date()), []).append(
                    abs(prediction - label)
                )

    forecasts_df = create_local_df(
        spark,
        forecasts,
        "forecast_id long, key long, scored_at timestamp_ntz, prediction double",
    )
    labels_df = create_local_df(
        spark,
        labels,
        "label_id long, key long, observed_at timestamp_ntz, label double",
    )
    versioned_df = forecasts_df.withColumn("version", col("forecast_id") % 2)
    sums_df = error_sums(
        versioned_df,
        labels_df,
        "key",
        ["version"],
        max_joined_pairs=100,
        labels_per_index=6,
    )
    assert "MapInArrow" in get_physical_plan(sums_df)
    assert_rows_equal(
        sums_df,
        [
            (*group, len(errors), sum(e * e for e in errors), sum(errors))
            for group, errors in expected.items()
        ],
    )


@pytest.mark.parametrize("ranges_per_pass", [2, 100])
def test_range_bounds_are_inclusive(spark, ranges_per_pass):
    df = create_local_df(
        spark,
        [(value,) for value in (-1.0, -0.0, 0.0, 1.0, 2.0, None, np.nan, np.inf)],
        "x double",
    )
    ranges = [("x", 0.0, 1.0), ("x", -1.0, -0.0), ("x", 5.0, 5.0)]
    ranges_df = create_local_df(
        spark, ranges, "feature string, context_min double, context_max double"
    )
    counts = [(5, 1, 1, 0.4), (5, 0, 2, 0.4), (5, 5, 0, 1.0)]
    assert_rows_equal(
        count_out_of_range(df, ranges_df, ["x"], ranges_per_pass),
        [a + b for a, b in zip(ranges, counts)],
    )
