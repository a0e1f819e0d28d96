"""Check that physical plans avoid operations that scale poorly on large tables."""

import re

import pytest

from tablecontext.plans import (
    callers,
    experiments,
    many_tasks,
    messages,
    prediction,
    quality,
    releases,
    traffic,
    versions,
)
from tests.support import configured, get_physical_plan

# Per job: (number of Python evaluation operators, number of times a payload is parsed as VARIANT).
EXPECTED_OPERATOR_COUNTS = {
    prediction.predict_regression: (1, 0),
    prediction.predict_ensemble: (1, 0),
    prediction.predict_classification: (1, 0),
    prediction.nearest_context_examples: (1, 0),
    callers.sql_score_table: (1, 0),
    callers.publish_forecast_function: (1, 0),
    experiments.predict_by_task: (1, 0),
    many_tasks.predict_any_schema: (1, 0),
    versions.compare_versions: (1, 0),
    versions.model_load: (1, 0),
    versions.version_lineage: (0, 0),
    quality.class_confusion: (1, 0),
    quality.cardinality_check: (0, 0),
    quality.context_coverage: (0, 0),
    quality.range_check: (0, 0),
    quality.worst_misses: (0, 0),
    messages.batch_rows_into_requests: (0, 0),
    messages.records_source: (0, 1),
    messages.decode_forecast: (0, 1),
    messages.score_requests: (1, 1),
    releases.replay_traffic_on_latest: (1, 1),
    traffic.response_count_check: (0, 2),
    traffic.caller_usage: (0, 1),
    traffic.latency_profile: (0, 1),
    traffic.feature_drift: (0, 1),
    traffic.endpoint_warm_periods: (0, 0),
}


@pytest.mark.parametrize("job", EXPECTED_OPERATOR_COUNTS, ids=lambda job: job.__name__)
def test_plan_has_no_cross_join_global_window_or_recomputation(spark, tiny, job):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(job(spark, tiny))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert (
        len(re.findall("ArrowEvalPython|MapInArrow", plan)),
        plan.count("parseJson"),
    ) == EXPECTED_OPERATOR_COUNTS[job]


def test_scoring_prunes_scan_to_key_and_feature_columns(spark, tiny):
    read_schema = "struct<block_id:bigint,medinc:double,houseage:double,averooms:double,aveoccup:double>"
    assert f"ReadSchema: {read_schema}" in get_physical_plan(
        prediction.predict_regression(spark, tiny)
    )


def test_model_filter_is_pushed_down_to_scan(spark, tiny):
    assert "EqualTo(model_name,house_value)" in get_physical_plan(
        quality.align_predictions(spark, tiny)
    )


@pytest.mark.parametrize("n_partitions", [8, 200])
def test_peak_load_shuffles_and_sorts_requests_once(spark, tiny, n_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    plan = get_physical_plan(traffic.endpoint_peak_load(session, tiny))
    # The daily totals account for the second shuffle and sort.
    assert (plan.count("Exchange "), plan.count("Sort [")) == (2, 2)
    assert f", {2 * n_partitions}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize(
    "job", [quality.rmse, quality.r2, quality.approx_error_quantiles]
)
def test_forecasts_are_shuffled_once_for_label_join(spark, tiny, job):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(job(spark, tiny))
    assert re.findall(r"Exchange \w+\((\w+)", plan) == [
        "model_name",
        "block_id",
        "block_id",
    ]
    assert plan.count("Sort [block_id") == 2 and "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [messages.score_requests, traffic.feature_drift, releases.replay_traffic_on_latest],
)
def test_request_bodies_are_not_shuffled(spark, tiny, monkeypatch, job):
    # Simulate a log with one file per core, which is not repartitioned.
    monkeypatch.setattr(f"{job.__module__}.spread", lambda df, _key: df)
    with configured(spark, "spark.sql.shuffle.partitions", 200):
        plan = spark._jvm.PythonSQLUtils.explainString(
            job(spark, tiny)._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        "request_body" in columns for columns in shuffle_inputs
    )
