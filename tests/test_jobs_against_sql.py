"""Compare each job that has an exactly specified result with its DuckDB reference query."""

from dataclasses import replace

import pytest

from tablecontext.plans import (
    callers,
    callers_sql,
    experiments,
    experiments_sql,
    housing,
    many_tasks,
    many_tasks_sql,
    messages,
    messages_sql,
    prediction,
    prediction_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    releases,
    releases_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    versions,
    versions_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    preparation.labeled_scan: preparation_sql.LABELLED_BLOCKS,
    preparation.select_features: preparation_sql.ROOMS_AND_INCOME,
    preparation.pack_features: preparation_sql.PACKED_FEATURES,
    preparation.signature_check: preparation_sql.CONFORMED_UPLOADS,
    preparation.merge_block_updates: preparation_sql.MERGED_BLOCKS,
    messages.records_source: messages_sql.REQUEST_RECORDS,
    messages.decode_forecast: messages_sql.RESPONSE_ITEMS,
    messages.encode_forecast: messages_sql.FINITE_FORECASTS,
    messages.batch_rows_into_requests: messages_sql.CASE_BATCHES,
    messages.score_requests: messages_sql.ANSWERED_REQUESTS,
    prediction.predict_regression: prediction_sql.HOUSE_VALUES,
    prediction.predict_ensemble: prediction_sql.ENSEMBLE_VALUES,
    prediction.predict_classification: prediction_sql.DWELLING_CLASSES,
    prediction.nearest_context_examples: prediction_sql.NEAREST_EXAMPLES,
    prediction.retrieve_nearest_context: prediction_sql.NEAREST_LABELLED_BLOCKS,
    prediction.batch_model_udf: prediction_sql.LINEAR_VALUES,
    prediction.score_uploaded_rows: prediction_sql.UPLOAD_FORECASTS,
    prediction.rescore_stale: prediction_sql.REFRESHED_FORECASTS,
    prediction.rescore_changed_rows: prediction_sql.CHANGED_BLOCK_FORECASTS,
    callers.publish_forecast_function: callers_sql.BLOCK_FORECASTS,
    callers.publish_durable_function: callers_sql.CASE_FORECASTS,
    callers.sql_function: callers_sql.FUNCTION_PARAMETERS,
    callers.sql_score_table: callers_sql.DISTRICT_FORECASTS,
    callers.attach_agent_tool: callers_sql.ANSWERED_TOOL_CALLS,
    quality.align_predictions: quality_sql.ALIGNED_PREDICTIONS,
    quality.rmse: quality_sql.VERSION_RMSE,
    quality.r2: quality_sql.VERSION_R2,
    quality.worst_misses: quality_sql.LARGEST_RESIDUALS,
    quality.range_check: quality_sql.CASE_STATUSES,
    quality.cardinality_check: quality_sql.VERSION_CARDINALITIES,
    quality.class_confusion: quality_sql.CLASS_CONFUSION,
    quality.context_coverage: quality_sql.CONTEXT_COVERAGE,
    many_tasks.infer_task_signatures: many_tasks_sql.TASK_SIGNATURES,
    many_tasks.predict_any_schema: many_tasks_sql.UNLABELLED_ROW_PREDICTIONS,
    versions.model_save: versions_sql.LATEST_CONTEXT,
    versions.model_load: versions_sql.PREDICTIONS_OF_NAMED_VERSIONS,
    versions.fit_context: versions_sql.CONTEXT_SCALES,
    versions.swap_context_if_better: versions_sql.CONTEXT_COMPARISON,
    versions.run_log: versions_sql.RUNS,
    versions.latest_version: versions_sql.LATEST_VERSION_COVERAGE,
    versions.compare_versions: versions_sql.VERSION_COMPARISON,
    versions.signature_changes: versions_sql.SIGNATURE_CHANGES,
    versions.version_lineage: versions_sql.VERSION_LINEAGE,
    releases.deploy_latest_versions: releases_sql.DEPLOYMENT_PLAN,
    releases.validate_release: releases_sql.ENDPOINT_VALIDATION,
    releases.replay_traffic_on_latest: releases_sql.REPLAYED_CHANGES,
    releases.rollback_degraded_endpoints: releases_sql.ROLLBACK_PLAN,
    traffic.response_count_check: traffic_sql.RESPONSE_COUNTS,
    traffic.call_audit_trail: traffic_sql.AUDIT_TRAIL,
    traffic.caller_usage: traffic_sql.MONTHLY_USAGE,
    traffic.endpoint_warm_periods: traffic_sql.WARM_PERIODS,
    traffic.compare_serving_costs: traffic_sql.MONTHLY_COSTS,
    traffic.feature_drift: traffic_sql.WEEKLY_DRIFT,
    traffic.endpoint_peak_load: traffic_sql.PEAK_LOADS,
    traffic.sql_store_report: traffic_sql.DAILY_ACTIVITY,
    experiments.backtest_context_swaps: experiments_sql.SWAP_BACKTEST,
    streams.score_stream: streams_sql.SCORED_UPDATES,
    streams.stream_version_switch: streams_sql.PREDICTIONS_BY_ARRIVAL,
    streams.stream_current_forecasts: streams_sql.LIVE_FORECASTS,
    streams.serve_request_stream: streams_sql.SERVED_ANSWERS,
    streams.stream_label_quality: streams_sql.DAILY_LABEL_ERRORS,
    streams.stream_endpoint_health: streams_sql.HOURLY_HEALTH,
    streams.stream_context_refresh: streams_sql.DISTRICT_CONTEXTS,
}

# These columns have no fixed text format; other tests check their contents.
FREE_TEXT_COLUMNS = {
    messages.encode_forecast: ["forecast_json"],
    messages.batch_rows_into_requests: ["request_body"],
    callers.publish_forecast_function: ["forecast_json"],
    quality.range_check: ["report"],
}


@pytest.mark.parametrize("folder", ["small", "awkward", "no_activity", "no_contexts"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(
        job(spark, tables), tables, SQL_BY_JOB[job], FREE_TEXT_COLUMNS.get(job, ())
    )


@pytest.mark.parametrize(
    ("job", "max_examples"),
    [
        (prediction.predict_regression, 10),
        (prediction.predict_classification, 10),
        (prediction.nearest_context_examples, 10),
        (versions.model_load, 10),
        (releases.replay_traffic_on_latest, 10),
        (streams.stream_version_switch, 10),
        (streams.stream_current_forecasts, 10),
        (streams.serve_request_stream, 10),
        (streams.score_stream, 10),
        (prediction.predict_ensemble, 10),
        (prediction.score_uploaded_rows, 10),
        (prediction.rescore_stale, 10),
        (prediction.rescore_changed_rows, 10),
        (messages.score_requests, 10),
        (versions.compare_versions, 10),
        (quality.class_confusion, 10),
        (releases.validate_release, 50),
        (callers.publish_forecast_function, 10),
        (callers.sql_score_table, 10),
        (callers.attach_agent_tool, 10),
        (callers.sql_function, 50),
    ],
)
def test_results_are_unchanged_when_registry_exceeds_broadcast_limit(
    spark, awkward, monkeypatch, job, max_examples
):
    def read_with_low_broadcast_limit(*args):
        return replace(
            housing.read_registry(*args), max_broadcast_values=4 * max_examples
        )

    monkeypatch.setattr(
        f"{job.__module__}.read_registry", read_with_low_broadcast_limit
    )
    assert_matches_sql(
        job(spark, awkward), awkward, SQL_BY_JOB[job], FREE_TEXT_COLUMNS.get(job, ())
    )
