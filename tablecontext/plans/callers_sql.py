"""DuckDB reference queries for the analyst and agent jobs."""

from tablecontext.plans.common_sql import (
    FEATURE_LIST,
    FEATURES,
    LATEST_VERSIONS,
    RECORD_FEATURES,
    VERSIONS,
    all_finite_sql,
    with_latest_version_sql,
    score_sql,
)
from tablecontext.plans.prediction_sql import SCORED_BLOCKS

BLOCK_FORECASTS = (
    f"SELECT block_id, {FEATURE_LIST}, prediction AS forecast FROM {SCORED_BLOCKS}"
)

_HOUSE_VALUE_CASES = (
    "(SELECT * EXCLUDE (model_name) FROM check_cases WHERE model_name = 'house_value')"
)

CASE_FORECASTS = f"SELECT case_id, prediction AS forecast FROM {score_sql(with_latest_version_sql('house_value', _HOUSE_VALUE_CASES))}"

FUNCTION_PARAMETERS = f"""
SELECT 'forecast_' || model_name AS function_name, pos, model_version, lower(input.feature) AS parameter_name,
       lower(input.dtype) AS parameter_type, input.about AS parameter_comment, 'string' AS return_type
FROM (
    SELECT model_name, model_version, unnest(signature) AS input, unnest(range(len(signature)))::INT AS pos
    FROM {VERSIONS} JOIN {LATEST_VERSIONS} USING (model_name) WHERE model_version = latest_version)"""

DISTRICT_FORECASTS = f"""
SELECT district_id, count(*) AS n_blocks, count(prediction) AS n_scored, avg(prediction) AS mean_forecast,
       min(prediction) AS min_forecast, max(prediction) AS max_forecast,
       count(*) FILTER (isfinite(medhouseval) AND prediction - medhouseval > 1e-6) AS n_undervalued
FROM {SCORED_BLOCKS} GROUP BY ALL"""

_TOOL_ARGUMENTS = f"""(
    SELECT DISTINCT call_id, session_id, tool_name, {RECORD_FEATURES}
    FROM (SELECT *, try_cast(if(json_valid(tool_args), tool_args, NULL) AS JSON) AS record FROM tool_calls))"""

ANSWERED_TOOL_CALLS = f"""
SELECT call_id, session_id,
       CASE WHEN tool_name IS DISTINCT FROM 'forecast_house_value' THEN 'unknown_tool'
            WHEN {all_finite_sql(*FEATURES)} THEN 'ok' ELSE 'bad_arguments' END AS outcome,
       if(outcome = 'ok', prediction, NULL) AS forecast
FROM {score_sql(with_latest_version_sql("house_value", _TOOL_ARGUMENTS))}"""
