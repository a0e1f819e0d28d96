"""DuckDB reference queries for the message jobs. JSON strings are omitted because their formatting can vary."""

from tablecontext.plans.common_sql import (
    CALLS,
    FEATURE_LIST,
    RECORDS,
    with_latest_version_sql,
    json_number_sql,
    score_sql,
)

REQUEST_RECORDS = f"SELECT request_id, pos, {FEATURE_LIST} FROM {RECORDS}"

RESPONSE_ITEMS = f"""
SELECT request_id, pos,
       CASE WHEN bare IS NOT NULL THEN 'bare' WHEN wrapped IS NOT NULL THEN 'object' ELSE 'invalid' END AS shape,
       coalesce(bare, wrapped) AS forecast
FROM (
    SELECT *, {json_number_sql("item", "$")} AS bare, {json_number_sql("item", "$.forecast")} AS wrapped
    FROM (SELECT request_id, unnest(items) AS item, unnest(range(len(items)))::INT AS pos FROM {CALLS}))"""

FINITE_FORECASTS = """
SELECT DISTINCT forecast_id, if(isfinite(prediction), prediction, NULL) AS forecast FROM stored_forecasts"""

CASE_BATCHES = """
SELECT model_name, batch_no, count(*)::INT AS n_records, min(case_id) AS first_case_id, max(case_id) AS last_case_id
FROM (SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY case_id) - 1) // 100 AS batch_no FROM check_cases)
GROUP BY ALL"""

ANSWERED_REQUESTS = f"""
SELECT request_id, len(records)::INT AS n_records, if(len(records) = 0, [], predictions) AS predictions
FROM {CALLS} LEFT JOIN (
    SELECT request_id, list(prediction ORDER BY pos) AS predictions
    FROM {score_sql(with_latest_version_sql("house_value", RECORDS))} GROUP BY ALL
) USING (request_id)"""
