"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from tablecontext.plans.common_sql import (
    CALLS,
    ENDPOINTS,
    FEATURE_LIST,
    IS_USABLE,
    RECORDS,
    VERSIONS,
    all_finite_sql,
    with_latest_version_sql,
    latest_updates_sql,
    score_sql,
)

SCORED_UPDATES = f"""
SELECT update_id, block_id, model_version, prediction FROM {score_sql(with_latest_version_sql("house_value", "block_updates"))}"""

_UPDATES_WITH_VERSION = f"""(
    SELECT DISTINCT *, 'house_value' AS model_name,
           (SELECT max(v.model_version) FROM {VERSIONS} v
            WHERE v.model_name = 'house_value' AND v.created_at <= received_at) AS model_version
    FROM block_updates)"""

PREDICTIONS_BY_ARRIVAL = f"SELECT update_id, block_id, model_version, prediction FROM {score_sql(_UPDATES_WITH_VERSION)}"

LIVE_FORECASTS = f"""
SELECT block_id, update_id, observed_at, prediction FROM {score_sql(with_latest_version_sql("house_value", latest_updates_sql()))}"""

_SERVED_RECORDS = f"""(
    SELECT *, served_version AS model_version FROM {RECORDS} JOIN {ENDPOINTS} USING (endpoint_name)
    WHERE ready_state = 'READY' AND served_version IS NOT NULL)"""

SERVED_ANSWERS = f"SELECT request_id, pos, model_name, served_version, prediction FROM {score_sql(_SERVED_RECORDS)}"

DAILY_LABEL_ERRORS = f"""
SELECT model_name, model_version::INT AS model_version, observed_at::DATE AS observed_day, count(*) AS n,
       sqrt(avg(pow(prediction - medhouseval, 2))) AS rmse, avg(abs(prediction - medhouseval)) AS mae
FROM (SELECT DISTINCT * FROM stored_forecasts) JOIN (SELECT DISTINCT * FROM block_updates) USING (block_id)
WHERE {all_finite_sql("prediction", "medhouseval")} AND observed_at >= scored_at AND observed_at < scored_at + INTERVAL 7 DAY
GROUP BY ALL"""

HOURLY_HEALTH = f"""
SELECT endpoint_name, date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_failed, count(*) FILTER (latency_ms >= 30000) AS n_cold,
       avg(latency_ms) FILTER (status_code = 200 AND latency_ms < 30000) AS mean_warm_ms
FROM {CALLS} GROUP BY ALL"""

DISTRICT_CONTEXTS = f"""
SELECT district_id,
       (row_number() OVER (PARTITION BY district_id ORDER BY observed_at DESC, update_id DESC) - 1)::INT AS pos,
       update_id, block_id, observed_at, {FEATURE_LIST}, medhouseval
FROM {latest_updates_sql(f"{IS_USABLE} AND district_id IS NOT NULL", "district_id, block_id")}
QUALIFY pos < 100"""
