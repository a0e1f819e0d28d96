"""DuckDB reference queries for the expected output of the release jobs."""

from tablecontext.plans.common_sql import (
    ENDPOINTS,
    FEATURES,
    FEATURE_LIST,
    IS_USABLE,
    LATEST_VERSIONS,
    RECORDS,
    VERSIONS,
    all_finite_sql,
    latest_version_sql,
    latest_forecasts_sql,
    latest_updates_sql,
    score_sql,
)
from tablecontext.plans.preparation_sql import MERGED_BLOCKS
from tablecontext.plans.quality_sql import IS_PLAUSIBLE

DEPLOYMENT_PLAN = f"""
SELECT model_name, coalesce(endpoint_name, replace(model_name, '_', '-') || '-endpoint') AS endpoint_name,
       latest_version, action,
       CASE WHEN deployed THEN latest_version WHEN action = 'wait' THEN pending_version ELSE served_version END
           AS served_version,
       if(deployed, 'Small', workload_size) AS workload_size, if(deployed, true, scale_to_zero) AS scale_to_zero
FROM (
    SELECT *, CASE WHEN latest_version IS NULL THEN 'no_version' WHEN endpoint_name IS NULL THEN 'create'
                   WHEN served_version = latest_version THEN 'skip' WHEN pending_version IS NOT NULL THEN 'wait'
                   ELSE 'update' END AS action,
           action IN ('create', 'update') AS deployed
    FROM {ENDPOINTS} FULL JOIN {LATEST_VERSIONS} USING (model_name))"""

_CASES_PER_ENDPOINT = f"""(
    SELECT check_cases.*, endpoint_name, served_version AS model_version
    FROM check_cases JOIN {ENDPOINTS} USING (model_name))"""

ENDPOINT_VALIDATION = f"""
SELECT endpoint_name, model_name, latest_version, ready_state = 'READY' AS is_ready, count(case_id) AS n_cases,
       count(prediction) AS n_answered, count(*) FILTER ({IS_PLAUSIBLE}) AS n_ok, n_cases - n_ok AS n_warn,
       latest_version IS NOT NULL AND is_ready AND count(*) FILTER ({all_finite_sql(*FEATURES)} AND prediction IS NULL) = 0
           AS passed
FROM {ENDPOINTS}
LEFT JOIN {LATEST_VERSIONS} USING (model_name)
LEFT JOIN {score_sql(_CASES_PER_ENDPOINT)} USING (model_name, endpoint_name)
GROUP BY endpoint_name, model_name, latest_version, ready_state"""

REPLAYED_CHANGES = f"""
WITH outdated AS (FROM {ENDPOINTS} JOIN {LATEST_VERSIONS} USING (model_name) WHERE served_version < latest_version),
traffic AS (FROM {RECORDS} JOIN outdated USING (endpoint_name))
SELECT endpoint_name, served_version, latest_version, count(change) AS n, avg(change) AS mean_change,
       max(change) AS max_change
FROM outdated LEFT JOIN (
    SELECT served.endpoint_name, abs(served.prediction - newest.prediction) AS change
    FROM {score_sql("(SELECT *, served_version AS model_version FROM traffic)")} served
    JOIN {score_sql("(SELECT *, latest_version AS model_version FROM traffic)")} newest USING (request_id, pos)
) USING (endpoint_name)
GROUP BY ALL"""

ROLLBACK_PLAN = f"""
WITH kept AS (FROM {latest_forecasts_sql("block_id", "model_name", "model_version")}),
serving AS (
    SELECT *, (SELECT max(model_version) FROM {VERSIONS} v
               WHERE v.model_name = e.model_name AND v.model_version < e.served_version) AS previous_version
    FROM {ENDPOINTS} e WHERE served_version IS NOT NULL),
misses AS (
    SELECT endpoint_name, s.prediction - medhouseval AS served_miss, p.prediction - medhouseval AS previous_miss
    FROM serving e
    JOIN kept s ON s.model_name = e.model_name AND s.model_version = e.served_version
    JOIN kept p ON p.model_name = e.model_name AND p.model_version = e.previous_version AND p.block_id = s.block_id
    JOIN block_groups b ON b.block_id = s.block_id
    WHERE {all_finite_sql("s.prediction", "p.prediction", "medhouseval")})
SELECT *, if(served_rmse - previous_rmse > 1e-9, 'rollback', 'keep') AS action,
       if(action = 'rollback', previous_version, served_version) AS final_version
FROM (
    SELECT endpoint_name, served_version, previous_version, count(served_miss) AS n,
           sqrt(avg(pow(served_miss, 2))) AS served_rmse, sqrt(avg(pow(previous_miss, 2))) AS previous_rmse
    FROM serving LEFT JOIN misses USING (endpoint_name) GROUP BY ALL)"""

_NEXT_VERSION = f"'house_value' AS model_name, {latest_version_sql('house_value')} + 1 AS model_version"
_MERGED_CONTEXT = f"""(
    SELECT *, {_NEXT_VERSION}, update_id AS example_id, NULL AS dwelling, NULL AS members
    FROM {latest_updates_sql()} WHERE {IS_USABLE} ORDER BY observed_at DESC, update_id DESC LIMIT 100)"""

REFRESHED_BLOCKS = f"""
SELECT block_id, model_version AS new_version,
       (SELECT count(*) FROM endpoints WHERE model_name = 'house_value' AND pending_version IS NULL) AS n_updated,
       if(block_id IN (SELECT block_id FROM stored_forecasts WHERE model_name = 'house_value'), 'update', 'create')
           AS action,
       prediction
FROM {score_sql(f"(SELECT block_id, {FEATURE_LIST}, {_NEXT_VERSION} FROM ({MERGED_BLOCKS}))", _MERGED_CONTEXT)}"""
