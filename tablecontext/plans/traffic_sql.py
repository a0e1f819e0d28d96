"""DuckDB reference queries for the serving log jobs."""

from tablecontext.plans.common_sql import (
    CALLS,
    CONTEXT_STATISTICS,
    ENDPOINTS,
    FEATURE_LIST,
    RECORDS,
    json_number_sql,
)

RESPONSE_COUNTS = f"""
SELECT request_id, endpoint_name, len(records)::INT AS n_records, len(items)::INT AS n_predictions,
       CASE WHEN n_records IS NULL THEN 'bad_request' WHEN n_predictions IS NULL THEN 'bad_response'
            WHEN n_predictions < n_records THEN 'too_few' WHEN n_predictions > n_records THEN 'too_many'
            ELSE 'ok' END AS verdict
FROM {CALLS} WHERE status_code = 200"""

AUDIT_TRAIL = f"""
SELECT request_id, pos, caller_id, endpoint_name, requested_at, {FEATURE_LIST},
       coalesce({json_number_sql("item", "$")}, {json_number_sql("item", "$.forecast")}) AS forecast
FROM {RECORDS}"""

MONTHLY_USAGE = f"""
SELECT caller_id, model_name, date_trunc('month', requested_at)::DATE AS month_start, count(*) AS n_calls,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_failed, count(*) FILTER (len(records) = 1) AS n_single,
       coalesce(sum(len(records)), 0)::BIGINT AS n_records, min(requested_at) AS first_call_at,
       max(requested_at) AS last_call_at
FROM {CALLS} LEFT JOIN endpoints USING (endpoint_name) GROUP BY ALL"""

_ALL_PERIODS = f"""(
    SELECT endpoint_name, min(requested_at) AS started_at, max(requested_at) + INTERVAL 30 MINUTE AS ended_at,
           count(*) AS n_requests, count(*) FILTER (latency_ms >= 30000) AS n_cold
    FROM (
        SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY endpoint_name ORDER BY requested_at) AS period_no
        FROM (
            SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY endpoint_name ORDER BY requested_at)
                          + INTERVAL 30 MINUTE AS follows_gap
            FROM {CALLS}))
    GROUP BY endpoint_name, period_no)"""

WARM_PERIODS = f"""
SELECT *, date_diff('microsecond', started_at, ended_at) / 3.6e9 * 0.07 AS small_cost
FROM {_ALL_PERIODS} SEMI JOIN (FROM endpoints WHERE scale_to_zero) USING (endpoint_name)"""

MONTHLY_COSTS = f"""
WITH covered AS (
    SELECT min(requested_at)::DATE::TIMESTAMP AS since, (max(requested_at)::DATE + 1)::TIMESTAMP AS until
    FROM serving_log),
months AS (
    SELECT first::DATE AS month_start, greatest(first, since) AS since, least(first + INTERVAL 1 MONTH, until) AS until
    FROM (SELECT *, unnest(range(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS first FROM covered))
SELECT * EXCLUDE (price, hours), warm_hours * price AS scale_to_zero_cost, hours * price AS always_warm_cost
FROM (
    SELECT e.endpoint_name, month_start, count(*) FILTER (started_at >= since) AS n_starts,
           coalesce(sum(date_diff('microsecond', greatest(started_at, since), least(ended_at, until)))
                    FILTER (started_at IS NOT NULL), 0) / 3.6e9 AS warm_hours,
           workload_size, date_diff('hour', since, until) AS hours,
           0.07::DOUBLE * CASE workload_size WHEN 'Small' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Large' THEN 4 END AS price
    FROM (FROM endpoints, months) e
    LEFT JOIN {_ALL_PERIODS} p ON p.endpoint_name = e.endpoint_name AND started_at < until AND ended_at > since
    GROUP BY ALL)"""

PEAK_LOADS = """
WITH flights AS (
    SELECT DISTINCT request_id, endpoint_name, requested_at, requested_at + to_milliseconds(latency_ms) AS ended_at
    FROM serving_log WHERE latency_ms > 0),
by_day AS (
    SELECT request_id, endpoint_name, day::DATE AS load_day, greatest(requested_at, day) AS since,
           least(ended_at, day + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest(range(requested_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS day FROM flights)),
compared AS (
    SELECT a.*, count(*) FILTER (b.since <= a.since AND a.since < b.until) AS in_flight,
           max(b.until) FILTER ((b.since, b.request_id) < (a.since, a.request_id)) AS busy_until
    FROM by_day a JOIN by_day b USING (endpoint_name, load_day) GROUP BY ALL)
SELECT endpoint_name, load_day, count(*) AS n_requests, max(in_flight) AS peak_in_flight,
       first(since ORDER BY in_flight DESC, since) AS peak_at,
       sum(greatest(date_diff('microsecond', greatest(since, busy_until), until), 0)) / 1e6 AS busy_seconds
FROM compared GROUP BY ALL"""

DAILY_ACTIVITY = """
WITH events AS (
    SELECT model_name, created_at::DATE AS activity_day, 'version' AS kind, NULL AS caller_id, NULL AS served
    FROM model_versions
    UNION ALL
    SELECT model_name, logged_at::DATE, 'run', NULL, NULL FROM run_entries
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, entry_id) = 1
    UNION ALL
    SELECT model_name, requested_at::DATE, 'call', caller_id, model_version::INT
    FROM (SELECT DISTINCT * FROM serving_log) LEFT JOIN endpoints USING (endpoint_name))
SELECT model_name, activity_day, count(*) FILTER (kind = 'version') AS n_registered,
       count(*) FILTER (kind = 'run') AS n_runs, count(*) FILTER (kind = 'call') AS n_calls,
       count(DISTINCT caller_id) AS n_callers, latest_version, count(*) FILTER (served < latest_version) AS n_outdated
FROM (
    SELECT *, (SELECT max(v.model_version::INT) FROM model_versions v
               WHERE v.model_name = e.model_name AND v.created_at::DATE <= e.activity_day) AS latest_version
    FROM events e)
GROUP BY ALL"""

WEEKLY_DRIFT = f"""
SELECT endpoint_name, week_start, feature, n, live_mean, mean_value AS context_mean,
       (live_mean - mean_value) / nullif(scale, 0) AS shift
FROM (
    SELECT endpoint_name, date_trunc('week', requested_at)::DATE AS week_start, feature, count(*) AS n,
           avg(value) AS live_mean
    FROM {RECORDS} UNPIVOT (value FOR feature IN ({FEATURE_LIST})) WHERE isfinite(value) GROUP BY ALL)
JOIN (SELECT *, served_version AS model_version FROM {ENDPOINTS}) USING (endpoint_name)
JOIN {CONTEXT_STATISTICS} USING (model_name, model_version, feature)"""

LATENCIES_BY_SETTING = f"""
SELECT coalesce(n_context, 0) AS context_size, n_estimators,
       CASE WHEN len(records) = 1 THEN '1' WHEN len(records) < 100 THEN '2-99' ELSE '100+' END AS batch_size,
       list(latency_ms) AS latencies
FROM {CALLS} JOIN (SELECT DISTINCT request_id, model_version FROM serving_log) USING (request_id)
JOIN endpoints USING (endpoint_name) JOIN model_versions USING (model_name, model_version)
LEFT JOIN (
    SELECT model_name, model_version, count(*) AS n_context FROM model_contexts GROUP BY ALL
) USING (model_name, model_version)
WHERE status_code = 200 AND latency_ms IS NOT NULL AND len(records) > 0 GROUP BY ALL"""

EXACT_DISTINCT_TRAFFIC = """
SELECT endpoint_name, period, count(DISTINCT request_id) AS n_requests, count(DISTINCT caller_id) AS n_callers,
       count(DISTINCT request_body) AS n_bodies
FROM (SELECT *, unnest([strftime(requested_at, '%Y-%m-%d'), 'all']) AS period FROM serving_log) GROUP BY ALL"""
