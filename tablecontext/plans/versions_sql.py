"""DuckDB reference queries for the model version jobs."""

from tablecontext.plans.common_sql import (
    CONTEXT_STATISTICS,
    CONTEXTS,
    ENDPOINTS,
    FEATURE_LIST,
    IS_USABLE,
    LATEST_VERSIONS,
    USABLE_BLOCKS,
    VERSIONS,
    with_latest_version_sql,
    latest_version_sql,
    latest_updates_sql,
    score_sql,
)

_RANKED_UPDATES = f"""(
    SELECT *, row_number() OVER (ORDER BY observed_at DESC, update_id DESC) AS age FROM {latest_updates_sql(IS_USABLE)})"""

LATEST_CONTEXT = f"""
SELECT update_id, {latest_version_sql("house_value")} + 1 AS model_version, block_id, {FEATURE_LIST}, medhouseval,
       age <= 3 AS in_example
FROM {_RANKED_UPDATES} WHERE age <= 100"""

_NAMED_VERSIONS = f"""(
    SELECT DISTINCT block_id, model_name, model_version::INT AS model_version, {FEATURE_LIST}
    FROM stored_forecasts JOIN block_groups USING (block_id))"""

PREDICTIONS_OF_NAMED_VERSIONS = f"""
SELECT block_id, model_name, model_version, flavor IS NOT NULL AS is_registered,
       if(is_registered, prediction, NULL) AS prediction
FROM {score_sql(_NAMED_VERSIONS)} LEFT JOIN {VERSIONS} USING (model_name, model_version)"""

CONTEXT_SCALES = f"""
SELECT * EXCLUDE (context_min, context_max)
FROM {CONTEXT_STATISTICS} SEMI JOIN {VERSIONS} USING (model_name, model_version)"""

_HOLDOUT_UPDATES = with_latest_version_sql(
    "house_value", f"(FROM {_RANKED_UPDATES} WHERE age > 100)"
)
_EXAMPLE_COLUMNS = "update_id AS example_id, NULL AS dwelling, NULL AS members"
_CANDIDATE_CONTEXT = with_latest_version_sql(
    "house_value",
    f"(SELECT *, {_EXAMPLE_COLUMNS} FROM {_RANKED_UPDATES} WHERE age <= 100)",
)

CONTEXT_COMPARISON = f"""
WITH errors AS (
    SELECT contender, count(*) AS n, sqrt(avg(pow(prediction - medhouseval, 2))) AS rmse
    FROM (
        SELECT 'current' AS contender, * FROM {score_sql(_HOLDOUT_UPDATES)}
        UNION ALL SELECT 'candidate', * FROM {score_sql(_HOLDOUT_UPDATES, _CANDIDATE_CONTEXT)})
    GROUP BY ALL),
winner AS (SELECT contender FROM errors ORDER BY rmse NULLS LAST, contender DESC LIMIT 1)
SELECT *, contender = (FROM winner) AS chosen,
       {latest_version_sql("house_value")} + ((FROM winner) = 'candidate')::INT AS final_version
FROM errors"""


def _pivot_entry_sql(column: str, kind: str, key: str) -> str:
    return f"any_value({column}) FILTER (wins AND kind = '{kind}' AND entry_key = '{key}') AS {key}"


_PARSED_COUNT = (
    "if(regexp_full_match(text_value, '[0-9]{1,9}'), try_cast(text_value AS INT), NULL)"
)

RUNS = f"""
SELECT run_id, last(run_name ORDER BY logged_at, entry_id) AS run_name, min(logged_at) AS started_at,
       count(*) AS n_entries,
       {", ".join(_pivot_entry_sql("metric_value", "metric", key) for key in ("rmse", "r2"))},
       {", ".join(_pivot_entry_sql(_PARSED_COUNT, "param", key) for key in ("context_samples", "n_features"))},
       {", ".join(_pivot_entry_sql("text_value", "param", key) for key in ("model_source", "model_type", "architecture"))},
       last(text_value ORDER BY logged_at, entry_id) FILTER (kind = 'config') AS config
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY run_id, kind, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1 AS wins
    FROM (SELECT DISTINCT * FROM run_entries))
GROUP BY run_id"""

LATEST_VERSION_COVERAGE = f"""
SELECT model_name, latest_version,
       count(DISTINCT block_id) FILTER (model_version::INT = latest_version) AS n_current,
       count(DISTINCT block_id) - n_current AS n_stale,
       (SELECT count(*) FROM block_groups) - count(DISTINCT block_id) AS n_unscored
FROM {LATEST_VERSIONS} LEFT JOIN (FROM stored_forecasts SEMI JOIN block_groups USING (block_id)) USING (model_name)
GROUP BY model_name, latest_version"""

_HOLDOUT_PER_VERSION = f"""(
    FROM {USABLE_BLOCKS}, (
        SELECT model_name, model_version, count(*) AS n_context
        FROM {CONTEXTS} SEMI JOIN {VERSIONS} USING (model_name, model_version)
        WHERE model_name = 'house_value' GROUP BY ALL))"""

VERSION_COMPARISON = f"""
SELECT *, coalesce(rmse > lag(rmse) OVER (ORDER BY model_version), false) AS degraded,
       row_number() OVER (ORDER BY rmse, model_version DESC) = 1 AS is_best
FROM (
    SELECT model_version, n_context, count(*) AS n, sqrt(avg(pow(prediction - medhouseval, 2))) AS rmse,
           if(min(medhouseval) < max(medhouseval), 1 - rmse * rmse / var_pop(medhouseval), NULL) AS r2
    FROM {score_sql(_HOLDOUT_PER_VERSION)} GROUP BY model_version, n_context)"""

SIGNATURE_CHANGES = f"""
WITH steps AS (
    SELECT model_name, model_version, signature, lag(model_version) OVER earlier AS previous_version,
           lag(signature) OVER earlier AS previous_signature
    FROM {VERSIONS} WINDOW earlier AS (PARTITION BY model_name ORDER BY model_version)
    QUALIFY previous_version IS NOT NULL)
SELECT model_name, model_version, feature, previous_version,
       CASE WHEN old_pos IS NULL THEN 'added' WHEN new_pos IS NULL THEN 'removed'
            WHEN old_type <> new_type THEN 'retyped' WHEN old_pos <> new_pos THEN 'moved' END AS change_kind,
       old_pos, new_pos, old_type, new_type
FROM (
    SELECT model_name, model_version, previous_version, unnest(previous_signature).feature AS feature,
           unnest(previous_signature).dtype AS old_type, unnest(range(len(previous_signature)))::INT AS old_pos
    FROM steps
) FULL JOIN (
    SELECT model_name, model_version, previous_version, unnest(signature).feature AS feature,
           unnest(signature).dtype AS new_type, unnest(range(len(signature)))::INT AS new_pos
    FROM steps
) USING (model_name, model_version, previous_version, feature)
WHERE change_kind IS NOT NULL"""

VERSION_LINEAGE = f"""
SELECT model_name, model_version, coalesce(n_context, 0) AS n_context, coalesce(n_runs, 0) AS n_runs, first_run_id,
       coalesce(n_endpoints, 0) AS n_endpoints, coalesce(n_blocks, 0) AS n_blocks,
       coalesce(n_requests, 0) AS n_requests, last_requested_at
FROM {VERSIONS}
LEFT JOIN (
    SELECT model_name, model_version, count(*) AS n_context FROM {CONTEXTS} GROUP BY ALL
) USING (model_name, model_version)
LEFT JOIN (
    SELECT model_name, model_version::INT AS model_version, count(DISTINCT run_id) AS n_runs,
           first(run_id ORDER BY logged_at, entry_id) AS first_run_id
    FROM run_entries GROUP BY ALL
) USING (model_name, model_version)
LEFT JOIN (
    SELECT model_name, served_version AS model_version, count(*) AS n_endpoints FROM {ENDPOINTS} GROUP BY ALL
) USING (model_name, model_version)
LEFT JOIN (
    SELECT model_name, model_version::INT AS model_version, count(DISTINCT block_id) AS n_blocks
    FROM stored_forecasts GROUP BY ALL
) USING (model_name, model_version)
LEFT JOIN (
    SELECT model_name, model_version::INT AS model_version, count(DISTINCT request_id) AS n_requests,
           max(requested_at) AS last_requested_at
    FROM serving_log JOIN endpoints USING (endpoint_name) GROUP BY ALL
) USING (model_name, model_version)"""
