"""DuckDB reference queries for the experiments that do not use random sampling."""

from tablecontext.plans.common_sql import IS_USABLE, score_sql

# Use the swap timestamp as the model version.
_UPDATES = f"(SELECT DISTINCT * FROM block_updates WHERE {IS_USABLE})"
_SCHEDULED_UPDATES = f"""(
    SELECT *, '' AS model_name, date_trunc(unit, received_at) AS model_version
    FROM {_UPDATES}, (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month')) AS s(schedule, unit))"""

SWAP_BACKTEST = f"""
WITH known AS (
    SELECT *, update_id AS example_id, NULL AS dwelling, NULL AS members
    FROM (SELECT DISTINCT model_name, model_version FROM {_SCHEDULED_UPDATES}) JOIN {_UPDATES} ON received_at < model_version
    QUALIFY row_number() OVER (PARTITION BY model_version, block_id ORDER BY observed_at DESC, update_id DESC) = 1),
contexts AS (
    FROM known QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY observed_at DESC, update_id DESC) <= 100)
SELECT schedule, received_at::DATE AS received_day, n_context, count(*) AS n,
       sqrt(avg(pow(prediction - medhouseval, 2))) AS rmse
FROM {score_sql(_SCHEDULED_UPDATES, "contexts")}
JOIN (SELECT model_version, count(*)::INT AS n_context FROM contexts GROUP BY ALL) USING (model_version)
GROUP BY ALL"""
