"""DuckDB reference queries for the expected output of the quality jobs."""

from tablecontext.plans.common_sql import (
    CONTEXT_STATISTICS,
    FEATURE_LIST,
    VERSIONS,
    all_finite_sql,
    latest_forecasts_sql,
)
from tablecontext.plans.prediction_sql import DWELLING_CLASSES

_IS_FINITE_PAIR = all_finite_sql("medhouseval", "prediction")
IS_PLAUSIBLE = "coalesce(prediction BETWEEN lo AND hi AND NOT (isnan(lo) OR isnan(prediction) OR isnan(hi)), false)"

ALIGNED_PREDICTIONS = f"""
SELECT block_id, medhouseval, forecast_id, model_version, prediction,
       if({_IS_FINITE_PAIR}, medhouseval - prediction, NULL) AS residual
FROM block_groups
LEFT JOIN (FROM {latest_forecasts_sql("block_id", "model_name")} WHERE model_name = 'house_value') USING (block_id)"""

VERSION_ERRORS = f"""
SELECT model_name, model_version, if({_IS_FINITE_PAIR}, medhouseval, NULL) AS truth, truth - prediction AS miss
FROM {latest_forecasts_sql("block_id", "model_name", "model_version")} LEFT JOIN block_groups USING (block_id)"""

VERSION_RMSE = f"""
SELECT model_name, model_version, count(miss) AS n, count(*) - count(miss) AS n_skipped, sqrt(avg(miss * miss)) AS rmse
FROM ({VERSION_ERRORS}) GROUP BY ALL"""

VERSION_R2 = f"""
SELECT model_name, model_version, count(miss) AS n,
       if(min(truth) < max(truth), 1 - avg(miss * miss) / var_pop(truth), NULL) AS r2
FROM ({VERSION_ERRORS}) GROUP BY ALL"""

ABSOLUTE_ERRORS_BY_VERSION = f"""
SELECT model_name, model_version, list(abs(miss)) AS errors
FROM ({VERSION_ERRORS}) WHERE miss IS NOT NULL GROUP BY ALL"""

LARGEST_RESIDUALS = f"""
SELECT block_id, district_id,
       row_number() OVER (PARTITION BY district_id ORDER BY abs(residual) DESC, block_id)::INT AS place,
       aligned.medhouseval, prediction, abs(residual) AS abs_error
FROM ({ALIGNED_PREDICTIONS}) aligned JOIN block_groups USING (block_id)
WHERE residual IS NOT NULL QUALIFY place <= 10"""

CASE_STATUSES = f"""
SELECT case_id, prediction, if({IS_PLAUSIBLE}, 'OK', 'WARN') AS status
FROM check_cases LEFT JOIN {latest_forecasts_sql("block_id", "model_name")} USING (block_id, model_name)"""

VERSION_CARDINALITIES = """
SELECT *, greatest(n_missing, n_extra, n_duplicate) = 0 AS passed
FROM (
    SELECT model_name, model_version::INT AS model_version, (SELECT count(*) FROM block_groups) AS n_input,
           count(*) AS n_rows,
           (SELECT count(*) FROM block_groups) - count(DISTINCT block_id) FILTER (is_known) AS n_missing,
           count(DISTINCT block_id) FILTER (NOT is_known) AS n_extra,
           count(DISTINCT block_id) FILTER (copies > 1) AS n_duplicate
    FROM (
        SELECT *, block_id IN (SELECT block_id FROM block_groups) AS is_known,
               count(*) OVER (PARTITION BY model_name, model_version, block_id) AS copies
        FROM stored_forecasts)
    GROUP BY model_name, model_version)"""

CLASS_CONFUSION = f"""
SELECT *, n / sum(n) OVER (PARTITION BY actual_class) AS share_of_actual,
       n / sum(n) OVER (PARTITION BY predicted_class) AS share_of_predicted
FROM (
    SELECT dwelling AS actual_class, predicted_class, count(*) AS n
    FROM ({DWELLING_CLASSES}) JOIN block_groups USING (block_id)
    WHERE dwelling IS NOT NULL AND predicted_class IS NOT NULL GROUP BY ALL)"""

CONTEXT_COVERAGE = f"""
SELECT *, (n_below + n_above) / nullif(n, 0) AS share_outside
FROM (
    SELECT model_name, model_version, feature, context_min, context_max, count(value) AS n,
           count(*) FILTER (value < context_min) AS n_below, count(*) FILTER (value > context_max) AS n_above
    FROM {CONTEXT_STATISTICS} SEMI JOIN {VERSIONS} USING (model_name, model_version)
    LEFT JOIN (FROM block_groups UNPIVOT (value FOR feature IN ({FEATURE_LIST})) WHERE isfinite(value)) USING (feature)
    GROUP BY ALL)"""
