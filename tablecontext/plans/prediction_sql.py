"""DuckDB reference queries for the prediction jobs."""

from tablecontext.plans.common_sql import (
    CONTEXTS,
    FEATURE_LIST,
    FEATURES,
    USABLE_BLOCKS,
    VERSIONS,
    format_per_feature,
    all_finite_sql,
    with_latest_version_sql,
    latest_version_sql,
    latest_forecasts_sql,
    latest_updates_sql,
    score_sql,
    kernel_weights_sql,
)
from tablecontext.plans.preparation_sql import CONFORMED_UPLOADS

SCORED_BLOCKS = score_sql(with_latest_version_sql("house_value", "block_groups"))

HOUSE_VALUES = f"SELECT block_id, model_version, prediction FROM {SCORED_BLOCKS}"

MEMBER_PREDICTIONS = f"""(
    SELECT {FEATURE_LIST}, member, sum(weight * example_value) / sum(weight) AS prediction
    FROM (
        SELECT *, exp(-2 * (distance - min(distance) OVER (PARTITION BY {FEATURE_LIST}, member))) AS weight
        FROM (
            SELECT {FEATURE_LIST}, distance, example_value, unnest(members) AS member
            FROM {kernel_weights_sql(with_latest_version_sql("house_value_bagged", "block_groups"))}))
    GROUP BY ALL)"""

ENSEMBLE_VALUES = f"""
SELECT block_id,
       (SELECT count(DISTINCT member)::INT FROM (
            SELECT unnest(members) AS member FROM {CONTEXTS}
            WHERE model_name = 'house_value_bagged' AND model_version = {latest_version_sql("house_value_bagged")})) AS n_members,
       avg(prediction) AS prediction, min(prediction) AS lowest, max(prediction) AS highest
FROM block_groups LEFT JOIN {MEMBER_PREDICTIONS} USING ({FEATURE_LIST})
GROUP BY block_id"""

DWELLING_CLASSES = f"""
SELECT block_id, predicted_class, probability
FROM block_groups LEFT JOIN (
    SELECT {FEATURE_LIST}, example_class AS predicted_class,
           total / sum(total) OVER (PARTITION BY {FEATURE_LIST}) AS probability
    FROM (
        SELECT {FEATURE_LIST}, example_class, sum(weight) AS total
        FROM {kernel_weights_sql(with_latest_version_sql("dwelling_type", "block_groups"))} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY {FEATURE_LIST} ORDER BY total DESC, example_class) = 1
) USING ({FEATURE_LIST})"""

NEAREST_EXAMPLES = f"""
SELECT block_id, row_number() OVER (PARTITION BY block_id ORDER BY distance, example_id)::INT AS place,
       example_id, distance, example_value
FROM block_groups JOIN {kernel_weights_sql(with_latest_version_sql("house_value", "block_groups"))} USING ({FEATURE_LIST})
QUALIFY place <= 3"""

NEAREST_LABELLED_BLOCKS = f"""
SELECT block_id, row_number() OVER (PARTITION BY block_id ORDER BY distance, neighbour_id)::INT AS place,
       neighbour_id, distance, neighbour_value
FROM (
    SELECT q.block_id, c.block_id AS neighbour_id, c.medhouseval AS neighbour_value,
           {format_per_feature("coalesce((q.{f} - c.{f}) * (q.{f} - c.{f}) / c.var_{f}, 0)", " + ")} AS distance
    FROM (SELECT * FROM block_groups WHERE {all_finite_sql(*FEATURES)} AND NOT {all_finite_sql("medhouseval")}) q,
         (SELECT *, {format_per_feature("if(min({f}) OVER () < max({f}) OVER (), var_pop({f}) OVER (), NULL) AS var_{f}")}
          FROM {USABLE_BLOCKS}) c)
QUALIFY place <= 50"""

LINEAR_VALUES = f"""
SELECT block_id, model_version,
       if(len(weights) = len(inputs) AND list_count(terms) = len(terms) AND isfinite(intercept + list_sum(terms)),
          intercept + list_sum(terms), NULL) AS prediction
FROM (
    SELECT *, list_transform(list_zip(inputs, weights), lambda pair: pair[1] * pair[2]) AS terms
    FROM (
        SELECT *, list_transform(signature, lambda input: CASE input.feature
            {format_per_feature("WHEN '{f}' THEN {f}", " ")} WHEN 'avebedrms' THEN avebedrms
            WHEN 'population' THEN population WHEN 'latitude' THEN latitude ELSE longitude END) AS inputs
        FROM {with_latest_version_sql("house_value_linear", "block_groups")} JOIN {VERSIONS} USING (model_name, model_version)))"""

UPLOAD_FORECASTS = f"""
SELECT row_id, file_name, model_version, prediction
FROM {score_sql(with_latest_version_sql("house_value", f"({CONFORMED_UPLOADS})"))} JOIN upload_rows USING (row_id)
WHERE reject_reason IS NULL"""

REFRESHED_FORECASTS = f"""
SELECT block_id,
       CASE WHEN kept.forecast_id IS NOT NULL THEN 'skip'
            WHEN block_id IN (SELECT block_id FROM stored_forecasts WHERE model_name = 'house_value') THEN 'update'
            ELSE 'create' END AS action,
       model_version, if(kept.forecast_id IS NULL, fresh.prediction, kept.prediction) AS prediction
FROM {SCORED_BLOCKS} fresh
LEFT JOIN {latest_forecasts_sql("block_id", "model_name", "model_version")} kept
    USING (block_id, model_name, model_version)"""

CHANGED_BLOCK_FORECASTS = f"""
SELECT block_id, update_id, last_scored_at, prediction
FROM {score_sql(with_latest_version_sql("house_value", latest_updates_sql()))} LEFT JOIN (
    SELECT block_id, model_name, max(scored_at) AS last_scored_at FROM stored_forecasts GROUP BY ALL
) USING (block_id, model_name)
WHERE last_scored_at IS NULL OR last_scored_at < received_at"""
