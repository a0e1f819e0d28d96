"""DuckDB reference queries for the multi-task jobs."""

_NON_FINITE_POSITIONS = "list_filter(range(len(features)), lambda i: NOT coalesce(isfinite(features[i + 1]), false))"
_TASK_ROWS = f"(SELECT *, len(features) AS width, {_NON_FINITE_POSITIONS} AS gaps FROM task_rows)"

TASK_SIGNATURES = f"""
SELECT task_id, n_rows, width::INT AS n_features, coalesce(n_conforming, 0) AS n_conforming,
       coalesce(n_optional, 0)::INT AS n_optional, output_type,
       coalesce(width BETWEEN 1 AND 500 AND output_type IN ('double', 'string'), false) AS supported
FROM (
    SELECT task_id, count(*) AS n_rows,
           CASE WHEN bool_or(isfinite(target_value)) AND count(target_class) > 0 THEN 'mixed'
                WHEN bool_or(isfinite(target_value)) THEN 'double'
                WHEN count(target_class) > 0 THEN 'string' ELSE 'none' END AS output_type
    FROM task_rows GROUP BY task_id
) LEFT JOIN (
    SELECT task_id, width, count(*) FILTER (len(gaps) = 0) AS n_conforming,
           list_unique(flatten(list(gaps))) AS n_optional
    FROM {_TASK_ROWS} WHERE features IS NOT NULL GROUP BY task_id, width
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, width DESC) = 1
) USING (task_id)"""

FEATURE_VALUES = """
SELECT task_id, pos, count(*) AS n_elements, coalesce(list(value) FILTER (isfinite(value)), []) AS finite_values
FROM (SELECT task_id, unnest(features) AS value, unnest(range(len(features))) AS pos FROM task_rows)
GROUP BY task_id, pos"""

UNLABELLED_ROW_PREDICTIONS = f"""
WITH well_formed AS (FROM {_TASK_ROWS} WHERE width BETWEEN 1 AND 500 AND len(gaps) = 0),
examples AS (
    SELECT *, if(min(value) OVER feature < max(value) OVER feature, var_pop(value) OVER feature, NULL) AS spread
    FROM (
        SELECT task_id, width, row_id AS example_id, target_value, unnest(features) AS value,
               unnest(range(width)) AS pos
        FROM (
            FROM well_formed WHERE isfinite(target_value)
            QUALIFY row_number() OVER (PARTITION BY task_id, width ORDER BY row_id DESC) <= 100))
    WINDOW feature AS (PARTITION BY task_id, width, pos)),
distances AS (
    SELECT row_id, example_id, target_value, coalesce(sum((own - value) * (own - value) / spread), 0) AS distance
    FROM (
        SELECT row_id, task_id, width, unnest(features) AS own, unnest(range(width)) AS pos
        FROM well_formed WHERE target_value IS NULL AND target_class IS NULL
    ) JOIN examples USING (task_id, width, pos)
    GROUP BY ALL)
SELECT row_id, task_id, count(weight)::INT AS n_context, sum(weight * example_value) / sum(weight) AS prediction
FROM task_rows LEFT JOIN (
    SELECT row_id, target_value AS example_value,
           exp(-2 * (distance - min(distance) OVER (PARTITION BY row_id))) AS weight
    FROM distances
) USING (row_id)
WHERE target_value IS NULL AND target_class IS NULL
GROUP BY ALL"""
