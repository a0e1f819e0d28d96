"""DuckDB reference queries for the expected output of the preparation jobs."""

from tablecontext.plans.common_sql import (
    FEATURE_LIST,
    FEATURES,
    IS_USABLE,
    format_per_feature,
    all_finite_sql,
    latest_updates_sql,
)

LABELLED_BLOCKS = f"""
SELECT block_id, {FEATURE_LIST}, medhouseval, {all_finite_sql(*FEATURES)} AS can_score, {IS_USABLE} AS can_teach
FROM block_groups"""

ROOMS_AND_INCOME = "SELECT block_id, averooms, medinc, medhouseval FROM block_groups"

PACKED_FEATURES = f"SELECT block_id, struct_pack({format_per_feature('{key} := {f}')}) AS payload FROM block_groups"

_CELL_ERROR_TEMPLATE = r"""
    CASE WHEN coalesce(trim({f}, ' '), '') = '' THEN 'null'
         WHEN regexp_full_match(trim({f}, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN if(isfinite(try_cast(trim({f}, ' ') AS DOUBLE)), NULL, 'not_finite')
         WHEN regexp_full_match(trim({f}, ' '), '(?i)[+-]?(nan|inf|infinity)') THEN 'not_finite'
         ELSE 'not_numeric' END || ':{f}' AS fault_{f}"""

CONFORMED_UPLOADS = f"""
SELECT row_id, {format_per_feature("if(fault_{f} IS NULL, try_cast({f} AS DOUBLE), NULL) AS {f}")},
       coalesce({format_per_feature("fault_{f}")}) AS reject_reason
FROM (SELECT *, {format_per_feature(_CELL_ERROR_TEMPLATE)} FROM upload_rows)"""

MERGED_BLOCKS = f"""
SELECT block_id, if(block_id IN (SELECT block_id FROM block_groups), 'update', 'insert') AS action,
       update_id, district_id, {FEATURE_LIST}, medhouseval
FROM {latest_updates_sql()}
UNION ALL
SELECT block_id, 'keep', NULL, district_id, {FEATURE_LIST}, medhouseval
FROM block_groups ANTI JOIN block_updates USING (block_id)"""
