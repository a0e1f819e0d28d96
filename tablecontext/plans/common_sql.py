"""Shared SQL fragments for the DuckDB reference queries, which favour clarity over performance."""

FEATURES = ("medinc", "houseage", "averooms", "aveoccup")
JSON_KEYS = ("MedInc", "HouseAge", "AveRooms", "AveOccup")
FEATURE_LIST = ", ".join(FEATURES)


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format the template for each feature and join the results; ``{f}`` is the column and ``{key}`` the JSON key."""
    return separator.join(
        template.format(f=name, key=key) for name, key in zip(FEATURES, JSON_KEYS)
    )


def all_finite_sql(*expressions: str) -> str:
    return (
        f"coalesce({' AND '.join(f'isfinite({expr})' for expr in expressions)}, false)"
    )


def latest_version_sql(model_name: str) -> str:
    return f"(SELECT max(model_version::INT) FROM model_versions WHERE model_name = '{model_name}')"


def with_latest_version_sql(model_name: str, relation: str) -> str:
    """Build a subquery that adds the model's name and latest version to each row of ``relation``."""
    return f"(SELECT *, '{model_name}' AS model_name, {latest_version_sql(model_name)} AS model_version FROM {relation})"


def latest_forecasts_sql(*partition_by: str) -> str:
    return f"""(
        SELECT * REPLACE (model_version::INT AS model_version) FROM stored_forecasts
        QUALIFY row_number() OVER (PARTITION BY {", ".join(partition_by)} ORDER BY scored_at DESC, forecast_id DESC) = 1)"""


def latest_updates_sql(condition: str = "true", partition_by: str = "block_id") -> str:
    return f"""(
        SELECT * FROM block_updates WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY observed_at DESC, update_id DESC) = 1)"""


IS_USABLE = all_finite_sql(*FEATURES, "medhouseval")
USABLE_BLOCKS = f"(SELECT * FROM block_groups WHERE {IS_USABLE})"
VERSIONS = (
    "(SELECT * REPLACE (model_version::INT AS model_version) FROM model_versions)"
)
CONTEXTS = (
    "(SELECT * REPLACE (model_version::INT AS model_version) FROM model_contexts)"
)
LATEST_VERSIONS = f"(SELECT model_name, max(model_version) AS latest_version FROM {VERSIONS} GROUP BY ALL)"
ENDPOINTS = """(
    SELECT * REPLACE (served_version::INT AS served_version, pending_version::INT AS pending_version)
    FROM endpoints)"""

CONTEXT_STATISTICS = f"""(
    SELECT model_name, model_version, feature, count(*) AS n_context, avg(value) AS mean_value,
           if(min(value) = max(value), 0, stddev_pop(value)) AS scale, min(value) = max(value) AS is_constant,
           min(value) AS context_min, max(value) AS context_max
    FROM {CONTEXTS} UNPIVOT (value FOR feature IN ({FEATURE_LIST}))
    GROUP BY ALL)"""


def kernel_weights_sql(inputs: str, contexts: str = CONTEXTS) -> str:
    """Build a subquery of distances and kernel weights between distinct finite inputs and their version's examples."""
    return f"""(
        SELECT *, exp(-2 * (distance - min(distance) OVER (PARTITION BY model_name, model_version, {FEATURE_LIST})))
                  AS weight
        FROM (
            SELECT i.*, c.example_id, c.medhouseval AS example_value, c.dwelling AS example_class, c.members,
                   {format_per_feature("coalesce((i.{f} - c.{f}) * (i.{f} - c.{f}) / c.var_{f}, 0)", " + ")} AS distance
            FROM (SELECT DISTINCT model_name, model_version, {FEATURE_LIST} FROM {inputs} WHERE {all_finite_sql(*FEATURES)}) i
            JOIN (
                SELECT *, {format_per_feature("if(min({f}) OVER v < max({f}) OVER v, var_pop({f}) OVER v, NULL) AS var_{f}")}
                FROM {contexts} WINDOW v AS (PARTITION BY model_name, model_version)
            ) c USING (model_name, model_version)))"""


def score_sql(inputs: str, contexts: str = CONTEXTS) -> str:
    """Build a subquery that adds a ``prediction`` to each input row, using that row's model version."""
    return f"""(
        WITH to_score AS (FROM {inputs})
        SELECT to_score.*, prediction
        FROM to_score LEFT JOIN (
            SELECT model_name, model_version, {FEATURE_LIST}, sum(weight * example_value) / sum(weight) AS prediction
            FROM {kernel_weights_sql("to_score", contexts)} GROUP BY ALL
        ) USING (model_name, model_version, {FEATURE_LIST}))"""


def json_number_sql(json_expr: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string({json_expr}, '{path}')::DOUBLE END"
    )


def _json_array_sql(body: str, key: str) -> str:
    document = f"try_cast(if(json_valid({body}), {body}, NULL) AS JSON)"
    return f"if(json_type({document}, '$.{key}') = 'ARRAY', json_extract({document}, '$.{key}[*]'), NULL)"


RECORD_FEATURES = format_per_feature(json_number_sql("record", "$.{key}") + " AS {f}")

CALLS = f"""(
    SELECT * EXCLUDE (request_body, response_body, model_version),
           {_json_array_sql("request_body", "dataframe_records")} AS records,
           {_json_array_sql("response_body", "predictions")} AS items
    FROM (SELECT DISTINCT * FROM serving_log))"""

RECORDS = f"""(
    SELECT * EXCLUDE (record), {RECORD_FEATURES}
    FROM (
        SELECT request_id, caller_id, endpoint_name, requested_at, unnest(records) AS record,
               unnest(range(len(records)))::INT AS pos, unnest(if(len(items) = len(records), items, NULL)) AS item
        FROM {CALLS}))"""
