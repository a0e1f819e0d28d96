"""Schemas and readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecontext.signature import require_columns
from tablecontext.sources.local import create_local_df
from tablecontext.sources.store import path_exists

SCHEMAS = {
    "block_groups": """
        block_id bigint, district_id bigint, medinc double, houseage double, averooms double,
        aveoccup double, avebedrms double, population double, latitude double, longitude double,
        medhouseval double, dwelling string""",
    "block_updates": """
        update_id bigint, block_id bigint, district_id bigint, observed_at timestamp_ntz,
        received_at timestamp_ntz, medinc double, houseage double, averooms double, aveoccup double,
        medhouseval double""",
    "upload_rows": """
        row_id bigint, file_name string, medinc string, houseage string, averooms string,
        aveoccup string, remark string""",
    "task_rows": """
        row_id bigint, task_id bigint, features array<double>, target_value double, target_class string""",
    "model_versions": """
        model_name string, model_version string, created_at timestamp_ntz, flavor string,
        signature array<struct<feature: string, dtype: string, about: string>>, n_estimators int,
        intercept double, weights array<double>, remark string""",
    "model_contexts": """
        example_id bigint, model_name string, model_version string, medinc double, houseage double,
        averooms double, aveoccup double, medhouseval double, dwelling string, members array<int>""",
    "endpoints": """
        endpoint_name string, model_name string, served_version string, pending_version string,
        ready_state string, workload_size string, scale_to_zero boolean""",
    "serving_log": """
        request_id bigint, endpoint_name string, model_version string, caller_id bigint, channel string,
        requested_at timestamp_ntz, logged_at timestamp_ntz, status_code int, latency_ms int,
        request_body string, response_body string""",
    "stored_forecasts": """
        forecast_id bigint, block_id bigint, model_name string, model_version string,
        scored_at timestamp_ntz, prediction double""",
    "check_cases": """
        case_id bigint, model_name string, block_id bigint, medinc double, houseage double,
        averooms double, aveoccup double, lo double, hi double""",
    "run_entries": """
        entry_id bigint, run_id bigint, run_name string, model_name string, model_version string,
        kind string, entry_key string, metric_value double, text_value string, logged_at timestamp_ntz""",
    "tool_calls": """
        call_id bigint, session_id bigint, caller_id bigint, called_at timestamp_ntz, question string,
        tool_name string, tool_args string""",
    "network_weights": "weight_id bigint, layer int, matrix string, row_no int, weights array<double>",
}

_VERSION_COLUMNS = ("model_version", "served_version", "pending_version")


def _table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def _with_numeric_versions(df: DataFrame) -> DataFrame:
    """Cast version columns to integers. They are stored as strings, which would sort '9' after '12'."""
    version_cols = [name for name in df.columns if name in _VERSION_COLUMNS]
    return (
        df.withColumns({name: col(name).cast("int") for name in version_cols})
        if version_cols
        else df
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _with_numeric_versions(
        spark.read.schema(SCHEMAS[name]).parquet(_table_path(folder, name))
    )


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist."""
    if path_exists(spark, _table_path(folder, name)):
        return read_table(spark, folder, name)
    return _with_numeric_versions(create_local_df(spark, [], SCHEMAS[name]))


def read_validated_table(
    spark: SparkSession,
    folder: str,
    name: str,
    required_cols: Iterable[str],
    numeric: bool = True,
) -> DataFrame:
    """Validate and read a table, dropping declared columns absent from the files, which would be read as nulls."""
    file_schema = spark.read.parquet(_table_path(folder, name)).schema
    require_columns(file_schema, required_cols, numeric)
    df = read_table(spark, folder, name)
    return df.select([column for column in df.columns if column in file_schema.names])


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream a table's files as they arrive, limiting each micro-batch to about ``batch_bytes``."""
    # The file source accepts a single file only through a glob pattern, so wrap the name in braces.
    pattern = _table_path(folder, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return _with_numeric_versions(reader.parquet(pattern))
