"""Jobs that parse, serialise and score the JSON payloads used for model serving."""

from pyspark.sql import DataFrame, SparkSession

from tablecontext.functions import payloads
from tablecontext.operators import requests
from tablecontext.operators.execution import spread
from tablecontext.plans.housing import HOUSE_VALUE, SIGNATURE, read_registry
from tablecontext.sources.tables import read_table


def _read_distinct_bodies(spark: SparkSession, tables: str, column: str) -> DataFrame:
    return requests.deduplicate_requests(
        spread(read_table(spark, tables, "serving_log"), "request_id"), column
    )


def records_source(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the logged requests into one row of features per record.

    A feature is null unless the record has a JSON number under its exact key. Requests are deduplicated,
    and malformed ones produce no rows.
    """
    return requests.explode_records(
        _read_distinct_bodies(spark, tables, "request_body"), SIGNATURE
    )


def decode_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the logged responses into one row per item, with its ``shape`` and numeric forecast, if any."""
    return requests.explode_forecasts(
        _read_distinct_bodies(spark, tables, "response_body")
    )


def encode_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each stored prediction as JSON and add its round-trip value; both are null for non-finite predictions."""
    predictions = read_table(spark, tables, "stored_forecasts").dropDuplicates(
        ["forecast_id"]
    )
    encoded = predictions.select(
        "forecast_id", payloads.encode_forecast("prediction").alias("forecast_json")
    )
    return encoded.withColumn("forecast", payloads.decode_forecast("forecast_json"))


def batch_rows_into_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Batch each model's check cases, ordered by ID, into requests of up to 100 records to reduce the number of calls."""
    return requests.batch_into_requests(
        read_table(spark, tables, "check_cases"), "case_id", ["model_name"], SIGNATURE
    )


def score_requests(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Score every logged request with the latest house-value model version.

    Returns one row per request, with predictions in record order, or null if the request is malformed.
    """
    registry = read_registry(spark, tables, store)
    scorer = registry.scorer(registry.entry(HOUSE_VALUE))
    serving_log = spread(read_table(spark, tables, "serving_log"), "request_id")
    return requests.deduplicate_requests(
        requests.answer_requests(serving_log, scorer, SIGNATURE),
        "n_records",
        "predictions",
    )
