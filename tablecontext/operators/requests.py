"""Parse, build and score DataFrames of JSON requests and responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    posexplode,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from tablecontext.functions import payloads
from tablecontext.operators.buckets import bucket_edges, bucketize
from tablecontext.operators.ranking import get_bucket_count, add_row_numbers_bucketed
from tablecontext.operators.scoring import Scorer
from tablecontext.signature import Signature

RECORDS_PER_REQUEST = 100

_BODY_COLUMNS = {"request_body", "response_body"}


def deduplicate_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``request_id``, selecting the given columns first so that no others are shuffled.

    Narrow rows are fastest to deduplicate by hash aggregation on all columns. Rows with a body are sorted by id.
    """
    requests = log_df.select("request_id", *columns)
    return (
        requests.dropDuplicates(["request_id"])
        if _BODY_COLUMNS.intersection(columns)
        else requests.distinct()
    )


def with_record_count(log_df: DataFrame) -> DataFrame:
    """Add ``n_records``, which is null for a malformed request."""
    return log_df.withColumn(
        "n_records", payloads.array_length("request_body", payloads.RECORDS)
    )


def explode_records(requests: DataFrame, signature: Signature) -> DataFrame:
    """Explode requests into one row per record, replacing ``request_body`` with ``pos`` and the features."""
    passthrough_cols = [name for name in requests.columns if name != "request_body"]
    records = posexplode(payloads.parse_request("request_body", signature)).alias(
        "pos", "record"
    )
    return requests.select(*passthrough_cols, records).select(
        *passthrough_cols, "pos", "record.*"
    )


def explode_forecasts(responses: DataFrame) -> DataFrame:
    """Return one row per response item, with ``pos``, ``shape`` ('bare', 'object' or 'invalid') and ``forecast``."""
    passthrough_cols = [name for name in responses.columns if name != "response_body"]
    items = responses.select(
        *passthrough_cols,
        posexplode(payloads.parse_response("response_body")).alias("pos", "item"),
    )
    parsed_df = items.withColumns(
        {
            "bare": payloads.json_number(col("item")),
            "wrapped": payloads.extract_wrapped_forecast(col("item")),
        }
    )
    shape = (
        when(isnotnull("bare"), "bare")
        .when(isnotnull("wrapped"), "object")
        .otherwise("invalid")
    )
    return parsed_df.select(
        *passthrough_cols,
        "pos",
        shape.alias("shape"),
        coalesce("bare", "wrapped").alias("forecast"),
    )


def pair_records_with_forecasts(requests: DataFrame, signature: Signature) -> DataFrame:
    """Explode records as in ``explode_records`` and add ``forecast``, which is null if the response length differs."""
    passthrough_cols = [name for name in requests.columns if name not in _BODY_COLUMNS]
    parsed_df = requests.select(
        *passthrough_cols,
        payloads.parse_request("request_body", signature).alias("record"),
        payloads.parse_response("response_body").alias("items"),
    )
    # Zip before exploding to avoid copying the whole response into every output row.
    items = when(array_size("items") == array_size("record"), col("items")).otherwise(
        array()
    )
    pairs = posexplode(arrays_zip("record", items.alias("item"))).alias("pos", "pair")
    forecast = payloads.extract_forecast(col("pair.item")).alias("forecast")
    return parsed_df.select(*passthrough_cols, pairs).select(
        *passthrough_cols, "pos", "pair.record.*", forecast
    )


def parse_feature_vectors(signature: Signature, features: Sequence[str]) -> Column:
    """Parse ``request_body`` into an array of feature vectors, or null if it is malformed."""
    records = payloads.parse_request("request_body", signature)
    return transform(
        records, lambda record: array(*[record[name] for name in features])
    )


def answer_requests(
    requests: DataFrame, scorer: Scorer, signature: Signature
) -> DataFrame:
    """Add ``n_records`` and ``predictions`` (one per record, in order). Both are null for a malformed request.

    Requests are scored without exploding them, so no regrouping or sorting is needed.
    """
    scored_df = requests.withColumn(
        "_vectors", parse_feature_vectors(signature, scorer.features)
    ).withColumns(
        {
            "n_records": array_size("_vectors"),
            "predictions": scorer.list_udf(struct("_vectors")),
        }
    )
    is_complete = array_size("predictions").eqNullSafe(col("n_records"))
    validated_predictions = when(is_complete, col("predictions")).otherwise(
        raise_error("a response lacks predictions")
    )
    return scored_df.withColumn("predictions", validated_predictions).drop(
        "_vectors", "request_body"
    )


def check_response_counts(log_df: DataFrame) -> DataFrame:
    """Compare the record and prediction counts of each distinct request and report the result in ``verdict``."""
    counts_df = with_record_count(log_df).withColumn(
        "n_predictions", payloads.array_length("response_body", payloads.PREDICTIONS)
    )
    n_records = col("n_records")
    n_predictions = col("n_predictions")
    verdict = (
        when(n_records.isNull(), "bad_request")
        .when(n_predictions.isNull(), "bad_response")
        .when(n_predictions < n_records, "too_few")
        .when(n_predictions > n_records, "too_many")
        .otherwise("ok")
    )
    return deduplicate_requests(
        counts_df, "endpoint_name", "n_records", "n_predictions"
    ).withColumn("verdict", verdict)


def batch_into_requests(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    signature: Signature,
    batch_size: int = RECORDS_PER_REQUEST,
) -> DataFrame:
    """Batch each group into requests of up to ``batch_size`` records, ordered by the numeric key.

    Bucketing by key quantiles spreads a group's row numbering across many tasks, whatever the key distribution.
    """
    n_buckets = get_bucket_count(df)
    approx_quantiles = df.approxQuantile(
        key, [bucket / n_buckets for bucket in range(1, n_buckets)], 0.25 / n_buckets
    )
    records = df.select(
        *group_cols,
        key,
        col(key).alias("band"),
        payloads.build_request_record(signature).alias("record"),
    )
    numbered_df = add_row_numbers_bucketed(
        bucketize(records, {"band": bucket_edges(approx_quantiles)}),
        group_cols,
        [key],
        "band",
    )
    sorted_records = sort_array(collect_list(struct(key, "record")))["record"]
    return numbered_df.groupBy(
        *group_cols, floor(col("position") / batch_size).alias("batch_no")
    ).agg(
        count("*").cast("int").alias("n_records"),
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
        payloads.encode_request(sorted_records).alias("request_body"),
    )
