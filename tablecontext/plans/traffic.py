"""Serving log analysis jobs: audit, usage, cost, latency and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, to_date

from tablecontext.lifecycle.deployment import Deployments, served_versions
from tablecontext.lifecycle.registry import VERSION_KEY, context_statistics
from tablecontext.lifecycle.runs import merge_entries
from tablecontext.operators import requests, traffic
from tablecontext.operators.drift import weekly_drift
from tablecontext.operators.execution import spread, run_concurrently
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    SIGNATURE,
    open_model_store,
    read_endpoints,
    read_registry,
)
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_table

_DAILY_ACTIVITY_SQL = """
WITH registered AS (
    SELECT model_name, to_date(created_at) AS activity_day, count(*) AS n, max(model_version) AS model_version
    FROM {namespace}.model_versions GROUP BY ALL),
started AS (
    SELECT min_by(model_name, struct(logged_at, entry_id)) AS model_name, to_date(min(logged_at)) AS activity_day
    FROM {namespace}.run_entries GROUP BY run_id),
calls AS (
    SELECT model_name, activity_day, caller_id, model_version, n
    FROM (
        SELECT endpoint_name, to_date(requested_at) AS activity_day, caller_id, model_version, count(*) AS n
        FROM {namespace}.calls GROUP BY ALL)
    LEFT JOIN {namespace}.deployments USING (endpoint_name)),
facts AS (
    SELECT model_name, activity_day, 'versions' AS kind, model_version, n FROM registered
    UNION ALL SELECT model_name, activity_day, 'runs', NULL, count(*) FROM started GROUP BY 1, 2
    UNION ALL SELECT model_name, activity_day, 'calls', model_version, sum(n) FROM calls GROUP BY 1, 2, 4
    UNION ALL SELECT model_name, activity_day, 'callers', NULL, count(DISTINCT caller_id) FROM calls GROUP BY 1, 2)
SELECT model_name, activity_day,
       sum(if(kind = 'versions', n, 0)) AS n_registered,
       sum(if(kind = 'runs', n, 0)) AS n_runs,
       sum(if(kind = 'calls', n, 0)) AS n_calls,
       sum(if(kind = 'callers', n, 0)) AS n_callers,
       max(latest_version) AS latest_version,
       sum(if(kind = 'calls' AND model_version < latest_version, n, 0)) AS n_outdated
FROM (
    SELECT *, max(if(kind = 'versions', model_version, NULL)) OVER (PARTITION BY model_name ORDER BY activity_day)
                  AS latest_version
    FROM facts)
GROUP BY model_name, activity_day
"""


def _read_repartitioned_log(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "serving_log"), "request_id")


def response_count_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare input record and prediction counts for each successful request, to detect misaligned responses."""
    return requests.check_response_counts(
        _read_repartitioned_log(spark, tables).filter(
            col("status_code") == traffic.HTTP_OK
        )
    )


def call_audit_trail(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Upsert one row per input record, with its caller, timestamp and prediction, into a table partitioned by day.

    Requests with no records go to the separate ``calls_without_records`` table, so that none is lost.
    """
    data_store = Store(spark, store)
    serving_log = _read_repartitioned_log(spark, tables)
    metadata_columns = ["caller_id", "endpoint_name", "requested_at"]
    unique_requests = requests.deduplicate_requests(
        serving_log, *metadata_columns, "request_body", "response_body"
    )
    records = requests.pair_records_with_forecasts(
        unique_requests, SIGNATURE
    ).withColumn("day", to_date("requested_at"))
    empty_requests = (
        requests.with_record_count(serving_log)
        .filter(coalesce("n_records", lit(0)) == 0)
        .distinct()
    )

    audit_table = data_store.keyed_table(
        "audit_trail", ["day", "request_id"], partition_by=["day"]
    )
    empty_requests_table = data_store.keyed_table(
        "calls_without_records", ["request_id"]
    )
    # Rebalance to write few files per day while still splitting skewed days across many tasks.
    rebalanced = records.hint("rebalance", "day")
    audit_records, _ = run_concurrently(
        spark,
        lambda: audit_table.upsert(rebalanced),
        lambda: empty_requests_table.upsert(empty_requests),
    )
    return audit_records.select(
        "request_id", "pos", *metadata_columns, *FEATURES, "forecast"
    )


def caller_usage(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Aggregate requests, failures and records by caller, model and month; ``n_single`` shows who does not batch."""
    return traffic.aggregate_caller_usage(
        _read_repartitioned_log(spark, tables), read_endpoints(spark, tables, store)
    )


def endpoint_warm_periods(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Reconstruct the periods in which scale-to-zero endpoints were running, with their cold starts and cost.

    A period ends 30 minutes after its last request, and is priced as one small replica.
    """
    scale_to_zero_endpoints = read_endpoints(spark, tables, store).filter(
        "scale_to_zero"
    )
    return traffic.compute_warm_periods(
        read_table(spark, tables, "serving_log").join(
            scale_to_zero_endpoints, "endpoint_name", "left_semi"
        )
    )


def compare_serving_costs(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Estimate each endpoint's monthly cost with and without scale-to-zero, along with the resulting cold starts."""
    return traffic.estimate_monthly_costs(
        read_table(spark, tables, "serving_log"), read_endpoints(spark, tables, store)
    )


def endpoint_peak_load(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each endpoint's daily peak concurrency, peak timestamp and total busy time, for capacity planning."""
    return traffic.compute_peak_load(read_table(spark, tables, "serving_log"))


def latency_profile(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Compute approximate latency percentiles of successful requests by context size, ensemble size and batch size."""
    registry = read_registry(spark, tables, store)
    context_sizes = registry.contexts.groupBy(*VERSION_KEY).agg(
        count("*").alias("n_context")
    )
    settings = (
        registry.versions.join(context_sizes, VERSION_KEY, "left")
        .fillna({"n_context": 0})
        .join(read_endpoints(spark, tables, store), "model_name")
        .select("endpoint_name", "model_version", "n_context", "n_estimators")
    )
    return traffic.profile_latency(_read_repartitioned_log(spark, tables), settings)


def approx_distinct_callers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct callers and request bodies per endpoint, daily and overall; few bodies mean repeated work."""
    return traffic.estimate_distinct_traffic(read_table(spark, tables, "serving_log"))


def feature_drift(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Compare each endpoint's weekly feature means with its context; a large ``shift`` means new examples are needed."""
    deployed_versions = served_versions(read_endpoints(spark, tables, store))
    contexts = read_registry(
        spark, tables, store, optional="model_versions"
    ).context_rows(deployed_versions)
    baselines = context_statistics(contexts, BLOCK_LAYOUT).join(
        deployed_versions, VERSION_KEY
    )
    return weekly_drift(_read_repartitioned_log(spark, tables), baselines, SIGNATURE)


def sql_store_report(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Load versions, deployments, runs and requests into the store's SQL namespace, and report on them in Spark SQL.

    Returns one row per model and day, with counts of new versions, runs, requests, callers, and requests served
    by an outdated version. Requests to unknown endpoints are grouped under a null model.
    """
    data_store = open_model_store(spark, tables, store).store
    request_metadata = (
        read_table(spark, tables, "serving_log")
        .drop("request_body", "response_body")
        .distinct()
    )
    run_concurrently(
        spark,
        lambda: Deployments(data_store, read_endpoints(spark, tables)),
        lambda: merge_entries(data_store, read_table(spark, tables, "run_entries")),
        lambda: data_store.keyed_table("calls", ["request_id"]).upsert(
            request_metadata
        ),
    )
    return spark.sql(_DAILY_ACTIVITY_SQL.format(namespace=data_store.namespace))
