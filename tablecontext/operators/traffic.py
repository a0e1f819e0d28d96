"""Request log reports. Request bodies are reduced to counts before requests are deduplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
    xxhash64,
)

from tablecontext.functions.calendar import (
    epoch_microseconds,
    hour_start,
    hours_between,
    microseconds_between,
    minute_start,
    month_start,
)
from tablecontext.operators.evaluation import approximate_quantiles
from tablecontext.operators.execution import shuffle_partitions
from tablecontext.operators.joins import split_hot_keys
from tablecontext.operators.requests import deduplicate_requests, with_record_count
from tablecontext.sources.local import MAX_LOCAL_ROWS, materialise_locally

HTTP_OK = 200

# Serving assumptions: the cold start latency threshold, the idle timeout before scaling to zero, the hourly
# price of one small replica, and each workload size as a multiple of a small replica.
COLD_START_MS = 30_000
IDLE_TIMEOUT = timedelta(minutes=30)
SMALL_REPLICA_PRICE = 0.07
RELATIVE_SIZES = {"Small": 1, "Medium": 2, "Large": 4}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _is_failed() -> Column:
    return ~col("status_code").eqNullSafe(HTTP_OK)


def _is_cold_start() -> Column:
    return col("latency_ms") >= COLD_START_MS


def aggregate_caller_usage(log_df: DataFrame, endpoints_df: DataFrame) -> DataFrame:
    """Count requests, failures, single-record requests and records per caller, model and month."""
    requests_df = deduplicate_requests(
        with_record_count(log_df),
        "caller_id",
        "endpoint_name",
        "requested_at",
        "status_code",
        "n_records",
    )
    return (
        requests_df.join(
            endpoints_df.select("endpoint_name", "model_name"), "endpoint_name", "left"
        )
        .groupBy(
            "caller_id", "model_name", month_start("requested_at").alias("month_start")
        )
        .agg(
            count("*").alias("n_calls"),
            count_if(_is_failed()).alias("n_failed"),
            count_if(col("n_records") == 1).alias("n_single"),
            F.sum(coalesce("n_records", lit(0))).alias("n_records"),
            F.min("requested_at").alias("first_call_at"),
            F.max("requested_at").alias("last_call_at"),
        )
    )


def compute_warm_periods(
    log_df: DataFrame,
    idle_timeout: timedelta = IDLE_TIMEOUT,
    hourly_price: float = SMALL_REPLICA_PRICE,
) -> DataFrame:
    """Sessionize each endpoint's requests into warm periods that end after ``idle_timeout`` of inactivity.

    Requests in the same timeout-sized time bucket always belong to the same period. Pre-aggregating them
    limits the window's input to one row per endpoint and bucket, regardless of traffic volume.
    """
    time_bucket = floor(
        epoch_microseconds("requested_at") / (idle_timeout / timedelta(microseconds=1))
    ).alias("slot")
    buckets_df = (
        deduplicate_requests(log_df, "endpoint_name", "requested_at", "latency_ms")
        .groupBy("endpoint_name", time_bucket)
        .agg(
            F.min("requested_at").alias("started_at"),
            (F.max("requested_at") + lit(idle_timeout)).alias("ended_at"),
            count("*").alias("n_requests"),
            count_if(_is_cold_start()).alias("n_cold"),
        )
    )
    endpoint_window = Window.partitionBy("endpoint_name").orderBy("slot")
    periods_df = (
        buckets_df.withColumn(
            "follows_gap", col("started_at") > lag("ended_at").over(endpoint_window)
        )
        .withColumn("period", count_if("follows_gap").over(endpoint_window))
        .groupBy("endpoint_name", "period")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_cold").alias("n_cold"),
        )
    )
    return periods_df.drop("period").withColumn(
        "small_cost", hours_between("started_at", "ended_at") * hourly_price
    )


def estimate_monthly_costs(log_df: DataFrame, endpoints_df: DataFrame) -> DataFrame:
    """Estimate monthly scale-to-zero and always-warm costs for every endpoint, including idle ones.

    Costs cover only whole days from the first logged request to the last. ``n_starts`` shows the trade-off
    of scaling to zero: the number of cold starts callers would have waited for.
    """
    request_date = to_date("requested_at")
    log_start, log_end = (
        lit(bound).cast("timestamp_ntz")
        for bound in log_df.agg(F.min(request_date), F.max(request_date) + 1).first()
    )
    overlap_start = greatest("started_at", col("month_start").cast("timestamp_ntz"))
    overlap_end = least(
        "ended_at", add_months("month_start", 1).cast("timestamp_ntz"), log_end
    )

    def split_by_month(periods_df: DataFrame) -> DataFrame:
        months = sequence(
            month_start("started_at"), month_start("ended_at"), expr("INTERVAL 1 MONTH")
        )
        monthly_df = periods_df.withColumn("month_start", explode(months)).filter(
            overlap_start < overlap_end
        )
        return monthly_df.withColumn("hours", hours_between(overlap_start, overlap_end))

    join_keys = ["endpoint_name", "month_start"]
    warm_usage = split_by_month(compute_warm_periods(log_df)).groupBy(*join_keys)
    warm_usage = warm_usage.agg(
        count_if(col("started_at") == overlap_start).alias("n_starts"),
        F.sum("hours").alias("warm_hours"),
    )
    endpoint_months_df = split_by_month(
        endpoints_df.withColumns({"started_at": log_start, "ended_at": log_end})
    )
    size_multipliers = create_map(
        *[lit(value) for pair in RELATIVE_SIZES.items() for value in pair]
    )
    hourly_price = (
        try_element_at(size_multipliers, "workload_size") * SMALL_REPLICA_PRICE
    )
    joined_df = endpoint_months_df.join(warm_usage, join_keys, "left").fillna(
        0, ["n_starts", "warm_hours"]
    )
    return joined_df.select(
        *join_keys,
        "n_starts",
        "warm_hours",
        "workload_size",
        (col("warm_hours") * hourly_price).alias("scale_to_zero_cost"),
        (col("hours") * hourly_price).alias("always_warm_cost"),
    )


def _compute_concurrency_deltas(log_df: DataFrame) -> DataFrame:
    """Return the ``change`` in concurrent requests at each ``moment``, partitioned by endpoint and ``minute``.

    Duplicates land in the same minutes, so deduplication reuses the shuffle by minute. Only hot keys need
    extra shuffles: they are pre-aggregated across all tasks to one row per timestamp before being co-located.
    """
    ended_at = col("requested_at") + col("latency_ms") * lit(timedelta(milliseconds=1))
    n_minutes = ceil(
        microseconds_between(minute_start("requested_at"), ended_at) / 60_000_000
    )
    one_minute = lit(timedelta(minutes=1))
    minute_offset = explode(sequence(lit(0), n_minutes - 1))
    minute = minute_start("requested_at") + col("nth") * one_minute
    is_first_segment_of_day = (col("minute") <= col("requested_at")) | (
        (hour("minute") == 0) & (F.minute("minute") == 0)
    )

    def build_event(timestamp: Column, delta: int, is_counted: Column) -> Column:
        n_requests = is_counted.cast("int").alias("n_requests")
        return struct(timestamp.alias("moment"), lit(delta).alias("change"), n_requests)

    def explode_events(segments_df: DataFrame) -> DataFrame:
        segments_df = segments_df.withColumn("minute", minute)
        segments_df = deduplicate_requests(
            segments_df, "endpoint_name", "requested_at", "latency_ms", "minute"
        )
        start_event = build_event(
            greatest("requested_at", "minute"), 1, is_first_segment_of_day
        )
        end_event = build_event(
            least(ended_at, col("minute") + one_minute), -1, lit(False)
        )
        return segments_df.select(
            "endpoint_name", "minute", inline(array(start_event, end_event))
        )

    regular_df, hot_df = split_hot_keys(
        log_df.filter("latency_ms > 0"), ["endpoint_name", minute_start("requested_at")]
    )
    # Each segment expands to two events after the shuffle, which AQE cannot account for when sizing partitions.
    n_partitions = 2 * shuffle_partitions(log_df.sparkSession)
    deltas_df = explode_events(
        regular_df.withColumn("nth", minute_offset).repartition(
            n_partitions, "endpoint_name", minute
        )
    )
    if hot_df is None:
        return deltas_df
    hot_deltas_df = (
        explode_events(hot_df.withColumn("nth", minute_offset))
        .groupBy("endpoint_name", "minute", "moment")
        .agg(F.sum("change").alias("change"), F.sum("n_requests").alias("n_requests"))
    )
    return deltas_df.unionByName(
        hot_deltas_df.repartition(n_partitions, "endpoint_name", "minute")
    )


def compute_peak_load(log_df: DataFrame) -> DataFrame:
    """Compute active request count, peak concurrency, earliest peak time and busy time per endpoint and day.

    Requests are split at minute boundaries, so the sweep line runs independently for each endpoint and minute
    and no single task processes a busy endpoint's entire day.
    """
    deltas_df = _compute_concurrency_deltas(log_df).withColumn(
        "load_day", to_date("minute")
    )
    # The running sum applies tied timestamps together. Including load_day lets the aggregation reuse the sort.
    minute_window = Window.partitionBy("endpoint_name", "load_day", "minute").orderBy(
        "moment"
    )
    concurrency_df = deltas_df.withColumns(
        {
            "in_flight": F.sum("change").over(minute_window),
            "next": lead("moment").over(minute_window),
        }
    )
    busy_micros = when(col("in_flight") > 0, microseconds_between("moment", "next"))
    return concurrency_df.groupBy("endpoint_name", "load_day").agg(
        F.sum("n_requests").alias("n_requests"),
        F.max("in_flight").alias("peak_in_flight"),
        min_by("moment", struct(-col("in_flight"), "moment")).alias("peak_at"),
        (F.sum(busy_micros) / 1e6).alias("busy_seconds"),
    )


def aggregate_hourly_health(requests_df: DataFrame) -> DataFrame:
    """Aggregate traffic, failures, cold starts and warm latency per endpoint and hour. Expects deduplicated input."""
    warm_latency = when(~_is_failed() & ~_is_cold_start(), col("latency_ms"))
    return requests_df.groupBy(
        "endpoint_name", hour_start("requested_at").alias("hour_start")
    ).agg(
        count("*").alias("n_requests"),
        count_if(_is_failed()).alias("n_failed"),
        count_if(_is_cold_start()).alias("n_cold"),
        avg(warm_latency).alias("mean_warm_ms"),
    )


def profile_latency(log_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Compute latency quantiles of successful requests by context size, number of estimators and batch size.

    ``settings_df`` provides ``n_context`` and ``n_estimators`` for each ``endpoint_name`` and ``model_version``.
    """
    successful_df = with_record_count(
        log_df.filter((col("status_code") == HTTP_OK) & isnotnull("latency_ms"))
    )
    n_records = col("n_records")
    batch_size = (
        when(n_records >= 100, "100+")
        .when(n_records >= 2, "2-99")
        .when(n_records == 1, "1")
    )
    quantiles = approximate_quantiles(
        "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    )
    # Drop requests with no records after aggregating: filtering on n_records would parse each body twice.
    return (
        deduplicate_requests(
            successful_df, "endpoint_name", "model_version", "latency_ms", "n_records"
        )
        .join(
            materialise_locally(settings_df, MAX_LOCAL_ROWS),
            ["endpoint_name", "model_version"],
        )
        .groupBy("n_context", "n_estimators", batch_size.alias("batch_size"))
        .agg(count_if(n_records > 0).alias("n"), *quantiles)
        .filter(col("n") > 0)
    )


def estimate_distinct_traffic(log_df: DataFrame) -> DataFrame:
    """Compute exact request counts and approximate distinct callers and bodies per endpoint, daily and overall.

    Bodies are hashed before the shuffle. Overall estimates (period 'all') merge the daily HyperLogLog sketches.
    """
    hashed_df = log_df.withColumns(
        {
            "day": to_date("requested_at"),
            "body": when(isnotnull("request_body"), xxhash64("request_body")),
        }
    )
    daily_df = (
        deduplicate_requests(hashed_df, "endpoint_name", "day", "caller_id", "body")
        .groupBy("day", "endpoint_name")
        .agg(
            count("*").alias("n_requests"),
            hll_sketch_agg("caller_id", _DISTINCT_SKETCH_BITS).alias("callers"),
            hll_sketch_agg("body", _DISTINCT_SKETCH_BITS).alias("bodies"),
        )
    )
    periods_df = daily_df.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    return periods_df.groupBy("endpoint_name", "period").agg(
        F.sum("n_requests").alias("n_requests"),
        hll_sketch_estimate(hll_union_agg("callers")).alias("n_callers"),
        hll_sketch_estimate(hll_union_agg("bodies")).alias("n_bodies"),
    )
