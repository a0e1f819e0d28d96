"""Calendar arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps that
fall into a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_dt_interval,
    minute,
    to_date,
    trunc,
)


def hour_start(moment: str) -> Column:
    midnight = to_date(moment).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))


def minute_start(moment: str) -> Column:
    return hour_start(moment) + make_dt_interval(mins=minute(moment))


def week_start(moment: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_date(moment), "week")


def month_start(moment: str) -> Column:
    return trunc(to_date(moment), "month")


def epoch_microseconds(moment: Column | str) -> Column:
    """Return microseconds since the Unix epoch. Dates are treated as midnight."""
    column = col(moment) if isinstance(moment, str) else moment
    seconds = (
        column.cast("timestamp_ntz") - lit("1970-01-01").cast("timestamp_ntz")
    ).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    return epoch_microseconds(end) - epoch_microseconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return microseconds_between(start, end) / 3.6e9
