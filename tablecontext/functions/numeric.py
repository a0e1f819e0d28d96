"""Checks on floating-point columns with explicit handling of null, NaN and infinity."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    isnan,
    struct,
    var_pop,
    when,
)

from tablecontext.functions.sql_text import identifier

MAX_FEATURES = 500


def finite_sql(expression: str) -> str:
    """Build a SQL predicate that is true for finite values, false for NaN and infinities, and null for null.

    Spark sorts NaN above infinity, so one comparison excludes both. Using ``abs`` prevents predicate pushdown
    to Parquet's min/max statistics, which omit NaN and would skip those rows when the predicate is negated.
    """
    return f"abs({expression}) < double('inf')"


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {finite_sql(name)}"
            for name in map(identifier, columns)
        )
    )


def is_finite(column: str) -> Column:
    return all_finite([column])


def finite_or_null(value: Column | str) -> Column:
    column = col(value) if isinstance(value, str) else value
    return when(F.abs(column) < math.inf, column)


def count_and_total(values: Column) -> Column:
    """Return a struct with the count ``n`` and sum ``total`` of an array's finite elements (0 for a null array)."""

    def accumulate(acc: Column, value: Column) -> Column:
        updated = struct(
            (acc["n"] + 1).alias("n"), (acc["total"] + value).alias("total")
        )
        return when(F.abs(value) < math.inf, updated).otherwise(acc)

    return aggregate(
        coalesce(values, array()),
        expr("named_struct('n', 0L, 'total', 0D)"),
        accumulate,
    )


def is_feature_vector(column: str) -> Column:
    """Return true for an array of 1 to ``MAX_FEATURES`` finite numbers. The result is never null."""
    values = identifier(column)
    # array_contains returns null rather than false when there is no match and the array contains nulls.
    no_null_or_nan = f"array_contains({values}, double('nan')) <=> false"
    has_finite_bounds = (
        f"{finite_sql(f'array_min({values})')} AND {finite_sql(f'array_max({values})')}"
    )
    return expr(
        f"{no_null_or_nan} AND array_size({values}) BETWEEN 1 AND {MAX_FEATURES} AND {has_finite_bounds}"
    )


def range_status(value: str, low: str, high: str) -> Column:
    """Return 'OK' if low <= value <= high, otherwise 'WARN', including when any input is null or NaN."""
    has_nan = isnan(value) | isnan(low) | isnan(high)
    return when(col(value).between(col(low), col(high)) & ~has_nan, "OK").otherwise(
        "WARN"
    )


def population_variance(value: Column | str) -> Column:
    """Aggregate the population variance, returning exactly 0 for constant values to avoid rounding error."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))
