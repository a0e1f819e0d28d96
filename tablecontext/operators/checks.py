"""Validation of model inputs and outputs. Invalid rows are reported and never fail the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tablecontext.functions.cells import cell_error_reason, parse_numeric_cell
from tablecontext.functions.numeric import is_finite, range_status
from tablecontext.signature import Signature, require_columns


class CheckFailed(RuntimeError):
    """Raised when a job's own results fail validation."""


def require(condition: bool, message: str) -> None:
    if not condition:
        raise CheckFailed(message)


def _parse_cells(raw_df: DataFrame, signature: Signature) -> DataFrame:
    require_columns(raw_df.schema, signature.columns, numeric=False)
    values = struct(
        *[parse_numeric_cell(name).alias(name) for name in signature.columns]
    )
    errors = [
        when(
            isnull(col("_values")[name]),
            concat(cell_error_reason(name), lit(f":{name}")),
        )
        for name in signature.columns
    ]
    # A generator's output is not inlined into later filters, so each cell is parsed once.
    return raw_df.withColumn("_values", explode(array(values))).withColumn(
        "reject_reason", coalesce(*errors)
    )


def conform_to_signature(raw_df: DataFrame, signature: Signature) -> DataFrame:
    """Parse the signature's string columns as doubles, using null for values that are not finite numbers.

    ``reject_reason`` holds the row's first error and the affected feature, e.g. 'not_numeric:rooms'.
    """
    values = {name: col("_values")[name] for name in signature.columns}
    return _parse_cells(raw_df, signature).withColumns(values).drop("_values")


def rejected_rows(raw_df: DataFrame, signature: Signature) -> DataFrame:
    """Return the rows that ``conform_to_signature`` rejects, with their original values and a ``reject_reason``."""
    return (
        _parse_cells(raw_df, signature)
        .filter(isnotnull("reject_reason"))
        .drop("_values")
    )


def check_ranges(scored: DataFrame, key: str) -> DataFrame:
    """Add a ``status`` indicating whether ``prediction`` is between ``lo`` and ``hi``, and a ``report`` message."""
    formatted = when(
        is_finite("prediction"), format_string("%.3f", "prediction")
    ).otherwise(col("prediction").cast("string"))
    message = format_string(
        "%s: case %s predicted %s, plausible from %s to %s",
        "status",
        key,
        formatted,
        "lo",
        "hi",
    )
    return scored.withColumn(
        "status", range_status("prediction", "lo", "hi")
    ).withColumn("report", message)


def check_cardinality(
    inputs: DataFrame, results: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Check that each group of results has exactly one row per input key. Input keys must be unique."""
    input_keys = inputs.select(key, lit(True).alias("is_known"))
    key_counts = (
        results.groupBy(key, *by)
        .agg(count("*").alias("copies"))
        .join(input_keys, key, "left")
    )
    counts = key_counts.groupBy(*by).agg(
        F.sum("copies").alias("n_rows"),
        count("is_known").alias("n_found"),
        count_if(isnull("is_known")).alias("n_extra"),
        count_if(col("copies") > 1).alias("n_duplicate"),
    )
    error_cols = ["n_missing", "n_extra", "n_duplicate"]
    return (
        counts.withColumn("n_input", inputs.agg(count("*")).scalar())
        .withColumn("n_missing", col("n_input") - col("n_found"))
        .select(
            *by,
            "n_input",
            "n_rows",
            *error_cols,
            (greatest(*error_cols) == 0).alias("passed"),
        )
    )
