"""Validate deployed model versions against test cases with expected prediction ranges."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct, to_json

from tablecontext.functions.payloads import (
    decode_forecast,
    parse_record,
    build_request_record,
)
from tablecontext.functions.sql_text import identifier
from tablecontext.lifecycle.deployment import READY, served_versions
from tablecontext.lifecycle.registry import VERSION_KEY, Registry
from tablecontext.lifecycle.sql_functions import (
    FunctionDescription,
    SqlFunction,
    publish_version_lookup,
)
from tablecontext.operators.checks import check_ranges, require
from tablecontext.operators.joins import join_null_safe
from tablecontext.operators.scoring import Scorer
from tablecontext.signature import Layout
from tablecontext.sources.local import create_local_df
from tablecontext.sources.store import KeyedTable, Store

_MATCH_TOLERANCE = 1e-9


def case_report_table(store: Store) -> KeyedTable:
    """Return the report table: both predictions, bounds, OK/WARN status and a message per version and case."""
    return store.keyed_table("case_reports", VERSION_KEY)


def validate_literal_calls(
    function: SqlFunction, rows: Sequence[Sequence[float]]
) -> None:
    """Check that the function returns one result per VALUES row and that a literal call matches on the first row."""
    literals = [", ".join(repr(float(value)) for value in row) for row in rows]
    columns = ", ".join(identifier(parameter.key) for parameter in function.parameters)
    values_sql = ", ".join(
        f"({row_no}, {values})" for row_no, values in enumerate(literals)
    )
    results = function.spark.sql(
        f"SELECT row_no, {function.name}({columns}) AS from_columns, {function.name}({literals[0]}) AS from_literals "
        f"FROM VALUES {values_sql} AS sample(row_no, {columns})"
    ).collect()
    require(
        len(results) == len(rows),
        f"{function.name} gave {len(results)} answers for {len(rows)} rows",
    )
    _, from_columns, from_literals = min(results)
    require(
        from_columns == from_literals,
        f"{function.name} answers literals and columns differently",
    )


def validate_predictions_match(
    first: SqlFunction, second: SqlFunction, records: Sequence[Mapping]
) -> None:
    """Check that two functions with the same parameters return matching predictions for the given records."""
    schema = ", ".join(
        f"{identifier(parameter.column)} double" for parameter in first.parameters
    )
    predictions = (
        create_local_df(first.spark, records, schema)
        .coalesce(1)
        .select(
            decode_forecast(first.call()).alias("first"),
            decode_forecast(second.call()).alias("second"),
        )
    )
    comparisons = predictions.select(_is_close("first", "second")).collect()
    require(
        all(is_match for (is_match,) in comparisons),
        f"{first.name} and {second.name} answer differently",
    )


def _is_close(left_col: str, right_col: str) -> Column:
    left, right = col(left_col), col(right_col)
    return left.eqNullSafe(right) | (
        F.abs(left - right) <= _MATCH_TOLERANCE * (1 + F.abs(left))
    )


def validate_description(function: SqlFunction) -> FunctionDescription:
    """Return the function's description, raising if it does not match the current parameters and body."""
    description = function.describe()
    actual = [parameter.key for parameter in description.parameters]
    expected = [parameter.key for parameter in function.parameters]
    require(
        actual == expected,
        f"{function.name} is described with {actual} instead of {expected}",
    )
    require(
        description.body == function.body,
        f"{function.name} is described with another body",
    )
    return description


def report_cases(
    cases: DataFrame,
    layout: Layout,
    scorer: Scorer,
    function: SqlFunction,
    store: Store,
) -> DataFrame:
    """Score each case both as a JSON record and through SQL, then upsert and return the report.

    Raises unless each version and case has exactly one result and the two predictions match.
    """
    validate_description(function)
    case_key = [*VERSION_KEY, "case_id"]
    signature = layout.signature
    requests = cases.select(
        *case_key,
        "lo",
        "hi",
        layout.can_score().alias("can_score"),
        struct(*layout.features).alias("original"),
        parse_record(to_json(build_request_record(signature)), signature).alias(
            "record"
        ),
    )
    scored = scorer.score(requests.select("*", "record.*"))
    with_features = scored.select(
        *case_key, "lo", "hi", "can_score", "prediction", "original.*"
    )
    predictions = with_features.withColumn(
        "sql_prediction", decode_forecast(function.call())
    ).drop(*layout.features)
    report = case_report_table(store).upsert(check_ranges(predictions, "case_id"))

    expected = cases.select(*case_key, lit(1).alias("open"))
    matched = report.filter(_is_close("prediction", "sql_prediction")).select(
        *case_key, lit(-1).alias("open")
    )
    mismatches = (
        expected.unionByName(matched)
        .groupBy(*case_key)
        .agg(F.sum("open").alias("open"))
        .filter("open != 0")
    )
    mismatch = mismatches.first()
    require(
        mismatch is None,
        f"a case lacks exactly one answer on which record and SQL agree: {mismatch}",
    )
    return report


def validate_deployments(
    endpoints: DataFrame, cases: DataFrame, registry: Registry, store: Store
) -> DataFrame:
    """Report whether each endpoint has a registered model, is ready, and has a prediction for every scorable case.

    Cases are scored once per version, even if several endpoints serve it. Warnings do not fail validation.
    """
    layout, reports = registry.layout, []
    for versions, scorer in registry.broadcast_scorers(
        served_versions(endpoints).select(*VERSION_KEY).distinct()
    ):
        function = publish_version_lookup(scorer, layout.signature)
        reports.append(
            report_cases(
                cases.join(versions, "model_name"), layout, scorer, function, store
            )
        )
    counts = {
        "n_cases": F.count("*"),
        "n_scorable": count_if("can_score"),
        "n_answered": F.count("prediction"),
        "n_ok": count_if(col("status") == "OK"),
        "n_warn": count_if(col("status") == "WARN"),
    }
    by_version = reduce(DataFrame.unionByName, reports).groupBy(*VERSION_KEY)
    totals = by_version.agg(*[count.alias(name) for name, count in counts.items()])
    is_ready = col("ready_state").eqNullSafe(READY)
    passed = (
        isnotnull("latest_version")
        & is_ready
        & (col("n_answered") == col("n_scorable"))
    )
    return (
        join_null_safe(
            endpoints.withColumnRenamed("served_version", "model_version"),
            totals,
            VERSION_KEY,
            "left",
        )
        .fillna(0, list(counts))
        .join(registry.latest_versions(), "model_name", "left")
        .withColumns({"is_ready": is_ready, "passed": passed})
    )
