"""Models as typed, commented SQL functions that return {"forecast": ...}, or null without a forecast.

A session function calls the Arrow scorer and is the fast way. A durable function has the context in its
SQL body, so it lives in the catalog and serves any SQL client without Python, but runs interpreted.
"""

import json
import re
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, col
from pyspark.sql.types import StructType

from tablecontext.functions.numeric import finite_sql
from tablecontext.functions.payloads import FORECAST
from tablecontext.functions.sql_text import double_literal, identifier, string_literal
from tablecontext.lifecycle.registry import ModelVersion, Registry
from tablecontext.operators.ranking import get_latest_per_group
from tablecontext.operators.scoring import Scorer
from tablecontext.predictors.base import Context
from tablecontext.predictors.kernel import (
    FAR_THRESHOLD,
    MAX_MAGNITUDE,
    Attention,
    KernelClassifier,
)
from tablecontext.predictors.linear import LinearModel
from tablecontext.signature import Feature, Signature

_NULL_FORECAST_SQL = "CAST(NULL AS DOUBLE)"

# Single-pass weighted mean (online softmax): both running sums are rescaled whenever the maximum logit increases.
_KERNEL_MEAN_SQL = """transform(array(named_struct({point})), _point -> aggregate(
    transform(from_json('{examples}', 'array<array<double>>'),
              _example -> named_struct('label', _example[0], 'logit', {logit})),
    named_struct('top', double('-inf'), 'weight', 0D, 'total', 0D),
    (_sums, _next) -> IF(_next.logit > _sums.top,
        named_struct('top', _next.logit,
                     'weight', _sums.weight * exp(_sums.top - _next.logit) + 1,
                     'total', _sums.total * exp(_sums.top - _next.logit) + _next.label),
        named_struct('top', _sums.top,
                     'weight', _sums.weight + exp(_next.logit - _sums.top),
                     'total', _sums.total + exp(_next.logit - _sums.top) * _next.label)),
    _sums -> _sums.total / _sums.weight))[0]"""


@dataclass(frozen=True)
class FunctionDescription:
    """Catalog metadata for a SQL function."""

    parameters: tuple[Feature, ...]
    return_type: str
    comment: str | None
    body: str


@dataclass(frozen=True)
class SqlFunction:
    """A published SQL function. ``name`` is qualified with its namespace, if any."""

    spark: SparkSession
    name: str
    parameters: tuple[Feature, ...]
    body: str

    def call(self) -> Column:
        """Return an expression that calls the function on the columns mapped to its parameters."""
        return call_function(
            self.name, *[col(parameter.column) for parameter in self.parameters]
        )

    def describe(self) -> FunctionDescription:
        lines = [
            row[0]
            for row in self.spark.sql(
                f"DESCRIBE FUNCTION EXTENDED {self.name}"
            ).collect()
        ]
        usage = json.loads(
            next(line for line in lines if line.startswith("Usage:")).removeprefix(
                "Usage:"
            )
        )
        # The catalog escapes the quotes in a comment but not its backslashes.
        fields = StructType.fromDDL(
            re.sub(r"\\(?!')", r"\\\\", usage["sqlFunction.inputParam"])
        )
        return FunctionDescription(
            tuple(
                Feature(
                    field.name,
                    field.dataType.simpleString(),
                    field.metadata.get("comment"),
                )
                for field in fields
            ),
            usage["sqlFunction.returnType"].lower(),
            usage.get("sqlFunction.comment"),
            usage["sqlFunction.expression"],
        )


def function_name(model_name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", model_name):
        raise ValueError(f"'{model_name}' cannot be part of a function name")
    return f"forecast_{model_name}"


def create_function(
    spark: SparkSession,
    name: str,
    parameters: tuple[Feature, ...],
    forecast_sql: str,
    comment: str,
    namespace: str | None = None,
) -> SqlFunction:
    """Create or replace a function from a SQL expression: persistent if ``namespace`` is set, otherwise temporary."""
    params_ddl = ", ".join(map(_parameter_ddl, parameters))
    body = f"nullif(to_json(named_struct('{FORECAST}', {forecast_sql}), map('ignoreNullFields', 'true')), '{{}}')"
    kind, name = (
        ("FUNCTION", f"{namespace}.{name}")
        if namespace
        else ("TEMPORARY FUNCTION", name)
    )
    spark.sql(
        f"CREATE OR REPLACE {kind} {name}({params_ddl}) RETURNS STRING COMMENT {string_literal(comment)} RETURN {body}"
    )
    return SqlFunction(spark, name, parameters, body)


def _parameter_ddl(parameter: Feature) -> str:
    comment = (
        "" if parameter.about is None else f" COMMENT {string_literal(parameter.about)}"
    )
    return f"{identifier(parameter.key)} {parameter.dtype}{comment}"


def _cast_arguments(signature: Signature, columns: list[str]) -> list[str]:
    param_names = {feature.column: feature.key for feature in signature}
    return [f"CAST({identifier(param_names[column])} AS DOUBLE)" for column in columns]


def _if_finite_sql(values: list[str], result: str) -> str:
    return f"CASE WHEN {' AND '.join(map(finite_sql, values))} THEN {result} END"


def _scorer_call_sql(scorer: Scorer, signature: Signature, *key_exprs: str) -> str:
    vector = f"array({', '.join(_cast_arguments(signature, scorer.features))})"
    return f"{scorer.sql_name}(struct({', '.join([vector, *key_exprs])})).{scorer.outputs.names[0]}"


def _linear_formula(entry: ModelVersion, signature: Signature) -> str:
    model = LinearModel(entry.intercept, entry.weights)
    inputs = _cast_arguments(signature, entry.signature.columns)
    if not model.accepts(len(inputs)):
        return _NULL_FORECAST_SQL
    terms = [
        f"{double_literal(weight)} * {value}"
        for weight, value in zip(model.weights, inputs)
    ]
    sum_sql = " + ".join([double_literal(model.intercept), *terms])
    return _if_finite_sql([sum_sql], sum_sql)


def _kernel_formula(context: Context | None, inputs: list[str]) -> str:
    """Build the SQL equivalent of ``KernelRegressor``, encoding each example as [label, offset, slopes...]."""
    if context is None:
        return _NULL_FORECAST_SQL
    attention = Attention(context)
    if not len(attention.varying):
        return _if_finite_sql(inputs, double_literal(context.labels.mean()))
    point_fields = []
    near_terms = []
    far_terms = []
    far_conditions = []
    for index, feature_index in enumerate(attention.varying):
        centre = double_literal(attention.centre[index])
        scale = double_literal(attention.scale[index])
        z_score = f"({inputs[feature_index]} - {centre}) / {scale}"
        slope = f"_example[{index + 2}]"
        near_clipped = _clip_sql(z_score, FAR_THRESHOLD)
        far_clipped = _clip_sql(z_score, MAX_MAGNITUDE)
        max_slope, min_slope = (
            double_literal(agg_fn(attention.slopes[index])) for agg_fn in (max, min)
        )
        point_fields += [
            f"'near{index}', {near_clipped}",
            f"'beyond{index}', {far_clipped} - {near_clipped}",
        ]
        point_fields.append(
            f"'edge{index}', IF({z_score} > 0, {max_slope}, {min_slope})"
        )
        near_terms.append(f"_point.near{index} * {slope}")
        far_terms.append(f"_point.beyond{index} * ({slope} - _point.edge{index})")
        far_conditions.append(f"abs({z_score}) > {double_literal(FAR_THRESHOLD)}")
    mean_sql = _KERNEL_MEAN_SQL.format(
        point=", ".join([*point_fields, f"'is_far', {' OR '.join(far_conditions)}"]),
        examples=json.dumps(
            np.column_stack(
                [context.labels, attention.offsets, attention.slopes.T]
            ).tolist()
        ),
        logit=f"{' + '.join(near_terms)} - _example[1] + IF(_point.is_far, {' + '.join(far_terms)}, 0D)",
    )
    return _if_finite_sql(inputs, mean_sql)


def _clip_sql(value: str, limit: float) -> str:
    return (
        f"least(greatest({value}, {double_literal(-limit)}), {double_literal(limit)})"
    )


def _create_model_function(
    spark: SparkSession,
    entry: ModelVersion,
    signature: Signature,
    forecast_sql: str,
    namespace: str | None = None,
) -> SqlFunction:
    comment = f"Version {entry.version} of {entry.name}. Returns JSON with a forecast, or null without one."
    return create_function(
        spark,
        function_name(entry.name),
        signature.features,
        forecast_sql,
        comment,
        namespace,
    )


def has_sql_formula(entry: ModelVersion) -> bool:
    """Return whether a version can be a persistent SQL function. Custom models and non-default methods need Python."""
    return entry.flavor != "custom" and entry.method is None


def publish(
    registry: Registry,
    entry: ModelVersion,
    signature: Signature | None = None,
    namespace: str | None = None,
) -> SqlFunction:
    """Publish a version as ``forecast_<model>``; ``signature`` overrides the parameter definitions."""
    signature = signature or entry.signature
    if namespace and not has_sql_formula(entry):
        raise ValueError(
            f"version {entry.version} of '{entry.name}' can be published only for a session"
        )
    if entry.flavor == "linear":
        forecast_sql = _linear_formula(entry, signature)
    elif namespace:
        features = entry.signature.columns if entry.target else registry.layout.features
        forecast_sql = _kernel_formula(
            registry.context(entry), _cast_arguments(signature, features)
        )
    else:
        forecast_sql = _scorer_call_sql(registry.scorer(entry), signature)
    return _create_model_function(
        registry.versions.sparkSession, entry, signature, forecast_sql, namespace
    )


def publish_latest_versions(
    registry: Registry, classifiers: Collection[str] = ()
) -> list[tuple[ModelVersion, SqlFunction]]:
    """Publish each model's latest version as a temporary function. Models in ``classifiers`` predict a class label.

    The functions share scorers, so contexts are read in batches rather than once per model.
    """
    latest = get_latest_per_group(
        registry.versions.drop("remark"), ["model_name"], ["model_version"]
    )
    published = []
    for batch, scorer in registry.broadcast_scorers(latest):
        for entry in map(ModelVersion.from_row, batch.toLocalIterator()):
            if entry.flavor == "linear":
                forecast_sql = _linear_formula(entry, entry.signature)
            elif entry.name in classifiers:
                forecast_sql = _scorer_call_sql(
                    registry.scorer(entry, KernelClassifier()), entry.signature
                )
            elif set(entry.signature.columns) != set(scorer.features):
                forecast_sql = _scorer_call_sql(registry.scorer(entry), entry.signature)
            else:
                forecast_sql = _scorer_call_sql(
                    scorer,
                    entry.signature,
                    string_literal(entry.name),
                    str(entry.version),
                )
            published.append(
                (
                    entry,
                    _create_model_function(
                        batch.sparkSession, entry, entry.signature, forecast_sql
                    ),
                )
            )
    return published


def publish_version_lookup(
    scorer: Scorer, signature: Signature, name: str = "forecast_with_version"
) -> SqlFunction:
    """Publish a multi-version scorer as one function whose first two arguments are the model name and version."""
    key_params = (
        Feature("model_name", "string", "Name of the model"),
        Feature("model_version", "int", "Its version"),
    )
    forecast_sql = _scorer_call_sql(scorer, signature, "model_name", "model_version")
    comment = "Forecast by the named version. Returns JSON with a forecast, or null without one."
    return create_function(
        scorer.examples.sparkSession,
        name,
        key_params + signature.features,
        forecast_sql,
        comment,
    )
