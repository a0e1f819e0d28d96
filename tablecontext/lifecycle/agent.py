"""Expose a published function as a chat agent tool. This module does not call a language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, get, isnull, size, when

from tablecontext.functions.numeric import all_finite
from tablecontext.functions.payloads import decode_forecast, parse_record
from tablecontext.lifecycle.runs import Run, log_runs, run_id_for
from tablecontext.lifecycle.sql_functions import SqlFunction
from tablecontext.operators.scoring import Scorer
from tablecontext.signature import Signature
from tablecontext.sources.store import Store

LANGUAGE_MODEL = "default-chat-model"

_JSON_TYPES = {
    "double": "number",
    "bigint": "integer",
    "int": "integer",
    "string": "string",
}


def describe_tool(function: SqlFunction) -> dict:
    """Build a tool definition with a JSON Schema from the function's catalog metadata."""
    description = function.describe()
    properties = {
        param.key: {
            "type": _JSON_TYPES[param.dtype],
            "description": param.about or param.key,
        }
        for param in description.parameters
    }
    return {
        "name": function.name,
        "description": description.comment,
        "parameters": {
            "type": "object",
            "properties": properties,
            "required": list(properties),
        },
    }


def attach_tool(
    function: SqlFunction,
    store: Store,
    language_model: str = LANGUAGE_MODEL,
    run_id: int | None = None,
) -> dict:
    """Log and return the configuration of an agent that uses the function as its tool."""
    tool = describe_tool(function)
    inputs = "; ".join(
        f"{key} ({schema['description']})"
        for key, schema in tool["parameters"]["properties"].items()
    )
    instructions = (
        f"Get every estimate from {tool['name']} and never make one up. It needs: {inputs}. "
        "Ask for whatever the user left out, then say in plain words what the result means."
    )
    config = {
        "language_model": language_model,
        "instructions": instructions,
        "tools": [tool],
    }
    run = Run(
        f"attach {function.name}",
        documents={"agent_config.json": config},
        run_id=run_id or run_id_for(),
    )
    log_runs(store, run)
    return config


def answer_tool_calls(calls: DataFrame, function: SqlFunction) -> DataFrame:
    """Return each distinct call with its ``outcome`` ('ok', 'unknown_tool' or 'bad_arguments') and ``forecast``."""
    signature = Signature(function.parameters)
    is_known = col("tool_name").eqNullSafe(function.name)
    arguments_df = (
        calls.withColumn("record", when(is_known, parse_record("tool_args", signature)))
        .select("call_id", "session_id", is_known.alias("is_known"), "record.*")
        .distinct()
    )
    outcome = (
        when(~col("is_known"), "unknown_tool")
        .when(all_finite(signature.columns), "ok")
        .otherwise("bad_arguments")
    )
    forecast = decode_forecast(function.call())
    return arguments_df.select(
        "call_id", "session_id", outcome.alias("outcome"), forecast.alias("forecast")
    )


def answer_questions(
    questions: DataFrame, function: SqlFunction, feature_values: Column, scorer: Scorer
) -> DataFrame:
    """Call the function on the features of each ``question`` and format a natural-language answer.

    ``feature_values`` is a struct of candidate values per feature, from ``extract_feature_values`` or a language
    model. ``scorer`` finds the nearest stored example, which the answer cites. Questions with ambiguous
    features ('ambiguous') or missing features ('needs_features') get a request for clarification.
    """
    candidates = {
        param: col("_readings")[param.column] for param in function.parameters
    }
    features_df = questions.withColumn("_readings", feature_values).withColumns(
        {
            param.column: when(size(values) == 1, values[0])
            for param, values in candidates.items()
        }
    )
    missing = concat_ws(
        ", ",
        *[when(size(values) == 0, param.key) for param, values in candidates.items()],
    )
    ambiguous = concat_ws(
        ", ",
        *[when(size(values) > 1, param.key) for param, values in candidates.items()],
    )
    inputs = concat_ws(
        ", ",
        *[
            format_string(f"{param.key} %s", param.column)
            for param in function.parameters
        ],
    )
    example = get("nearest", 0)
    citation = format_string(
        "The most similar stored example, number %d, has the value %.3f.",
        example["example_id"],
        example["label"],
    )
    forecast_text = format_string("For %s the forecast is %.3f.", inputs, "forecast")
    explanation = concat_ws(" ", forecast_text, when(example.isNotNull(), citation))
    outcome = (
        when(ambiguous != "", "ambiguous")
        .when(missing != "", "needs_features")
        .when(isnull("forecast"), "no_forecast")
        .otherwise("answered")
    )
    answer = (
        when(col("outcome") == "answered", explanation)
        .when(
            col("outcome") == "ambiguous",
            format_string("Which number do you mean for: %s?", ambiguous),
        )
        .when(
            col("outcome") == "needs_features",
            format_string("To make a forecast I still need: %s.", missing),
        )
        .otherwise("The model has no examples to forecast from.")
    )
    scored_df = scorer.score(features_df).withColumn(
        "forecast", decode_forecast(function.call())
    )
    return (
        scored_df.withColumn("outcome", outcome)
        .withColumn("answer", answer)
        .drop("nearest", "question", "_readings")
    )
