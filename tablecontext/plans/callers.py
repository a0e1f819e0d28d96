"""Jobs that expose models as SQL functions for analysts and chat agents."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecontext.functions.payloads import decode_forecast
from tablecontext.functions.questions import extract_feature_values
from tablecontext.lifecycle import agent
from tablecontext.lifecycle.sql_functions import (
    SqlFunction,
    publish,
    publish_latest_versions,
)
from tablecontext.lifecycle.validation import (
    validate_description,
    validate_literal_calls,
)
from tablecontext.lifecycle.what_if import forecast_with_evidence
from tablecontext.operators.execution import spread
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    DWELLING_TYPE,
    FEATURES,
    HOUSE_VALUE,
    QUESTION_CUES,
    SIGNATURE,
    read_blocks,
    read_registry,
)
from tablecontext.predictors.neighbours import NearestExamples
from tablecontext.sources.local import create_local_df
from tablecontext.sources.store import Store
from tablecontext.sources.tables import read_table

# Smoke test inputs for a newly published function: low-, middle- and high-income neighbourhoods.
SAMPLE_ROWS = ((1.9, 44.0, 4.1, 3.6), (3.7, 28.0, 5.1, 2.8), (7.65, 15.0, 6.8, 2.4))

_DISTRICT_REPORT_SQL = """
SELECT district_id,
       count(*) AS n_blocks,
       count(forecast) AS n_scored,
       avg(forecast) AS mean_forecast,
       min(forecast) AS min_forecast,
       max(forecast) AS max_forecast,
       count_if(abs(medhouseval) < double('inf') AND forecast - medhouseval > 1e-6) AS n_undervalued
FROM (
    SELECT district_id,
           medhouseval,
           double(get_json_object(forecast_house_value(medinc, houseage, averooms, aveoccup), '$.forecast'))
               AS forecast
    FROM {block_groups}
)
GROUP BY district_id
"""

logger = logging.getLogger(__name__)


def _publish_house_value(
    spark: SparkSession, tables: str, store: str | None, namespace: str | None = None
) -> SqlFunction:
    registry = read_registry(spark, tables, store)
    return publish(registry, registry.entry(HOUSE_VALUE), SIGNATURE, namespace)


def publish_forecast_function(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Create ``forecast_house_value`` for this session, try it on literals, and run it over the table.

    Returns every block group with the function's JSON and the number in it.
    """
    function = _publish_house_value(spark, tables, store)
    validate_literal_calls(function, SAMPLE_ROWS)
    logger.info("published %s: %s", function.name, validate_description(function))
    blocks_df = read_blocks(spark, tables, store).select("block_id", *FEATURES)
    return blocks_df.withColumn("forecast_json", function.call()).withColumn(
        "forecast", decode_forecast("forecast_json")
    )


def publish_durable_function(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Create a persistent, pure SQL function in the store's namespace and score its check cases without Python."""
    function = _publish_house_value(
        spark, tables, store, Store(spark, store).create_namespace()
    )
    cases_df = spread(
        read_table(spark, tables, "check_cases").filter(
            col("model_name") == HOUSE_VALUE
        ),
        "case_id",
    )
    return cases_df.select(
        "case_id", decode_forecast(function.call()).alias("forecast")
    )


def sql_function(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Create ``forecast_<model>`` for the latest version of every model.

    Returns one row per function parameter, read back from the catalog to reflect what callers see.
    """
    parameter_rows = []
    for entry, function in publish_latest_versions(
        read_registry(spark, tables, store), classifiers=[DWELLING_TYPE]
    ):
        metadata = function.describe()
        parameter_rows += [
            (
                function.name,
                pos,
                entry.version,
                param.key.lower(),
                param.dtype,
                param.about,
                metadata.return_type,
            )
            for pos, param in enumerate(metadata.parameters)
        ]
    schema = """function_name string, pos int, model_version int, parameter_name string, parameter_type string,
                parameter_comment string, return_type string"""
    return create_local_df(spark, parameter_rows, schema)


def sql_score_table(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Query the published function in plain SQL to report forecasts and undervalued block groups by district."""
    _publish_house_value(spark, tables, store)
    return spark.sql(
        _DISTRICT_REPORT_SQL, block_groups=read_blocks(spark, tables, store)
    )


def inline_values(
    spark: SparkSession,
    tables: str,
    cases: Sequence[Sequence[float]] = (),
    store: str | None = None,
) -> DataFrame:
    """Score what-if cases of four feature values each, and include the mean label of similar block groups."""
    schema = ", ".join(["case_no int", *[f"{name} double" for name in FEATURES]])
    cases_df = create_local_df(
        spark, [(case_no, *case) for case_no, case in enumerate(cases, 1)], schema
    )
    function = _publish_house_value(spark, tables, store)
    return forecast_with_evidence(
        cases_df, "case_no", function, read_blocks(spark, tables, store), BLOCK_LAYOUT
    )


def attach_agent_tool(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Register the forecast function as a chat agent tool, log the configuration, and execute the tool calls.

    Returns one row per call, with an ``outcome`` of 'ok', 'unknown_tool' or 'bad_arguments'.
    """
    function = _publish_house_value(spark, tables, store)
    agent.attach_tool(function, Store(spark, store))
    return agent.answer_tool_calls(read_table(spark, tables, "tool_calls"), function)


def answer_questions_with_agent(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Answer user questions: extract feature values by keyword, call the tool and cite the nearest example.

    Returns one row per call. If a feature is missing or ambiguous, the ``answer`` asks for clarification.
    """
    registry = read_registry(spark, tables, store)
    entry = registry.entry(HOUSE_VALUE)
    questions_df = (
        read_table(spark, tables, "tool_calls")
        .select("call_id", "session_id", "question")
        .distinct()
    )
    function = publish(registry, entry, SIGNATURE)
    neighbour_scorer = registry.scorer(entry, NearestExamples(1))
    return agent.answer_questions(
        questions_df,
        function,
        extract_feature_values("question", QUESTION_CUES),
        neighbour_scorer,
    )
