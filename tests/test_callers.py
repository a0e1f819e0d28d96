"""Tests for SQL functions, custom models and the agent tool."""

import json
import math

import pytest
from pyspark.errors import PythonException

from tablecontext.functions.questions import parse_question
from tablecontext.lifecycle.agent import attach_tool
from tablecontext.lifecycle.custom_models import PackagedModel
from tablecontext.lifecycle.runs import collect_runs, entry_table
from tablecontext.lifecycle.sql_functions import function_name, publish
from tablecontext.lifecycle.what_if import forecast_with_evidence
from tablecontext.plans import callers
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    HOUSE_VALUE,
    QUESTION_CUES,
    SIGNATURE,
    read_registry,
)
from tablecontext.sources.local import create_local_df
from tests.support import (
    add_rows,
    assert_rows_equal,
    get_physical_plan,
    read_arrow_table,
)


def forecast(spark, call_expr: str):
    response_json = spark.sql(f"SELECT {call_expr}").first()[0]
    return response_json and json.loads(response_json)["forecast"]


def test_republishing_replaces_function(spark, awkward):
    registry = read_registry(spark, awkward)
    forecasts = []
    for version in (9, 10):
        function = publish(registry, registry.entry(HOUSE_VALUE, version), SIGNATURE)
        forecasts.append(forecast(spark, "forecast_house_value(3.5, 20, 5.25, 3.0)"))
    description = function.describe()
    assert forecasts[0] != forecasts[1] and description.comment.startswith(
        "Version 10 of house_value"
    )
    assert [
        (param.key, param.dtype, param.about) for param in description.parameters
    ] == [(param.key, "double", param.about) for param in SIGNATURE]
    assert forecast(spark, "forecast_house_value(3.5, NULL, 5.25, 3.0)") is None


def test_persistent_function_runs_in_other_sessions_without_python_udf(
    spark, awkward, store
):
    registry = read_registry(spark, awkward)
    entry = registry.entry(HOUSE_VALUE)
    arguments = "(1e200, 20, 5.25, 3.0)"
    persistent_function, temp_function = (
        publish(registry, entry, SIGNATURE, namespace)
        for namespace in (store.create_namespace(), None)
    )
    other_session = spark.newSession()
    assert forecast(
        other_session, persistent_function.name + arguments
    ) == pytest.approx(forecast(spark, temp_function.name + arguments))
    assert "Python" not in get_physical_plan(
        other_session.sql(
            f"SELECT {persistent_function.name}(id, 1, 2, 3) FROM range(3)"
        )
    )


def test_all_model_flavors_are_callable_after_publishing_in_new_session(spark, awkward):
    session = spark.newSession()
    callers.sql_function(session, awkward)
    assert forecast(session, "forecast_house_value_linear(4, 1, 0)") == pytest.approx(
        -0.25 + 0.5 * 4 - 2 * 1
    )
    assert forecast(session, "forecast_dwelling_type(1, 2, 3, 4)") in (
        "flat",
        "Flat",
        "étage",
    )
    assert forecast(session, "forecast_broken_linear(1)") is None
    assert forecast(session, "forecast_empty_model(1, 2, 3, 4)") is None
    registry = read_registry(spark, awkward)
    features_df = spark.sql("SELECT 1 medinc, 2 houseage, 3 averooms, 4 aveoccup")
    named_args_forecast = forecast(
        session,
        "forecast_house_value(medinc => 1, houseage => 2, averooms => 3, aveoccup => 4)",
    )
    assert (
        named_args_forecast
        == registry.scorer(registry.entry(HOUSE_VALUE))
        .score(features_df)
        .first()
        .prediction
    )


def test_what_if_forecast_includes_label_stats_of_similar_rows(spark, awkward):
    registry = read_registry(spark, awkward)
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    function = publish(registry, registry.entry(HOUSE_VALUE), SIGNATURE)
    case_rows = [("a", 10, 1, 1, 1), ("b", 99, 1, 1, 1), ("c", None, 1, 1, 1)]
    cases_df = create_local_df(spark, case_rows, f"name string, {feature_ddl}")
    block_rows = [(n, income, 1, 1, 1, n) for n, income in enumerate([8.5, 11.5, 12.5])]
    labelled_df = create_local_df(
        spark, block_rows, f"block_id long, {feature_ddl}, medhouseval double"
    )
    forecasts_df = forecast_with_evidence(
        cases_df, "name", function, labelled_df, BLOCK_LAYOUT
    )
    result_df = forecasts_df.selectExpr(
        "name", "n_similar", "mean_label", "forecast IS NOT NULL"
    )
    assert_rows_equal(
        result_df, [("a", 2, 0.5, True), ("b", 0, None, True), ("c", None, None, False)]
    )


def test_what_if_results_are_independent_of_batch_size(spark, tiny, monkeypatch):
    cases = [(income, 30.0, 5.0, 3.0) for income in (2.5, 3.0, 3.5, 4.0, 4.5)]
    single_batch_rows = callers.inline_values(spark, tiny, cases).collect()
    monkeypatch.setattr("tablecontext.lifecycle.what_if.CASES_PER_PASS", 2)
    assert_rows_equal(callers.inline_values(spark, tiny, cases), single_batch_rows)
    assert len(single_batch_rows) == 5 and all(
        row.n_similar and row.forecast for row in single_batch_rows
    )
    assert callers.inline_values(spark, tiny).isEmpty()


def test_function_name_rejects_sql_injection():
    with pytest.raises(ValueError):
        function_name("x() RETURN 1; --")


def test_custom_model_can_be_saved_loaded_and_called_from_sql(spark, store):
    class LinearModel:
        def predict(self, batch):
            assert batch.notna().all(axis=None)
            return batch["b"] * 10 + batch["a"]

    PackagedModel.of(spark, LinearModel(), ["b", "a"]).save(store, "own", 3)
    model = PackagedModel.load(store, "own", 3)
    features_df = create_local_df(
        spark, [(1, 2.0), (None, 2.0), (3, math.inf)], "a int, b double"
    )
    assert_rows_equal(
        model.score(features_df).drop("b"), [(1, 21.0), (None, None), (3, None)]
    )
    model.register("own_model")
    assert spark.sql("SELECT own_model(4, 0.5)").first()[0] == 40.5


def test_score_raises_on_prediction_count_mismatch(spark):
    class SinglePredictionModel:
        def predict(self, batch):
            return [1.0]

    with pytest.raises(PythonException, match="1 predictions for 5 rows"):
        PackagedModel.of(spark, SinglePredictionModel(), ["id"]).score(
            spark.range(0, 5, 1, 1)
        ).collect()


def test_logged_agent_config_describes_function(spark, awkward, store):
    registry = read_registry(spark, awkward)
    config = attach_tool(
        publish(registry, registry.entry(HOUSE_VALUE), SIGNATURE), store, "some-model"
    )
    assert json.loads(collect_runs(entry_table(store).read()).first().config) == config
    assert (
        config["language_model"] == "some-model"
        and "forecast_house_value" in config["instructions"]
    )
    assert config["tools"][0]["parameters"]["required"] == SIGNATURE.keys


def test_parse_question_extracts_feature_values():
    # These questions are synthetic test data.
    expected = {
        "Value for $52k income, 12yo homes?": (5.2, 12, None, None),
        "Income: 61,500. 9-year-old houses, 6 rooms and 2.5 residents": (
            6.15,
            9,
            6,
            2.5,
        ),
        "4,5 ZIMMER, 3 Personen, Alter 30, Einkommen 4,2": (4.2, 30, 4.5, 3),
        "how many rooms? 3 mushrooms on page 4": (None, None, None, None),
        "filler " * 5_000 + "1" * 5_000 + " and 7 rooms": (None, None, 7, None),
        "MedInc 8.3 HouseAge 41 AveRooms 6.9 AveOccup 2.5": (8.3, 41, 6.9, 2.5),
        "8.325 income 41 years 6.984 rooms 2.5 people": (8.325, 41, 6.984, 2.5),
        "Einkommen 83.000, 41 Jahre": (8.3, 41, None, None),
        "I moved 2 years ago. We earn 1,250,000.50 and live in homes aged 41": (
            125.00005,
            41,
            None,
            None,
        ),
        None: (None, None, None, None),
    }
    for question, values in expected.items():
        assert list(parse_question(question, QUESTION_CUES).values()) == [
            [value] if value else [] for value in values
        ]


def test_agent_requests_clarification_for_ambiguous_questions(spark, awkward, tmp_path):
    # These questions are synthetic test data.
    ambiguous_questions = {
        "Income 8, lived here 2 years, homes aged 41, 6 rooms, 3 people": "HouseAge",
        "Income 8, age 41, rooms 6 people": "AveRooms, AveOccup",
        "Einkommen 12.345, Alter 41, 6 Zimmer, 3 Personen": "MedInc",
    }
    for table_name in ("model_versions", "model_contexts"):
        add_rows(tmp_path, table_name, read_arrow_table(awkward, table_name))
    add_rows(
        tmp_path,
        "tool_calls",
        [
            {"call_id": call_id, "question": text}
            for call_id, text in enumerate(ambiguous_questions)
        ],
    )
    answers_df = callers.answer_questions_with_agent(spark, str(tmp_path)).select(
        "outcome", "forecast", "answer"
    )
    assert_rows_equal(
        answers_df,
        [
            ("ambiguous", None, f"Which number do you mean for: {keys}?")
            for keys in ambiguous_questions.values()
        ],
    )


def test_agent_forecasts_match_tool_call_forecasts(spark, small):
    answers_pdf = callers.answer_questions_with_agent(spark, small).toPandas()
    calls_pdf = callers.attach_agent_tool(spark, small).toPandas()
    joined_pdf = answers_pdf.merge(
        calls_pdf, on="call_id", how="outer", validate="1:1", suffixes=("", "_of_call")
    )
    successful_pdf = joined_pdf[
        (joined_pdf.outcome == "answered") & (joined_pdf.outcome_of_call == "ok")
    ]
    assert (
        len(joined_pdf) == len(answers_pdf)
        and (answers_pdf.outcome == "answered").mean() > 0.95
    )
    assert list(successful_pdf.forecast) == pytest.approx(
        list(successful_pdf.forecast_of_call)
    )
    assert successful_pdf.answer.str.contains("most similar stored example").all()
    assert (
        answers_pdf[answers_pdf.outcome == "needs_features"]
        .answer.str.contains("I still need: MedInc")
        .all()
    )
