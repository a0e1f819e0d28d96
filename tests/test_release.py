import json
import math
from dataclasses import replace

import pytest

from tablecontext.lifecycle.deployment import Deployments
from tablecontext.lifecycle.registry import ModelStore
from tablecontext.lifecycle.release import Release
from tablecontext.lifecycle.runs import collect_runs, entry_table
from tablecontext.lifecycle.sql_functions import publish
from tablecontext.lifecycle.validation import (
    case_report_table,
    validate_predictions_match,
    report_cases,
    validate_deployments,
)
from tablecontext.operators.checks import CheckFailed
from tablecontext.operators.sampling import TooFewRows
from tablecontext.plans import releases
from tablecontext.plans.common_sql import USABLE_BLOCKS
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    FEATURES,
    HOUSE_VALUE,
    SIGNATURE,
    open_model_store,
    read_registry,
)
from tablecontext.plans.releases_sql import ENDPOINT_VALIDATION
from tablecontext.signature import Layout, Signature
from tablecontext.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    exact_prediction,
    r_squared,
    run_sql,
    to_tuples,
)


def read_deployments(spark, tables, store):
    return Deployments(store, read_table(spark, tables, "endpoints")).read()


@pytest.mark.parametrize(
    ("folder", "new_version", "least_r2"),
    [("small", 13, 0.5), ("awkward", 11, -math.inf)],
)
def test_training_evaluates_logs_and_registers(
    spark, request, store, folder, new_version, least_r2
):
    tables = request.getfixturevalue(folder)
    usable = run_sql(tables, f"FROM {USABLE_BLOCKS}").to_pandas()
    rows = (
        releases.train_and_register_model(spark, tables, store.root)
        .toPandas()
        .merge(usable, validate="1:1")
    )
    context, evaluated = (
        rows[rows.used_as == role] for role in ("context", "evaluated")
    )
    n_test = math.ceil(len(usable) / 5)
    summary = rows.iloc[0]
    assert (summary.n_train, summary.n_test, summary.new_version) == (
        len(usable) - n_test,
        n_test,
        new_version,
    )
    assert sorted(context.pos) == list(range(100)) and sorted(evaluated.pos) == list(
        range(min(100, n_test))
    )

    examples = context[FEATURES].values.tolist()
    expected = [
        exact_prediction(examples, context.medhouseval, row)
        for row in evaluated[FEATURES].values
    ]
    assert (
        list(evaluated.prediction) == pytest.approx(expected)
        and context.prediction.isna().all()
    )
    assert summary.r2 == pytest.approx(
        r_squared(evaluated.medhouseval, evaluated.prediction)
    )
    assert summary.r2 > least_r2

    (run,) = collect_runs(entry_table(store).read()).collect()
    assert (run.rmse, run.r2, run.context_samples, run.n_features) == (
        summary.rmse,
        summary.r2,
        100,
        4,
    )
    assert run.model_source and run.model_type and run.architecture


def test_deploying_again_creates_nothing_twice_and_finishes_what_waited(
    spark, awkward, store, caplog
):
    first, second = (
        releases.deploy_latest_versions(spark, awkward, store.root).collect()
        for _ in range(2)
    )
    assert "unregistered model, such as 'ghost_model'" in caplog.text
    assert {
        row.endpoint_name for row in second if row.action not in ("skip", "no_version")
    } == {"first", "starting"}
    stored = read_deployments(spark, awkward, store)
    assert stored.count() == len(first) == len(second)
    assert_rows_equal(
        stored.where("endpoint_name = 'current'"),
        [(HOUSE_VALUE, "current", 10, 9, "READY", "Large", True)],
    )


def test_a_rollback_changes_the_stored_deployments(spark, small, store):
    decided = releases.rollback_degraded_endpoints(spark, small, store.root)
    assert not decided.where("action = 'rollback'").isEmpty()
    stored = (
        read_deployments(spark, small, store)
        .select("endpoint_name", "served_version")
        .dropna()
    )
    assert_rows_equal(
        stored, to_tuples(decided.select("endpoint_name", "final_version"))
    )


def test_validation_works_in_portions_and_reports_every_case(spark, awkward, store):
    registry = replace(read_registry(spark, awkward), max_broadcast_values=4 * 100)
    endpoints, cases = (
        read_table(spark, awkward, name) for name in ("endpoints", "check_cases")
    )
    expected = run_sql(awkward, ENDPOINT_VALIDATION)
    checked = validate_deployments(endpoints, cases, registry, store)
    assert_rows_equal(checked.select(expected.column_names), to_tuples(expected))
    assert case_report_table(store).read().count() == sum(
        expected["n_cases"].to_pylist()
    )


def test_validation_fails_if_sql_answers_with_another_version(spark, awkward, store):
    registry = read_registry(spark, awkward)
    cases = read_table(spark, awkward, "check_cases").selectExpr(
        "*", "10 AS model_version"
    )
    outdated = publish(registry, registry.entry(HOUSE_VALUE, 9), SIGNATURE)
    with pytest.raises(CheckFailed, match="record and SQL agree"):
        report_cases(
            cases,
            BLOCK_LAYOUT,
            registry.scorer(registry.entry(HOUSE_VALUE)),
            outdated,
            store,
        )


def test_a_durable_function_of_another_version_is_noticed(spark, awkward, store):
    registry = read_registry(spark, awkward)
    outdated = publish(
        registry, registry.entry(HOUSE_VALUE, 9), SIGNATURE, store.create_namespace()
    )
    current = publish(registry, registry.entry(HOUSE_VALUE), SIGNATURE)
    with pytest.raises(CheckFailed, match="answer differently"):
        validate_predictions_match(outdated, current, [dict.fromkeys(FEATURES, 2.0)])


def test_a_release_runs_all_five_stages(spark, small, store):
    result = releases.release_end_to_end(spark, small, store.root).toPandas()
    cases = run_sql(
        small, f"FROM check_cases WHERE model_name = '{HOUSE_VALUE}'"
    ).to_pandas()
    rows = result.merge(cases, how="outer", validate="1:1")
    assert len(rows) == len(cases) == len(result) and set(rows.new_version) == {13}
    assert (
        rows.prediction.equals(rows.sql_prediction)
        and rows.prediction.corr(rows.medinc) > 0.6
    )
    assert (
        rows.prediction.notna() == (rows[FEATURES].abs() < math.inf).all(axis=1)
    ).all()
    assert ((rows.status == "OK") == rows.prediction.between(rows.lo, rows.hi)).all()

    serving = read_deployments(spark, small, store).where(
        f"model_name = '{HOUSE_VALUE}' AND served_version = 13"
    )
    assert set(rows.n_updated) == {serving.count()} != {0}
    assert spark.catalog.functionExists(
        f"{store.create_namespace()}.forecast_house_value"
    )
    (attached,) = (
        collect_runs(entry_table(store).read()).where("config IS NOT NULL").collect()
    )
    assert json.loads(attached.config)["tools"][0]["name"] == "forecast_house_value"


def test_a_failed_stage_stops_the_release_and_a_restart_skips_what_finished(
    spark, awkward, store, monkeypatch
):
    undisturbed = to_tuples(releases.release_end_to_end(spark, awkward))
    started = []

    def failing_once(stage):
        def run_stage(release):
            started.append(stage.__name__)
            stage(release)
            if started.count(stage.__name__) == 1:
                raise InterruptedError

        run_stage.__name__ = stage.__name__
        return run_stage

    stages = ["register", "deploy", "publish", "attach", "validate"]
    for name in stages:
        monkeypatch.setattr(Release, name, failing_once(getattr(Release, name)))
    for _ in stages:
        with pytest.raises(InterruptedError):
            releases.release_end_to_end(spark.newSession(), awkward, store.root)
    for _ in range(2):
        assert_rows_equal(
            releases.release_end_to_end(spark.newSession(), awkward, store.root),
            undisturbed,
        )
    assert started == [name for name in stages for _ in range(2)]
    assert (
        open_model_store(spark, awkward, store.root)
        .registry()
        .entry(HOUSE_VALUE)
        .version
        == 11
    )
    assert collect_runs(entry_table(store).read()).count() == 2


def test_a_first_model_on_another_table_with_other_number_types_is_released(
    spark, awkward, store
):
    features = [
        "CAST(id % 7 / 3 AS FLOAT) AS a",
        "CAST(id % 11 / 4 AS DECIMAL(9, 2)) AS b",
        "CAST(id % 5 AS INT) AS c",
    ]
    table = spark.range(200).selectExpr("id", *features, "id % 7 AS y")
    cases = table.selectExpr(
        "id AS case_id",
        "'other' AS model_name",
        "a",
        "b",
        "c",
        "y - 2D AS lo",
        "y + 2D AS hi",
    )
    models = ModelStore(store, Layout("id", Signature.of("a", "b", "c"), "y"))
    report = Release(
        models, "other", "first", table, read_table(spark, awkward, "endpoints"), cases
    ).run()
    assert_rows_equal(
        report.groupBy("model_version", "status").count(), [(1, "OK", 200)]
    )
    created = read_deployments(spark, awkward, store).where("model_name = 'other'")
    assert_rows_equal(
        created, [("other", "other-endpoint", 1, None, "READY", "Small", True)]
    )


def test_a_new_label_releases_the_next_version(spark, awkward, store):
    released = [
        releases.release_end_to_end(spark, awkward, store.root, label).first()
        for label in ("may", "june")
    ]
    assert [row.new_version for row in released] == [11, 12]


def test_too_few_labelled_rows_release_nothing(spark, no_activity, store):
    with pytest.raises(TooFewRows):
        releases.release_end_to_end(spark, no_activity, store.root)
    assert (
        open_model_store(spark, no_activity, store.root)
        .registry()
        .entry(HOUSE_VALUE)
        .version
        == 10
    )
