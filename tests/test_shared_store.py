"""Test independent jobs that share state only through the store, across all model flavors."""

import json

import numpy as np
import pytest

from tablecontext.cli import main
from tablecontext.lifecycle.runs import collect_runs, entry_table
from tablecontext.operators.least_squares import fit_least_squares
from tablecontext.operators.sampling import TooFewRows
from tablecontext.plans import (
    callers,
    messages,
    prediction,
    releases,
    streams,
    versions,
)
from tablecontext.plans.common_sql import USABLE_BLOCKS
from tablecontext.plans.housing import (
    FEATURES,
    HOUSE_VALUE,
    open_model_store,
    read_blocks,
    read_registry,
)
from tablecontext.plans.releases_sql import REFRESHED_BLOCKS
from tablecontext.signature import Layout, Signature, SignatureError
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    r_squared,
    read_arrow_table,
    run_sql,
    to_tuples,
)


@pytest.mark.parametrize(
    "settings",
    [{}, {"method": "process", "context_size": 120, "features": FEATURES[:0:-1]}],
)
def test_registered_version_is_used_by_downstream_jobs(spark, awkward, store, settings):
    def run_job(job, **options):
        return job(spark.newSession(), awkward, store=store.root, **options)

    evaluated_df = run_job(releases.train_and_register_model, **settings).where(
        "used_as = 'evaluated'"
    )
    expected = dict(to_tuples(evaluated_df.select("block_id", "prediction")))
    run_job(versions.fit_context)
    deployed_df = run_job(releases.deploy_latest_versions)
    assert_rows_equal(
        deployed_df.where("endpoint_name = 'outdated'").select(
            "action", "served_version"
        ),
        [("update", 11)],
    )
    validation_report = (
        run_job(releases.validate_release).toPandas().set_index("endpoint_name")
    )
    assert (
        len(validation_report) == deployed_df.count()
        and validation_report.passed["no-context"]
    )
    for job in (prediction.predict_regression, prediction.rescore_stale):
        rows = run_job(job).toPandas().set_index("block_id")
        assert set(rows.model_version) == {11}
        assert rows.prediction[list(expected)].to_dict() == pytest.approx(expected)
    assert run_job(streams.score_stream).first().model_version == 11


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_refresh_matches_reference_sql_and_is_idempotent(spark, request, store, folder):
    tables = request.getfixturevalue(folder)
    first_df = releases.refresh_through_store(spark, tables, store.root)
    assert_matches_sql(first_df, tables, REFRESHED_BLOCKS)
    skipped_df = releases.refresh_through_store(spark, tables, store.root).where(
        "action = 'skip'"
    )
    assert_rows_equal(
        skipped_df.drop("action", "n_updated"),
        to_tuples(first_df.drop("action", "n_updated")),
    )


def test_refresh_raises_without_usable_updates(spark, no_activity):
    with pytest.raises(TooFewRows):
        releases.refresh_through_store(spark, no_activity)


def test_releases_least_squares_model_and_preserves_older_versions(
    spark, awkward, store
):
    blocks = run_sql(awkward, f"FROM {USABLE_BLOCKS}").to_pandas().assign(one=1.0)
    weights = np.linalg.lstsq(blocks[["one", *FEATURES]], blocks.medhouseval)[0]
    cases = (
        read_arrow_table(awkward, "check_cases")
        .to_pandas()
        .query(f"model_name == '{HOUSE_VALUE}'")
    )
    rows = (
        releases.release_own_model(spark, awkward, store.root)
        .toPandas()
        .merge(cases, how="outer", validate="1:1")
    )
    expected = list(
        weights[0] + rows[FEATURES].where(np.isfinite(rows[FEATURES])) @ weights[1:]
    )
    assert (
        list(rows.prediction)
        == pytest.approx(expected, nan_ok=True)
        == list(rows.sql_prediction)
    )
    assert set(zip(rows.new_version, rows.n_fitted, rows.n_updated)) == {
        (11, len(blocks), 3)
    }
    assert ((rows.status == "OK") == rows.prediction.between(rows.lo, rows.hi)).all()

    before_df, after_df = (
        versions.compare_versions(spark, awkward, root) for root in (None, store.root)
    )
    rmse_by_version = dict(to_tuples(after_df.select("model_version", "rmse")))
    assert rmse_by_version.pop(11) == pytest.approx(
        np.std(blocks.medhouseval - blocks[["one", *FEATURES]] @ weights)
    )
    assert rmse_by_version == pytest.approx(
        dict(to_tuples(before_df.select("model_version", "rmse")))
    )


def test_any_picklable_model_serves_tables_requests_and_sql(spark, awkward, store):
    class RowMaxModel:
        def predict(self, features):
            return features.max(axis="columns")

    model_store = open_model_store(spark, awkward, store.root)
    entry = model_store.save_own(
        HOUSE_VALUE, RowMaxModel(), read_blocks(spark, awkward)
    )
    assert (entry.version, entry.flavor, len(entry.input_example)) == (11, "custom", 3)
    assert read_registry(spark, awkward, store.root).context_rows(entry).isEmpty()
    callers.sql_function(spark, awkward, store.root)
    assert json.loads(
        spark.sql("SELECT forecast_house_value(1, 7, 3, 4)").first()[0]
    ) == {"forecast": 7}
    scored_df = messages.score_requests(spark, awkward, store.root).selectExpr(
        "request_id", "posexplode(predictions)"
    )
    row_max_expr = f"greatest({', '.join(FEATURES)})"
    expected_df = (
        messages.records_source(spark, awkward)
        .dropna()
        .selectExpr("request_id", "pos", row_max_expr)
    )
    assert_rows_equal(scored_df.dropna(), to_tuples(expected_df))


def test_least_squares_handles_outlier_and_rejects_rank_deficient_input(spark):
    layout = Layout("id", Signature.of("a", "b"), "y")
    df = spark.range(0, 60, 1, 7).selectExpr(
        "id", "if(id = 9, 1e9, id % 7) AS a", "if(id = 9, 2e9, id % 5) AS b"
    )
    model = fit_least_squares(df.selectExpr("*", "3 + a / 4 - b AS y"), layout)
    assert [model.intercept, *model.weights] == pytest.approx([3, 0.25, -1], rel=1e-5)
    for rank_deficient_df in (
        df.selectExpr("id", "a", "2 * a AS b", "b AS y"),
        df.selectExpr("*", "b AS y").limit(0),
    ):
        with pytest.raises(ValueError, match="unique fit"):
            fit_least_squares(rank_deficient_df, layout)


def test_releases_tasks_from_settings(spark, small, store):
    result = releases.release_tasks_from_settings(spark, small, store.root).toPandas()
    blocks = read_arrow_table(small, "block_groups").to_pandas()
    runs = collect_runs(entry_table(store).read()).toPandas().set_index("run_name")
    for task in releases.TASKS:
        name, features = task["name"], task["features"]
        rows = result[result.model_name == name].merge(blocks, validate="1:1")
        test_rows = rows.query("used_as == 'test'")
        n_labelled = np.isfinite(rows[task["target"]]).sum()
        assert (
            len(rows)
            == np.isfinite(blocks[features]).all(axis=1).sum()
            == np.isfinite(rows.prediction).sum()
        )
        assert (len(test_rows), (rows.used_as == "context").sum()) == (
            -(-n_labelled // 5),
            task["context_size"],
        )
        assert (
            0.35
            < r_squared(test_rows.label, test_rows.prediction)
            == pytest.approx(runs.r2[f"register {name}"])
        )
        (response,) = spark.sql(
            f"SELECT forecast_{name}({', '.join(map(str, rows[features].iloc[0]))})"
        ).first()
        assert json.loads(response)["forecast"] == pytest.approx(rows.prediction[0])
        deployments_df = spark.table(f"{store.namespace}.deployments").where(
            f"model_name = '{name}'"
        )
        assert_rows_equal(deployments_df.select("served_version"), [(1,)])


@pytest.mark.parametrize(
    ("features", "problem"),
    [
        (["nope"], "missing"),
        (["dwelling"], "not numeric"),
        (["medinc"], "among the features"),
    ],
)
def test_invalid_task_settings_raise_signature_error(spark, tiny, features, problem):
    tasks = json.dumps([{"name": "task", "target": "medinc", "features": features}])
    with pytest.raises(SignatureError, match=problem):
        main(["release_tasks_from_settings", "--tables", tiny, "--tasks", tasks])
