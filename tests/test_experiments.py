"""Test held-out accuracy, split sizes and label leakage for jobs with implementation-defined sampling and models."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tablecontext.lifecycle.runs import collect_runs, entry_table
from tablecontext.plans import experiments, many_tasks, prediction
from tablecontext.plans.housing import FEATURES
from tests.support import add_rows, r_squared, read_arrow_table, to_tuples


def read_logged_runs(store) -> pd.DataFrame:
    return collect_runs(entry_table(store).read()).toPandas()


def read_blocks(tables: str) -> pd.DataFrame:
    blocks = read_arrow_table(tables, "block_groups").to_pandas()
    return blocks.assign(can_score=np.isfinite(blocks[FEATURES]).all(axis=1))


def assert_split_sizes(used_as: pd.Series) -> None:
    n_test = math.ceil(len(used_as) / 5)
    assert ((used_as == "test").sum(), (used_as == "context").sum()) == (
        n_test,
        min(100, len(used_as) - n_test),
    )


def test_holdout_regression(spark, small, store):
    rows = experiments.holdout_regression(spark, small, store.root).toPandas()
    assert sorted(rows.block_id) == sorted(
        read_blocks(small).query("can_score").block_id
    )
    assert np.isfinite(rows.prediction).all()
    assert (np.isfinite(rows.medhouseval) == (rows.used_as != "unlabelled")).all()
    assert_split_sizes(rows.query("used_as != 'unlabelled'").used_as)
    test = rows.query("used_as == 'test'")
    assert (
        0.7
        < r_squared(test.medhouseval, test.prediction)
        == pytest.approx(read_logged_runs(store).r2.item())
    )


def test_holdout_classification(spark, small, store):
    rows = experiments.holdout_classification(spark, small, store.root).toPandas()
    assert (rows.dwelling.isna() == (rows.used_as == "unlabelled")).all()
    assert_split_sizes(rows.dropna().used_as)
    assert set(rows.predicted_class) <= set(rows.query("used_as == 'context'").dwelling)
    assert rows.probability.between(0, 1, inclusive="right").all()
    test = rows.query("used_as == 'test'")
    logged = entry_table(store).read().where("entry_key = 'accuracy'").first()
    assert (
        0.7
        < (test.dwelling == test.predicted_class).mean()
        == pytest.approx(logged.metric_value)
    )


@pytest.mark.parametrize(
    ("method", "least_r2"), [("robust_kernel", 0.75), ("process", 0.9)]
)
def test_prediction_by_district(spark, small, method, least_r2):
    blocks = read_blocks(small)
    rows = (
        experiments.predict_by_task(spark, small, method)
        .toPandas()
        .merge(blocks, validate="1:1")
    )
    assert len(rows) == len(blocks)
    assert (rows.prediction.notna() == (rows.can_score & (rows.n_context > 0))).all()
    assert set(
        map(tuple, rows[rows.district_id.isna()][["used_as", "n_context"]].values)
    ) == {("other", 0)}
    for _, district in rows.groupby("district_id"):
        assert_split_sizes(
            district[district.can_score & np.isfinite(district.medhouseval)].used_as
        )
        assert set(district.n_context) == {(district.used_as == "context").sum()}
    test = rows.query("used_as == 'test' and n_context >= 50")
    assert r_squared(test.medhouseval, test.prediction) > least_r2


def test_grid_settings_share_one_test_set(spark, tiny, store):
    grid = experiments.context_and_ensemble_grid(spark, tiny, store.root).toPandas()
    n_usable = int(np.isfinite(read_blocks(tiny).query("can_score").medhouseval).sum())
    assert sorted(zip(grid.context_size, grid.n_estimators)) == list(
        experiments.PARAM_GRID
    )
    assert (
        grid.n_context == np.minimum(grid.context_size, n_usable - grid.n_test)
    ).all()
    assert (
        grid.r2.between(0.4, 0.95).all() and np.ptp(grid.rmse**2 / (1 - grid.r2)) < 1e-9
    )
    assert sorted(read_logged_runs(store).rmse) == sorted(set(grid.rmse))
    stored = (
        store.keyed_table("grid_predictions", ["context_size", "n_estimators"])
        .read()
        .toPandas()
    )
    assert list(stored.groupby("block_id").size()) == [5] * math.ceil(n_usable / 5)


def test_boosted_trees_baseline_vs_context_model(spark, small, store):
    rows = experiments.boosted_trees_baseline(spark, small, store.root).toPandas()
    assert_split_sizes(rows.used_as)
    test = rows.query("used_as == 'test'")
    logged = read_logged_runs(store).set_index("run_name").r2
    for prediction_col in ("tree_prediction", "context_prediction"):
        assert np.isfinite(rows[prediction_col]).all()
        assert (
            0.73
            < r_squared(test.medhouseval, test[prediction_col])
            == pytest.approx(logged[prediction_col])
        )

    features_df = spark.createDataFrame(
        rows.merge(read_blocks(small)[["block_id", *FEATURES]])
    )
    vectors = (
        VectorAssembler(inputCols=FEATURES, outputCol="features")
        .transform(features_df)
        .coalesce(1)
    )
    reference_model = GBTRegressor(labelCol="medhouseval", maxIter=40, seed=1).fit(
        vectors.where("used_as != 'test'")
    )
    scored = (
        reference_model.transform(vectors.where("used_as = 'test'"))
        .select("medhouseval", "prediction")
        .toPandas()
    )
    assert (
        logged["tree_prediction"]
        >= r_squared(scored.medhouseval, scored.prediction) - 0.005
    )


def test_pretrained_network_predicts_house_values(spark, small, tmp_path):
    for name in ("block_groups", "model_versions", "model_contexts", "network_weights"):
        add_rows(tmp_path, name, read_arrow_table(small, name))
    scored = prediction.score_with_pretrained_network(spark, str(tmp_path))
    rows = scored.toPandas().merge(read_blocks(small), how="outer", validate="1:1")
    assert (np.isfinite(rows.prediction) == rows.can_score).all()
    labelled = rows[rows.can_score & np.isfinite(rows.medhouseval)]
    assert r_squared(labelled.medhouseval, labelled.prediction) > 0.7


def check_and_get_test_groups(result, tables: str) -> list[pd.DataFrame]:
    """Check every group's split sizes and return the test rows of groups with at least 50 rows."""
    rows = result.toPandas().merge(
        read_arrow_table(tables, "task_rows").to_pandas(), validate="1:1"
    )
    groups = [group for _, group in rows.groupby(["task_id", rows.features.map(len)])]
    for group in groups:
        assert_split_sizes(group.used_as)
        assert set(group.n_context) == {(group.used_as == "context").sum()}
        assert (group[result.columns[-1]].notna() == (group.n_context > 0)).all()
    return [group.query("used_as == 'test'") for group in groups if len(group) >= 50]


def test_regression_across_tasks(spark, small, store):
    test_groups = check_and_get_test_groups(
        many_tasks.regress_many_tasks(spark, small, store.root), small
    )
    assert (
        np.median(
            [r_squared(group.target_value, group.prediction) for group in test_groups]
        )
        > 0.75
    )
    metrics = (
        store.keyed_table("task_regression_figures", ["task_id"]).read().toPandas()
    )
    assert metrics.query("n_test >= 10").r2.median() > 0.75


def test_classification_across_tasks(spark, small, store):
    test = pd.concat(
        check_and_get_test_groups(
            many_tasks.classify_many_tasks(spark, small, store.root), small
        )
    )
    assert (test.target_class == test.predicted_class).mean() > 0.7
    metrics = (
        store.keyed_table("task_classification_figures", ["task_id"]).read().toPandas()
    )
    assert metrics.query("n_test >= 10").accuracy.median() > 0.7


def test_tasks_over_feature_limit_are_rejected(spark, awkward, store):
    result = many_tasks.regress_many_tasks(spark, awkward, store.root)
    check_and_get_test_groups(result, awkward)
    assert (
        result.toPandas()
        .merge(read_arrow_table(awkward, "task_rows").to_pandas())
        .features.map(len)
        .max()
        == 500
    )
    assert to_tuples(
        store.keyed_table("refused_tasks", ["task_id"]).read().drop("n_refused")
    ) == [(5, 501)]


@pytest.mark.parametrize(
    ("job", "table", "label", "unseen", "output"),
    [
        (
            experiments.holdout_regression,
            "block_groups",
            "medhouseval",
            ["test", "train"],
            "prediction",
        ),
        (
            experiments.holdout_classification,
            "block_groups",
            "dwelling",
            ["test", "train"],
            "probability",
        ),
        (
            experiments.predict_by_task,
            "block_groups",
            "medhouseval",
            ["test"],
            "prediction",
        ),
        (
            experiments.boosted_trees_baseline,
            "block_groups",
            "medhouseval",
            ["test"],
            "tree_prediction",
        ),
        (
            many_tasks.regress_many_tasks,
            "task_rows",
            "target_value",
            ["test", "train"],
            "prediction",
        ),
        (
            many_tasks.classify_many_tasks,
            "task_rows",
            "target_class",
            ["test", "train"],
            "predicted_class",
        ),
    ],
)
def test_predictions_are_independent_of_unseen_labels_and_row_order(
    spark, awkward, tmp_path: Path, job, table, label, unseen, output
):
    baseline_df = job(spark, awkward)
    rows = read_arrow_table(awkward, table)
    key = rows.column_names[0]
    is_unseen = pc.is_in(
        rows[key], baseline_df.where(baseline_df.used_as.isin(unseen)).toArrow()[key]
    )
    new_label = "changed" if pa.types.is_string(rows[label].type) else 99.0
    rows = rows.set_column(
        rows.column_names.index(label),
        label,
        pc.if_else(is_unseen, new_label, rows[label]),
    )
    for part in range(5):
        add_rows(tmp_path, table, rows[::-1][part::5])
    expected, actual = (
        df.select(key, "used_as", output)
        for df in (baseline_df, job(spark, str(tmp_path)))
    )
    assert set(to_tuples(actual)) == set(to_tuples(expected))
