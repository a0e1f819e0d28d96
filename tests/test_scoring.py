import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablecontext.operators.holdout import split_and_score_groups
from tablecontext.operators.sampling import split_groups
from tablecontext.operators.scoring import (
    Scorer,
    as_examples,
    feature_vector,
    score_groups,
    score_split_groups,
)
from tablecontext.predictors.external import ExternalRegressor
from tablecontext.predictors.kernel import KernelRegressor
from tablecontext.signature import SignatureError
from tablecontext.sources.local import create_local_df
from tests.support import (
    assert_rows_equal,
    configured,
    exact_prediction,
    get_physical_plan,
    to_tuples,
)

SCHEMA = "id long, task string, x double, z double, y double"
TASKS = ["hot", "hot", "hot", "Hot", None, "cold"]
EXAMPLES = [(n, TASKS[n % 5], n * 7 % 11 / 2, n % 3 / 1, n % 13 / 1) for n in range(60)]
ROWS = [(n, TASKS[n % 6], n % 17 / 3, n % 5 / 2, None) for n in range(300)] + [
    (300 + n, "hot", value, 1.0, None)
    for n, value in enumerate([None, math.nan, math.inf, -1e300])
]


def expected_predictions(rows, examples) -> list[tuple]:
    expected = []
    for key, task, x, z, _ in rows:
        context = [example for example in examples if example[1] == task]
        can_score = context and x is not None and math.isfinite(x)
        features = [example[2:4] for example in context]
        labels = [example[4] for example in context]
        expected.append(
            (key, exact_prediction(features, labels, [x, z]) if can_score else None)
        )
    return expected


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, SCHEMA)


@pytest.fixture
def examples(spark):
    return as_examples(
        create_local_df(spark, EXAMPLES, SCHEMA), "id", ["x", "z"], "y", ["task"]
    )


def test_broadcast_and_shuffled_contexts_give_identical_predictions(rows, examples):
    broadcast, shuffled = (
        Scorer(examples, KernelRegressor(), ["x", "z"], ["task"], limit)
        for limit in (120, 119)
    )
    assert broadcast.is_broadcast and not shuffled.is_broadcast
    broadcast_df, shuffled_df = (
        scorer.score(rows, "guess").select("id", "guess")
        for scorer in (broadcast, shuffled)
    )
    assert_rows_equal(broadcast_df, expected_predictions(ROWS, EXAMPLES))
    assert dict(to_tuples(broadcast_df)) == dict(to_tuples(shuffled_df))


def test_scoring_handles_single_context_above_broadcast_limit(rows, examples):
    broadcast, shuffled = (
        Scorer(examples.drop("task"), KernelRegressor(), ["x", "z"], (), limit)
        for limit in (120, 10)
    )
    assert dict(to_tuples(broadcast.score(rows).select("id", "prediction"))) == dict(
        to_tuples(shuffled.score(rows).select("id", "prediction"))
    )
    broadcast_df, shuffled_df = (
        scorer.score_with_each(rows).drop("x") for scorer in (broadcast, shuffled)
    )
    assert set(to_tuples(broadcast_df)) == set(to_tuples(shuffled_df))


@pytest.mark.parametrize("batch_size", [1, 7, 10_000])
def test_predictions_are_independent_of_slice_and_arrow_batch_boundaries(
    spark, rows, examples, batch_size
):
    scored_df = score_groups(
        rows,
        examples,
        KernelRegressor(),
        feature_vector(["x", "z"]),
        ["task"],
        ["id"],
        20,
    )
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size):
        assert_rows_equal(scored_df, expected_predictions(ROWS, EXAMPLES))


def test_groups_are_scored_from_their_own_context_rows(spark):
    split_df = split_groups(
        create_local_df(spark, EXAMPLES, SCHEMA), "id", ["task"], context_size=5
    )
    context_ids = {row.id for row in split_df.filter("used_as = 'context'").collect()}
    scored_df = score_split_groups(
        split_df,
        KernelRegressor(),
        "id",
        feature_vector(["x", "z"]),
        "y",
        ["task"],
        ["id"],
        10,
    )
    assert_rows_equal(
        scored_df,
        expected_predictions(
            EXAMPLES, [row for row in EXAMPLES if row[0] in context_ids]
        ),
    )


def test_bucketing_applies_only_to_hot_groups_and_preserves_results(spark):
    labelled_df = create_local_df(spark, EXAMPLES, SCHEMA)
    args = (
        labelled_df,
        KernelRegressor(),
        "id",
        feature_vector(["x", "z"]),
        "y",
        ["task"],
        ["id", "used_as"],
    )
    with configured(spark, "spark.sql.shuffle.partitions", 200):
        baseline_df, bucketed_df = (
            split_and_score_groups(*args, rows_per_slice=size) for size in (100, 20)
        )
        assert get_physical_plan(baseline_df).count(
            "Exchange"
        ) == 1 and "_band" in get_physical_plan(bucketed_df)
        assert set(to_tuples(baseline_df)) == set(to_tuples(bucketed_df))


def test_scoring_with_broadcast_contexts_adds_no_shuffle(rows, examples):
    plan = get_physical_plan(
        Scorer(examples, KernelRegressor(), ["x", "z"], ["task"]).score(rows)
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_signature_error_lists_missing_and_string_features(rows, examples):
    with pytest.raises(SignatureError, match="'x' is missing; column 'z' is string"):
        Scorer(examples, KernelRegressor(), ["x", "z"], ["task"]).score(
            rows.drop("x").withColumn("z", lit("1"))
        )


def test_external_regressor_is_fitted_per_context(rows, examples):
    class MaxLabelRegressor:
        def fit(self, features, labels):
            self.label = labels.max()

        def predict(self, features):
            return np.full(len(features), self.label)

    scorer = Scorer(
        examples.filter("example_id < 5"),
        ExternalRegressor(MaxLabelRegressor),
        ["x", "z"],
        ["task"],
    )
    scored_df = scorer.score(rows)
    assert dict(to_tuples(scored_df.groupBy("task").max("prediction"))) == {
        "hot": 2,
        "Hot": 3,
        None: 4,
        "cold": None,
    }
