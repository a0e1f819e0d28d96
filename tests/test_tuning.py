"""Compare the stepwise tuning searches with brute-force references that recompute every candidate."""

from dataclasses import replace

import numpy as np
import pytest

from tablecontext.plans import experiments
from tablecontext.plans.common_sql import CONTEXTS, USABLE_BLOCKS, latest_version_sql
from tablecontext.plans.housing import (
    FEATURES,
    HOUSE_VALUE,
    HOUSE_VALUE_BAGGED,
    read_registry,
)
from tests.support import assert_rows_equal, run_sql


class BruteForceReference:
    def __init__(self, tables: str, model_name: str):
        model_filter = f"model_name = '{model_name}' AND model_version = {latest_version_sql(model_name)}"
        self.pool = run_sql(
            tables, f"FROM {CONTEXTS} WHERE {model_filter} ORDER BY example_id"
        ).to_pandas()
        self.blocks = run_sql(tables, f"FROM {USABLE_BLOCKS}").to_pandas()

    def predict(self, examples, scaling_examples) -> np.ndarray:
        # Sort by value so that dropping either of two duplicate examples gives bitwise-identical results.
        examples = examples.sort_values([*FEATURES, "medhouseval"])
        squared_distances = np.zeros((len(self.blocks), len(examples)))
        for feature in FEATURES:
            if scaling_examples[feature].nunique() > 1:
                diffs = np.subtract.outer(
                    self.blocks[feature].values, examples[feature].values
                )
                squared_distances += diffs**2 / scaling_examples[feature].var(ddof=0)
        weights = np.exp(
            -2 * (squared_distances - squared_distances.min(axis=1, keepdims=True))
        )
        return (weights * examples.medhouseval.values).sum(axis=1) / weights.sum(axis=1)

    def rmse(self, predictions: np.ndarray) -> float:
        return float(
            np.sqrt(np.mean((predictions - self.blocks.medhouseval.values) ** 2))
        )


@pytest.fixture(params=["tiny", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True, params=["broadcast", "shared folder"])
def way_to_the_tasks(request, monkeypatch) -> None:
    def read_registry_with_low_broadcast_limit(*args):
        return replace(read_registry(*args), max_broadcast_values=40)

    if request.param == "shared folder":
        monkeypatch.setattr(
            experiments, "read_registry", read_registry_with_low_broadcast_limit
        )


def test_context_growth_stops_when_rmse_plateaus(spark, tables):
    reference = BruteForceReference(tables, HOUSE_VALUE_BAGGED)
    steps = []
    while (
        len(steps) < 2
        or steps[-1][2] < 0.99 * steps[-2][2]
        and steps[-1][1] < len(reference.pool)
    ):
        context = reference.pool[: 50 * (len(steps) + 1)]
        steps.append(
            (
                len(steps) + 1,
                len(context),
                reference.rmse(reference.predict(context, context)),
            )
        )
    best_step = min(steps, key=lambda step: step[2])
    assert_rows_equal(
        experiments.grow_context_until_flat(spark, tables),
        [(*step, step == best_step) for step in steps],
    )


def test_ensemble_pruning_selects_best_member_while_rmse_improves(spark, tables):
    reference = BruteForceReference(tables, HOUSE_VALUE_BAGGED)
    selected_predictions = []
    steps = []
    examples_by_member = reference.pool.explode("members").groupby("members")
    candidate_predictions = {
        member: reference.predict(examples, reference.pool)
        for member, examples in examples_by_member
    }
    for step in range(1, 5):
        rmse, member = min(
            (
                reference.rmse(np.mean([*selected_predictions, predictions], axis=0)),
                member,
            )
            for member, predictions in candidate_predictions.items()
        )
        if steps and rmse >= steps[-1][2]:
            break
        selected_predictions.append(candidate_predictions.pop(member))
        steps.append((step, int(member), rmse))
    assert_rows_equal(experiments.trim_ensemble(spark, tables), steps)


def test_context_pruning_drops_examples_with_lowest_leave_one_out_rmse(spark, tables):
    reference, removals, step = BruteForceReference(tables, HOUSE_VALUE), [], 0
    remaining = reference.pool.set_index("example_id")
    while len(remaining) > 50:
        step += 1
        losses = sorted(
            (
                reference.rmse(
                    reference.predict(remaining.drop(example_id), reference.pool)
                ),
                example_id,
            )
            for example_id in remaining.index
        )
        dropped = losses[: min(10, len(remaining) - 50)]
        removals += [(example_id, step, loss) for loss, example_id in dropped]
        remaining = remaining.drop([example_id for _, example_id in dropped])
    assert_rows_equal(
        experiments.shrink_context(spark, tables),
        removals + [(example_id, None, None) for example_id in remaining.index],
    )


@pytest.mark.parametrize(
    ("folder", "n_kept"), [("no_activity", 62), ("no_contexts", 0)]
)
def test_tuning_is_noop_without_evaluation_rows_or_context_examples(
    spark, request, folder, n_kept
):
    data_dir = request.getfixturevalue(folder)
    assert experiments.grow_context_until_flat(spark, data_dir).isEmpty()
    assert experiments.trim_ensemble(spark, data_dir).isEmpty()
    assert_rows_equal(
        experiments.shrink_context(spark, data_dir).drop("example_id"),
        [(None, None)] * n_kept,
    )
