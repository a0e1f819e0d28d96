"""Test predictor numerics against hand-computed values and exact or brute-force reference implementations."""

import math
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tablecontext.predictors.base import Context
from tablecontext.predictors.kernel import (
    Attention,
    KernelClassifier,
    KernelEnsemble,
    KernelRegressor,
    WithRobustScaling,
    leave_one_out_means,
    compute_scaling_stats,
)
from tablecontext.predictors.neighbours import (
    UNBOUNDED,
    CellsWithinRadius,
    NearestExamples,
    build_kd_tree,
)
from tablecontext.predictors.network import FrozenNetwork, Layer
from tablecontext.predictors.process import GaussianProcessRegressor
from tablecontext.predictors.window_errors import WindowErrors
from tests.support import exact_prediction, r_squared

WEIGHTS = np.random.default_rng(0).normal(0, 0.3, (8, 6, 6))
NETWORK = FrozenNetwork(WEIGHTS[0], (Layer(*WEIGHTS[1:7]),), WEIGHTS[7, 0])
REGRESSORS = [
    KernelRegressor(),
    WithRobustScaling(KernelRegressor()),
    GaussianProcessRegressor(),
]
POINT_STRATEGY = st.lists(
    st.integers(-40, 40).map(lambda n: n / 4), min_size=3, max_size=3
)


def context(features, labels, members=None) -> Context:
    labels = np.array(labels, dtype=object if isinstance(labels[0], str) else float)
    return Context(
        np.arange(len(labels)), np.array(features, dtype=float), labels, members
    )


def answer(predictor, examples: Context, *rows) -> list[list]:
    return [
        column.tolist()
        for column in predictor.bind(examples)(np.array(rows, dtype=float))
    ]


@pytest.mark.parametrize(
    ("x", "expected"), [(0, 5), (1, 10 / (1 + math.exp(-8))), (1e6, 10), (-1.7e308, 0)]
)
def test_kernel_mean_of_two_examples(x, expected):
    assert answer(KernelRegressor(), context([[-1], [1]], [0, 10]), [x]) == [
        [pytest.approx(expected)]
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(POINT_STRATEGY, st.floats(-5, 5)), min_size=1, max_size=12),
    POINT_STRATEGY,
)
def test_kernel_mean_matches_rational_arithmetic(examples, row):
    features, labels = zip(*examples)
    [[actual]] = answer(KernelRegressor(), context(features, labels), row)
    assert actual == pytest.approx(exact_prediction(features, labels, row), abs=1e-9)
    assert min(labels) <= actual <= max(labels)


@pytest.mark.parametrize("far", [1e4, 1e17, 1e200, -1e300])
def test_other_features_break_distance_ties_when_one_feature_is_extreme(far):
    features = [[0, 0], [0, 3], [5, 1], [9, 0], [9, 2]]
    labels = [1, 2, 3, 4, 5]
    [[actual]] = answer(KernelRegressor(), context(features, labels), [far, 1.2])
    assert actual == pytest.approx(
        exact_prediction(features, labels, [far, 1.2]), abs=1e-9
    )


@pytest.mark.parametrize("unit", [1e-200, 1e200])
def test_predictions_and_distances_are_scale_invariant(unit):
    [[actual]] = answer(KernelRegressor(), context([[-unit], [unit]], [0, 10]), [unit])
    assert actual == pytest.approx(10 / (1 + math.exp(-8)))
    [[nearest]] = answer(
        NearestExamples(2), context([[-unit], [unit]], [0, 10]), [unit]
    )
    assert [example["distance"] for example in nearest] == pytest.approx([0, 4])


def test_constant_feature_has_zero_scale_despite_rounding():
    assert (
        compute_scaling_stats(context([[0.1, n] for n in range(100)], range(100)))[1][0]
        == 0
    )


@pytest.mark.parametrize("predictor", REGRESSORS, ids=repr)
def test_degenerate_contexts_predict_label_mean(predictor):
    assert answer(predictor, context([[3, 1]], [2.5]), [0, 1e300]) == [[2.5]]
    assert answer(predictor, context([[3], [3]], [0, 10]), [7]) == [[pytest.approx(5)]]
    assert answer(predictor, context([[1], [2], [4]], [0.1] * 3), [7]) == [
        [pytest.approx(0.1)]
    ]


@pytest.mark.parametrize(
    "predictor", [*REGRESSORS, NETWORK, KernelEnsemble(), KernelClassifier()], ids=repr
)
def test_predictions_are_bitwise_identical_regardless_of_batching(predictor):
    rng = np.random.default_rng(0)
    labels = (
        rng.choice(list("abc"), 100).tolist()
        if isinstance(predictor, KernelClassifier)
        else rng.normal(size=100)
    )
    examples = context(
        rng.normal(size=(100, 4)), labels, [[n % 11] for n in range(100)]
    )
    rows = rng.normal(size=(700, 4))
    rows[5] = 1e300
    full_batch_output = answer(predictor, examples, *rows)
    assert np.isfinite(full_batch_output[-1]).all()
    for start, end in [(0, 1), (1, 2), (2, 5), (5, 6), (330, 337), (699, 700)]:
        assert answer(predictor, examples, *rows[start:end]) == [
            column[start:end] for column in full_batch_output
        ]


def test_classifier_breaks_ties_by_code_point_order():
    assert answer(
        KernelClassifier(), context([[-1], [1]], ["a", "Z"]), [0], [-1e9]
    ) == [["Z", "a"], [0.5, 1.0]]
    assert answer(
        KernelClassifier(), context([[20], [22], [97]], ["é", "z", "x"]), [21]
    )[0] == ["z"]


def test_ensemble_members_share_full_context_scales():
    features = [[0], [1], [2], [50]]
    labels = [1, 2, 4, 9]
    first = exact_prediction(features[:2], labels[:2], [3], scaled_by=features)
    second = exact_prediction(features[1:3], labels[1:3], [3], scaled_by=features)
    actual = answer(
        KernelEnsemble(), context(features, labels, [[0], [0, 7], [7], []]), [3]
    )
    assert np.ravel(actual) == pytest.approx([(first + second) / 2, first, second])


def test_ensemble_without_members_returns_nulls():
    assert answer(KernelEnsemble(), context([[0]], [1], [[]]), [3]) == [[None]] * 3


@pytest.mark.parametrize("wild", [1e4, 1e13, -1e200])
def test_robust_predictors_tolerate_single_outlier(wild):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(100, 2))
    rows = rng.normal(size=(500, 2))
    labels = 3 * features[:, 0]
    features[0, 0] = wild
    scores = [
        r_squared(3 * rows[:, 0], answer(model, context(features, labels), *rows)[0])
        for model in REGRESSORS
    ]
    assert scores[0] < 0.2 and min(scores[1:]) > 0.85


def test_network_matches_per_example_attention_reference():
    table = np.random.default_rng(1).normal(size=(30, 5))
    table = (table - table.mean(axis=0)) / table.std(axis=0)
    row, (layer,) = [0.5, -1.0, 0.25, 2.0], NETWORK.layers
    embeddings, state = (
        np.column_stack([table, np.ones(30)]) @ NETWORK.embed,
        np.array([*row, 0, 0]) @ NETWORK.embed,
    )
    state = state + np.mean(
        [
            state @ layer.query @ (emb @ layer.key) * emb @ layer.value
            for emb in embeddings
        ],
        0,
    )
    gate = state @ layer.gate
    state = state + (gate / (1 + np.exp(-gate)) * (state @ layer.up)) @ layer.down
    assert answer(NETWORK, context(table[:, :4], table[:, 4]), row) == [
        [pytest.approx(state @ NETWORK.readout)]
    ]
    assert answer(NETWORK, context([row], [2.5]), [0, 1e300, 0, 0]) == [[2.5]]


def test_leave_one_out_matches_prediction_with_example_removed():
    features = [[0], [0], [1], [2], [400]]
    labels = [1.0, 1.0, 3.0, 5.0, 9.0]
    rows = [[0], [1.5], [400], [1e5]]
    (logits,) = Attention(context(features, labels)).logits(np.array(rows))
    actual = leave_one_out_means(logits, np.array(labels))
    for held_out in range(len(labels)):
        remaining = (
            features[:held_out] + features[held_out + 1 :],
            labels[:held_out] + labels[held_out + 1 :],
        )
        assert actual[:, held_out] == pytest.approx(
            [exact_prediction(*remaining, row, features) for row in rows]
        )
    assert (actual[:, 0] == actual[:, 1]).all()


def test_nearest_examples_break_ties_by_id_and_cap_k_at_context_size():
    examples = context([[22], [20], [21], [20]], [1, 2, 3, 4])
    [[top_3]], [[top_9]] = (answer(NearestExamples(k), examples, [21]) for k in (3, 9))
    assert [example["example_id"] for example in top_3] == [2, 0, 1]
    assert [example["example_id"] for example in top_9] == [2, 0, 1, 3]


def test_kd_tree_leaf_sizes_are_bounded_and_radius_search_covers_all_neighbours():
    rng = np.random.default_rng(2)
    points = np.column_stack(
        [rng.integers(0, 5, 2000), rng.standard_cauchy(2000), np.zeros(2000)]
    )
    nodes = build_kd_tree(points, np.array([1.0, 2.0, 0.0]), least=20, most=60)
    radius_search = CellsWithinRadius((1.0, 2.0, 0.0)).bind(
        context(nodes, np.zeros(len(nodes)))
    )

    def find_leaves(radius: float) -> list[list[int]]:
        return radius_search(np.column_stack([points, np.full(len(points), radius)]))[
            0
        ].tolist()

    leaf_ids = np.ravel(find_leaves(-1))
    sizes = np.unique(leaf_ids, return_counts=True)[1]
    assert 20 <= sizes.min() and sizes.max() <= 60
    assert len(find_leaves(UNBOUNDED)[0]) == len(sizes)
    for point, candidate_leaves in zip(points[:200], find_leaves(1.0)):
        is_within_radius = np.square((points - point)[:, :2] / [1, 2]).sum(axis=1) <= 1
        assert set(leaf_ids[is_within_radius]) <= set(candidate_leaves)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(-9, 9)), min_size=1, max_size=40
    ),
    st.integers(-9, 9),
    st.integers(-2, 22),
    st.integers(0, 25),
)
def test_window_errors_match_brute_force(labels, prediction, start, length):
    examples = context([[time] for time, _ in labels], [value for _, value in labels])
    errors = [
        prediction - value for time, value in labels if start <= time < start + length
    ]
    actual = np.ravel(
        answer(WindowErrors(), examples, [prediction, start, start + length])
    )
    assert actual == pytest.approx(
        [len(errors), sum(error**2 for error in errors), sum(map(abs, errors))]
    )


def test_predictor_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['tablecontext'] = None; print(pickle.load(sys.stdin.buffer).returns)"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(REGRESSORS[1]),
        capture_output=True,
    )
    assert result.stdout.strip() == b"prediction double", result.stderr
