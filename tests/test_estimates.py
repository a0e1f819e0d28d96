"""Check that sketch-based estimates match exact results within their error bounds."""

import pytest

from tablecontext.plans import many_tasks, quality, traffic
from tablecontext.plans.many_tasks_sql import FEATURE_VALUES
from tablecontext.plans.quality_sql import ABSOLUTE_ERRORS_BY_VERSION
from tablecontext.plans.traffic_sql import EXACT_DISTINCT_TRAFFIC, LATENCIES_BY_SETTING
from tests.support import run_sql, to_tuples


@pytest.fixture(params=["small", "awkward", "no_activity"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_results(
    estimates_df, tables_dir: str, sql: str, n_keys: int
) -> list[tuple]:
    estimated_by_key, exact_by_key = (
        {row[:n_keys]: row[n_keys:] for row in to_tuples(table)}
        for table in (estimates_df, run_sql(tables_dir, sql))
    )
    assert estimated_by_key.keys() == exact_by_key.keys()
    return [(estimated_by_key[key], exact_by_key[key]) for key in exact_by_key]


def assert_quantiles(quantiles, values, probabilities, rank_tolerance: float) -> None:
    assert list(quantiles) == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        assert quantile in values
        assert sum(value < quantile for value in values) <= (
            probability + rank_tolerance
        ) * len(values)
        assert sum(value <= quantile for value in values) >= (
            probability - rank_tolerance
        ) * len(values)


def test_error_quantiles(spark, tables):
    estimates_df = quality.approx_error_quantiles(spark, tables)
    for (n, max_error, *quantiles), (errors,) in pair_with_exact_results(
        estimates_df, tables, ABSOLUTE_ERRORS_BY_VERSION, 2
    ):
        assert (n, max_error) == (len(errors), max(errors))
        assert_quantiles(quantiles, errors, (0.5, 0.9, 0.99), 0.005)


def test_latency_quantiles(spark, tables):
    estimates_df = traffic.latency_profile(spark, tables)
    for (n, *quantiles), (latencies,) in pair_with_exact_results(
        estimates_df, tables, LATENCIES_BY_SETTING, 3
    ):
        assert n == len(latencies)
        assert_quantiles(quantiles, latencies, (0.5, 0.95, 0.99), 0.005)


def test_feature_profile(spark, tables):
    profile_df = many_tasks.approx_feature_profile(spark, tables)
    for (n_valid, n_invalid, min_value, max_value, *quartiles), (
        total,
        values,
    ) in pair_with_exact_results(profile_df, tables, FEATURE_VALUES, 2):
        assert (n_valid, n_invalid) == (len(values), total - len(values))
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        if values:
            assert_quantiles(quartiles, values, (0.25, 0.5, 0.75), 0.01)
        else:
            assert quartiles == [None] * 3


def test_distinct_callers_and_bodies(spark, tables):
    estimates_df = traffic.approx_distinct_callers(spark, tables)
    for estimated, exact in pair_with_exact_results(
        estimates_df, tables, EXACT_DISTINCT_TRAFFIC, 2
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05)
