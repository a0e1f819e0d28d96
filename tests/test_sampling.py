import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, desc, lit

from tablecontext.operators import sampling
from tablecontext.plans import preparation
from tablecontext.plans.common_sql import USABLE_BLOCKS
from tests.support import get_physical_plan, run_sql, to_tuples


@pytest.mark.parametrize(
    ("n", "share", "n_test"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (11, 0.2, 3),
        (100, 0.07, 7),
        (9, 1, 9),
        (50_001, 0.2, 10_001),
    ],
)
def test_split_sizes_are_exact(spark, n, share, n_test):
    df = spark.range(n)
    split = sampling.split(df, "id", share)
    assert (split.n_train, split.n_test, df.where(split.is_test()).count()) == (
        n - n_test,
        n_test,
        n_test,
    )


def test_split_is_exact_on_large_input(spark):
    df = spark.range(20_000_000)
    assert df.where(sampling.split(df, "id").is_test()).count() == 4_000_000


@pytest.mark.parametrize("share", [0.2, 0.31, 0.5])
def test_split_is_exact_when_threshold_is_far_from_estimate(spark, share):
    df = spark.range(200_000)
    skewed_df = df.where(~sampling.split(df, "id", 0.9).is_test())
    assert skewed_df.where(
        sampling.split(skewed_df, "id", share).is_test()
    ).count() == round(20_000 * share)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).select(concat(lit("key"), "id").alias("id"))
    repartitioned_df = df.repartition(7).sortWithinPartitions(desc("id"))
    assert sampling.split(df, "id") == sampling.split(repartitioned_df, "id")
    assert to_tuples(sampling.sample_context(df, "id")) == to_tuples(
        sampling.sample_context(repartitioned_df, "id")
    )
    assert to_tuples(sampling.sample_context(df, "id")) != to_tuples(
        sampling.sample_context(df, "id", seed=7)
    )


def test_split_assignment_requires_no_shuffle(spark, tiny):
    assert "Exchange" not in get_physical_plan(
        preparation.train_test_split(spark, tiny)
    )


def test_sample_context_raises_on_insufficient_rows(spark):
    with pytest.raises(sampling.TooFewRows, match="100 distinct rows from 99"):
        sampling.sample_context(spark.range(99), "id")


def test_split_is_uniform_across_id_and_label_deciles(spark, small):
    blocks = run_sql(small, f"FROM {USABLE_BLOCKS}").to_pandas()
    rows = (
        preparation.train_test_split(spark, small)
        .toPandas()
        .merge(blocks, how="outer", validate="1:1")
    )
    assert rows.split.value_counts().to_dict() == {
        "test": math.ceil(len(blocks) / 5),
        "train": len(blocks) * 4 // 5,
    }
    for column in ("block_id", "medhouseval"):
        test_fractions = (
            (rows.split == "test")
            .groupby(pd.qcut(rows[column].rank(method="first"), 10, labels=False))
            .mean()
        )
        assert (test_fractions - 0.2).abs().max() < 5 * math.sqrt(
            0.16 / (len(rows) / 10)
        )


def test_context_is_unbiased_sample_of_unmodified_rows(spark, small):
    blocks = run_sql(small, f"FROM {USABLE_BLOCKS}").to_pandas()
    blocks = blocks.assign(
        by_id=blocks.block_id.rank(pct=True), by_label=blocks.medhouseval.rank(pct=True)
    )
    sample = (
        preparation.sample_context(spark, small)
        .toPandas()
        .merge(blocks, validate="1:1")
    )
    assert sorted(sample.pos) == list(range(100))
    assert sample[["by_id", "by_label"]].mean().between(0.35, 0.65).all()


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_eval_head_and_counts_match_split(spark, request, folder):
    tables = request.getfixturevalue(folder)
    split_by_id = dict(to_tuples(preparation.train_test_split(spark, tables)))
    sizes = Counter(split_by_id.values())
    head = preparation.eval_head(spark, tables).collect()
    assert [split_by_id[row.block_id] for row in head] == ["test"] * min(
        100, sizes["test"]
    )
    counts = dict(
        to_tuples(preparation.split_counts(spark, tables).select("split", "n"))
    )
    assert counts == {
        "test": sizes["test"],
        "context": 100,
        "train": sizes["train"] - 100,
    }


def test_split_sizes_are_exact_per_group(spark):
    sizes = {"huge": 3000, "over": 126, "just": 125, "two": 2, "one": 1, None: 7}
    rows = [
        (group, is_eligible)
        for group, size in sizes.items()
        for is_eligible in [True] * size + [False] * 3
    ]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "id long, task string, eligible boolean",
    )
    split_df = sampling.split_groups(df, "id", ["task"], col("eligible"))
    counts = Counter(
        to_tuples(split_df.select("task", "used_as", "n_context", "group_size"))
    )
    for group, size in sizes.items():
        n_test = math.ceil(size / 5)
        n_context = min(100, size - n_test)
        expected = {
            "test": n_test,
            "context": n_context,
            "train": size - n_test - n_context,
            None: 3,
        }
        assert {
            role: counts[group, role, n_context, size + 3] for role in expected
        } == expected


def test_ensemble_members_get_distinct_subsets(spark):
    assignments = sampling.assign_ensemble_members(
        spark.range(30), "id", lit(3), rows_per_estimator=10
    ).collect()
    subsets = {
        frozenset(row.id for row in assignments if member in row.members)
        for member in range(3)
    }
    assert len(assignments) == 30 and [len(subset) for subset in subsets] == [
        10,
        10,
        10,
    ]
