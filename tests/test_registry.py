import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tablecontext.lifecycle.lineage import compare_versions
from tablecontext.lifecycle.registry import ModelNotFound, ModelStore
from tablecontext.lifecycle.runs import collect_runs, entry_table
from tablecontext.lifecycle.training import promote_if_better
from tablecontext.plans import versions
from tablecontext.plans.housing import (
    BLOCK_LAYOUT,
    HOUSE_VALUE,
    open_model_store,
    read_registry,
)
from tablecontext.signature import Layout, Signature, SignatureError
from tablecontext.sources.store import KeyedTable
from tablecontext.sources.tables import read_table
from tests.support import add_rows, assert_rows_equal, read_arrow_table, to_tuples

LINEAR_LAYOUT = Layout("id", Signature.of("x", "whole"), "y")


def make_linear_df(spark, start: int, end: int, slope: float = 1.0):
    x = col("id") % 10 / 2
    return spark.range(start, end).withColumns(
        {"x": x, "whole": col("id") % 3, "y": x * slope}
    )


def test_versions_increment_and_score_with_their_own_context(spark, store):
    models = ModelStore(store, LINEAR_LAYOUT)
    saved = [
        models.save(
            "m", make_linear_df(spark, 0, 30, slope), make_linear_df(spark, 50, 60)
        )
        for slope in (1, -1)
    ]
    assert [entry.version for entry in saved] == [1, 2]
    assert [(field.column, field.dtype) for field in saved[0].signature] == [
        ("x", "double"),
        ("whole", "bigint"),
    ]
    assert [record["id"] for record in saved[0].input_example] == [50, 51, 52]
    context_sizes = spark.sql(
        f"SELECT model_version, count(*) FROM {models.namespace}.model_contexts GROUP BY 1"
    )
    assert_rows_equal(context_sizes, [(1, 30), (2, 30)])

    registry = ModelStore(store, LINEAR_LAYOUT).registry()
    first, latest = (
        registry.scorer(registry.entry("m", version)).score(make_linear_df(spark, 5, 6))
        for version in (1, None)
    )
    assert (
        first.first().prediction
        == pytest.approx(2.5, abs=0.01)
        == -latest.first().prediction
    )


def test_unknown_model_or_version_raises(spark, awkward):
    for name, version in (("ghost_model", None), (HOUSE_VALUE, 11)):
        with pytest.raises(ModelNotFound, match=name):
            read_registry(spark, awkward).entry(name, version)


def test_interrupted_save_is_not_registered_and_retry_overwrites_its_rows(
    spark, store, monkeypatch
):
    models = ModelStore(store, LINEAR_LAYOUT)
    upsert = KeyedTable.upsert

    def fail_before_registration(table, df):
        if table.path.endswith("model_versions"):
            raise InterruptedError
        return upsert(table, df)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", fail_before_registration)
        models.save("m", make_linear_df(spark, 0, 30), make_linear_df(spark, 0, 3))
    assert models.registry().versions.isEmpty()

    entry = models.save(
        "m", make_linear_df(spark, 100, 105), make_linear_df(spark, 0, 3)
    )
    assert entry.version == 1
    assert_rows_equal(
        models.registry().context_rows(entry).select("example_id"),
        [(n,) for n in range(100, 105)],
    )


def test_save_rejects_context_with_non_finite_values(spark, store):
    with pytest.raises(ValueError, match="not finite"):
        ModelStore(store, LINEAR_LAYOUT).save(
            "m", make_linear_df(spark, 0, 5, math.nan), make_linear_df(spark, 0, 3)
        )


def test_saves_and_scores_with_context_over_broadcast_limit(spark, store):
    models = ModelStore(store, LINEAR_LAYOUT)
    entry = models.save(
        "m", make_linear_df(spark, 0, 1_000_001), make_linear_df(spark, 0, 3)
    )
    scorer = models.registry().scorer(entry)
    assert not scorer.is_broadcast
    assert scorer.score(
        make_linear_df(spark, 5, 6)
    ).first().prediction == pytest.approx(2.5, abs=0.01)


def test_save_leaves_registered_versions_unchanged(spark, awkward, store):
    before = read_registry(spark, awkward)
    assert [
        versions.model_save(spark, awkward, store.root).first().model_version
        for _ in range(2)
    ] == [11, 12]
    after = open_model_store(spark, awkward, store.root).registry()
    assert after.versions.count() == before.versions.count() + 2
    expected, actual = (
        registry.context_rows(before.versions).select(before.contexts.columns)
        for registry in (before, after)
    )
    assert_rows_equal(actual, to_tuples(expected))


def test_stored_scales_are_used_and_preserve_predictions(spark, awkward, store):
    versions.fit_context(spark, awkward, store.root)
    fitted = open_model_store(spark, awkward, store.root).registry()
    blocks = read_table(spark, awkward, "block_groups")
    rescaled = replace(
        fitted, scales=fitted.scales.withColumn("scale", col("scale") * 2)
    )
    baseline_df, fitted_df, rescaled_df = (
        registry.scorer(registry.entry(HOUSE_VALUE))
        .score(blocks)
        .select("block_id", "prediction")
        for registry in (read_registry(spark, awkward), fitted, rescaled)
    )
    assert_rows_equal(fitted_df, to_tuples(baseline_df))
    assert dict(to_tuples(rescaled_df)) != pytest.approx(dict(to_tuples(baseline_df)))


@pytest.mark.parametrize(
    ("current", "winner", "n_versions"),
    [((0, 30, -1), "candidate", 2), ((50, 150), "current", 1)],
)
def test_candidate_is_registered_only_if_strictly_better(
    spark, store, current, winner, n_versions
):
    models = ModelStore(store, LINEAR_LAYOUT)
    models.save("m", make_linear_df(spark, *current), make_linear_df(spark, 0, 3))
    result = promote_if_better(make_linear_df(spark, 0, 150), ["id"], models, "m")
    assert_rows_equal(
        result.filter("chosen").select("contender", "n", "final_version"),
        [(winner, 50, n_versions)],
    )
    assert models.registry().versions.count() == n_versions
    assert collect_runs(entry_table(store).read()).filter("rmse >= 0").count() == 2


def test_versions_are_compared_in_batches_when_contexts_exceed_broadcast_limit(
    spark, awkward
):
    registry = read_registry(spark, awkward)
    holdout = BLOCK_LAYOUT.usable(read_table(spark, awkward, "block_groups"))
    batched_df = compare_versions(
        holdout, replace(registry, max_broadcast_values=4 * 62), HOUSE_VALUE
    )
    assert_rows_equal(
        batched_df, to_tuples(compare_versions(holdout, registry, HOUSE_VALUE))
    )


def test_tied_versions_are_not_degraded_and_latest_is_best(spark, store):
    models = ModelStore(store, LINEAR_LAYOUT)
    for start in (0, 7):
        models.save(
            "m", make_linear_df(spark, start, start + 30), make_linear_df(spark, 0, 3)
        )
    comparison = compare_versions(make_linear_df(spark, 0, 500), models.registry(), "m")
    assert_rows_equal(
        comparison.select("model_version", "degraded", "is_best"),
        [(1, False, False), (2, False, True)],
    )


def test_scoring_requires_signature_columns_of_referenced_version(spark, awkward):
    blocks = BLOCK_LAYOUT.select(read_table(spark, awkward, "block_groups"))
    versioned_df = blocks.withColumns(
        {"model_name": lit("house_value_linear"), "model_version": lit(12)}
    )
    with pytest.raises(SignatureError, match="latitude"):
        read_registry(spark, awkward).score_named_versions(versioned_df)


def test_model_load_validates_signature_against_file_schema(spark, awkward, tmp_path):
    for name in ("model_versions", "model_contexts"):
        add_rows(tmp_path, name, read_arrow_table(awkward, name))
    blocks = read_arrow_table(awkward, "block_groups").drop_columns("latitude")
    add_rows(tmp_path, "block_groups", blocks)
    version = {"model_name": "house_value_linear", "model_version": "12"}
    add_rows(
        tmp_path,
        "stored_forecasts",
        [version | {"block_id": blocks["block_id"][0].as_py()}],
    )
    with pytest.raises(SignatureError, match="latitude"):
        versions.model_load(spark, str(tmp_path))
