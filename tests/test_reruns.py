"""Test the stored output and idempotency of jobs that persist tables."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tablecontext.plans import prediction, preparation, traffic, versions
from tablecontext.plans.preparation_sql import MERGED_BLOCKS
from tablecontext.signature import SignatureError
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    read_arrow_table,
    run_sql,
    to_tuples,
)


def test_run_log_is_idempotent(spark, awkward, store):
    first_df, second_df = (
        versions.run_log(spark, awkward, store.root) for _ in range(2)
    )
    assert_rows_equal(second_df, to_tuples(first_df))


def test_uploads_are_either_scored_or_quarantined_unchanged(spark, awkward, store):
    for _ in range(2):
        prediction.score_uploaded_rows(spark, awkward, store.root)
    accepted_ids = [
        row.row_id
        for row in store.keyed_table("upload_forecasts", ["row_id"]).read().collect()
    ]
    quarantine_df = (
        store.keyed_table("upload_quarantine", ["row_id"])
        .read()
        .filter("reject_reason IS NOT NULL")
    )
    assert len(accepted_ids) == len(set(accepted_ids)) > 0
    rejected_rows = [
        row
        for row in to_tuples(read_arrow_table(awkward, "upload_rows"))
        if row[0] not in accepted_ids
    ]
    assert_rows_equal(quarantine_df.drop("reject_reason"), rejected_rows)


def test_audit_trail_retains_all_calls_and_prunes_partitions_by_day(
    spark, awkward, store
):
    first_df, second_df = (
        traffic.call_audit_trail(spark, awkward, store.root) for _ in range(2)
    )
    assert_rows_equal(second_df, to_tuples(first_df))
    empty_calls_df = (
        store.keyed_table("calls_without_records", ["request_id"])
        .read()
        .select("request_id")
    )
    request_ids = run_sql(awkward, "SELECT DISTINCT request_id FROM serving_log")
    assert_rows_equal(
        second_df.filter("pos = 0").select("request_id").union(empty_calls_df),
        to_tuples(request_ids),
    )
    single_day_df = (
        store.keyed_table("audit_trail", ["day", "request_id"])
        .read()
        .filter("day = '2025-03-09'")
    )
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)


def test_rescore_stale_skips_all_rows_on_rerun(spark, awkward, store):
    first_df, second_df = (
        prediction.rescore_stale(spark, awkward, store.root) for _ in range(2)
    )
    assert {row.action for row in first_df.collect()} == {"create", "update", "skip"}
    assert_rows_equal(second_df, to_tuples(first_df.withColumn("action", lit("skip"))))


def test_rescore_changed_rows_is_incremental_and_idempotent(spark, awkward, store):
    first_df, second_df = (
        prediction.rescore_changed_rows(spark, awkward, store.root) for _ in range(2)
    )
    assert second_df.isEmpty()
    previous_predictions = run_sql(
        awkward,
        """SELECT block_id, last(prediction ORDER BY scored_at, forecast_id) FROM stored_forecasts
           WHERE model_name = 'house_value' GROUP BY block_id""",
    )
    expected = dict(to_tuples(previous_predictions)) | dict(
        to_tuples(first_df.select("block_id", "prediction"))
    )
    stored_df = store.keyed_table("forecasts_by_change", ["block_id"]).read()
    assert_rows_equal(stored_df.select("block_id", "prediction"), expected.items())


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward, store, tmp_path: Path
):
    blocks = read_arrow_table(awkward, "block_groups")
    updates = read_arrow_table(awkward, "block_updates")
    for batch_id, batch in enumerate(
        [updates[400:], updates[:150], updates[150:400], updates[:150]]
    ):
        batch_dir = tmp_path / f"portion{batch_id}"
        add_rows(batch_dir, "block_groups", blocks)
        add_rows(batch_dir, "block_updates", batch)
        merged_df = preparation.merge_block_updates(spark, str(batch_dir), store.root)
    assert_matches_sql(merged_df, awkward, MERGED_BLOCKS)
    unchanged_columns = ["block_id", "latitude", "dwelling"]
    stored_df = (
        store.keyed_table("block_groups", ["block_id"])
        .read()
        .filter("action != 'insert'")
    )
    assert_rows_equal(
        stored_df.select(unchanged_columns), to_tuples(blocks.select(unchanged_columns))
    )


def test_missing_or_non_numeric_columns_raise_signature_error(
    spark, awkward, tmp_path: Path
):
    blocks = read_arrow_table(awkward, "block_groups").drop_columns(
        ["medinc", "houseage"]
    )
    add_rows(
        tmp_path,
        "block_groups",
        blocks.append_column("houseage", pa.array(["old"] * len(blocks))),
    )
    add_rows(
        tmp_path,
        "upload_rows",
        read_arrow_table(awkward, "upload_rows").drop_columns("aveoccup"),
    )
    with pytest.raises(
        SignatureError,
        match="'medinc' is missing; column 'houseage' is string, not numeric",
    ):
        preparation.labeled_scan(spark, str(tmp_path))
    with pytest.raises(SignatureError, match="'aveoccup' is missing"):
        preparation.signature_check(spark, str(tmp_path))
