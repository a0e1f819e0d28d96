from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tablecontext.sources.local import create_local_df
from tablecontext.sources.store import (
    KeyedTable,
    Store,
    materialize,
    new_scratch_path,
    temporary_tables,
)
from tests.support import assert_rows_equal


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value int").coalesce(1)


def test_upsert_replaces_only_rows_with_matching_keys(spark, store):
    table = store.keyed_table("t", ["key"])
    table.upsert(
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5))
    )
    snapshot_df = table.read()
    table.upsert(make_key_value_df(spark, ("a", 6), (None, 7), ("d", 8)))
    table.upsert(make_key_value_df(spark, ("d", 9), ("d", 10), ("c", 11)))
    reopened_table = Store(spark, store.root).keyed_table("t", ["key"])
    assert_rows_equal(
        reopened_table.read(),
        [("a", 6), ("b", 3), (None, 7), ("c", 11), ("d", 9), ("d", 10)],
    )
    assert snapshot_df.count() == 5


@pytest.mark.parametrize(("n_old", "n_live_parts"), [(0, 1), (50_000, 2)])
def test_compaction_merges_small_parts_without_rewriting_large_part(
    spark, store, n_old, n_live_parts
):
    table = store.keyed_table("t", ["key"])
    n_upserts = KeyedTable.MAX_PARTS
    old_rows = [(f"old {i}", i) for i in range(n_old)]
    table.upsert(make_key_value_df(spark, *old_rows))
    for i in range(n_upserts):
        table.upsert(make_key_value_df(spark, ("shared", i), (str(i), i)))
    assert_rows_equal(
        table.read(),
        [
            *old_rows,
            ("shared", n_upserts - 1),
            *[(str(i), i) for i in range(n_upserts)],
        ],
    )
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) == n_live_parts
    )
    assert [Path(path).is_dir() for path in table.superseded_paths()] == [True] * (
        n_upserts + 2 - n_live_parts
    )


def test_read_ignores_failed_writes_and_parts_without_success_marker(spark, store):
    table = store.keyed_table("t", ["key"])
    table.upsert(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.upsert(
            make_key_value_df(spark, ("a", 2)).withColumn(
                "value", raise_error("stopped").cast("int")
            )
        )
    no_marker_writer = make_key_value_df(spark, ("a", 3)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/1-1-0123456789ab")
    table.upsert(make_key_value_df(spark, ("b", 4)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 4)])


def test_partitioned_table_can_be_created_empty_and_reopened(spark, store):
    store.keyed_table("t", ["key"], partition_by=["key"]).upsert(
        make_key_value_df(spark)
    )
    store.keyed_table("t", ["key"], partition_by=["key"]).upsert(
        make_key_value_df(spark, ("007", 1))
    )
    assert_rows_equal(
        store.keyed_table("t", ["key"]).read().select("key", "value"), [("007", 1)]
    )


def test_append_is_idempotent_per_batch_id(spark, store):
    table = store.batch_table("t")
    for batch_id in (0, 1, 1):
        table.append(make_key_value_df(spark, ("a", batch_id)), batch_id)
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def test_sql_views_reflect_latest_table_state(spark, store):
    store.keyed_table("before", ["key"], partition_by=["value"]).upsert(
        make_key_value_df(spark)
    )
    namespace = store.create_namespace()
    other_session = spark.newSession()
    for rows in ([("a", 1), (None, 2), ("b", 3)], [("a", 4), (None, 5)], [("a", 6)]):
        store.keyed_table("before", ["key"], partition_by=["value"]).upsert(
            make_key_value_df(spark, *rows)
        )
        store.keyed_table("after", ["key"]).upsert(make_key_value_df(spark, *rows))
    for _ in range(2):
        assert_rows_equal(
            other_session.sql(f"SHOW TABLES IN {namespace}").select("tableName"),
            [("before",), ("after",)],
        )
        for table_name in ("before", "after"):
            assert_rows_equal(
                other_session.sql(f"SELECT key, value FROM {namespace}.{table_name}"),
                [("a", 6), (None, 5), ("b", 3)],
            )
            other_session.sql(f"DROP VIEW {namespace}.{table_name}")
        Store(other_session, store.root).expose_tables()


def test_read_reflects_writes_from_another_table_instance(spark, store):
    table = store.keyed_table("t", ["key"])
    table.upsert(make_key_value_df(spark, ("a", 0)))
    assert table.exists()
    for i in range(KeyedTable.MAX_PARTS + 2):
        store.keyed_table("t", ["key"]).upsert(make_key_value_df(spark, ("b", i)))
    assert_rows_equal(table.read(), [("a", 0), ("b", KeyedTable.MAX_PARTS + 1)])


def test_reading_unwritten_table_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        store.keyed_table("t", ["key"]).read()


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(cluster_session).startswith("hdfs:///shared/tablecontext-")
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)


def test_temporary_tables_cleans_up_only_its_own_scope(spark, store, new_scratch):
    preexisting_df = materialize(spark.range(1))
    with ThreadPoolExecutor() as thread_pool, temporary_tables():
        store.keyed_table("t", ["id"]).upsert(materialize(spark.range(2)))
        other_thread_df = thread_pool.submit(materialize, spark.range(3)).result()
        assert len(new_scratch()) == 3
    assert len(new_scratch()) == 2
    assert [
        df.count()
        for df in (
            preexisting_df,
            store.keyed_table("t", ["id"]).read(),
            other_thread_df,
        )
    ] == [1, 2, 3]


def test_retained_table_replaces_previous_and_moves_to_outer_scope(spark, new_scratch):
    df = spark.range(1)
    with temporary_tables():
        with temporary_tables() as keep_only:
            for _ in range(3):
                df = keep_only(materialize(df.union(df)))
                assert len(new_scratch()) == 1
        assert df.count() == 8
    assert not new_scratch()


def test_retaining_derived_dataframe_raises_before_cleanup(spark):
    with pytest.raises(
        ValueError, match="materialized in this block"
    ), temporary_tables() as keep_only:
        materialized_df = materialize(spark.range(2))
        keep_only(materialized_df.filter("id = 0"))
    assert materialized_df.count() == 2
