from pyspark.sql.functions import col, concat_ws, when

from tablecontext.llm.line_dedup import boilerplate_lines, remove_boilerplate
from tablecontext.llm.queries import documents_without_boilerplate
from tablecontext.llm.queries_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from tablecontext.sources.local import create_local_df
from tests.llm.support import (
    assert_matches_sql,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, source string, text string"


def test_removes_only_lines_meeting_min_sites_threshold(spark):
    many_lines = "\n".join(map(str, range(100_000)))
    cases = [
        ("a", "menu\nfirst\n\nlocal\nmenu", "first\n\nlocal", 2),
        ("a", "local\nlocal\npair", "local\nlocal\npair", 0),
        ("", " menu\t\r\npair\n", "pair\n", 1),
        ("c", "menu", "", 1),
        ("d", "Menu\n\n", "Menu\n\n", 0),
        (None, "pair\nmenu", "pair", 1),
        ("e", None, None, 0),
        ("e", "", "", 0),
        ("e", f"{many_lines}\nmenu", many_lines, 1),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(
            spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], SCHEMA
        )
    )
    result_df = remove_boilerplate(
        with_duplicate_and_null_ids(docs_df), min_sites=3
    ).select("doc_id", "text", "n_removed", "row", "lines")
    assert_rows_equal(
        result_df,
        [(doc_id, *case[2:], "row", "lines") for doc_id, case in enumerate(cases)],
    )


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [10, 900, 995, 998, 999, 1000, 1001, 1005, 1100, 4000]
    docs_df = spark.range(4000).select(
        col("id").alias("doc_id"),
        col("id").cast("string").alias("source"),
        concat_ws(
            "\n", *[when(col("id") < n, f"on {n} sites") for n in site_counts]
        ).alias("text"),
    )
    boilerplate_rows = boilerplate_lines(
        docs_df, min_sites=1000, sketch_bits=8
    ).collect()
    assert sorted(row.n_sites for row in boilerplate_rows if row.is_exact) == [
        1000,
        1001,
        1005,
        1100,
    ]
    assert [
        3000 < row.n_sites < 5000 for row in boilerplate_rows if not row.is_exact
    ] == [True]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_local_df(spark, [], SCHEMA)).count() == 0


def test_documents_without_boilerplate_matches_reference_sql(spark, small):
    assert_matches_sql(
        documents_without_boilerplate(spark, small),
        small,
        DOCUMENTS_WITHOUT_BOILERPLATE,
    )
