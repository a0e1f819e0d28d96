import re
import string

import pytest

from tablecontext.llm.license_scan import find_licenses
from tablecontext.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tablecontext.llm.queries import document_licenses
from tests.llm.support import documents, read_texts_by_id, with_duplicate_and_null_ids
from tests.support import assert_rows_equal, get_physical_plan


def expected_license_summary(doc_id, text):
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (start, label)
        for label, phrase, _ in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_document_licenses_matches_brute_force_on_sample_and_edge_cases(
    spark, tiny, tmp_path
):
    texts = [None, "", "...", "mit", "MIT_License mit\nlicense", "general public"]
    texts += ["MİT license", "mit\N{EM DASH}license"]
    texts += [
        "submit license",
        "apache apache license general public license",
        "word " * 200_000 + "Apache License",
    ]
    texts += read_texts_by_id(tiny).values()
    with_duplicate_and_null_ids(documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = document_licenses(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    result_table = result_df.toArrow()
    assert_rows_equal(
        result_table.drop_columns(["labels", "score"]),
        [expected_license_summary(*pair) for pair in enumerate(texts)],
    )
    for row in result_table.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == bool(row["labels"])


def test_matches_notice_with_small_insertions_and_deletions(spark):
    words = [f"w{i}" for i in range(40)]
    with_edits = [
        "intro",
        *words[:10],
        "two",
        "more",
        *words[10:20],
        *words[21:30],
        "other",
        *words[31:],
    ]
    with_large_gap = [*words[:20], *["gap"] * 30, *words[20:]]
    texts = [
        " ".join(variant)
        for variant in (with_edits, with_large_gap, words[::-1], words + words)
    ]
    matches_df = find_licenses(
        documents(spark, texts), [Template("own", " ".join(words), 0.7)]
    )
    assert_rows_equal(
        matches_df,
        [
            (0, 0, "own", 1, 41, 38 / 41),
            (3, 0, "own", 0, 39, 1.0),
            (3, 0, "own", 40, 79, 1.0),
        ],
    )


def test_distinguishes_standard_notices_in_code_comments(spark):
    texts = [
        notice.text.replace("\n", "\n * ").replace(" this ", " our ", 1)
        for notice in NOTICES
    ]
    matches_df = find_licenses(documents(spark, texts), NOTICES).select(
        "doc_id", "label"
    )
    assert_rows_equal(matches_df, enumerate(notice.label for notice in NOTICES))


@pytest.mark.parametrize(
    "texts, templates",
    [([], BASE_PHRASES), (["mit license"], []), (["a"], [Template("x", "?")])],
)
def test_empty_input_returns_no_rows(spark, texts, templates):
    assert find_licenses(documents(spark, texts), templates).count() == 0
