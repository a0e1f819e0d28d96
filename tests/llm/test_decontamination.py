import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecontext.llm.decontamination import find_contamination
from tablecontext.llm.queries import contaminated_documents
from tablecontext.llm.random_walk import Sequences, edit_distances
from tablecontext.sources.local import create_local_df
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    read_texts_by_id,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal, read_arrow_table, to_tuples


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


def min_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for index, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[index] + (pattern_word != text_word),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, words, n_edits):
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for index in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[index : index + 1] = rng.choice(
            [["changed"], ["added", words[index]], []]
        )
    return words


token_sequences = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@settings(deadline=None)
@given(st.lists(st.tuples(token_sequences, token_sequences), min_size=1, max_size=5))
def test_edit_distances_match_reference_implementation(cases):
    patterns, texts = (
        Sequences.of([np.array(words, np.uint64) for words in sequences])
        for sequences in zip(*cases)
    )
    result = edit_distances(
        patterns,
        np.arange(len(cases)),
        texts.words,
        texts.offsets[:-1],
        texts.offsets[1:],
    )
    for (pattern, text), distance, start, stop in zip(cases, *result):
        assert (
            distance
            == min_edit_distance(pattern, text)
            == min_edit_distance(pattern, texts.words[start:stop].tolist())
        )


def test_meets_recall_target_without_false_positives(spark):
    rng = random.Random(8)
    items = [generate_words(rng, rng.randint(5, 90)) for _ in range(150)]
    cases = [
        (
            item_id,
            edit_pct,
            generate_words(rng, rng.randrange(40))
            + apply_random_edits(rng, item, len(item) * edit_pct // 100)
            + ["end"],
        )
        for item_id, item in enumerate(items)
        for edit_pct in (0, 15, 15, 15, 15, 40)
    ]
    docs = documents(spark, [" ".join(words) for *_, words in cases])
    result = find_contamination(docs, make_benchmark_df(spark, map(" ".join, items)))
    matches = {(row.doc_id, row.item_id): row.distance for row in result.collect()}
    true_distances = {
        (doc_id, item_id): min_edit_distance(items[item_id], words)
        for doc_id, (item_id, _, words) in enumerate(cases)
    }
    assert all(
        true_distances[pair] <= distance <= len(items[pair[1]]) * 15 // 100
        for pair, distance in matches.items()
    )
    recall = {
        edit_pct: np.mean(
            [
                pair in matches
                for pair in true_distances
                if cases[pair[0]][1] == edit_pct
            ]
        )
        for edit_pct in (0, 15)
    }
    assert recall[0] == 1
    assert recall[15] >= 0.95


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 100])
def test_handles_edge_case_texts_and_items(spark, max_broadcast_bytes):
    rng = random.Random(9)
    question = "Wie groß ist die Fläche, wenn jede Seite drei misst?"
    items = [question, None, "", "too short", "三角形的面积是多少", question]
    texts = [
        None,
        "",
        "too short",
        f"Nun: «{question.upper()}»",
        f"{generate_text(rng, 150_000)}\n{question}",
        "问三角形的面积是多少？",
    ]
    texts += [question[:23], question[23:]]
    docs = with_duplicate_and_null_ids(documents(spark, texts))
    matches = find_contamination(
        docs, make_benchmark_df(spark, items), max_broadcast_bytes=max_broadcast_bytes
    )
    question_matches = [
        (doc_id, item_id, 0, start, start + 9)
        for doc_id, start in ((3, 1), (None, 1), (4, 150_000))
        for item_id in (0, 5)
    ]
    assert_rows_equal(matches, [*question_matches, (5, 4, 0, 1, 9), (None, 4, 0, 1, 9)])


def test_handles_very_long_and_repetitive_items(spark):
    rng = random.Random(13)
    long_item = generate_words(rng, 20_000)
    texts = [
        " ".join(words)
        for words in (
            apply_random_edits(rng, long_item, 3000),
            long_item[5000:5300],
            long_item[:50],
            ["la"] * 50_000,
        )
    ]
    matches = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [" ".join(long_item), "la " * 127]),
    )
    assert_rows_equal(matches.select("doc_id", "item_id"), [(0, 0), (1, 0), (3, 1)])


def test_min_words_allows_single_word_items(spark):
    matches = find_contamination(
        documents(spark, ["a b c", "c a"]),
        make_benchmark_df(spark, ["b", "c a"]),
        min_words=1,
    )
    assert_rows_equal(matches, [(0, 0, 0, 1, 1), (1, 1, 0, 0, 1)])


@pytest.mark.parametrize(
    "texts, items", [([], ["a b c d e"]), (["a b c d e"], []), ([None], ["a b c d e"])]
)
def test_empty_inputs_return_no_rows(spark, texts, items):
    assert (
        find_contamination(
            documents(spark, texts), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_job_finds_exactly_the_documents_containing_benchmark_items(spark, small):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = {
        item_id: normalize(text)
        for item_id, text in to_tuples(read_arrow_table(small, "benchmark"))
    }
    texts = {
        doc_id: normalize(text or "")
        for doc_id, text in read_texts_by_id(small).items()
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    matches = set(
        to_tuples(contaminated_documents(spark, small).select("doc_id", "item_id"))
    )
    assert exact_matches and exact_matches <= matches
    for doc_id, item_id in matches - exact_matches:
        assert min_edit_distance(
            items[item_id].split(), texts[doc_id].split()
        ) <= 0.15 * len(items[item_id].split())
