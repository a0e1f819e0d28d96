import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecontext.llm.difference_cover import COVER, PERIOD, sort_suffixes
from tablecontext.llm.queries import repeated_passages
from tablecontext.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    documents,
    generate_text,
    read_texts_by_id,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal

BYTE_FRAGMENTS = [b"a", b"b", b"\0", b"\xff", b"ab" * 20, b"a" * 37]


def brute_force_substring_dedup(texts: dict[int, str | None], width: int):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=30), st.data())
def test_suffixes_are_sorted_and_grouped_by_byte_prefix(fragments, data):
    text = b"".join(fragments)
    prefix_length = data.draw(st.integers(1, min(len(text), 120)))
    starts = np.arange(0, len(text) - prefix_length + 1, data.draw(st.integers(1, 3)))
    suffixes = sort_suffixes(np.frombuffer(text, np.uint8), starts, prefix_length)
    prefixes = [text[start : start + prefix_length] for start in suffixes.starts]
    assert sorted(suffixes.starts) == list(starts)
    assert prefixes == sorted(prefixes)
    assert list(suffixes.opens) == [a != b for a, b in zip([None, *prefixes], prefixes)]


@pytest.mark.parametrize("width, block_bytes", [(100, 1 << 20), (100, 2000), (7, 5000)])
def test_dedup_matches_brute_force_on_edge_cases_and_frequent_passages(
    spark, width, block_bytes
):
    rng = random.Random(1)
    passage = generate_text(rng, 40)
    boundary_text = "".join(rng.choices("abcdefgh", k=100))
    long_text = generate_text(rng, 20_000)
    texts = [
        None,
        "",
        "x" * 99,
        "y" * 100,
        "z" * 101,
        boundary_text,
        f"1{boundary_text[:99]}2",
        f"3{boundary_text}4",
        boundary_text[:50],
        boundary_text[50:],
    ]
    texts += [
        "é" * 300,
        "word " * 20_000,
        long_text,
        f"{long_text[:50_000]}!{long_text[50_000:]}",
        passage * 3,
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage[rng.randrange(30) :]} {generate_text(rng, 9)}"
        for _ in range(60)
    ] + [passage] * 40
    result_df = remove_duplicate_substrings(
        with_duplicate_and_null_ids(documents(spark, texts)), width, block_bytes
    )
    assert_rows_equal(
        result_df, brute_force_substring_dedup(dict(enumerate(texts)), width)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_repeated_passages_matches_brute_force(spark, small):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_substring_dedup(
            read_texts_by_id(small), 100
        )
    ]
    assert_rows_equal(repeated_passages(spark, small), expected)
