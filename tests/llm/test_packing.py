import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablecontext.llm.packing import (
    assemble_sequences,
    best_fit_combination,
    pack,
    plan_bins,
)
from tablecontext.llm.queries import packed_documents
from tablecontext.llm.tokenizing import tokenize_and_chunk, tokenizer_file
from tablecontext.sources.local import create_local_df
from tests.llm.support import (
    documents,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal

PIECES_SCHEMA = "doc_id long, piece int, length long"


def expected_pieces(texts, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_tokens_per_sequence(rows) -> dict[int, int]:
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["length"]
    return token_counts


@given(st.lists(st.integers(1, 40), max_size=12), st.integers(0, 60))
def test_best_fit_combination_maximizes_bin_utilization(lengths, capacity):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {
            total + length for total in subset_sums if total + length <= capacity
        }
    combination = best_fit_combination(Counter(sorted(lengths, reverse=True)), capacity)
    assert sum(combination.elements()) == max(subset_sums)
    assert combination <= Counter(lengths)


def test_bin_plan_for_trillion_chunks_is_compact_and_complete():
    rng = random.Random(6)
    histogram = {length: rng.randrange(1, 10**12 // length) for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    packed_counts = Counter()
    for combination, n_bins in plan:
        assert sum(combination.elements()) <= 512
        packed_counts.update(
            {length: count * n_bins for length, count in combination.items()}
        )
    assert packed_counts == histogram
    assert len(plan) < 4 * 512


def test_finds_optimal_packing_where_best_fit_decreasing_wastes_bins(spark):
    lengths = [5, 4, 4, 3, 2, 2] * 100 + [10] * 600
    chunks_df = with_conflicting_columns(
        create_local_df(
            spark,
            [(n // 2, 0, length) for n, length in enumerate(lengths)],
            PIECES_SCHEMA,
        )
    )
    assert count_tokens_per_sequence(pack(chunks_df, 10).collect()) == dict.fromkeys(
        range(800), 10
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trip_preserves_tokens_for_edge_case_texts(spark, name, by_word):
    edge_case_text = "It's  ΟΔΟΣ \N{COMBINING ACUTE ACCENT}e\N{NO-BREAK SPACE}x\x1cy\x0b\0 <|endoftext|> 漢字 12 's İ 😀"
    texts = [
        None,
        "",
        " \n",
        edge_case_text,
        "a | b| |",
        "a " * 63,
        "a " * 64,
        "z" * 5000,
        generate_text(random.Random(7), 20_000),
    ]
    packed_df = pack(
        tokenize_and_chunk(
            with_duplicate_and_null_ids(documents(spark, texts)),
            tokenizer_file(name),
            64,
            by_word=by_word,
        ),
        64,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked_chunks = [
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    ]
    assert sorted(unpacked_chunks) == list(
        expected_pieces(dict(enumerate(texts)), name, 64)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(create_local_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_and_chunk(
                documents(spark, []), tokenizer_file("word_bpe_49k.json")
            )
        ).count()
        == 0
    )


def test_packed_documents_packs_all_tokens_with_high_utilization(spark, small):
    result_table = packed_documents(spark, small).toArrow()
    chunks = expected_pieces(read_texts_by_id(small), "word_bpe_49k.json", 2048)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks
    ]
    assert_rows_equal(result_table.drop_columns(["sequence_id", "offset"]), expected)
    token_counts = count_tokens_per_sequence(result_table.to_pylist())
    assert max(token_counts.values()) <= 2048
    assert len(token_counts) <= 1.005 * sum(token_counts.values()) / 2048 + 1
