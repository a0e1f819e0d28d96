import random

import pytest

from tablecontext.llm.hamming_search import nearest_codes, sign_code
from tablecontext.llm.queries import nearest_embeddings
from tablecontext.llm.queries_sql import NEAREST_EMBEDDINGS
from tablecontext.sources.local import create_local_df
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_rows_equal


def codes(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "id long, code binary")
    )


def brute_force_search(queries, rows, k):
    def to_int_codes(pairs):
        return {
            key: int.from_bytes(code.ljust(32, b"\0"))
            for key, code in pairs
            if key is not None and code
        }

    codes_by_id = to_int_codes(rows)
    for query_id, query in to_int_codes(queries).items():
        ranked = sorted(
            ((query ^ code).bit_count(), key) for key, code in codes_by_id.items()
        )
        yield from (
            (query_id, rank, key, distance)
            for rank, (distance, key) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "n_bytes, table_bits, tile_rows", [(4, 7, 150), (13, 14, 50_000)]
)
def test_nearest_codes_matches_brute_force_with_duplicates_and_skew(
    spark, n_bytes, table_bits, tile_rows
):
    rng = random.Random(5)
    hot_code = rng.randbytes(n_bytes)
    values = [rng.randbytes(n_bytes) for _ in range(1500)] + [hot_code] * 700
    values += [hot_code[:-2] + rng.randbytes(2) for _ in range(600)]
    rows = list(enumerate(rng.sample(values, len(values))))
    rows += [rows[0], (None, hot_code), (-1, None), (-2, b""), (-3, b"\xff")]
    queries = rows[::15] + rows[-5:] + [(-4, bytes(255 - byte for byte in hot_code))]
    neighbours_df = nearest_codes(
        codes(spark, queries), codes(spark, rows), 7, table_bits, tile_rows
    )
    assert_rows_equal(neighbours_df, brute_force_search(queries, rows, 7))


@pytest.mark.parametrize(
    "queries, rows",
    [
        ([], []),
        ([(1, b"a")], []),
        ([], [(1, b"a")]),
        ([(1, b"\x00\x00")], [(2, b"\x07\x03"), (3, b"\x00\x01")]),
    ],
)
def test_nearest_codes_handles_fewer_than_k_rows(spark, queries, rows):
    assert_rows_equal(
        nearest_codes(codes(spark, queries), codes(spark, rows)),
        brute_force_search(queries, rows, 10),
    )


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [
        None,
        [],
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), -0.0, 2.0, 3.0],
    ]
    vectors_df = create_local_df(
        spark, enumerate(vectors), "id long, vector array<float>"
    )
    assert_rows_equal(
        vectors_df.select("id", sign_code("vector")),
        [(0, None), (1, None), (2, bytes([0b10000101, 0b10000000]))],
    )


def test_nearest_embeddings_matches_reference_sql(spark, small):
    assert_matches_sql(nearest_embeddings(spark, small), small, NEAREST_EMBEDDINGS)
