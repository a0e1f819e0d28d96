import random
from itertools import combinations, pairwise

import pytest

from tablecontext.llm import jaccard_join
from tablecontext.llm.components import connected_components
from tablecontext.llm.jaccard_join import cluster_near_duplicates
from tablecontext.llm.queries import near_duplicate_documents
from tablecontext.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tablecontext.sources.local import create_local_df
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_words,
    with_duplicate_and_null_ids,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_clusters(texts, threshold_percent: int, shingle_size: int):
    tokenized_docs = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_docs
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles), cluster_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_clustering_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rng = random.Random(2)
    chain_words = generate_words(rng, 400)
    boundary_words = generate_words(rng, 14)
    long_doc_words = generate_words(rng, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "One two",
        "one\x0b TWO",
        "two one",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "a b",
    ]
    texts += [
        " ".join(words)
        for words in (
            boundary_words,
            boundary_words[:12],
            boundary_words[3:],
            long_doc_words,
            long_doc_words[500:],
            ["la"] * 5,
            ["la"] * 900,
        )
    ]
    texts += rng.sample(
        [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)], 34
    )
    result_df = cluster_near_duplicates(
        with_duplicate_and_null_ids(documents(spark, texts)), block_bytes=20_000
    )
    assert_rows_equal(result_df, brute_force_jaccard_clusters(texts, 80, 5))


@pytest.mark.parametrize(
    "percent, width, n_words, first_partners",
    [(80, 1, 22, 64), (55, 1, 45, 2), (80, 2, 4, 2)],
)
def test_no_false_negatives_for_overlapping_sets_near_threshold(
    spark, monkeypatch, percent, width, n_words, first_partners
):
    monkeypatch.setattr(jaccard_join, "_FIRST_PARTNERS", first_partners)
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(n_words)]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, n_words + 1), k=rng.randint(6, 18)))
        for _ in range(400)
    ]
    expected = brute_force_jaccard_clusters(texts, percent, width)
    assert 20 < len({component for _, _, component in expected}) < 390
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts), percent / 100, width), expected
    )


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(3)
    words = generate_words(rng, 200)
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    texts += [" ".join(words)] * 1500
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts))
        .groupBy("component_id")
        .count(),
        [(0, 3000)],
    )
    assert sum(pair_counts) < 10 * 1500


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [*pairwise(path), *[(999, leaf) for leaf in range(500, 600)], (700, 700)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_clustering_handles_input_without_shingles(spark, texts):
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts)),
        brute_force_jaccard_clusters(texts, 80, 5),
    )


def test_near_duplicate_documents_matches_reference_sql(spark, small):
    assert_matches_sql(
        near_duplicate_documents(spark, small), small, NEAR_DUPLICATE_CLASSES
    )
