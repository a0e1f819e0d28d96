"""Detect documents that contain exact or near-exact matches of benchmark items."""

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct

from tablecontext.llm.arrays import hash_words, chunk_by_bytes
from tablecontext.llm.frames import stage
from tablecontext.llm.random_walk import Sequences, WalkIndex
from tablecontext.operators.execution import spread
from tablecontext.sources.local import bisect_until_success

PASSAGE_WORDS = 128

_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SYMBOL = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_CHARACTER = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_MATCH_SCHEMA = (
    "doc_id long, item_id long, distance long, first_word long, last_word long"
)


def _word_hashes(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Hash the case-folded alphanumeric words of each text. In scripts without spaces, each character is a word."""
    casefolded = pa.array(
        [(text or "").casefold() for text in texts.to_pylist()], pa.large_string()
    )
    spaced = pc.replace_substring_regex(casefolded, _NON_ASCII_SYMBOL, " ")
    spaced = pc.replace_substring_regex(spaced, _UNSPACED_CHARACTER, r" \1 ")
    return [
        hash_words(text.translate(_ASCII_SYMBOLS_TO_SPACES))
        for text in spaced.cast(pa.large_binary()).to_pylist()
    ]


def _build_indexes(
    items: pa.Table, max_edit_ratio: float, recall: float, min_words: int, seed: int
) -> Iterator[tuple[pa.Array, WalkIndex]]:
    """Bucket passages by length and yield each bucket's item ids (one per passage) and index."""
    item_passages = [
        np.array_split(item, len(item) // PASSAGE_WORDS + 1)
        for item in _word_hashes(items["text"])
    ]
    item_idx = np.arange(len(item_passages)).repeat(
        np.array([len(group) for group in item_passages], np.int64)
    )
    passages = list(chain.from_iterable(item_passages))
    lengths = np.array([len(passage) for passage in passages], np.int64)
    buckets = np.where(
        np.bincount(item_idx, lengths)[item_idx] >= max(min_words, 1),
        np.frexp(lengths)[1],
        0,
    )
    for bucket in np.unique(buckets[buckets > 0]):
        passage_idx = np.flatnonzero(buckets == bucket)
        max_edits = (lengths[passage_idx] * max_edit_ratio + 1e-9).astype(np.int64)
        item_ids = items["item_id"].take(item_idx[passage_idx]).combine_chunks()
        yield item_ids, WalkIndex(
            [passages[i] for i in passage_idx], max_edits, recall, seed
        )


def _scan(texts: DataFrame, indexes: list[tuple[pa.Array, WalkIndex]]) -> DataFrame:
    # Use cloudpickle: a plain broadcast pickles classes by reference, which fails on executors without this package.
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(indexes)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_indexes = cloudpickle.loads(broadcast_indexes.value)
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in chunk_by_bytes(batch["text"], 1 << 19)
            ):
                words = Sequences.of(_word_hashes(chunk["text"]))
                for item_ids, index in local_indexes:
                    for doc_idx, passage_idx, *match_columns in index.find(words):
                        columns = [
                            chunk["doc_id"].take(doc_idx),
                            item_ids.take(passage_idx),
                            *match_columns,
                        ]
                        yield pa.record_batch(
                            columns,
                            [
                                "doc_id",
                                "item_id",
                                "distance",
                                "first_word",
                                "last_word",
                            ],
                        )

    matches = stage(texts.mapInArrow(scan_partition, _MATCH_SCHEMA))
    broadcast_indexes.unpersist()
    return matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.15,
    recall: float = 0.95,
    min_words: int = 5,
    seed: int = 42,
    max_broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that appear in each document.

    A match is a span whose word-level edit distance from the item (substitutions, insertions and deletions) is at
    most ``max_edit_ratio`` of the item's length, ignoring case and punctuation. Every reported pair is verified.
    Exact matches are always found; those at the edit limit are found with probability ``recall``. Items shorter
    than ``min_words`` are skipped as common phrases. Items of ``PASSAGE_WORDS`` words or more are split into equal
    passages, and a match on any passage counts; a match on the whole item always matches at least one passage.

    The corpus is not shuffled. It is scanned once per ``max_broadcast_bytes`` of benchmark text.

    Returns ``doc_id``, ``item_id``, and the ``distance``, ``first_word`` and ``last_word`` of the closest match
    found (the earliest on a tie). Null texts never match. Rows with the same id, including null, are grouped together.
    """

    def collect_if_fits(items: DataFrame) -> pa.Table | None:
        n_items, n_bytes = items.agg(
            count("*"), F.sum(octet_length("text") + 8)
        ).first()
        fits = n_items <= 1 or n_bytes <= max_broadcast_bytes
        return (
            items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
            if fits
            else None
        )

    texts = spread(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    matches = [
        _scan(
            texts,
            list(_build_indexes(item_batch, max_edit_ratio, recall, min_words, seed)),
        )
        for _, item_batch in bisect_until_success(items, items.columns, collect_if_fits)
    ]
    keys = ["doc_id", "item_id"]
    closest = F.min(struct("distance", "first_word", "last_word"))
    return (
        reduce(DataFrame.union, matches)
        .groupBy(*keys)
        .agg(closest.alias("closest"))
        .select(*keys, "closest.*")
    )
