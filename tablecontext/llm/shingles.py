"""Build word shingle sets ordered by ascending document frequency across the corpus."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tablecontext.llm.arrays import (
    from_binary,
    hash_words,
    lengths_to_offsets,
    run_starts,
    to_binary,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    words = hash_words(text.lower())
    shingles = words[: max(len(words) - width + 1, 1)]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _HASH_MULTIPLIER + words[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return shingles[run_starts(shingles)]


def _block_count(texts: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of about ``block_bytes``, including per-row overhead, with at least one per core."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 100)).first()[0] or 0
    return max(
        math.ceil(total_bytes / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _total_counts(rows: pa.Table) -> pa.Table:
    """Sum the counts in one hash range and return each block's log-scaled totals, where 0 means a single document."""
    fingerprints, offsets = from_binary(rows["tags"], np.uint32)
    group_ids = np.unique(fingerprints, return_inverse=True)[1]
    totals = np.bincount(group_ids, from_binary(rows["counts"], np.uint32)[0])
    log_freqs = np.ceil(4 * np.log2(totals)).astype(np.uint8)[group_ids]
    return pa.table(
        {
            "block": rows["block"],
            "range": rows["range"],
            "levels": to_binary(log_freqs, offsets),
        }
    )


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each text's ``doc_id``, the ``size`` and ``digest`` of its shingle set, and its ``shared`` shingles.

    ``shared`` lists the shingles that may also occur in other documents, in a global order with the rarest first.
    It is empty if there are too few for the set to reach the similarity ``threshold`` with any other set.

    Frequencies cover all documents. Each block of documents shuffles its partial counts by hash range as packed
    arrays and is then cogrouped with the totals, so a hot shingle costs one entry per block. Within a range, another
    32 hash bits fingerprint each shingle. A collision can only overestimate a count, and any global order is correct.
    """
    n_blocks = _block_count(texts, block_bytes)

    def build_shingle_sets(block: pa.Table) -> list[np.ndarray]:
        return [_shingle_set(text, width) for text in block["text"].to_pylist()]

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(build_shingle_sets(block)), return_counts=True
        )
        range_ids = (
            (shingles >> _HALF_HASH_BITS) * np.uint64(n_blocks) >> _HALF_HASH_BITS
        ).view(np.int64)
        starts = run_starts(range_ids)
        offsets = np.append(starts, len(shingles))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(starts)),
                "range": range_ids[starts],
                "tags": to_binary(shingles.astype(np.uint32), offsets),
                "counts": to_binary(counts.astype(np.uint32), offsets),
            }
        )

    def sort_by_frequency(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        log_freqs = from_binary(frequencies.sort_by("range")["levels"])[0]
        log_freqs = log_freqs[
            np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        ]
        shared = []
        for shingles, freqs in zip(
            shingle_sets, np.split(log_freqs, lengths_to_offsets(sizes)[1:-1])
        ):
            n_shared = np.count_nonzero(freqs)
            can_match = (
                n_shared * threshold.denominator >= len(freqs) * threshold.numerator
            )
            shared.append(
                shingles[np.argsort(freqs, kind="stable")[len(freqs) - n_shared :]]
                if can_match
                else shingles[:0]
            )
        offsets = lengths_to_offsets([len(shingles) for shingles in shared]).astype(
            np.int32
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "shared": pa.ListArray.from_arrays(
                    offsets, np.concatenate(shared).view(np.int64)
                ),
            }
        )

    block_id = pmod(xxhash64("doc_id"), lit(n_blocks))
    blocks = texts.select(
        block_id.alias("block"), "doc_id", col("text").cast("binary")
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(
        count_shingles, "block long, range long, tags binary, counts binary"
    )
    totals = partial_counts.groupBy("range").applyInArrow(
        _total_counts, "block long, range long, levels binary"
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        sort_by_frequency, "doc_id long, size long, digest binary, shared array<long>"
    )
