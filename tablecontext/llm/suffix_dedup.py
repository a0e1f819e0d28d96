"""Removing repeated passages with a suffix array that is built one bucket at a time.

A suffix's bucket is named by the minimizer of its first ``min_bytes`` bytes, the short gram among them with
the least hash. Suffixes that agree in those bytes therefore share a bucket, as they would under splitters.
Neighbours in a text mostly share one too, so they travel as a *run*: ``count`` suffixes from ``start``, and one
copy of the bytes they span.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from tablecontext.llm.arrays import (
    from_binary,
    chunk_by_bytes,
    concat_ranges,
    run_starts,
)
from tablecontext.llm.difference_cover import sort_suffixes
from tablecontext.llm.frames import stage, deduplicate_documents
from tablecontext.operators.execution import spread
from tablecontext.sources.store import temporary_tables

_SUFFIXES_PER_PASS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _bucket_runs(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Bucket, start and count of each run, and whether its minimizer stands at more than one place."""
    grams, width = data.astype(np.uint64), 1
    while 2 * width <= max(1, min_bytes // 3):
        mixed = grams[:-width] * _HASH_MULTIPLIER
        grams = (mixed ^ mixed >> np.uint64(29)) + grams[width:]
        width = 2 * width
    least = grams * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(grams), dtype=np.uint64
    )
    reach = 1
    while step := min(reach, min_bytes - width + 1 - reach):
        least = np.minimum(least[:-step], least[step:])
        reach = reach + step
    places = (least & _POSITION_MASK).view(np.int64)
    buckets = grams.view(np.int64)[places]
    starts = run_starts(buckets)
    stops = np.append(starts[1:], len(places))
    return buckets[starts], starts, stops - starts, places[starts] != places[stops - 1]


def _build_suffix_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Every suffix of at least ``min_bytes`` bytes, in runs of one bucket."""

    def of_texts(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        data, offsets = from_binary(rows["bytes"])
        for doc_id, text in zip(
            rows["doc_id"].to_pylist(), np.split(data, offsets[1:-1])
        ):
            for first in range(0, len(text) - min_bytes + 1, _SUFFIXES_PER_PASS):
                stretch = text[first : first + _SUFFIXES_PER_PASS + min_bytes - 1]
                buckets, starts, counts, recurs = _bucket_runs(stretch, min_bytes)
                yield buckets, np.full(
                    len(starts), doc_id
                ), starts + first, counts, recurs

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in chunk_by_bytes(batch["bytes"]):
                if columns := [
                    np.concatenate(parts) for parts in zip(*of_texts(batch[portion]))
                ]:
                    yield pa.record_batch(
                        columns, ["bucket", "doc_id", "start", "count", "recurs"]
                    )

    return texts.mapInArrow(
        of_batches, "bucket long, doc_id long, start long, count long, recurs boolean"
    )


def _sort_blocks(runs: DataFrame, block: Column, min_bytes: int) -> DataFrame:
    """Sort each block's suffixes, and return the runs that repeat an earlier suffix, with null ``bytes``.

    Where a block holds only a slice of a bucket, that bucket's other suffixes come back too, with their bytes.
    """

    def sort_block(rows: pa.Table) -> pa.Table:
        # In this order, the first of equal suffixes in the corpus is also the first in the block's bytes.
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = from_binary(rows["bytes"])
        counts = rows["count"].to_numpy()
        starts = concat_ranges(offsets[:-1], counts)
        owners = np.repeat(np.arange(len(rows)), counts)
        suffixes = sort_suffixes(data, starts, min_bytes)
        is_first = np.zeros(len(data), bool)
        is_first[
            np.minimum.reduceat(suffixes.starts, np.flatnonzero(suffixes.opens))
        ] = True

        cuts = run_starts(owners, is_first[starts])
        counts = np.diff(cuts, append=len(starts))
        owners = owners[cuts]
        starts = starts[cuts]
        is_wanted = ~is_first[starts] | rows["is_slice"].to_numpy()[owners]
        counts = counts[is_wanted]
        owners = owners[is_wanted]
        starts = starts[is_wanted]
        undecided = np.full(len(starts), None)
        for run in np.flatnonzero(is_first[starts]):
            undecided[run] = data[
                starts[run] : starts[run] + counts[run] + min_bytes - 1
            ].tobytes()
        return pa.table(
            {
                "doc_id": rows["doc_id"].to_numpy()[owners],
                "start": rows["start"].to_numpy()[owners] + starts - offsets[owners],
                "count": counts,
                "bytes": pa.array(undecided, pa.binary()),
            }
        )

    blocks = runs.select(
        block.alias("block"), "doc_id", "start", "count", "bytes", "is_slice"
    ).groupBy("block")
    return blocks.applyInArrow(
        sort_block, "doc_id long, start long, count long, bytes binary"
    )


def _find_repeated_runs(
    texts: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """The runs of suffixes whose first ``min_bytes`` bytes also start earlier."""

    def block_of(total_bytes: int | None, *key: str | Column) -> Column:
        return pmod(xxhash64(*key), lit(math.ceil((total_bytes or 1) / block_bytes)))

    runs = _build_suffix_runs(texts, min_bytes)
    span = col("count") + (min_bytes - 1)
    # Equal suffixes have their minimizers at two places, so a bucket with a single place needs no sorting.
    buckets = stage(
        runs.groupBy("bucket")
        .agg(
            F.sum(span).alias("size"),
            F.sum(1 + col("recurs").cast("int")).alias("n_places"),
        )
        .filter("n_places > 1")
        .select("bucket", "size")
    )
    n_slices = ceil(col("size") / block_bytes)
    block = block_of(
        buckets.agg(F.sum("size")).first()[0],
        "bucket",
        pmod(xxhash64("doc_id", "start"), n_slices),
    )
    run = struct(
        block.alias("block"), "start", "count", (n_slices > 1).alias("is_slice")
    )
    wanted = stage(
        runs.join(buckets, "bucket")
        .groupBy("doc_id")
        .agg(collect_list(run).alias("runs"))
    )
    filled = (
        texts.join(wanted, "doc_id")
        .select("doc_id", "bytes", inline("runs"))
        .withColumn("bytes", substring("bytes", col("start") + 1, span))
    )
    judged = stage(_sort_blocks(filled, col("block"), min_bytes))

    # A slice passes on each distinct suffix once, so dealing these by their whole prefix leaves no block hot.
    undecided = judged.filter(col("bytes").isNotNull())
    singles = undecided.withColumn(
        "skip", explode(sequence(lit(0), col("count") - 1))
    ).select(
        "doc_id",
        (col("start") + col("skip")).alias("start"),
        lit(1).cast("long").alias("count"),
        substring("bytes", col("skip") + 1, min_bytes).alias("bytes"),
        lit(False).alias("is_slice"),
    )
    block = block_of(undecided.agg(F.sum("count") * min_bytes).first()[0], "bytes")
    return judged.filter(col("bytes").isNull()).unionByName(
        _sort_blocks(singles, block, min_bytes)
    )


def _merge_spans(covers: Column) -> Column:
    """The maximal runs of bytes under sorted spans whose ends ascend too."""
    opening = F.filter(
        covers, lambda span, i: (i == 0) | (span["start"] > get(covers, i - 1)["end"])
    )
    closing = F.filter(
        covers,
        lambda span, i: coalesce(get(covers, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    stops = array_append(spans["start"], length(data).cast("long"))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = 1 << 20
) -> DataFrame:
    """Cut out every byte under a string of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Matches may overlap,
    never cross documents, and are judged on the input. A task sorts about ``block_bytes`` of text at a time.

    Returns per document ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed runs, as ``start`` and exclusive
    ``end``) and ``kept``, the remaining bytes; a cut may fall inside a character. A null text is empty, a
    repeated id counts once with its greatest text, and a row without an id is left out.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = spread(deduplicate_documents(docs), "doc_id").select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    cover = struct(
        "start", (col("start") + col("count") + (min_bytes - 1)).alias("end")
    )
    with temporary_tables() as keep_only:
        by_document = _find_repeated_runs(texts, min_bytes, block_bytes).groupBy(
            "doc_id"
        )
        # Staged, the sorted list cannot be inlined into the lambdas below, where it would be sorted once per element.
        covers = keep_only(
            stage(by_document.agg(sort_array(collect_list(cover)).alias("covers")))
        )
    cut = texts.join(
        covers.select("doc_id", _merge_spans(col("covers")).alias("spans")),
        "doc_id",
        "left",
    )
    return cut.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("bytes"), col("spans")).alias("kept"),
    )
