"""Pack document chunks into as few training sequences as possible using the minimum bin slack heuristic.

Based on Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999). Chunks of equal
length are interchangeable, so packing is planned from the corpus's length histogram, whose size is bounded by the
capacity. Spark then assigns the chunks to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tablecontext.llm.frames import stage
from tablecontext.llm.tokenizing import tokenize_and_chunk, tokenizer_file
from tablecontext.operators.execution import shuffle_partitions
from tablecontext.sources.local import create_local_df

_MAX_STRIPE_PIECES = 1_000_000


def best_fit_combination(
    length_counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the combination of lengths with the largest sum that does not exceed ``capacity``.

    ``length_counts`` must be ordered by descending length. Solves subset sum with a bitset in which bit s is set if
    the sum s is reachable. Short chunks are considered last and used only if needed, saving them to fill later bins.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        # Binary decomposition: groups of 1, 2, 4, ... chunks can represent any count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each length combination with the number of bins it fills before one of its lengths is exhausted.

    Each bin is seeded with the longest remaining chunk, which must be placed anyway (Fleszar and Hindi, 2002).
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        combination = best_fit_combination(available, capacity - longest) + Counter(
            [longest]
        )
        available[longest] += 1
        n_bins = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= count * n_bins
            if not available[length]:
                del available[length]
        yield combination, n_bins


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield (length, first index, stop index, chunks per bin, first bin, offset) per length in each combination."""
    assigned, first_bin = Counter(), 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * n_bins, count, first_bin, offset
            assigned[length] += count * n_bins
            offset += count * length
        first_bin += n_bins


def _number_pieces_by_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``number``, a zero-based index among chunks of equal length. Frequent lengths are salted to avoid skew."""
    spark = df.sparkSession
    stripe_size = min(
        sum(histogram.values()) // shuffle_partitions(spark) + 1, _MAX_STRIPE_PIECES
    )
    stripe_counts = create_local_df(
        spark,
        [(length, -(-n // stripe_size)) for length, n in histogram.items()],
        "length long, n long",
    )
    salt = pmod(xxhash64("row.doc_id", "row.piece"), col("n"))
    df = df.join(broadcast(stripe_counts), "length").select(
        "row", "length", salt.alias("stripe")
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    stripe_offsets = (
        df.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", n_preceding.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("row.doc_id", "row.piece")
    )
    return df.join(stripe_offsets, ["length", "stripe"]).withColumn(
        "number", col("before") + row_number - 1
    )


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all other columns are preserved. Duplicate rows each get their own slot.
    Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    # Each combination at least halves the remaining count of one length or leaves less than a bin of it, so the
    # number of combinations is bounded by the capacity rather than the corpus size.
    schema = "length long, first long, stop long, per_bin long, first_bin long, first_offset long"
    placements = create_local_df(
        chunks.sparkSession, _plan_placements(histogram, capacity), schema
    )
    numbered_chunks = _number_pieces_by_length(
        chunks.select(struct("*").alias("row"), "length"), histogram
    )
    assigned_chunks = numbered_chunks.join(broadcast(placements), "length").filter(
        "first <= number AND number < stop"
    )
    return assigned_chunks.selectExpr(
        "row.*",
        "first_bin + (number - first) div per_bin AS sequence_id",
        "first_offset + (number - first) % per_bin * length AS offset",
    )


def packing_plan(
    docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Tokenize with the word-level vocabulary and ``pack``. A checksum replaces token ids to avoid shuffling them."""
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_file("word_bpe_49k.json", tokenizer_folder),
        capacity,
        by_word=True,
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .withColumns(
            {
                "ids": ids,
                "doc_ids": col("pieces.doc_id"),
                "offsets": col("pieces.offset"),
            }
        )
        .drop("pieces")
    )
