"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing" (2014). Codes are
split into m segments. Two codes less than m * (r + 1) bits apart differ by at most r bits in some segment, so once
every segment is searched to radius r, a query whose k-th distance is below that bound has its exact result.

Each segment's hash table is partitioned by the segment's leading bits, called its *cell*. A query probes only
the cells within the radius, then searches the other bits within each cell using the remaining radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    posexplode,
    rpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tablecontext.llm.arrays import from_binary, lengths_to_offsets, concat_ranges
from tablecontext.llm.frames import deduplicate_by_id, stage
from tablecontext.operators.execution import shuffle_partitions
from tablecontext.operators.ranking import get_top_k_per_group
from tablecontext.sources.store import temporary_tables

_MIN_SEGMENT_BITS = 8
# With smaller tables, the cost of sending extra probes outweighs the gain in parallelism.
_MIN_TABLE_BITS = 9
_PROBES_PER_BATCH = 100_000


def sign_code(vector: str | Column) -> Column:
    """Pack a vector into bytes with one bit per element, set if positive. Returns null for a null or empty vector."""
    vector = col(vector) if isinstance(vector, str) else vector

    def encode_byte(offset: Column) -> Column:
        elements = [get(vector, offset + bit) for bit in range(8)]
        bits = [
            when((value > 0) & ~isnan(value), 128 >> bit).otherwise(0)
            for bit, value in enumerate(elements)
        ]
        return lpad(F.hex(sum(bits)), 2, "0")

    hex_bytes = transform(sequence(lit(0), size(vector) - 1, lit(8)), encode_byte)
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


@dataclass(frozen=True)
class _Segments:
    """Segment layout. A segment's last ``table_bits`` index a task-local hash table; the rest identify its cell."""

    n_bytes: int
    count: int
    table_bits: int

    @classmethod
    def for_table(
        cls, n_bytes: int, n_rows: int, min_cells: int, max_table_bits: int
    ) -> "_Segments":
        """Choose a layout with about one row per segment value and enough cells to keep all tasks busy."""
        n_segments = max(
            round(8 * n_bytes / max(math.log2(n_rows + 1), _MIN_SEGMENT_BITS)), 1
        )
        cell_bits = ((min_cells - 1) // n_segments).bit_length()
        return cls(
            n_bytes,
            n_segments,
            min(
                max(8 * n_bytes // n_segments - cell_bits, _MIN_TABLE_BITS),
                max_table_bits,
            ),
        )

    def codes(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return from_binary(column)[0].reshape(-1, self.n_bytes)

    def bits(self, segment: int) -> tuple[range, range]:
        """Return the positions of a segment's cell bits and table bits."""
        start, stop = (
            8 * self.n_bytes * boundary // self.count
            for boundary in (segment, segment + 1)
        )
        table_start = max(start, stop - self.table_bits)
        return range(start, table_start), range(table_start, stop)


def _segment_value(codes: np.ndarray, bits: range) -> np.ndarray:
    return np.unpackbits(codes, axis=1)[:, bits.start : bits.stop] @ (
        1 << np.arange(len(bits))
    )


def _generate_probes(df: DataFrame, segments: _Segments, radius: int) -> DataFrame:
    """Emit each row once per ``segment`` and ``cell`` within the radius, with the remaining radius as ``spare``."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for segment in range(segments.count):
                cell_bits = segments.bits(segment)[0]
                base_cells = _segment_value(segments.codes(batch["code"]), cell_bits)
                bit_masks = [1 << bit for bit in range(len(cell_bits))]
                masks = (
                    sum(subset)
                    for n in range(radius + 1)
                    for subset in combinations(bit_masks, n)
                )
                for mask_batch in map(
                    np.array, batched(masks, max(1, _PROBES_PER_BATCH // len(batch)))
                ):
                    row_idx = np.arange(len(batch)).repeat(len(mask_batch))
                    row_masks = np.tile(mask_batch, len(batch))
                    remaining_radius = radius - np.bitwise_count(row_masks).astype(
                        np.int64
                    )
                    probe_columns = [
                        np.full(len(row_idx), segment),
                        base_cells[row_idx] ^ row_masks,
                        remaining_radius,
                    ]
                    yield pa.record_batch(
                        [*batch.take(row_idx).columns, *probe_columns], schema.names
                    )

    schema = df.withColumns(
        {name: lit(None).cast("long") for name in ("segment", "cell", "spare")}
    ).schema
    return df.mapInArrow(expand_partition, schema)


def _split_skewed_cells(
    index: DataFrame, probes: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed cells, pairing every ``shard`` of a cell's codes with every ``block`` of its probes."""
    cell_key = ["segment", "cell"]
    combined = index.select(*cell_key, lit(True).alias("is_code")).union(
        probes.select(*cell_key, lit(False))
    )
    counts = {"shard": count_if("is_code"), "block": count_if(~col("is_code"))}
    splits = combined.groupBy(*cell_key).agg(
        *[ceil(n / tile_rows).alias(f"n_{name}s") for name, n in counts.items()]
    )
    splits = stage(splits.filter("n_shards > 0 AND n_blocks > 0"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = df.join(splits, cell_key).withColumn(
            salt_col, pmod(xxhash64("code"), col(f"n_{salt_col}s"))
        )
        replica_ids = explode(sequence(lit(0), col(f"n_{replica_col}s") - 1))
        return df.withColumn(replica_col, replica_ids).drop("n_shards", "n_blocks")

    return salt_and_replicate(index, "shard", "block"), salt_and_replicate(
        probes, "block", "shard"
    )


def _search_at_radius(
    index: DataFrame, probes: DataFrame, segments: _Segments, k: int, tile_rows: int
) -> DataFrame:
    """Find each probe's k nearest codes within its distance bound whose segment differs by exactly the radius."""

    def search_tile(index_tile: pa.Table, probe_tile: pa.Table) -> pa.Table:
        table_bits = segments.bits(
            index_tile["segment"][0].as_py() if len(index_tile) else 0
        )[1]
        index_tile = index_tile.sort_by("id")
        codes = segments.codes(index_tile["code"])
        queries = segments.codes(probe_tile["code"])
        keys = _segment_value(codes, table_bits)
        all_keys = np.arange(1 << len(table_bits))
        by_key = np.argsort(keys)
        bucket_sizes = np.bincount(keys, minlength=len(all_keys))
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        remaining_radii = probe_tile["spare"].to_pylist()
        bounds = probe_tile["bound"].to_pylist()
        masks = {
            radius: all_keys[np.bitwise_count(all_keys) == radius]
            for radius in set(remaining_radii)
        }
        matches = []
        for query, key, radius, bound in zip(
            queries, _segment_value(queries, table_bits), remaining_radii, bounds
        ):
            buckets = key ^ masks[radius]
            candidates = by_key[
                concat_ranges(bucket_offsets[buckets], bucket_sizes[buckets])
            ]
            distances = np.bitwise_count(codes[candidates] ^ query).sum(
                axis=1, dtype=np.int64
            )
            matches.append(
                np.sort((distances << 32 | candidates)[distances <= bound])[:k]
            )
        packed = np.concatenate([all_keys[:0], *matches])
        probe_idx = np.arange(len(matches)).repeat(
            np.array([len(candidates) for candidates in matches], np.int64)
        )
        ids = index_tile["id"].take(packed & 0xFFFFFFFF)
        return pa.table(
            {
                "code": probe_tile["code"].take(probe_idx),
                "id": ids,
                "distance": packed >> 32,
            }
        )

    index_tiles, probe_tiles = (
        df.groupBy("segment", "cell", "shard", "block")
        for df in _split_skewed_cells(index, probes, tile_rows)
    )
    return index_tiles.cogroup(probe_tiles).applyInArrow(
        search_tile, "code binary, id long, distance long"
    )


def _search_expanding_radius(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    n_bytes: int,
    max_table_bits: int,
    tile_rows: int,
) -> DataFrame:
    """Find the ``best`` neighbours of each distinct query ``code``, expanding the radius until its top k is exact."""
    # Among duplicate codes, only the k smallest ids can appear in a result.
    corpus = stage(
        get_top_k_per_group(corpus, ["code"], ["id"], k).select("id", "code")
    )
    n_rows = corpus.count()
    segments = _Segments.for_table(
        n_bytes, n_rows, shuffle_partitions(corpus.sparkSession), max_table_bits
    )
    index = stage(_generate_probes(corpus, segments, 0).drop("spare"))

    empty_array = array().cast("array<struct<distance: long, id: long>>")
    pending = stage(queries.select("code").distinct()).withColumn("best", empty_array)
    completed = []
    bound = coalesce(
        get("best", min(k, n_rows) - 1)["distance"], lit(8 * n_bytes if n_rows else 0)
    )
    for radius in count():
        probes = _generate_probes(
            pending.select("code", bound.alias("bound")), segments, radius
        )
        candidates = _search_at_radius(
            index, probes, segments, k, tile_rows
        ).unionByName(pending.select("code", inline("best")))
        nearest = get_top_k_per_group(
            candidates.distinct(), ["code"], ["distance", "id"], k
        ).groupBy("code")
        nearest = nearest.agg(
            sort_array(collect_list(struct("distance", "id"))).alias("best")
        )
        state = (
            pending.select("code")
            .join(nearest, "code", "left")
            .withColumn("best", coalesce("best", empty_array))
        )
        state = stage(state)
        is_complete = bound < segments.count * (radius + 1)
        completed.append(state.filter(is_complete))
        pending = state.filter(~is_complete)
        if pending.isEmpty():
            return reduce(DataFrame.union, completed)


def _prepare_codes(df: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        df.select(col("id").cast("long"), "code").filter("length(code) > 0"),
        "id",
        "code",
    )


def nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    max_table_bits: int = 14,
    tile_rows: int = 50_000,
) -> DataFrame:
    """Find each query's exact ``k`` nearest neighbours by Hamming distance, breaking ties by smallest id.

    Both inputs have ``id`` and a binary ``code``. A query that is also in the corpus matches itself. Shorter codes
    are right-padded with zeros. Rows without an id or code are dropped from both inputs, and duplicate ids keep
    their greatest code. A task holds about ``tile_rows`` codes and as many probes at a time.

    Returns ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``.
    """
    queries, corpus = _prepare_codes(queries), _prepare_codes(corpus)
    n_bytes = queries.union(corpus).agg(F.max(length("code"))).first()[0] or 1
    queries, corpus = (
        df.withColumn("code", rpad("code", n_bytes, lit(b"\0")))
        for df in (queries, corpus)
    )
    with temporary_tables() as keep_only:
        neighbours = keep_only(
            stage(
                _search_expanding_radius(
                    queries, corpus, k, n_bytes, max_table_bits, tile_rows
                )
            )
        )
    results = queries.join(neighbours, "code")
    return results.select(col("id").alias("query_id"), posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias("neighbour_id"),
        "col.distance",
    )
