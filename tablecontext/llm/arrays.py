"""Array helpers for the work that tasks do on Arrow batches."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, followed by where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start up to its length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and all at which one of the columns changes its value."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for values in columns:
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def chunk_by_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that exceed ``max_bytes`` by at most their last text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    cuts = run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(texts)]))


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash for each run of bytes between ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a text or binary column without nulls; the reverse of ``to_binary``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def release_memory() -> None:
    """Hand back the buffers that Arrow has freed. It would keep them, and a worker lives on to serve other jobs."""
    pa.default_memory_pool().release_unused()
