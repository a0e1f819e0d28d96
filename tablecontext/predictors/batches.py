"""Scoring of Arrow batches whose rows belong to different contexts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablecontext.predictors.base import PredictFn, Context, Predictor, to_list_array


class BoundPredictor(NamedTuple):
    """A predictor bound to one context."""

    answer: PredictFn
    width: int


def bind(predictor: Predictor, context: Context) -> BoundPredictor:
    return BoundPredictor(predictor.bind(context), predictor.input_width(context))


def _encode_keys(keys: Sequence[pa.Array]) -> np.ndarray:
    """Dictionary-encode each key column as one row of integer codes. Null gets its own code."""
    return np.array(
        [
            key.dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
    )


def _split_key_runs(
    keys: Sequence[pa.Array], codes: np.ndarray, order: np.ndarray
) -> Iterator[tuple[tuple, np.ndarray]]:
    run_starts = np.flatnonzero(
        np.diff(codes.take(order, axis=1), prepend=-1).any(axis=0)
    )
    run_keys = zip(*[key.take(order[run_starts]).to_pylist() for key in keys])
    return zip(run_keys, np.split(order, run_starts[1:]))


def group_consecutive_keys(
    keys: Sequence[pa.Array],
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Return the key and row indices of each run of equal keys, in batch order."""
    return _split_key_runs(keys, _encode_keys(keys), np.arange(len(keys[0])))


def group_indices_by_key(
    keys: Sequence[pa.Array], n_rows: int
) -> Iterable[tuple[tuple, np.ndarray]]:
    """Return each distinct key with its ascending row indices. Without key columns all rows form one group."""
    if n_rows == 0:
        return []
    if not keys:
        return [((), np.arange(n_rows))]
    codes = _encode_keys(keys)
    return _split_key_runs(keys, codes, np.lexsort(codes))


def score_batch(
    vectors: pa.ListArray,
    assignments: Iterable[tuple[BoundPredictor, np.ndarray]],
    output_schema: pa.Schema,
) -> list[pa.Array]:
    """Apply each bound predictor to its assigned row indices and return the batch's output columns.

    A row gets nulls if it has no predictor, or if its vector is null, of the wrong length or not finite.
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    scored_indices = []
    columns = [[] for _ in output_schema]
    for predictor, indices in assignments:
        indices = indices[lengths[indices] == predictor.width]
        rows = values[offsets[indices, None] + np.arange(predictor.width)]
        is_finite = np.isfinite(rows).all(axis=1)
        if is_finite.any():
            scored_indices.append(indices[is_finite])
            for chunks, field, result in zip(
                columns, output_schema, predictor.answer(rows[is_finite]), strict=True
            ):
                chunks.append(pa.array(result, field.type))
    if not scored_indices:
        return [pa.nulls(len(vectors), field.type) for field in output_schema]
    scored_order = np.concatenate(scored_indices)
    result_indices = np.full(len(vectors), -1)
    result_indices[scored_order] = np.arange(len(scored_order))
    take_indices = pa.array(result_indices, mask=result_indices < 0)
    return [pa.concat_arrays(chunks).take(take_indices) for chunks in columns]


class CachedContextScorer:
    """A per-task scorer that lazily loads contexts by key and caches their bound predictors.

    Once the cache holds more than ``max_examples`` examples, it is cleared before the next context is added.
    """

    def __init__(
        self,
        loader: Callable[[tuple], Context | None],
        predictor: Predictor,
        output_schema: pa.Schema,
        max_examples: int,
    ):
        self._load = loader
        self._predictor = predictor
        self._outputs = output_schema
        self._max_examples = max_examples
        self._bound: dict[tuple, BoundPredictor | None] = {}
        self._n_examples = 0

    def _bind(self, key: tuple) -> BoundPredictor | None:
        if key not in self._bound:
            context = self._load(key)
            if context and self._n_examples > self._max_examples:
                self._bound, self._n_examples = {}, 0
            self._bound[key] = context and bind(self._predictor, context)
            self._n_examples += len(context or ())
        return self._bound[key]

    def answer(self, vectors: pa.ListArray, *keys: pa.Array) -> list[pa.Array]:
        """Score each row against the context matching its key and return the output columns."""
        assignments = (
            (bound, indices)
            for key, indices in group_indices_by_key(keys, len(vectors))
            if (bound := self._bind(key))
        )
        return score_batch(vectors, assignments, self._outputs)

    def answer_with_each(
        self, vectors: pa.ListArray, keys: Sequence[tuple]
    ) -> pa.ListArray:
        """Return one list per row, holding the first output column's value for each of the given contexts."""
        indices = np.arange(len(vectors))
        columns = [
            score_batch(vectors, [(self._bind(key), indices)], self._outputs)[0]
            for key in keys
        ]
        row_major_order = (
            indices[:, None] + len(indices) * np.arange(len(keys))
        ).ravel()
        values = (
            pa.chunked_array(columns, self._outputs[0].type)
            .combine_chunks()
            .take(row_major_order)
        )
        return to_list_array(values, np.full(len(indices), len(keys)))


class SortedContextScorer:
    """A per-task scorer for batches sorted by key, where each key's examples precede its query rows."""

    def __init__(self, predictor: Predictor, output_schema: pa.Schema):
        self._predictor = predictor
        self._outputs = output_schema
        self._key = None
        self._examples = []
        self._bound = None

    def answer(
        self, vectors: pa.ListArray, details: pa.StructArray, keys: Sequence[pa.Array]
    ) -> list[pa.Array]:
        """Return the output columns for the batch's query rows. Rows with non-null ``details`` are examples."""
        is_query = details.is_null().to_numpy(zero_copy_only=False)
        examples = pa.RecordBatch.from_struct_array(details.filter(~is_query))
        examples = examples.append_column("features", vectors.filter(~is_query))
        return score_batch(
            vectors.filter(is_query),
            self._work(examples, is_query, keys),
            self._outputs,
        )

    def _work(
        self, examples: pa.RecordBatch, is_query: np.ndarray, keys: Sequence[pa.Array]
    ) -> Iterator[tuple[BoundPredictor, np.ndarray]]:
        query_offsets = np.concatenate([[0], np.cumsum(is_query)])
        for key, indices in group_consecutive_keys(keys):
            if key != self._key:
                self._key, self._examples, self._bound = key, [], None
            query_start = query_offsets[indices[0]]
            query_end = query_offsets[indices[-1] + 1]
            n_examples = len(indices) - (query_end - query_start)
            if n_examples:
                self._examples.append(
                    examples.slice(indices[0] - query_start, n_examples)
                )
            if self._examples and query_start < query_end:
                self._bound = self._bound or self._bind()
                yield self._bound, np.arange(query_start, query_end)

    def _bind(self) -> BoundPredictor:
        examples = pa.concat_batches(self._examples)
        return bind(
            self._predictor,
            Context.from_arrow(dict(zip(examples.column_names, examples.columns))),
        )
