"""Turning documents into pieces of token ids that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablecontext.llm.arrays import (
    lengths_to_offsets,
    chunk_by_bytes,
    concat_ranges,
    release_memory,
    to_binary,
)
from tablecontext.llm.frames import deduplicate_documents
from tablecontext.operators.execution import spread

ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256
_SEPARATOR = "|"
# The more text is looked at together, the fewer of its words are new.
_BYTES_PER_DICTIONARY = 24 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Gives, for one small portion of texts after another, their ids laid end to end and the number of ids of each."""

    def __init__(self, definition: str):
        # A task has one core, whatever the machine has.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Where a model caches words, the cache outlives it, so a worker would grow with every task that it serves.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._separator = self._ids(_SEPARATOR)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._ids, texts))
        return np.concatenate(encoded), np.array(list(map(len, encoded)))

    def _words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """One call for all words, cut at the separators between them, unless a word yields that token too."""
        if len(self._separator) == 1:
            ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
            ends = np.flatnonzero(ids == self._separator)
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._each(words)

    def _listed(self, words: pa.Array) -> pa.ListArray:
        calls = (
            words[first : first + _WORDS_PER_CALL]
            for first in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, counts = map(
            np.concatenate,
            zip(*[self._words(some.to_numpy(zero_copy_only=False)) for some in calls]),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), ids
        )

    def whole(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            self._each(texts[portion].to_pylist()) for portion in chunk_by_bytes(texts)
        )

    def _with_one_dictionary(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        parts, bounds = [], []
        for portion in chunk_by_bytes(texts):
            split = pc.ascii_split_whitespace(texts[portion])
            parts.append(split.flatten().dictionary_encode())
            bounds.append(np.array(split.offsets))
        release_memory()
        parts = pa.chunked_array(parts).unify_dictionaries().chunks
        release_memory()
        ids_of_word = self._listed(parts[0].dictionary)
        for words, offsets in zip(parts, bounds):
            encoded = ids_of_word.take(words.indices)
            yield encoded.flatten().to_numpy(), np.diff(
                encoded.offsets.to_numpy()[offsets]
            ).astype(np.int64)

    def by_word(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for portion in chunk_by_bytes(texts, _BYTES_PER_DICTIONARY):
            yield from self._with_one_dictionary(texts[portion])
            release_memory()


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and cut the longer ones into pieces of ``max_tokens``.

    The tokenizer's file need only be readable by the application. Set ``by_word`` for a tokenizer that drops
    white space: the ids are the same, but a word is encoded once per batch however often it occurs.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the ids before it), ``length`` and ``ids``, as little-endian
    unsigned 32-bit integers. A null or empty text is the one id ``end_id``. A repeated ``doc_id`` counts once with
    its greatest text, and a row without one is left out.
    """
    # A vocabulary's size does not depend on the corpus.
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def cut(doc_ids: np.ndarray, ids: np.ndarray, n_ids: np.ndarray) -> pa.RecordBatch:
        totals = n_ids + 1
        counts = -(-totals // max_tokens)
        numbers = concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(totals.repeat(counts) - numbers * max_tokens, max_tokens)
        ids = to_binary(
            np.insert(ids, n_ids.cumsum(), end_id), lengths_to_offsets(lengths)
        )
        columns = [
            doc_ids.repeat(counts),
            numbers.astype(np.int32),
            numbers * max_tokens,
            lengths,
            ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(definition.value)
            encode = encoder.by_word if by_word else encoder.whole
            doc_ids = batch["doc_id"].to_numpy()
            for ids, n_ids in encode(batch["text"]):
                owners, doc_ids = np.split(doc_ids, [len(n_ids)])
                yield cut(owners, ids, n_ids)

    texts = spread(deduplicate_documents(docs), "doc_id")
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
