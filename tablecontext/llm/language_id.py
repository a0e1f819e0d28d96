"""Document-level language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    sequence,
    substring,
    xxhash64,
)

from tablecontext.llm.arrays import from_binary, chunk_by_bytes, concat_ranges
from tablecontext.llm.byte_network import (
    STRIDE,
    WINDOW_BYTES,
    ByteNetwork,
    train_network,
)

UNDETERMINED = "und"

_SPACE = np.uint8(ord(" "))
# Normalize the network's input: lowercase ASCII letters and map all other ASCII bytes to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)).lower(),
    np.uint8,
)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the normalized byte window at each start offset, padded with spaces past the end of its text."""
    normalized = np.append(
        _BYTE_NORMALIZATION_TABLE[data], np.full(WINDOW_BYTES, _SPACE)
    )
    windows = sliding_window_view(normalized, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= (ends - starts)[:, None]] = _SPACE
    return windows


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Average each text's window probabilities, weighted by letter count. Every text must contain a letter."""
        data, offsets = from_binary(texts)
        counts = -(-np.diff(offsets) // STRIDE)
        window_indices = concat_ranges(np.zeros_like(counts), counts)
        windows = _extract_windows(
            data,
            offsets[:-1].repeat(counts) + STRIDE * window_indices,
            offsets[1:].repeat(counts),
        )
        letter_counts = np.count_nonzero(
            windows[:, :STRIDE] != _SPACE, axis=1, keepdims=True
        )
        scores = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts,
            np.flatnonzero(window_indices == 0),
        )
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, text: str | Column) -> Column:
        """Return a struct of the most likely ``language`` and its ``score``, roughly the fraction of text it covers.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties go to the language that sorts first.
        """

        @arrow_udf("struct<language: string, score: double>")
        def detect_language(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            for chunk in chunk_by_bytes(texts) if self.languages else ():
                has_letter = pc.fill_null(
                    pc.match_substring_regex(texts[chunk], r"\pL"), False
                )
                if len(row_indices := chunk.start + np.flatnonzero(has_letter)):
                    probabilities = self._shares(texts[chunk].filter(has_letter))
                    label_ids[row_indices], scores[row_indices] = probabilities.argmax(
                        axis=1
                    ), probabilities.max(axis=1)
            languages = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
            return pa.StructArray.from_arrays(
                [languages, pa.array(scores)], ["language", "score"]
            )

        return detect_language(text)


def _sample_windows(labelled_docs: DataFrame, max_windows: int) -> pa.Table:
    """Sample up to ``max_windows`` distinct windows by hash, roughly balanced across languages."""
    texts = labelled_docs.select(
        col("lang").cast("string"), col("text").cast("binary").alias("bytes")
    )
    texts = texts.filter(col("lang").isNotNull() & (length("bytes") > 0))
    # Collects only one row per language to the driver.
    window_counts = dict(
        texts.groupBy("lang").agg(F.sum(ceil(length("bytes") / STRIDE))).collect()
    )
    rates = [
        lit(max_windows / len(window_counts) / count)
        for count in window_counts.values()
    ]
    rate_by_lang = map_from_arrays(array(*map(lit, window_counts)), array(*rates)).cast(
        "map<string, double>"
    )
    sample_rate = rate_by_lang[col("lang")]
    starts = texts.withColumn(
        "start", explode(sequence(lit(1), length("bytes"), lit(STRIDE)))
    )
    windows = starts.select(
        "lang", substring("bytes", "start", WINDOW_BYTES).alias("bytes")
    )
    sampled = windows.withColumn("draw", xxhash64("bytes") / 2.0**64 + 0.5).filter(
        col("draw") <= sample_rate
    )
    return (
        sampled.distinct()
        .orderBy(col("draw") / sample_rate, "lang", "bytes")
        .limit(max_windows)
        .toArrow()
    )


def fit_language_model(
    labelled_docs: DataFrame, max_windows: int = 60_000, n_steps: int = 1000
) -> LanguageModel:
    """Train on at most ``max_windows`` windows sampled from rows that have both ``text`` and ``lang``.

    Windows are deduplicated. The model does not depend on row order or partitioning.
    """
    sample = _sample_windows(labelled_docs, max_windows)
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, label_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = from_binary(sample["bytes"])
    return LanguageModel(
        tuple(languages),
        train_network(
            _extract_windows(data, offsets[:-1], offsets[1:]), label_ids, n_steps
        ),
    )
