"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams" (2012).
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    xxhash64,
)

from tablecontext.llm.arrays import lengths_to_offsets, run_starts
from tablecontext.llm.descent import Adam
from tablecontext.llm.frames import stage
from tablecontext.operators.execution import spread
from tablecontext.sources.store import temporary_tables

_NGRAM_SIZES = range(4, 8)
_HASH_BITS = 22
_SMOOTHING = 5.0
_CHARS_PER_PASS = 1 << 18
# Normalize counts per 1,000 characters. The length is padded so that a single word cannot dominate a short text.
_UNIT_CHARS, _ADDED_CHARS = 1000, 500


def _hash_ngrams(
    texts: Iterable[str | None],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each text's length and chunked n-gram hashes, after case folding and replacing punctuation with spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    char_map = np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(ord(" "))
    )

    def hash_chunks(chars: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(chars), _CHARS_PER_PASS):
            chunk = char_map[chars[start : start + _CHARS_PER_PASS + _NGRAM_SIZES[-1]]]
            hashes, hashes_by_size = chunk, []
            for size in range(2, _NGRAM_SIZES.stop):
                hashes = (hashes[:-1] ^ hashes[:-1] >> 15) * np.uint32(
                    0x9E3779B1
                ) + chunk[size - 1 :]
                if size in _NGRAM_SIZES:
                    hashes_by_size.append(hashes[:_CHARS_PER_PASS])
            yield np.concatenate(hashes_by_size) * np.uint32(0x85EBCA6B) >> (
                32 - _HASH_BITS
            )

    for text in texts:
        chars = np.frombuffer(
            f" {text or ''} ".casefold().encode("utf-32-le"), np.uint32
        )
        yield len(chars), hash_chunks(chars)


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes of the selected n-grams and their toxic-to-clean log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def of(
        self, texts: Iterable[str | None]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse (indices, values) per text. Each value is sqrt(normalized count) times the log-count ratio."""
        is_selected = np.zeros(1 << _HASH_BITS, bool)
        is_selected[self.grams] = True
        for n_chars, chunks in _hash_ngrams(texts):
            matched, counts = np.unique(
                np.concatenate([hashes[is_selected[hashes]] for hashes in chunks]),
                return_counts=True,
            )
            indices = np.searchsorted(self.grams, matched)
            yield indices, np.sqrt(
                counts * _UNIT_CHARS / (n_chars + _ADDED_CHARS)
            ) * self.ratios[indices]


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text is scored from the intercept alone."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            vectors = self.features.of(text.as_py() for text in texts)
            return pa.array(
                _sigmoid(
                    np.array([self.weights[i] @ values for i, values in vectors])
                    + self.intercept
                )
            )

        return toxicity(text)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct (``text``, ``toxic``) pairs for up to ``max_examples`` document IDs, sampled by hash."""
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return spread(
        stage(
            texts.join(broadcast(sampled), "doc_id").select("text", "toxic").distinct()
        ),
        "text",
    )


def _select_ngram_features(sample: DataFrame, max_features: int) -> NgramFeatures:
    """Compute per-class document frequencies and select the n-grams with the highest G statistic."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            hashed_texts = _hash_ngrams(text.as_py() for text in batch["text"])
            for toxic, (_, chunks) in zip(batch["toxic"].to_pylist(), hashed_texts):
                hashes = np.sort(np.concatenate(list(chunks)))
                counts[toxic, hashes[run_starts(hashes)]] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [seen, counts[0, seen], counts[1, seen]], ["gram", "clean", "toxic"]
        )

    sum_exprs = [F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")]
    counts = stage(
        sample.mapInArrow(count_ngrams, "gram long, clean int, toxic int")
        .groupBy("gram")
        .agg(*sum_exprs)
    )
    class_totals = {
        name: (total or 0) + 1
        for name, total in counts.agg(*sum_exprs).first().asDict().items()
    }
    priors = {
        name: total / sum(class_totals.values()) for name, total in class_totals.items()
    }
    doc_freq = col("clean") + col("toxic")
    g_score = sum(
        col(name) * log(greatest(name, lit(1)) / (doc_freq * priors[name]))
        for name in priors
    )
    log_counts = {name: log(col(name) / priors[name] + _SMOOTHING) for name in priors}
    top_ngrams = counts.orderBy(g_score.desc(), "gram").limit(max_features)
    table = (
        top_ngrams.select(
            "gram", (log_counts["toxic"] - log_counts["clean"]).alias("ratio")
        )
        .toArrow()
        .sort_by("gram")
    )
    return NgramFeatures(
        table["gram"].to_numpy().astype(np.uint32), table["ratio"].to_numpy()
    )


def _feature_rows(sample: DataFrame, features: NgramFeatures) -> pa.Table:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices, values = zip(*features.of(text.as_py() for text in batch["text"]))
            offsets = lengths_to_offsets([len(row) for row in indices]).astype(np.int32)
            indices = pa.ListArray.from_arrays(
                offsets, np.concatenate(indices).astype(np.int32)
            )
            values = pa.ListArray.from_arrays(
                offsets, np.concatenate(values).astype(np.float32)
            )
            yield batch.drop_columns("text").append_column(
                "numbers", indices
            ).append_column("values", values)

    schema = "toxic int, draw long, numbers array<int>, values array<float>"
    vectors = sample.select(
        "text", "toxic", xxhash64("text", "toxic").alias("draw")
    ).mapInArrow(vectorize, schema)
    return vectors.toArrow().sort_by("draw")


def _fit_logistic_regression(
    examples: pa.Table, n_features: int, penalty: float, n_steps: int
) -> tuple[np.ndarray, float]:
    labels = examples["toxic"].to_numpy()
    index_lists = examples["numbers"].combine_chunks()
    row_indices = index_lists.value_parent_indices().to_numpy()
    col_indices = index_lists.flatten().to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    weights = np.zeros(n_features)
    intercept = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    optimizer = Adam([weights, intercept], 0.1, n_steps)
    for _ in range(n_steps):
        errors = (
            _sigmoid(
                np.bincount(row_indices, values * weights[col_indices], len(labels))
                + intercept
            )
            - labels
        )
        gradients = (
            np.bincount(col_indices, values * errors[row_indices], n_features)
            + penalty * weights
        )
        optimizer.step([gradients, errors.sum(keepdims=True)])
    return weights, float(intercept[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 8192,
    penalty: float = 1.0,
    n_steps: int = 200,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents that have an entry in ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1 are ignored, an ID with both is treated as toxic, and examples are deduplicated.
    N-grams are counted in Spark; at most ``max_features`` features per example are collected to the driver.
    With no training examples, every text scores 1/3.
    """
    with temporary_tables():
        sample = _labelled_sample(docs, labels.select("doc_id", "toxic"), max_examples)
        features = _select_ngram_features(sample, max_features)
        examples = _feature_rows(sample, features)
    return ToxicityModel(
        features,
        *_fit_logistic_regression(examples, len(features.grams), penalty, n_steps),
    )
