"""An index for approximate matching of word sequences, using the CGK embedding with bit-sampling LSH.

Based on Chakraborty, Goldenberg and Koucky (2016), and Zhang and Zhang, "EmbedJoin" (2017). At each step, a random
walk emits the word at its pointer, and a hash bit of the step and that word decides whether the pointer advances.
Walks over similar sequences resynchronize after an edit, so a small edit distance maps to a small Hamming distance.
A few sampled coordinates form each hash key.

A walk has no lookahead: within a window, its output does not depend on where the window ends. A single walk from a
text position therefore embeds the windows starting there for all item lengths.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tablecontext.llm.arrays import lengths_to_offsets, concat_ranges

_TABLES_PER_WALK = 8
_COORDINATES_PER_KEY = 3
_MAX_WALKS = 256
_TRIALS = 2000
_WINDOWS_PER_PASS = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Sequences(NamedTuple):
    """Sequences of 64-bit word hashes, stored as a flat array with offsets."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray]) -> "Sequences":
        return cls(
            np.concatenate(sequences),
            lengths_to_offsets([len(words) for words in sequences]),
        )

    def symbols(self, padding: int) -> np.ndarray:
        """Return the hashes truncated to 32 bits for LSH keys, zero-padded so that a walk can run past the end."""
        return np.append(self.words.astype(np.uint32), np.zeros(padding, np.uint32))


class Walk(NamedTuple):
    """A CGK embedding: per-step multipliers that hash words to advance bits, and each LSH table's sampled steps."""

    multipliers: np.ndarray
    tables: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, n_steps: int) -> "Walk":
        """Draw a random walk. Tables sample increasingly long prefixes, so some keys fit within even a short item."""
        step_limits = np.linspace(
            max(n_steps // 4, _COORDINATES_PER_KEY), n_steps, _TABLES_PER_WALK
        ).astype(int)
        tables = np.sort(
            [
                rng.choice(limit, _COORDINATES_PER_KEY, replace=False)
                for limit in step_limits
            ]
        )
        return cls(
            rng.integers(1 << 32, size=tables.max() + 1, dtype=np.uint32) | 1, tables
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each table, yield the LSH key of every start position and the pointers at the sampled steps."""
        sampled_steps = set(self.tables.flat)
        samples = {}
        pointers = starts
        for step, multiplier in enumerate(self.multipliers):
            emitted = symbols.take(pointers)
            if step in sampled_steps:
                samples[step] = emitted, pointers
            pointers = pointers + (emitted * multiplier >> 31)
        for table_id, steps in enumerate(self.tables):
            keys = np.full(len(starts), self.multipliers[0] ^ np.uint32(table_id))
            for step in steps:
                keys = (keys ^ keys >> 15) * _HASH_MULTIPLIER + samples[step][0]
            yield keys, [samples[step][1] for step in steps]


def edit_distances(
    patterns: Sequences,
    pattern_ids: np.ndarray,
    words: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each selected pattern's minimum edit distance to a span of ``words[start:stop]``, and the span's bounds.

    All dynamic programming tables are computed together, one row at a time. Each cell packs its distance into the
    high bits and its alignment start into the low bits, so a single minimum propagates both.
    """
    edit_cost = 1 << 32
    pattern_starts = patterns.offsets[pattern_ids]
    lengths = np.diff(patterns.offsets)[pattern_ids]
    columns = np.arange((stops - starts).max() + 1)
    window = words.take(starts[:, None] + columns[:-1], mode="clip")
    row = np.tile(columns, (len(pattern_ids), 1))
    last_rows = row.copy()
    for i in range(lengths.max()):
        is_mismatch = (
            window != patterns.words.take(pattern_starts + i, mode="clip")[:, None]
        )
        diagonal = row[:, :-1] + is_mismatch * edit_cost
        row += edit_cost
        np.minimum(row[:, 1:], diagonal, out=row[:, 1:])
        row = (
            np.minimum.accumulate(row - columns * edit_cost, axis=1)
            + columns * edit_cost
        )
        last_rows[lengths == i + 1] = row[lengths == i + 1]
    last_rows[columns > (stops - starts)[:, None]] = np.iinfo(np.int64).max
    distances, match_offsets = np.divmod(last_rows.min(axis=1), edit_cost)
    return distances, starts + match_offsets, starts + last_rows.argmin(axis=1)


class WalkIndex:
    """An LSH index of items whose lengths are within a factor of two, with enough walks to reach the target recall.

    Walks start at every ``stride``-th word of a text and at each of an item's first ``stride`` words, so some pair
    of walks is aligned wherever the item occurs. Walks are added until every item start has a key, which guarantees
    that exact matches are found, and until simulated copies with the maximum number of edits reach the target recall.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        max_edits: np.ndarray,
        recall: float,
        seed: int,
    ):
        self._items = Sequences.of(items)
        self._max_edits = max_edits
        self._lengths = np.diff(self._items.offsets)
        self._stride = max(1, self._lengths.min() // 3)
        self._n_steps = max(2 * self._lengths.max(), _COORDINATES_PER_KEY)
        self.walks: list[Walk] = []

        rng = np.random.default_rng(seed)
        source_ids = rng.integers(len(items), size=_TRIALS)
        trials = Sequences.of(
            [
                self._edited(items[item_id], max_edits[item_id], rng)
                for item_id in source_ids
            ]
        )
        has_key = np.zeros(len(items) * self._stride, bool)
        is_found = np.zeros(_TRIALS, bool)
        # Require two standard errors above the target so that sampling noise does not end the search early.
        required_recall = min(
            1.0, recall + 2 * (recall * (1 - recall) / _TRIALS) ** 0.5
        )
        entries = []
        while not has_key.all() or is_found.mean() < required_recall:
            if len(self.walks) == _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
                )
            self.walks.append(Walk.draw(rng, self._n_steps))
            entries.append(self._entries(self.walks[-1]))
            self._store(*entries[-1])
            has_key[entries[-1][1]] = True
            trial_ids, item_ids, _ = self._candidates(trials, self.walks[-1:])
            is_found[trial_ids[item_ids == source_ids[trial_ids]]] = True
        self._store(*map(np.concatenate, zip(*entries)))

    def _edited(
        self, item: np.ndarray, n_edits: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return a copy of an item with random substitutions, insertions and deletions, and a random prefix."""

        def random_words(size: int) -> list[int]:
            return rng.integers(1 << 63, size=size).tolist()

        words = item.tolist()
        for pos in sorted(rng.choice(len(words), n_edits, replace=False), reverse=True):
            words[pos : pos + 1] = (
                random_words(1),
                [*random_words(1), words[pos]],
                [],
            )[rng.integers(3)]
        return np.array(
            random_words(rng.integers(1, 2 * self._stride + 1)) + words, np.uint64
        )

    def _entries(self, walk: Walk) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys that sample distinct positions within an item, and the index of each key's start."""
        starts = (self._items.offsets[:-1, None] + np.arange(self._stride)).ravel()
        ends = self._items.offsets[1:].repeat(self._stride)
        min_moves = np.minimum(ends - starts, _COORDINATES_PER_KEY) - 1
        entries = []
        for keys, pointers in walk.keys(self._items.symbols(self._n_steps), starts):
            n_moves = np.count_nonzero(np.diff(pointers, axis=0), axis=0)
            start_ids = np.flatnonzero((pointers[-1] < ends) & (n_moves >= min_moves))
            entries.append((keys[start_ids], start_ids))
        return tuple(map(np.concatenate, zip(*entries)))

    def _store(self, keys: np.ndarray, start_ids: np.ndarray) -> None:
        """Store the sorted distinct (key, item) pairs and a bitmap of key prefixes that filters out most misses."""
        pairs = np.unique(
            keys.astype(np.uint64) << 32 | (start_ids // self._stride).astype(np.uint64)
        )
        self._keys, self._numbers = (pairs >> 32).astype(np.uint32), pairs.astype(
            np.int32
        )
        self._shift = max(32 - 6 - len(keys).bit_length(), 8)
        self._is_taken = np.zeros(1 << 32 - self._shift, bool)
        self._is_taken[keys >> self._shift] = True

    def _candidates(self, texts: Sequences, walks: Sequence[Walk]) -> np.ndarray:
        """Return the distinct (text index, item index, window start) triples that have an LSH collision."""
        counts = -(-np.diff(texts.offsets) // self._stride)
        text_ids = np.arange(len(counts)).repeat(counts)
        starts = texts.offsets[text_ids] + self._stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        symbols = texts.symbols(self._n_steps)
        pairs = [starts[:0]]
        for offset in range(0, len(starts), _WINDOWS_PER_PASS):
            window_ids, item_ids = self._collisions(
                symbols, starts[offset : offset + _WINDOWS_PER_PASS], walks
            )
            pairs.append(
                np.unique((offset + window_ids) * len(self._lengths) + item_ids)
            )
        window_ids, item_ids = np.divmod(np.concatenate(pairs), len(self._lengths))
        return np.stack([text_ids[window_ids], item_ids, starts[window_ids]])

    def _collisions(
        self, symbols: np.ndarray, starts: np.ndarray, walks: Sequence[Walk]
    ) -> tuple[np.ndarray, ...]:
        prefilter_hits = []
        for walk in walks:
            for keys, _ in walk.keys(symbols, starts):
                window_ids = np.flatnonzero(self._is_taken.take(keys >> self._shift))
                prefilter_hits.append((window_ids, keys[window_ids]))
        window_ids, keys = map(np.concatenate, zip(*prefilter_hits))
        lower_bounds = np.searchsorted(self._keys, keys)
        n_matches = np.searchsorted(self._keys, keys, side="right") - lower_bounds
        return (
            window_ids.repeat(n_matches),
            self._numbers[concat_ranges(lower_bounds, n_matches)],
        )

    def find(self, texts: Sequences) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of verified matches as (text, item, distance, first word, last word). Duplicates may occur."""
        candidates = self._candidates(texts, self.walks)
        batch_size = max(1, (1 << 16) // self._n_steps)
        for batch_start in range(0, candidates.shape[1], batch_size):
            text_ids, item_ids, positions = candidates[
                :, batch_start : batch_start + batch_size
            ]
            # Walks from different start positions can converge, so widen the search window on both sides.
            lengths, offsets = self._lengths[item_ids], texts.offsets[text_ids]
            starts = np.maximum(positions - self._stride - lengths // 2, offsets)
            stops = np.minimum(positions + 2 * lengths, texts.offsets[text_ids + 1])
            distances, starts, stops = edit_distances(
                self._items, item_ids, texts.words, starts, stops
            )
            is_match = distances <= self._max_edits[item_ids]
            yield tuple(
                col[is_match]
                for col in (
                    text_ids,
                    item_ids,
                    distances,
                    starts - offsets,
                    stops - offsets - 1,
                )
            )
