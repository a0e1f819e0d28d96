"""Sort a block of suffixes using a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). For any two positions,
some shift below ``PERIOD`` maps both into the cover. Once the suffixes at cover positions are ranked, two suffixes
that share their first ``PERIOD`` bytes can be ordered by comparing two ranks, regardless of common prefix length.
"""

import numpy as np

PERIOD = 16
# Every residue modulo the period is the difference of two cover elements.
COVER = (0, 1, 2, 5, 8)

_SHIFTS = np.array(
    [
        min(
            shift
            for shift in range(PERIOD)
            if (a + shift) % PERIOD in COVER and (b + shift) % PERIOD in COVER
        )
        for a in range(PERIOD)
        for b in range(PERIOD)
    ]
)


class SuffixArray:
    """Suffix start positions in sorted order. ``opens`` marks the first entry of each group of suffixes still tied."""

    def __init__(self, starts: np.ndarray):
        self.starts = starts.copy()
        self.opens = np.arange(len(starts)) == 0

    def refine(self, indices: np.ndarray, keys: np.ndarray) -> None:
        """Sort the complete groups at ``indices`` by key and split them where it changes. Also reorders ``keys``."""
        is_group_start = self.opens[indices]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(indices) + 1, bool)
        needs_split[group_ids[1:][(keys[1:] != keys[:-1]) & ~is_group_start[1:]]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        # Packing group id and position into one integer sorts stably by group, much faster than kind="stable".
        order = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        self.starts[indices[to_sort]] = self.starts[indices[order]]
        keys[to_sort] = keys[order]
        self.opens[indices[1:][keys[1:] != keys[:-1]]] = True


def _words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _word_at(
    words: np.ndarray, starts: np.ndarray, offset: int, depth: int
) -> np.ndarray:
    return words[offset:][starts] >> np.uint64(8 * max(0, offset + 8 - depth))


def _sort_by_bytes(words: np.ndarray, starts: np.ndarray, depth: int) -> SuffixArray:
    suffixes = SuffixArray(starts)
    indices = np.arange(len(starts))
    for offset in range(0, depth, 8):
        suffixes.refine(indices, _word_at(words, suffixes.starts, offset, depth))
    return suffixes


def _sample_ranks(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes at cover positions reachable by a shift from ``starts``, using their first ``depth`` bytes."""
    is_start = np.zeros(len(words) + PERIOD, bool)
    is_start[starts + PERIOD] = True
    cumulative_starts = np.cumsum(is_start, dtype=np.int32)
    reachable = np.flatnonzero(cumulative_starts[PERIOD:] > cumulative_starts[:-PERIOD])
    sample = _sort_by_bytes(
        words, reachable[np.isin(np.arange(PERIOD), COVER)[reachable % PERIOD]], depth
    )
    ranks = np.zeros(len(words), np.int32)
    ranks[sample.starts] = np.cumsum(sample.opens)
    return ranks


def _compare_suffixes(
    words: np.ndarray,
    ranks: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each pair.

    Ranks cover only ``depth - PERIOD`` bytes so that no shift reads past ``depth``; the rest is compared directly.
    """
    shift = _SHIFTS[left % PERIOD * PERIOD + right % PERIOD]
    signs = np.sign(ranks[left + shift] - ranks[right + shift])
    for offset in range(depth - PERIOD, depth, 8):
        a = _word_at(words, left, offset, depth)
        b = _word_at(words, right, offset, depth)
        signs = np.where(
            signs == 0, (a > b).view(np.int8) - (a < b).view(np.int8), signs
        )
    return signs


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, which must lie within ``data``.

    In the result, suffixes share a group if and only if those bytes are equal.
    """
    words = _words(data)
    suffixes = _sort_by_bytes(words, starts, min(depth, PERIOD))
    if depth <= PERIOD:
        return suffixes
    tied = np.flatnonzero(~(suffixes.opens & np.roll(suffixes.opens, -1)))
    ranks = _sample_ranks(words, suffixes.starts[tied], depth - PERIOD)
    # Run three-way quicksort on all tied groups at once. Suffixes equal to their pivot need no further sorting.
    while len(tied):
        group_starts = np.flatnonzero(suffixes.opens[tied])
        sizes = np.diff(group_starts, append=len(tied))
        members = suffixes.starts[tied]
        signs = _compare_suffixes(
            words,
            ranks,
            members,
            np.repeat(members[group_starts + sizes // 2], sizes),
            depth,
        )
        suffixes.refine(tied, signs)
        tied = tied[signs != 0]
    return suffixes
