"""Total forecast error over a time window, computed from prefix sums to avoid scanning every label."""

from dataclasses import dataclass

import numpy as np

from tablecontext.predictors.base import PredictFn, Context, Predictor


class PrefixIndex:
    """Counts and sums the values below a threshold among the first n elements of a sequence.

    Each level stores the sequence sorted within blocks of size 1, 2, 4, and so on. A prefix of length n
    decomposes into one block per set bit of n, and each block is queried by binary search.
    """

    def __init__(self, values: np.ndarray):
        self._sorted = np.sort(values)
        ranks = np.searchsorted(self._sorted, values)
        positions = np.arange(len(values))
        self._levels = []
        for bit in range(len(values).bit_length()):
            keys = np.sort((positions >> bit) * len(values) + ranks)
            self._levels.append((keys, prefix_sums(self._sorted[keys % len(values)])))

    def below(
        self, n: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.searchsorted(self._sorted, thresholds)
        counts = np.zeros(len(n), np.int64)
        sums = np.zeros(len(n), np.longdouble)
        for bit, (keys, cumulative_sums) in enumerate(self._levels):
            query_indices = np.flatnonzero((n >> bit) & 1)
            block = (n[query_indices] >> bit) - 1
            start = block << bit
            end = np.searchsorted(keys, block * len(keys) + ranks[query_indices])
            counts[query_indices] += end - start
            sums[query_indices] += cumulative_sums[end] - cumulative_sums[start]
        return counts, sums


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, in extended precision because callers subtract them."""
    return np.append(0, np.cumsum(values, dtype=np.longdouble))


@dataclass(frozen=True)
class WindowErrors(Predictor):
    """Sums the errors of each [prediction, start, end] row against the examples in the window [start, end).

    Each example's only feature is its timestamp.
    """

    returns = "n bigint, squared_error double, absolute_error double"

    def input_width(self, context: Context) -> int:
        return 3

    def bind(self, context: Context) -> PredictFn:
        time_order = np.argsort(context.features[:, 0], kind="stable")
        times = context.features[time_order, 0]
        label_median = np.median(context.labels)
        labels = context.labels[time_order] - label_median
        index = PrefixIndex(labels)
        sums = prefix_sums(labels)
        sums_of_squares = prefix_sums(np.square(labels, dtype=np.longdouble))

        def compute_errors(rows: np.ndarray):
            predictions = rows[:, 0] - label_median
            start = np.searchsorted(times, rows[:, 1])
            end = np.searchsorted(times, rows[:, 2])
            n = end - start
            label_sum = sums[end] - sums[start]
            n_below, sum_below = np.subtract(
                index.below(end, predictions), index.below(start, predictions)
            )
            y_pred = predictions.astype(np.longdouble)
            squared_error = y_pred * (n * y_pred - 2 * label_sum) + (
                sums_of_squares[end] - sums_of_squares[start]
            )
            absolute_error = y_pred * (2 * n_below - n) + label_sum - 2 * sum_below
            return (
                n,
                squared_error.clip(min=0).astype(float),
                absolute_error.clip(min=0).astype(float),
            )

        return compute_errors
