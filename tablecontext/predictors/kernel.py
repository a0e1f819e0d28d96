"""Kernel predictors that apply one softmax attention step over the context (Nadaraya 1964; Watson 1964).

An example's weight is exp(-d / (2 h^2)), where d is its squared distance from the row in standard deviations
of the context and h is the bandwidth. Features that are constant in the context are skipped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa

from tablecontext.predictors.base import PredictFn, Context, Predictor, blocks

BANDWIDTH = 0.5

# In standard deviations: the threshold for handling extreme values separately, and the magnitude they are clipped to.
FAR_THRESHOLD = 1e3
MAX_MAGNITUDE = 1e150

_MIN_EXPONENT = -700.0
_TIE_TOLERANCE = 1e-12
_DECILE_RANGE_OF_NORMAL = 2.563
_OUTLIER_LIMIT = 100.0


def compute_scaling_stats(context: Context) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and population standard deviation, which is exactly 0 for a constant feature."""
    columns = np.ascontiguousarray(context.features.T)
    low = columns.min(axis=1)
    high = columns.max(axis=1)
    # Dividing by a power of two is exact, and keeps the squares of extreme values representable.
    divisor = np.ldexp(0.5, np.frexp(np.maximum(-low, high))[1])
    rescaled = columns / divisor[:, None]
    mean = rescaled.sum(axis=1) / len(context)
    scale = context.scales
    if scale is None:
        scale = (
            np.sqrt(np.square(rescaled - mean[:, None]).sum(axis=1) / len(context))
            * divisor
        )
    return mean * divisor, np.where(low < high, scale, 0.0)


def compute_robust_scaling_stats(context: Context) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's median and a standard deviation estimated from its interdecile range.

    A single outlier would otherwise inflate a feature's scale until that feature no longer affects distances.
    """
    decile_index = len(context) // 10
    low, median, high = np.sort(context.features, axis=0)[
        [decile_index, len(context) // 2, -1 - decile_index]
    ]
    scale = high / _DECILE_RANGE_OF_NORMAL - low / _DECILE_RANGE_OF_NORMAL
    return median, (
        scale
        if scale.all()
        else np.where(scale > 0, scale, compute_scaling_stats(context)[1])
    )


class Attention:
    """Computes log-weights for a context's examples, or the subset ``among``, using the full context's scales.

    A row's squared norm is the same for every example and cancels in the softmax. This leaves a linear
    function of the row, which is cheaper to compute than distances and avoids overflow.
    """

    def __init__(
        self,
        context: Context,
        bandwidth: float = BANDWIDTH,
        among: np.ndarray | slice = slice(None),
    ):
        centre, scale = compute_scaling_stats(context)
        self.varying = np.flatnonzero(scale)
        self.centre, self.scale = centre[self.varying], scale[self.varying]
        self.labels = context.labels[among]
        examples = self._standardise(context.features[among])
        self.slopes = np.ascontiguousarray(examples.T) / bandwidth**2
        self.offsets = np.einsum("ef,ef->e", examples, examples) / (2 * bandwidth**2)

    def _standardise(self, rows: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (rows.take(self.varying, axis=1) - self.centre) / self.scale

    def logits(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a logit matrix of shape (rows, examples) for each block of rows."""
        for points in blocks(self._standardise(rows), len(self.labels)):
            clipped = points.clip(-FAR_THRESHOLD, FAR_THRESHOLD)
            logits = np.einsum("rf,fe->re", clipped, self.slopes)
            logits -= self.offsets
            if (points != clipped).any():
                # Apply the excess over FAR_THRESHOLD relative to the outermost example. Examples on that
                # boundary get a penalty of exactly zero, so the other features still distinguish them.
                excess = points.clip(-MAX_MAGNITUDE, MAX_MAGNITUDE) - clipped
                for part, extremum in (
                    (excess.clip(min=0), np.max),
                    (excess.clip(max=0), np.min),
                ):
                    logits += np.einsum(
                        "rf,fe->re",
                        part,
                        self.slopes - extremum(self.slopes, 1, keepdims=True),
                    )
            yield logits

    def means(self, rows: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the labels for each row."""
        means = np.concatenate(
            [weighted_mean(logits, self.labels) for logits in self.logits(rows)]
        )
        return means.clip(self.labels.min(), self.labels.max())


def to_relative_weights(logits: np.ndarray) -> np.ndarray:
    """Convert logits to weights in place. Each row's maximum weight is 1, which avoids 0 / 0 when normalising."""
    logits -= logits[np.arange(len(logits)), logits.argmax(axis=1), None]
    # Subnormal results are many times slower to compute, and are negligible next to a weight of 1.
    return np.exp(logits.clip(_MIN_EXPONENT, 0.0, out=logits), out=logits)


def weighted_mean(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = to_relative_weights(logits)
    return np.einsum("re,e->r", weights, labels) / np.einsum("re->r", weights)


def leave_one_out_means(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each row and example, return the weighted mean of the labels with that example excluded."""
    weights = to_relative_weights(logits.copy())
    means = weights * labels
    total_weight = np.einsum("re->r", weights)
    means -= np.einsum("re->r", means)[:, None]
    weights -= total_weight[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        means /= weights
    # Subtracting an example with nearly all the weight causes catastrophic cancellation, so recompute without it.
    unstable_rows = np.flatnonzero(total_weight < 1.01)
    masked_logits = logits[unstable_rows]
    dominant_indices = masked_logits.argmax(axis=1)
    masked_logits[np.arange(len(masked_logits)), dominant_indices] = -np.inf
    means[unstable_rows, dominant_indices] = weighted_mean(masked_logits, labels)
    return means


def build_ensemble_members(
    context: Context, bandwidth: float = BANDWIDTH
) -> list[Attention]:
    """Build the members in ascending order. Members with the same examples, as in a small context, share an instance."""
    get_attention = cache(
        lambda indices: Attention(context, bandwidth, np.array(indices))
    )
    return [get_attention(tuple(indices)) for indices in context.member_rows().values()]


def member_means(members: Sequence[Attention], rows: np.ndarray) -> np.ndarray:
    """Return the members' predictions as a matrix of shape (members, rows)."""
    means = {member: member.means(rows) for member in set(members)}
    return np.array([means[member] for member in members])


@dataclass(frozen=True)
class KernelRegressor(Predictor):
    """Predicts the weighted mean of the context's labels."""

    bandwidth: float = BANDWIDTH
    returns = "prediction double"

    def bind(self, context: Context) -> PredictFn:
        attention = Attention(context, self.bandwidth)
        return lambda rows: (attention.means(rows),)


@dataclass(frozen=True)
class KernelClassifier(Predictor):
    """Predicts the class with the highest total weight. Ties go to the first class in code point order."""

    bandwidth: float = BANDWIDTH
    returns = "predicted_class string, probability double"

    def bind(self, context: Context) -> PredictFn:
        attention = Attention(
            context, self.bandwidth, among=np.argsort(context.labels, kind="stable")
        )
        classes, offsets = np.unique(attention.labels, return_index=True)
        class_names = pa.array(classes, pa.string())

        def predict(rows: np.ndarray):
            class_weights = np.concatenate(
                [
                    np.add.reduceat(to_relative_weights(logits), offsets, axis=1)
                    for logits in attention.logits(rows)
                ]
            )
            max_weight = class_weights.max(axis=1)
            predicted_indices = (
                class_weights >= max_weight[:, None] * (1 - _TIE_TOLERANCE)
            ).argmax(axis=1)
            return class_names.take(predicted_indices), max_weight / class_weights.sum(
                axis=1
            )

        return predict


@dataclass(frozen=True)
class KernelEnsemble(Predictor):
    """Returns the mean, minimum and maximum prediction of the context's ensemble members."""

    bandwidth: float = BANDWIDTH
    returns = "prediction double, lowest double, highest double"

    def bind(self, context: Context) -> PredictFn:
        members = build_ensemble_members(context, self.bandwidth)

        def predict(rows: np.ndarray):
            if not members:
                return (pa.nulls(len(rows), pa.float64()),) * 3
            predictions = member_means(members, rows)
            lowest = predictions.min(axis=0)
            highest = predictions.max(axis=0)
            return (
                (sum(predictions) / len(members)).clip(lowest, highest),
                lowest,
                highest,
            )

        return predict


@dataclass(frozen=True)
class WithRobustScaling(Predictor):
    """Wraps a kernel predictor to scale features with ``compute_robust_scaling_stats`` and clip outliers."""

    inner: Predictor

    @property
    def returns(self) -> str:
        return self.inner.returns

    def bind(self, context: Context) -> PredictFn:
        centre, scale = compute_robust_scaling_stats(context)
        low = centre - _OUTLIER_LIMIT * scale
        high = centre + _OUTLIER_LIMIT * scale
        predict = self.inner.bind(
            replace(context, features=context.features.clip(low, high), scales=scale)
        )
        return lambda rows: predict(rows.clip(low, high))


@dataclass(frozen=True)
class WithContextSize(Predictor):
    """Wraps a predictor to prepend an ``n_context`` column with the number of context examples."""

    inner: Predictor

    @property
    def returns(self) -> str:
        return f"n_context int, {self.inner.returns}"

    def bind(self, context: Context) -> PredictFn:
        predict = self.inner.bind(context)
        return lambda rows: (np.full(len(rows), len(context), np.int32), *predict(rows))
