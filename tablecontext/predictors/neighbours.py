"""K-nearest-neighbour search within a context, and a k-d tree that partitions a large table into contexts."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablecontext.predictors.base import (
    PredictFn,
    Context,
    Predictor,
    blocks,
    to_list_array,
)
from tablecontext.predictors.kernel import compute_scaling_stats

# Sentinel for an unlimited search radius. It must be finite because rows with infinite values are not scored.
UNBOUNDED = sys.float_info.max


def _pad_radii(radii: np.ndarray) -> np.ndarray:
    """Add a tolerance so that rounding does not exclude boundary points. ``UNBOUNDED`` overflows to infinity."""
    with np.errstate(over="ignore"):
        return radii * (1 + 1e-9)


def _inverse_scales(scales: np.ndarray) -> np.ndarray:
    """Return 1 / scale, using zero for constant features to exclude them from distances."""
    return np.divide(1, scales, out=np.zeros_like(scales), where=scales > 0)


def _distances(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute pairwise squared distances, subtracting before scaling so that equidistant examples tie exactly."""
    total = np.zeros((len(rows), columns.shape[1]))
    term = np.empty_like(total)
    with np.errstate(over="ignore"):
        for feature in np.flatnonzero(weights):
            np.subtract(rows[:, feature, None], columns[feature], out=term)
            term *= weights[feature]
            term *= term
            total += term
    return total


@dataclass(frozen=True)
class NearestExamples(Predictor):
    """Finds the k nearest examples by squared standardised distance, breaking ties by ascending id.

    ``scales`` defaults to the context's feature scales. With ``within_radius``, the last element of each
    input vector is its search radius, as a squared distance.
    """

    k: int
    scales: tuple[float, ...] | None = None
    within_radius: bool = False
    returns = (
        "nearest array<struct<example_id: bigint, distance: double, label: double>>"
    )

    def input_width(self, context: Context) -> int:
        return context.features.shape[1] + self.within_radius

    def bind(self, context: Context) -> PredictFn:
        weights = _inverse_scales(
            compute_scaling_stats(context)[1]
            if self.scales is None
            else np.array(self.scales)
        )
        columns = np.ascontiguousarray(context.features.T)
        k = min(self.k, len(context))

        def find_neighbours(
            rows: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            pairwise_distances = _distances(rows, columns, weights)
            cutoff = np.partition(pairwise_distances, k - 1, axis=1)[:, k - 1]
            if self.within_radius:
                cutoff = np.minimum(cutoff, _pad_radii(rows[:, -1]))
            candidates = np.flatnonzero(pairwise_distances <= cutoff[:, None])
            row_indices = candidates // len(context)
            distances = pairwise_distances.ravel()[candidates]
            counts = np.bincount(row_indices, minlength=len(rows))
            ranks = (
                np.arange(len(candidates)) - (np.cumsum(counts) - counts)[row_indices]
            )
            top_k = np.lexsort((distances, row_indices))[ranks < k]
            return (
                np.minimum(counts, k),
                candidates[top_k] % len(context),
                distances[top_k],
            )

        def predict(rows: np.ndarray):
            counts, indices, distances = map(
                np.concatenate, zip(*map(find_neighbours, blocks(rows, len(context))))
            )
            fields = {
                "example_id": context.ids[indices],
                "distance": distances,
                "label": context.labels[indices],
            }
            return (
                to_list_array(
                    pa.StructArray.from_arrays(list(fields.values()), list(fields)),
                    counts,
                ),
            )

        return predict


def build_kd_tree(
    sample: np.ndarray, scales: np.ndarray, least: int, most: int
) -> np.ndarray:
    """Build a k-d tree (Bentley 1975) with between ``least`` and roughly ``most`` sample rows per leaf.

    Each node is [feature, threshold, left child index], or [-1, 0, 0] for a leaf. Splitting the
    highest-variance feature at its mean rather than its median isolates outliers in separate leaves.
    """
    weights = _inverse_scales(scales)
    node_samples, nodes = [sample], []
    for rows in node_samples:
        split = _find_best_split(rows, weights, least) if len(rows) > most else None
        if split is None:
            nodes.append((-1, 0, 0))
        else:
            feature, threshold = split
            nodes.append((feature, threshold, len(node_samples)))
            node_samples += [
                rows[rows[:, feature] <= threshold],
                rows[rows[:, feature] > threshold],
            ]
    return np.array(nodes, dtype=float)


def _find_best_split(
    rows: np.ndarray, weights: np.ndarray, least: int
) -> tuple[int, float] | None:
    for feature in np.argsort(-(rows * weights).var(axis=0), kind="stable"):
        values = np.sort(rows[:, feature])
        left_sizes = np.flatnonzero(values[:-1] < values[1:]) + 1
        left_sizes = left_sizes[
            (left_sizes >= least) & (left_sizes <= len(values) - least)
        ]
        if len(left_sizes):
            nearest_to_mean = np.abs(
                left_sizes - np.searchsorted(values, values.mean())
            ).argmin()
            return feature, values[left_sizes[nearest_to_mean] - 1]
    return None


@dataclass(frozen=True)
class CellsWithinRadius(Predictor):
    """Finds the leaves within each row's search radius. The context is a tree from ``build_kd_tree``.

    The radius is the last element of the input vector. A negative radius matches only the leaf containing the row.
    """

    scales: tuple[float, ...]
    returns = "leaves array<bigint>"

    def input_width(self, context: Context) -> int:
        return len(self.scales) + 1

    def bind(self, context: Context) -> PredictFn:
        weights = _inverse_scales(np.array(self.scales))
        thresholds = context.features[:, 1]
        features, children = context.features[:, [0, 2]].T.astype(np.int64)

        def predict(vectors: np.ndarray):
            rows = np.arange(len(vectors))
            nodes = np.zeros(len(vectors), np.int64)
            axis_distances = np.zeros((len(vectors), len(weights)))
            leaf_matches = []
            while len(rows):
                is_internal = features[nodes] >= 0
                leaf_matches.append((rows[~is_internal], nodes[~is_internal]))
                rows = rows[is_internal]
                nodes = nodes[is_internal]
                axis_distances = axis_distances[is_internal]
                feature = features[nodes]
                with np.errstate(over="ignore"):
                    offset = vectors[rows, feature] - thresholds[nodes]
                    far_axis_distances = axis_distances.copy()
                    far_axis_distances[np.arange(len(rows)), feature] = np.square(
                        offset * weights[feature]
                    )
                far_in_range = far_axis_distances.sum(axis=1) <= _pad_radii(
                    vectors[rows, -1]
                )
                near_child = children[nodes] + (offset > 0)
                far_child = children[nodes] + (offset <= 0)
                rows = np.append(rows, rows[far_in_range])
                nodes = np.append(near_child, far_child[far_in_range])
                axis_distances = np.concatenate(
                    [axis_distances, far_axis_distances[far_in_range]]
                )
            rows, leaves = map(np.concatenate, zip(*leaf_matches))
            return (
                to_list_array(
                    pa.array(leaves[np.argsort(rows, kind="stable")]), np.bincount(rows)
                ),
            )

        return predict
