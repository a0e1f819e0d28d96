"""The predictor interface and context type used by the scoring operators."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate matrices of about this many values fit in a CPU core's cache.
_BLOCK_VALUES = 1 << 15

PredictFn = Callable[[np.ndarray], Sequence[np.ndarray | pa.Array]]


@dataclass(frozen=True)
class Context:
    """The labelled examples of one model or task, ordered by id."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    members: list[list[int]] | None = None
    scales: np.ndarray | None = None
    version: dict | None = None

    @classmethod
    def from_arrow(cls, columns: Mapping[str, pa.Array]) -> "Context":
        """Build a context from Arrow columns.

        Requires ``example_id``, ``features`` and ``label``; ``members``, ``scales`` and ``version`` are optional.
        """
        ids = columns["example_id"].to_numpy(zero_copy_only=False)
        scales = columns["scales"][0].as_py() if "scales" in columns else None
        return cls(
            ids,
            columns["features"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(ids), -1),
            columns["label"].to_numpy(zero_copy_only=False),
            columns["members"].to_pylist() if "members" in columns else None,
            None if scales is None else np.array(scales),
            columns["version"][0].as_py() if "version" in columns else None,
        )

    def __len__(self) -> int:
        return len(self.ids)

    def first(self, n: int) -> "Context":
        """Return a context of the n examples with the lowest ids. Precomputed scales are not inherited."""
        return self.take(slice(n))

    def take(self, indices: slice | list[int]) -> "Context":
        return Context(self.ids[indices], self.features[indices], self.labels[indices])

    def member_rows(self) -> dict[int, list[int]]:
        """Map each ensemble member, in ascending order, to the indices of its examples."""
        indices_by_member: dict[int, list[int]] = {}
        for index, members in enumerate(self.members or ()):
            for member in members or ():
                indices_by_member.setdefault(member, []).append(index)
        return dict(sorted(indices_by_member.items()))


class Predictor:
    """Base class for predictors, which bind a context and return a function that scores a finite feature matrix.

    ``returns`` declares the output schema as DDL, and the function returns one array per column. A row's
    result must be bitwise identical regardless of the other rows in its batch. Predictors therefore
    multiply with ``einsum``, because the summation order of BLAS varies with the batch's shape.
    """

    returns: str

    def bind(self, context: Context) -> PredictFn:
        raise NotImplementedError

    def input_width(self, context: Context) -> int:
        """Return the expected input vector length. Rows of any other length get null outputs."""
        return context.features.shape[1]


def blocks(rows: np.ndarray, n_examples: int) -> list[np.ndarray]:
    """Split the rows into blocks small enough to compare with all examples at once."""
    block_size = max(_BLOCK_VALUES // n_examples, 1)
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row list lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
