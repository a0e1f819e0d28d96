"""The registry's linear flavor, as an example of a model with a ``predict`` method."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class LinearModel:
    intercept: float | None
    weights: Sequence[float | None] | None

    def accepts(self, n_inputs: int) -> bool:
        """Return whether the model has a finite intercept and one finite weight per input."""
        if self.weights is None or len(self.weights) != n_inputs:
            return False
        return all(
            value is not None and math.isfinite(value)
            for value in (self.intercept, *self.weights)
        )

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        if not self.accepts(rows.shape[1]):
            return np.full(len(rows), np.nan)
        return sum(
            (
                weight * rows[column].to_numpy()
                for weight, column in zip(self.weights, rows)
            ),
            self.intercept,
        )
