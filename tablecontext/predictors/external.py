"""Adapters for third-party models, either already fitted or in-context (such as a pretrained transformer)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd

from tablecontext.predictors.base import PredictFn, Context, Predictor


class BatchModel(Protocol):
    def predict(self, rows: pd.DataFrame) -> Sequence[float]:
        """Return one prediction per row, in input order."""


def predict_batch(
    model: BatchModel, rows: np.ndarray, feature_names: Sequence[str]
) -> np.ndarray:
    """Score finite feature rows with the model, replacing non-finite predictions with NaN."""
    predictions = np.ravel(
        model.predict(pd.DataFrame(rows, columns=list(feature_names)))
    ).astype(float)
    if len(predictions) != len(rows):
        raise ValueError(
            f"the model gave {len(predictions)} predictions for {len(rows)} rows"
        )
    return np.where(np.isfinite(predictions), predictions, np.nan)


class FitPredictModel(Protocol):
    def fit(self, features: np.ndarray, labels: np.ndarray) -> object: ...

    def predict(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class ExternalRegressor(Predictor):
    """Fits a regressor with a ``fit``/``predict`` interface on each context.

    ``create`` runs on the executors, once per task and context, so the model's weights are never serialised
    with the query; it should read them from a local cache or shared storage.
    """

    create: Callable[[], FitPredictModel]
    returns = "prediction double"

    def bind(self, context: Context) -> PredictFn:
        model = self.create()
        model.fit(context.features.copy(), context.labels.copy())
        return lambda rows: (
            np.asarray(model.predict(rows), dtype=float).reshape(len(rows)),
        )
