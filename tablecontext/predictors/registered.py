"""Predictors for registered model versions, backed by either a built-in method or a custom model."""

import pickle
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tablecontext.predictors.base import PredictFn, Context, Predictor
from tablecontext.predictors.external import predict_batch
from tablecontext.predictors.kernel import KernelRegressor
from tablecontext.predictors.methods import choose_predictor


@dataclass(frozen=True)
class BaggedRegressor(Predictor):
    """Averages a regressor's predictions over the context's ensemble members, each bound to its own examples."""

    inner: Predictor
    returns = "prediction double"

    def bind(self, context: Context) -> PredictFn:
        subsets = [tuple(indices) for indices in context.member_rows().values()]
        predict_fns = {
            indices: self.inner.bind(context.take(list(indices)))
            for indices in set(subsets)
        }

        def predict(rows: np.ndarray):
            predictions = {
                indices: predict_fn(rows)[0]
                for indices, predict_fn in predict_fns.items()
            }
            return (sum(predictions[indices] for indices in subsets) / len(subsets),)

        return predict


def build_version_predictor(method: str | None) -> Predictor:
    """Return a bagged predictor for ``method``, or kernel regression over the full context if it is None."""
    return (
        KernelRegressor()
        if method is None
        else BaggedRegressor(choose_predictor(method))
    )


@dataclass(frozen=True)
class RegisteredVersionPredictor(Predictor):
    """Predicts with the ``method`` or ``pickled`` model in each context's ``version``, using its ``inputs``.

    ``offered`` lists the features in the input rows. A version that requires any other feature predicts null.
    """

    offered: tuple[str, ...]
    returns = "prediction double"

    def input_width(self, context: Context) -> int:
        return len(self.offered)

    def bind(self, context: Context) -> PredictFn:
        input_names = context.version["inputs"]
        pickled_model = context.version["pickled"]
        if not set(input_names) <= set(self.offered):
            return lambda rows: (pa.nulls(len(rows), pa.float64()),)
        input_indices = [self.offered.index(name) for name in input_names]
        if pickled_model is None:
            predict_fn = build_version_predictor(context.version["method"]).bind(
                replace(context, version=None)
            )
            return lambda rows: predict_fn(rows.take(input_indices, axis=1))
        model = pickle.loads(pickled_model)
        return lambda rows: (
            pa.array(
                predict_batch(model, rows[:, input_indices], input_names),
                from_pandas=True,
            ),
        )
