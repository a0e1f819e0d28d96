"""Inference with a frozen neural network whose weights are loaded from a table. No training is performed.

Each example is embedded from its standardised features, its standardised label and an indicator set to 1; query
rows use 0 for the last two. Each layer adds linear attention over the examples (von Oswald et al. 2023,
"Transformers learn in-context by gradient descent"), followed by a gated feed-forward block. Only examples are
attended to, so binding a context precomputes one attention matrix per layer, and the per-row inference cost is
independent of the context size.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tablecontext.predictors.base import PredictFn, Context, Predictor
from tablecontext.predictors.kernel import compute_scaling_stats

# Clip features to this many standard deviations. Without layer normalisation, outliers make activations explode.
_FEATURE_LIMIT = 4.0


class Layer(NamedTuple):
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    up: np.ndarray
    down: np.ndarray

    def attention_over(self, examples: np.ndarray) -> np.ndarray:
        return (
            self.query
            @ (examples @ self.key).T
            @ (examples @ self.value)
            / len(examples)
        )

    def apply(self, states: np.ndarray, attention: np.ndarray) -> np.ndarray:
        states = states + _matmul(states, attention)
        gate = _matmul(states, self.gate)
        return states + _matmul(
            gate * (1 + np.tanh(gate / 2)) / 2 * _matmul(states, self.up), self.down
        )


def _matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ri,io->ro", rows, matrix)


@dataclass(frozen=True, eq=False)
class FrozenNetwork(Predictor):
    """Predicts with a frozen network and clips the output to the context's label range."""

    embed: np.ndarray = field(repr=False)
    layers: tuple[Layer, ...] = field(repr=False)
    readout: np.ndarray = field(repr=False)
    returns = "prediction double"

    @classmethod
    def load(
        cls, weights_df: DataFrame, max_weights: int = 8_000_000
    ) -> "FrozenNetwork":
        """Load a network from (layer, matrix, row_no, weights) rows. Every task holds all weights in memory."""
        n_weights = weights_df.agg(F.sum(size("weights"))).first()[0] or 0
        if not 0 < n_weights <= max_weights:
            raise ValueError(
                f"the network has {n_weights} weights; max_weights allows 1 to {max_weights}"
            )
        weights_pdf = weights_df.toArrow().sort_by("row_no").to_pandas()
        matrices = {
            name: np.stack(group["weights"])
            for name, group in weights_pdf.groupby(["layer", "matrix"])
        }
        layers = [
            Layer(*[matrices[n + 1, name] for name in Layer._fields])
            for n in range(weights_pdf["layer"].max())
        ]
        return cls(matrices[0, "embed"], tuple(layers), matrices[0, "readout"].ravel())

    def bind(self, context: Context) -> PredictFn:
        if context.features.shape[1] != len(self.embed) - 2:
            raise ValueError(
                f"the network takes {len(self.embed) - 2} features, not {context.features.shape[1]}"
            )
        centre, scale = compute_scaling_stats(context)
        label_mean = context.labels.mean()
        label_std = context.labels.std()

        def embed_features(rows: np.ndarray) -> np.ndarray:
            with np.errstate(over="ignore"):
                standardised = np.divide(
                    rows - centre, scale, out=np.zeros(rows.shape), where=scale > 0
                )
            return _matmul(
                standardised.clip(-_FEATURE_LIMIT, _FEATURE_LIMIT), self.embed[:-2]
            )

        labels = (context.labels - label_mean) / (label_std or 1.0)
        examples = (
            embed_features(context.features)
            + np.outer(labels, self.embed[-2])
            + self.embed[-1]
        )
        attentions = []
        for layer in self.layers:
            attentions.append(layer.attention_over(examples))
            examples = layer.apply(examples, attentions[-1])

        def predict(rows: np.ndarray):
            states = embed_features(rows)
            for layer, attention in zip(self.layers, attentions):
                states = layer.apply(states, attention)
            predictions = label_mean + label_std * np.einsum(
                "ri,i->r", states, self.readout
            )
            return (predictions.clip(context.labels.min(), context.labels.max()),)

        return predict
