"""Gaussian process regression using the posterior mean (Rasmussen and Williams 2006, chapters 2 and 5).

Binding takes a few milliseconds per hundred examples, which is much slower than kernel regression.
In return, the model captures linear trends, downweights irrelevant features and is robust to outliers.
Hyperparameters are inferred from the context, so no tuning is required.
"""

from dataclasses import dataclass

import numpy as np

from tablecontext.predictors.base import PredictFn, Context, Predictor, blocks
from tablecontext.predictors.kernel import compute_robust_scaling_stats

_NOISE_LEVELS = np.logspace(-2.5, 1, 8)
_SOFT_LIMIT = 6.0
_BASE_RELEVANCE = 0.25


class RobustScaler:
    """Centres features on the context's medians, scales them by its deciles and soft-clips outliers."""

    def __init__(self, context: Context):
        centre, scale = compute_robust_scaling_stats(context)
        self._varying = np.flatnonzero(scale)
        self._centre, self._scale = centre[self._varying], scale[self._varying]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            scaled = (rows.take(self._varying, axis=1) - self._centre) / self._scale
        return _SOFT_LIMIT * np.tanh(scaled / _SOFT_LIMIT)


def fit_ridge_coefficients(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a lightly regularised ridge regression and return its coefficients."""
    centred = features - features.mean(axis=0)
    n_features = features.shape[1]
    return np.linalg.solve(
        centred.T @ centred + 0.3 * n_features * np.eye(n_features), centred.T @ targets
    )


def compute_feature_relevance(coefficients: np.ndarray) -> np.ndarray:
    """Return feature weights that increase with coefficient magnitude. Their squares sum to at most 1."""
    magnitudes = np.abs(coefficients)
    proportions = magnitudes / magnitudes.sum() if magnitudes.any() else magnitudes
    return np.sqrt(
        _BASE_RELEVANCE / max(len(coefficients), 1)
        + (1 - _BASE_RELEVANCE) * proportions
    )


def _covariance(points: np.ndarray, examples: np.ndarray) -> np.ndarray:
    """Compute the covariance as a weighted sum of constant, linear and squared-exponential kernels."""
    dot_products = np.einsum("rf,fe->re", points, np.ascontiguousarray(examples.T))
    half_sq_norms = (
        np.einsum("rf,rf->r", points, points)[:, None] / 2
        + (examples * examples).sum(axis=1) / 2
    )
    return 1 + (dot_products + np.exp(dot_products - half_sq_norms)) / 2


def _posterior_weights(covariance: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Average the posterior weights over the noise levels, weighting each by its marginal likelihood."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    projected_targets = eigenvectors.T @ targets
    variances = eigenvalues.clip(min=0) + _NOISE_LEVELS[:, None]
    quadratic_term = (projected_targets**2 / variances).sum(axis=1)
    log_likelihood = (
        -(len(targets) * np.log(quadratic_term) + np.log(variances).sum(axis=1)) / 2
    )
    noise_weights = np.exp(log_likelihood - log_likelihood.max())
    return eigenvectors @ (
        noise_weights @ (projected_targets / variances) / noise_weights.sum()
    )


@dataclass(frozen=True)
class GaussianProcessRegressor(Predictor):
    """Predicts the posterior mean conditioned on the context.

    Each task needs O(n^2) memory and O(n^3) time for n examples, so a context larger than
    ``max_examples`` raises an error. A context at the default limit needs about 400 MB.
    """

    max_examples: int = 4_000
    returns = "prediction double"

    def bind(self, context: Context) -> PredictFn:
        if len(context) > self.max_examples:
            raise ValueError(
                f"{len(context)} examples are too many for a Gaussian process; raise max_examples"
            )
        label_mean = context.labels.mean()
        label_range = np.ptp(context.labels)
        if label_range == 0:
            return lambda rows: (np.full(len(rows), context.labels[0]),)
        targets = (context.labels - label_mean) / label_range
        scaler = RobustScaler(context)
        relevance = compute_feature_relevance(
            fit_ridge_coefficients(scaler(context.features), targets)
        )
        examples = scaler(context.features) * relevance
        weights = (
            _posterior_weights(_covariance(examples, examples), targets) * label_range
        )

        def predict(rows: np.ndarray):
            covariances = (
                _covariance(points, examples)
                for points in blocks(scaler(rows) * relevance, len(context))
            )
            return (
                label_mean
                + np.concatenate(
                    [np.einsum("re,e->r", block, weights) for block in covariances]
                ),
            )

        return predict
