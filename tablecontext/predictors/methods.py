"""Selection of built-in predictors by method name."""

from tablecontext.predictors.base import Predictor
from tablecontext.predictors.kernel import (
    BANDWIDTH,
    KernelClassifier,
    KernelEnsemble,
    KernelRegressor,
    WithRobustScaling,
)
from tablecontext.predictors.process import GaussianProcessRegressor

METHODS = ("kernel", "robust_kernel", "process")


def choose_predictor(
    method: str,
    classifies: bool = False,
    is_ensemble: bool = False,
    bandwidth: float = BANDWIDTH,
) -> Predictor:
    """Return the predictor for the given method.

    'kernel' is used by registered versions, 'robust_kernel' is robust to outliers, and 'process' is the most accurate.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not '{method}'")
    if classifies + is_ensemble + (method == "process") > 1:
        raise ValueError(
            "classification, several estimators and the 'process' method exclude one another"
        )
    if method == "process":
        return GaussianProcessRegressor()
    predictor_cls = (
        KernelClassifier
        if classifies
        else KernelEnsemble if is_ensemble else KernelRegressor
    )
    return (
        WithRobustScaling(predictor_cls(bandwidth))
        if method == "robust_kernel"
        else predictor_cls(bandwidth)
    )
