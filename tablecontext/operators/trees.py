"""Tuned gradient-boosted trees, used as the trained baseline for in-context prediction.

By default, MLlib derives split thresholds from a sample that depends on row order. This module uses exact
quantiles of the full training set instead. Under squared loss, rows with identical bins are equivalent to a
single row weighted by their count, so they are pre-aggregated once before the boosting iterations.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tablecontext.operators.buckets import bucket_edges, bucketize
from tablecontext.operators.execution import run_concurrently
from tablecontext.operators.ranking import exact_quantiles
from tablecontext.operators.sampling import SEED, hash_to_fraction
from tablecontext.signature import Layout
from tablecontext.sources.store import materialize

# Each configuration trains up to ``maxIter`` trees, with early stopping on validation error.
TREE_PARAM_GRID = (
    {"maxDepth": 3, "maxIter": 80, "stepSize": 0.15},
    {"maxDepth": 4, "maxIter": 60, "stepSize": 0.1},
    {"maxDepth": 5, "maxIter": 50, "stepSize": 0.1},
)
VALIDATION_FRACTION = 0.2
N_BINS = 128

_VECTOR_COL = "_bins"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted GBT model with its selected hyperparameters and per-feature bin edges."""

    model: GBTRegressionModel
    settings: Mapping[str, float]
    edges: Mapping[str, list[float]]

    def score(self, df: DataFrame, alias: str = "prediction") -> DataFrame:
        """Append a prediction column. Expects rows with finite features."""
        binned_df, bin_cols = _with_bins(df, self.edges)
        return self.model.transform(
            _assemble_features(binned_df, bin_cols), {self.model.predictionCol: alias}
        ).drop(*bin_cols, _VECTOR_COL)


def tune_boosted_trees(
    train_df: DataFrame,
    layout: Layout,
    param_grid: Sequence[Mapping[str, float]] = TREE_PARAM_GRID,
    n_bins: int = N_BINS,
    seed: int = SEED,
) -> BoostedTrees:
    """Select hyperparameters and tree count on a validation split of about 20%, then refit on all training rows."""
    spark = train_df.sparkSession
    quantiles = run_concurrently(
        spark,
        *[partial(exact_quantiles, train_df, name, n_bins) for name in layout.features],
    )
    edges = dict(zip(layout.features, map(bucket_edges, quantiles)))
    binned_df, bin_cols = _with_bins(train_df, edges)
    is_validation = (
        hash_to_fraction(layout.key, seed + 1) < VALIDATION_FRACTION
    ).alias("validates")
    aggregated_df = binned_df.groupBy(*bin_cols, is_validation).agg(
        count("*").alias("weight"), avg(layout.target).alias("label")
    )
    assembled_df = _assemble_features(
        materialize(aggregated_df.sortWithinPartitions(*bin_cols, "validates")),
        bin_cols,
    )
    # With maxBins this high, MLlib samples a million aggregated rows and keeps every bin index it finds as a split.
    common_params = {
        "featuresCol": _VECTOR_COL,
        "weightCol": "weight",
        "maxBins": max(n_bins + 2, 1000),
        "seed": seed,
    }

    def evaluate_params(params: Mapping[str, float]) -> tuple[float, dict[str, float]]:
        model = GBTRegressor(
            **common_params,
            **params,
            validationIndicatorCol="validates",
            validationTol=0.0,
        ).fit(assembled_df)
        scored_df = model.transform(assembled_df.filter("validates"))
        error = scored_df.agg(
            F.sum(col("weight") * (col("label") - col("prediction")) ** 2)
        ).first()[0]
        return error or 0.0, {**params, "maxIter": model.getNumTrees}

    _, best_params = min(
        run_concurrently(
            spark, *[partial(evaluate_params, params) for params in param_grid]
        ),
        key=lambda result: result[0],
    )
    return BoostedTrees(
        GBTRegressor(**common_params, **best_params).fit(assembled_df),
        best_params,
        edges,
    )


def _with_bins(
    df: DataFrame, edges: Mapping[str, list[float]]
) -> tuple[DataFrame, list[str]]:
    bin_to_feature = {f"_bin_{name}": name for name in edges}
    input_df = df.withColumns(
        {bin_col: col(name) for bin_col, name in bin_to_feature.items()}
    )
    return bucketize(
        input_df, {bin_col: edges[name] for bin_col, name in bin_to_feature.items()}
    ), list(bin_to_feature)


def _assemble_features(df: DataFrame, bin_cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=bin_cols, outputCol=_VECTOR_COL).transform(df)
