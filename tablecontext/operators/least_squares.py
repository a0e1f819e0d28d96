"""Distributed ordinary least-squares regression."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from tablecontext.predictors.linear import LinearModel
from tablecontext.signature import Layout

_MERGING_TASKS = 8
_RANK_TOLERANCE = 1e-12


def _compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to its R factor, which has the same least-squares fit and no more rows than columns."""
    r_factor = None
    for batch in batches:
        matrix = np.column_stack(batch.columns)
        r_factor = np.linalg.qr(
            matrix if r_factor is None else np.vstack([r_factor, matrix]), mode="r"
        )
    if r_factor is not None:
        yield pa.record_batch(list(r_factor.T), batch.schema.names)


def fit_least_squares(labelled_df: DataFrame, layout: Layout) -> LinearModel:
    """Fit a linear model with an intercept on all rows whose values are finite.

    Each task reduces its rows by QR factorisation, which unlike the normal equations does not square outliers.
    Raises ``ValueError`` if there is no unique solution.
    """
    columns = [col(name).cast("double") for name in (*layout.features, layout.target)]
    design_df = layout.usable(labelled_df).select(lit(1.0).alias("_one"), *columns)
    r_factors = design_df.mapInArrow(_compute_r_factor, design_df.schema).withColumn(
        "_task", spark_partition_id()
    )
    merged_factors = (
        r_factors.repartition(_MERGING_TASKS, "_task")
        .drop("_task")
        .mapInArrow(_compute_r_factor, design_df.schema)
    )
    matrix = np.column_stack(merged_factors.toArrow().columns)
    scales = np.abs(matrix[:, :-1]).max(axis=0, initial=np.finfo(float).tiny)
    scaled_coefs, _, rank, _ = np.linalg.lstsq(
        matrix[:, :-1] / scales, matrix[:, -1], rcond=_RANK_TOLERANCE
    )
    if rank < len(scales):
        raise ValueError(
            f"the usable rows do not determine a unique fit of {layout.target}"
        )
    intercept, *weights = (scaled_coefs / scales).tolist()
    return LinearModel(intercept, weights)
