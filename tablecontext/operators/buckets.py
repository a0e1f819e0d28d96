"""Bucketize values by binary search over sorted cut points, avoiding a comparison with every cut point."""

import math
from collections.abc import Iterable, Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablecontext.functions.numeric import finite_or_null


def bucket_edges(cuts: Iterable[float]) -> list[float]:
    """Return sorted edges from -inf to +inf, including all cuts. Zero is added to guarantee at least two buckets."""
    return sorted({-math.inf, 0.0, math.inf, *map(float, cuts)})


def bucketize(df: DataFrame, edges: Mapping[str, list[float]]) -> DataFrame:
    """Replace each column in ``edges`` with its bucket index (lower edge inclusive), or null if not finite."""
    temp_cols = {name: f"_value_{name}" for name in edges}
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise order it below 0.0.
    prepared = df.withColumns(
        {
            temp_col: finite_or_null(col(name) + 0.0)
            for name, temp_col in temp_cols.items()
        }
    )
    bucketizer = Bucketizer(
        splitsArray=list(edges.values()),
        inputCols=list(temp_cols.values()),
        outputCols=list(edges),
    )
    # Bucketizer marks its output as nominal. Clear the metadata so that it is treated as numeric.
    index_cols = {
        name: col(name).cast("int").alias(name, metadata={}) for name in edges
    }
    return (
        bucketizer.transform(prepared.drop(*edges))
        .withColumns(index_cols)
        .drop(*temp_cols.values())
    )
