"""Exact k-nearest-neighbour join between two large tables, without a cross join.

Candidates are partitioned into cells of about a thousand rows by a hierarchy of small k-d trees, each
built from a sample of its parent cell. Each query first searches its own cell. The k-th distance found
there is an upper bound on the true one, so a second pass searches only the cells within that radius.
Pruning is effective for a handful of features; in high dimensions, most cells fall within the radius.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sqrt,
    xxhash64,
)

from tablecontext.functions.numeric import population_variance
from tablecontext.operators.execution import shuffle_partitions
from tablecontext.operators.ranking import get_top_k_per_group
from tablecontext.operators.sampling import hash_to_fraction
from tablecontext.operators.scoring import (
    Scorer,
    as_examples,
    feature_vector,
    score_groups,
)
from tablecontext.predictors.neighbours import (
    UNBOUNDED,
    CellsWithinRadius,
    NearestExamples,
    build_kd_tree,
)
from tablecontext.signature import Layout
from tablecontext.sources.store import materialize

ROWS_PER_CELL = 1_200
CELLS_PER_TREE = 2_000
ROWS_PER_TASK = 1_000_000


def explode_nearest(scored_df: DataFrame, key: str) -> DataFrame:
    """Explode ``NearestExamples`` output into rows of 1-based ``place``, ``example_id``, ``distance`` and ``label``."""
    exploded_df = scored_df.select(
        key, posexplode_outer("nearest").alias("index", "example")
    )
    return exploded_df.filter(isnotnull("index")).select(
        key, (col("index") + 1).alias("place"), "example.*"
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    layout: Layout,
    k: int,
    rows_per_cell: int = ROWS_PER_CELL,
    cells_per_tree: int = CELLS_PER_TREE,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the k nearest candidates for each query, with the same schema as ``explode_nearest``.

    Distances are squared, with each feature scaled by its standard deviation over all candidates.
    Both inputs must have finite features. ``rows_per_task`` is the approximate number of input rows
    and result pairs that each search task should sort.
    """
    key, features = layout.key, layout.features
    n_candidates, means, scales = candidates.agg(
        count("*"),
        array(*[coalesce(avg(name), lit(0.0)) for name in features]),
        array(
            *[coalesce(sqrt(population_variance(name)), lit(0.0)) for name in features]
        ),
    ).first()
    scales = tuple(scales)

    # Ties are broken by the smaller key, so only the first k candidates with identical features can be selected.
    assigned_df = (
        get_top_k_per_group(candidates, features, [key], k)
        .drop("place")
        .withColumn("cell", lit(0).cast("long"))
    )
    outlier_score = _mean_squared_z_score(features, means, scales)
    levels = []
    for cell_size in _cell_sizes(n_candidates, rows_per_cell, cells_per_tree):
        assigned_df = materialize(assigned_df)
        levels.append(
            _build_tree_level(assigned_df, layout, scales, outlier_score, k, cell_size)
        )
        assigned_df = _assign_to_cells(
            assigned_df.withColumn("radius", lit(-1.0)), levels[-1:]
        )
    examples = materialize(
        as_examples(assigned_df, key, features, layout.target, ["cell"])
    )
    predictor = NearestExamples(k, scales, within_radius=True)
    n_pairs = min(k, n_candidates) * queries.count()

    def search_cells(
        df: DataFrame, search_radius: Column, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        probes = materialize(
            _assign_to_cells(df.withColumn("cell", lit(0).cast("long")), levels)
        )
        vector = array_append(feature_vector(features), search_radius)
        n_tasks = _task_count(
            df.sparkSession, n_candidates + probes.count() + n_pairs, rows_per_task
        )
        return score_groups(
            probes,
            examples,
            predictor,
            vector,
            ["cell"],
            passthrough_cols,
            n_tasks=n_tasks,
        )

    first_pass_df = search_cells(
        queries.select(key, *features, lit(-1.0).alias("radius")),
        lit(UNBOUNDED),
        [key, *features],
    )
    radius = least(get("nearest", k - 1)["distance"], lit(UNBOUNDED))
    bounded_queries = materialize(
        first_pass_df.select(key, *features, radius.alias("radius"))
    )
    neighbours = search_cells(bounded_queries, col("radius"), [key]).select(
        key, inline("nearest")
    )
    ranked_df = get_top_k_per_group(neighbours, [key], ["distance", "example_id"], k)
    return ranked_df.select(key, "place", "example_id", "distance", "label")


def _task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the number of search tasks. AQE sizes tasks by input bytes, ignoring that each query yields k pairs.

    Map tasks buffer shuffle output in memory when the partition count exceeds Spark's bypass merge threshold,
    so the task count exceeds that threshold only if the session's shuffle partition count does.
    """
    max_tasks = max(
        int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")),
        shuffle_partitions(spark),
    )
    return min(
        max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism),
        max_tasks,
    )


def _cell_sizes(n_rows: int, rows_per_cell: int, cells_per_tree: int) -> list[float]:
    """Return the target cell size per level, decreasing by a constant factor of at most ``cells_per_tree``."""
    if n_rows <= rows_per_cell:
        return []
    n_levels = math.ceil(math.log(n_rows / rows_per_cell, cells_per_tree))
    return [
        n_rows * (rows_per_cell / n_rows) ** (level / n_levels)
        for level in range(1, n_levels + 1)
    ]


def _mean_squared_z_score(
    features: Sequence[str], means: Sequence[float], scales: Sequence[float]
) -> Column:
    """Return each row's mean squared z-score, which averages at most 1 over all candidates."""
    z_scores = [
        (col(name) - mean) / scale
        for name, mean, scale in zip(features, means, scales)
        if scale
    ]
    return sum((z * z for z in z_scores), lit(0.0)) / len(features)


def _build_tree_level(
    assigned_df: DataFrame,
    layout: Layout,
    scales: tuple[float, ...],
    outlier_score: Column,
    k: int,
    cell_size: float,
) -> Scorer:
    """Build one k-d tree per current cell, with at least k sampled candidates in every leaf.

    Each tree is built from about 3 * k rows per leaf, regardless of table size. Outliers are oversampled,
    which at most doubles the sample. Otherwise they would be scattered across the cells of dense regions,
    and an outlying query would find no close candidate in its own cell and have to search every cell.
    """
    features = layout.features
    samples_per_leaf = 3 * k
    sampling_rate = greatest(outlier_score, lit(1.0)) * (samples_per_leaf / cell_size)
    sample_df = assigned_df.filter(hash_to_fraction(layout.key) < sampling_rate).select(
        "cell", layout.key, *features
    )

    def build_cell_tree(cell_table: pa.Table) -> pa.Table:
        sorted_table = cell_table.sort_by(layout.key)
        points = np.column_stack(
            [sorted_table[name].to_numpy() for name in features]
        ).astype(float)
        nodes = build_kd_tree(points, np.array(scales), k, samples_per_leaf)
        cell_ids = np.full(len(nodes), cell_table["cell"][0].as_py())
        return pa.table(
            {
                "cell": cell_ids,
                "example_id": np.arange(len(nodes)),
                "features": list(nodes),
            }
        )

    trees = sample_df.groupBy("cell").applyInArrow(
        build_cell_tree, "cell long, example_id long, features array<double>"
    )
    nodes = materialize(trees).withColumn("label", lit(0.0))
    return Scorer(nodes, CellsWithinRadius(scales), [*features, "radius"], ["cell"])


def _assign_to_cells(df: DataFrame, levels: Sequence[Scorer]) -> DataFrame:
    """Replicate each row to every cell within its ``radius``. Cells too small for a tree are not split."""
    for level in levels:
        leaf = explode(coalesce("leaves", array(lit(0).cast("long"))))
        exploded_df = level.score(df).withColumn("leaf", leaf)
        df = exploded_df.withColumn("cell", xxhash64("cell", "leaf")).drop(
            "leaves", "leaf"
        )
    return df
