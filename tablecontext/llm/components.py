"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tablecontext.llm.frames import stage
from tablecontext.sources.store import temporary_tables


def label(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to each node's component, defaulting to the node itself if it is not in ``components``."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("_found")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, coalesce("_found", node_col))
        .drop("_found")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return stage(
        edges.filter("a != b").select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Map every node to its root by pointer jumping, which halves the tree depth in each iteration."""
    with temporary_tables() as keep_only:
        while True:
            with_grandparents = keep_only(
                stage(label(forest, "component", forest, "above"))
            )
            forest = with_grandparents.select("node", col("above").alias("component"))
            if with_grandparents.filter("above != component").isEmpty():
                return forest


def connected_components(
    edges: DataFrame, initial_components: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` of edges ``a``, ``b`` to its smallest reachable node as ``component``. Roots are omitted.

    Hooking nodes to their smallest neighbour and contracting the trees halves the nodes with edges at least every
    two iterations. To extend an earlier result, pass it as ``initial_components`` with edges between its components.
    """
    edges = _orient_edges(edges)
    components = (
        edges.toDF("node", "component").limit(0)
        if initial_components is None
        else initial_components
    )
    while not edges.isEmpty():
        parents = stage(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("component"))
        )
        components = _compress_paths(components.unionByName(parents))
        edges = _orient_edges(
            label(label(edges, "a", components, "a"), "b", components, "b")
        )
    return components
