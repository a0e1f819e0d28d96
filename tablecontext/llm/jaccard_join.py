"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

The grouped prefix join follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). Under a global
shingle ordering, two similar sets must share a prefix shingle. Sets with the same size and prefix get the same
result from every filter, so they are filtered as one group and expanded only for verification.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    max_by,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tablecontext.llm.components import connected_components, label
from tablecontext.llm.frames import stage, deduplicate_documents
from tablecontext.llm.shingles import build_ordered_shingle_sets
from tablecontext.sources.store import temporary_tables

_GROUP_COLUMNS = ["group", "size", "n_shared", "prefix"]
# Initial number of candidates per set for a high-frequency shingle, and its growth factor per pass.
_FIRST_PARTNERS, _PARTNER_GROWTH = 64, 16


def _build_group_members(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate the sets that could match, key each by its minimum ``doc_id`` and assign its prefix group.

    Shingles unique to one document sort first within a set. They can never match, so they are excluded from
    ``prefix``.
    """
    distinct_sets = (
        shingle_sets.filter(size("shared") > 0)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("member"), any_value("shared").alias("shared"))
    )
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    return distinct_sets.withColumns(
        {
            "n_shared": size("shared").cast("long"),
            "prefix": F.slice("shared", 1, size("shared") - min_overlap + 1),
        }
    ).withColumn("group", xxhash64("size", "n_shared", "prefix"))


def _build_postings(
    groups: DataFrame, threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    ``reach`` is the maximum size of a set that can still meet the threshold if this is the first common shingle.
    Checking each set's size against the other's ``reach`` applies both the length and the positional filter.
    """
    exploded = groups.select(
        *extra_cols, "size", "n_shared", posexplode("prefix").alias("place", "shingle")
    )
    overlap_factor = threshold.numerator + threshold.denominator
    max_match_size = expr(
        f"(n_shared - place) * {overlap_factor} div {threshold.numerator} - size"
    )
    return exploded.select(
        "shingle", *extra_cols, "size", max_match_size.alias("reach")
    )


def _passes_size_filter(other: str) -> Column:
    return (col("size") <= col(f"{other}.reach")) & (
        col(f"{other}.size") <= col("reach")
    )


def _initial_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with its group leader, and each leader with the group where its shingle occurs earliest."""
    groups = stage(
        members.groupBy(*_GROUP_COLUMNS).agg(F.min("member").alias("leader"))
    )
    postings = _build_postings(groups, threshold, "leader")
    centrality = struct(col("reach") / col("size"), "leader")
    hubs = postings.groupBy("shingle").agg(
        max_by(struct("leader", "size", "reach"), centrality).alias("hub")
    )
    inter_group = (
        postings.join(stage(hubs), "shingle")
        .filter(_passes_size_filter("hub"))
        .select("leader", "hub.leader")
    )
    intra_group = members.join(groups.select("group", "leader"), "group").select(
        "member", "leader"
    )
    return intra_group.union(inter_group).toDF("a", "b").filter("a != b").distinct()


def _remaining_candidate_pairs(
    members: DataFrame, components: DataFrame, threshold: Fraction, sample_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return cross-component pairs whose groups pass the filters, and the sets that need another pass, if any.

    A *cell* is the subset of a group within one component. Every useful pair of cells for a shingle has one cell
    outside that shingle's most frequent component, so only those cells form the probe side. If any shingle has far
    more than ``sample_size`` cells, only about that many are probed, which is enough for most to find their cluster.
    """
    members = label(
        members.select("member", *_GROUP_COLUMNS), "member", components, "component"
    )
    members = stage(members.withColumn("cell", xxhash64("group", "component")))
    postings = _build_postings(
        members.drop("member").distinct(), threshold, "cell", "component"
    )
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    bridging_shingles = stage(
        postings.groupBy("shingle", "component")
        .agg(count("*").alias("n"), *size_bounds)
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n_cells"),
            F.max(struct("n", "component")).alias("largest"),
            *size_bounds,
        )
        .filter("n_cells > largest.n")
        .selectExpr(
            "shingle",
            "n_cells",
            "largest.component AS core",
            "struct(size, reach) AS best",
        )
    )
    postings = stage(
        postings.join(bridging_shingles, "shingle")
        .filter(_passes_size_filter("best"))
        .drop("best")
    )
    probes = postings.filter("component != core")
    is_final_pass = probes.filter(col("n_cells") > 4 * sample_size).isEmpty()
    is_sampled = (col("cell") / 2.0**64 + 0.5) * col("n_cells") <= sample_size
    candidate_postings = postings if is_final_pass else postings.filter(is_sampled)
    candidates = candidate_postings.select(
        "shingle", struct("cell", "component", "size", "reach").alias("other")
    )
    is_new_pair = (col("other.component") == col("core")) | (
        col("other.component") < col("component")
    )
    cell_pairs = (
        probes.join(candidates, "shingle")
        .filter(is_new_pair & _passes_size_filter("other"))
        .select(
            least("cell", "other.cell").alias("cell_a"),
            greatest("cell", "other.cell").alias("cell_b"),
        )
        .distinct()
    )
    cells = members.select("cell", "member")
    pairs = cell_pairs.join(cells.toDF("cell_a", "a"), "cell_a").join(
        cells.toDF("cell_b", "b"), "cell_b"
    )
    skewed_postings = postings.filter(col("n_cells") > sample_size)
    return pairs, (
        None if is_final_pass else members.join(skewed_postings, "cell", "left_semi")
    )


def _verified(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    shingle_sets = members.select("member", "size", "shared")
    for side in "ab":
        pairs = pairs.join(
            shingle_sets.toDF(side, f"size_{side}", f"shared_{side}"), side
        )
    overlap = size(array_intersect("shared_a", "shared_b")).cast("long")
    factor = threshold.numerator + threshold.denominator
    return pairs.filter(
        overlap * factor >= (col("size_a") + col("size_b")) * threshold.numerator
    ).select("a", "b")


def _cluster_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Build connected components from the initial pairs, then merge them using more candidates on each pass."""
    components = connected_components(
        _verified(_initial_candidate_pairs(members, threshold), members, threshold)
    )
    sample_size, pending = _FIRST_PARTNERS, members
    while pending is not None:
        pairs, pending = _remaining_candidate_pairs(
            pending, components, threshold, sample_size
        )
        edges = _verified(pairs, members, threshold)
        components = connected_components(
            label(label(edges, "a", components, "a"), "b", components, "b"), components
        )
        sample_size *= _PARTNER_GROWTH
    return components


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Transitively cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Text with
    fewer than ``shingle_size`` words forms a single shingle. Null or blank text has none and matches nothing.

    The result is exact without comparing all pairs in a large cluster. Identical sets are deduplicated, and each
    pass tries more candidates per set while skipping already connected pairs. The final pass checks all the rest.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its
    cluster. Duplicate ids keep the row with the maximum text, and rows with a null id are dropped.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError("threshold must lie in (0, 1] and shingle_words be positive")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    with temporary_tables() as keep_only:
        shingle_sets = stage(
            build_ordered_shingle_sets(
                deduplicate_documents(docs), shingle_size, ratio, block_bytes
            )
        )
        members = stage(_build_group_members(shingle_sets, ratio))
        clusters = label(
            members.select("digest", "member"),
            "member",
            _cluster_members(members, ratio),
            "component",
        )
        clustered_docs = shingle_sets.join(clusters, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
        )
        return keep_only(stage(clustered_docs))
