"""Removing boilerplate: lines that many different sites share. Uses built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tablecontext.llm.frames import deduplicate_by_id, stage
from tablecontext.sources.store import temporary_tables

# The relative standard error of HyperLogLog is this over the root of its number of registers.
_HLL_ERROR_FACTOR = 1.04
_MARGIN_STD_ERRORS = 6


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _line_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``site``, ``line_no`` and ``line_hash`` of each line that is not blank."""
    site = when(col("source").isNotNull(), xxhash64("source"))
    lines = docs.select(
        "doc_id",
        site.alias("site"),
        posexplode(_split_lines("text")).alias("line_no", "line"),
    )
    content = btrim("line", lit(" \t\r"))
    return lines.filter(content != "").select(
        "doc_id", "site", "line_no", xxhash64(content).alias("line_hash")
    )


def boilerplate_lines(
    docs: DataFrame, min_sites: int = 10, sketch_bits: int = 10
) -> DataFrame:
    """The ``line_hash`` of each line found in at least ``min_sites`` values of ``source``, with ``n_sites``.

    Each line's sites are merged in a HyperLogLog sketch of ``2 ** sketch_bits`` registers, so a line in every
    document still shuffles one small sketch per task. Where the estimate is within six standard errors of the
    threshold, the sites are counted, and ``is_exact`` is true.
    """
    seen = (
        _line_occurrences(docs)
        .filter(col("site").isNotNull())
        .select("line_hash", "site")
    )
    margin = _MARGIN_STD_ERRORS * _HLL_ERROR_FACTOR / 2 ** (sketch_bits / 2) * min_sites
    estimates = seen.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    )
    estimates = stage(estimates.filter(col("n_sites") >= min_sites - margin))
    is_near = col("n_sites") <= min_sites + margin
    # As one value, the pairs do not keep the join's partitioning, so the join can split a much-repeated line.
    counted = (
        seen.join(estimates.filter(is_near), "line_hash", "left_semi")
        .select(struct("line_hash", "site").alias("pair"))
        .distinct()
        .groupBy("pair.line_hash")
        .agg(count("*").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        estimates.filter(~is_near)
        .withColumn("is_exact", lit(False))
        .unionByName(counted)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 10,
    count_column: str = "n_removed",
) -> DataFrame:
    """Delete from every ``text`` the lines that at least ``min_sites`` sources share.

    Lines end at a line feed and are compared without the spaces, tabs and carriage returns around them. Blank
    lines stay, and so does a line that only few sites repeat, however often. A null ``source`` counts as no
    site, but its document is cleaned. A null text stays null.

    Returns all columns, and the number of deleted lines in ``count_column``, which replaces a column of that
    name. A repeated id counts once with its greatest text and source; a row without an id is left out.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    with temporary_tables() as keep_only:
        boilerplate = keep_only(stage(boilerplate_lines(docs, min_sites, sketch_bits)))
    doomed = (
        _line_occurrences(docs)
        .join(boilerplate, "line_hash", "left_semi")
        .groupBy(col("doc_id").alias("owner"))
        .agg(collect_list("line_no").alias("line_nos"))
    )
    # The other columns travel in a struct, where none of their names can clash with the ones used here.
    split = docs.select(
        "doc_id",
        _split_lines("text").alias("lines"),
        struct(docs["*"]).dropFields("text").alias("row"),
    )
    line_nos = coalesce("line_nos", array())
    kept = array_except(sequence(lit(0), size("lines") - 1), line_nos)
    text = when(
        col("lines").isNotNull(),
        array_join(transform(kept, lambda n: get("lines", n)), "\n"),
    )
    columns = {
        name: col("row")[name]
        for name in docs.columns
        if name.lower() != count_column.lower()
    }
    columns |= {"text": text, count_column: size(line_nos).cast("long")}
    joined = split.join(doomed, col("doc_id") == col("owner"), "left")
    return joined.select(*[column.alias(name) for name, column in columns.items()])
