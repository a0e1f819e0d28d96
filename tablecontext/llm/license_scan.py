"""License text detection by k-gram diagonal voting. Uses only built-in Spark functions.

A word k-gram at position ``i`` in a document and ``j`` in a template votes for the diagonal ``i - j``. An exact
match puts all its votes on one diagonal; each inserted or deleted word shifts later votes to an adjacent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tablecontext.llm.frames import deduplicate_documents
from tablecontext.llm.license_templates import TEMPLATES, Template

# Matches runs of anything except non-alphanumeric ASCII characters. Listing those individually lets Java's regex
# engine use a lookup table, which is several times faster than testing ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
MAX_BROADCAST_CHARS = 4_000_000


def words(text: str | Column) -> Column:
    return regexp_extract_all(translate(text, _UPPER, _LOWER), lit(_WORD_PATTERN), 0)


def word_count(text: str | Column) -> Column:
    """Count the tokens that ``words`` would return, without lowercasing the text."""
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def _explode_ngrams(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into complete n-grams of each width, as ``place``, ``width``, ``gram_hash`` and ``gram``."""
    word_cols = [f"word_{offset}" for offset in range(max(widths))]
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    other_cols = [name for name in df.columns if name != "words"]
    positions = df.select(
        *other_cols, posexplode(arrays_zip(*shifted)).alias("place", "next")
    )
    positions = positions.select(
        *other_cols, "place", "next.*", explode(lit(list(widths))).alias("width")
    )
    # xxhash64 and concat_ws both skip nulls, so words beyond the width are ignored.
    tokens = [
        when(col("width") > offset, col(name)) for offset, name in enumerate(word_cols)
    ]
    n_tokens = sum(token.isNotNull().cast("int") for token in tokens)
    return positions.filter(n_tokens == col("width")).select(
        *other_cols,
        "place",
        "width",
        xxhash64(*tokens).alias("gram_hash"),
        concat_ws(" ", *tokens).alias("gram"),
    )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return each template's n-grams as ``gram_hash`` and an ``own`` struct. A shorter template yields one n-gram."""
    schema = (
        "array<struct<template: int, label: string, text: string, min_score: double>>"
    )
    template_array = array(
        *[struct(*map(lit, (idx, *template))) for idx, template in enumerate(templates)]
    )
    df = spark.range(1, numPartitions=1).select(inline(template_array.cast(schema)))
    df = (
        df.withColumn("words", words("text"))
        .withColumn("n_words", size("words"))
        .drop("text")
    )
    ngrams = _explode_ngrams(df, range(1, ngram_size + 1)).filter(
        col("width") == least("n_words", lit(ngram_size))
    )
    return ngrams.select(
        "gram_hash", struct(*ngrams.drop("gram_hash").columns).alias("own")
    )


def _count_covered_words(positions: Column) -> Column:
    """Count the distinct word positions covered by the n-grams starting at ``positions``."""
    spans = transform(
        positions, lambda start: sequence(start, start + col("width") - 1)
    )
    return size(array_distinct(flatten(spans)))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 6,
) -> DataFrame:
    """Find all text spans that match a license template.

    Diagonals up to ``max_drift`` apart are merged into one span, unless the template requires an exact match.
    Matches are verified on the actual words to rule out hash collisions. A span's ``score`` is the number of words
    covered by n-grams shared with the template, divided by the span or template length, whichever is greater.

    Returns ``doc_id``, ``template`` (its index), ``label``, zero-based ``first_word`` and ``last_word``, and ``score``.
    Null text produces no matches. Duplicate ids keep the row with the maximum text, and rows with a null id are
    dropped.
    """
    lookup = _template_ngrams(docs.sparkSession, templates, ngram_size)
    widths = lookup.agg(sort_array(collect_set("own.width"))).first()[0] or [ngram_size]
    if sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARS:
        lookup = broadcast(lookup)
    matches = _explode_ngrams(
        deduplicate_documents(docs).select("doc_id", words("text").alias("words")),
        widths,
    ).join(lookup, "gram_hash")

    key_cols = ["doc_id", "template", "label", "min_score", "n_words", "width"]
    is_exact_match = col("gram") == col("own.gram")
    vote = struct(
        "place", col("own.place").alias("own_place"), is_exact_match.alias("is_true")
    )
    diagonal = col("place") - col("own.place")
    diagonals = (
        matches.select(
            "doc_id",
            *[f"own.{name}" for name in key_cols[1:]],
            diagonal.alias("diagonal"),
            vote.alias("vote"),
        )
        .groupBy(*key_cols, "diagonal")
        .agg(collect_list("vote").alias("votes"))
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_same_span = (col("min_score") < 1) & (
        col("diagonal") - lag("diagonal").over(window) <= max_drift
    )
    spans = (
        diagonals.withColumn("opens", when(is_same_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*key_cols, "span")
        .agg(
            F.filter(
                flatten(collect_list("votes")), lambda vote: vote["is_true"]
            ).alias("votes")
        )
    )

    first = array_min("votes.place")
    last = array_max("votes.place") + col("width") - 1
    n_matched = least(
        _count_covered_words(col("votes.place")),
        _count_covered_words(col("votes.own_place")),
    )
    scored = spans.withColumn(
        "score", n_matched / greatest("n_words", last - first + 1)
    )
    bounds = first.cast("long").alias("first_word"), last.cast("long").alias(
        "last_word"
    )
    return scored.filter("score >= min_score AND score > 0").select(
        "doc_id", "template", "label", *bounds, "score"
    )
