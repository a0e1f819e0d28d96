"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The extraction, language and toxicity jobs return one row per input row, including rows with null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    when,
)

from tablecontext.llm.decontamination import find_contamination
from tablecontext.llm.frames import deduplicate_documents
from tablecontext.llm.hamming_search import nearest_codes, sign_code
from tablecontext.llm.html_extraction import main_text
from tablecontext.llm.jaccard_join import cluster_near_duplicates
from tablecontext.llm.language_id import fit_language_model
from tablecontext.llm.license_scan import find_licenses, word_count
from tablecontext.llm.license_templates import BASE_PHRASES
from tablecontext.llm.line_dedup import remove_boilerplate
from tablecontext.llm.packing import packing_plan
from tablecontext.llm.suffix_dedup import remove_duplicate_substrings
from tablecontext.llm.tables import read_corpus_table
from tablecontext.llm.toxicity import fit_toxicity
from tablecontext.operators.execution import spread


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = spread(read_corpus_table(spark, tables, "pages"), "page_id")
    articles = pages.select("page_id", "url", main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licenses in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the matches of the three base phrases and
    their start positions. ``labels`` and ``score`` (the best match score, or 0 if none) cover all templates.
    """

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    docs = read_corpus_table(spark, tables, "documents")
    is_base = col("template") < len(BASE_PHRASES)
    base_start = when(is_base, col("first_word"))
    matches = find_licenses(docs).groupBy("doc_id")
    matches = matches.agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_distinct(when(is_base, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = deduplicate_documents(docs).select(
        "doc_id", word_count("text").alias("n_words")
    )
    return word_counts.join(matches, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents."""
    docs = read_corpus_table(spark, tables, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    prediction = fit_language_model(docs.filter(~col("held_out"))).predict("text")
    predictions = spread(docs, "doc_id").withColumn("guess", prediction)
    return predictions.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def nearest_embeddings(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the k nearest neighbours by sign-bit Hamming distance."""
    embeddings = read_corpus_table(spark, tables, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(codes.filter(col("id") % 50 == 0), codes, k)


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines shared by ten or more sources, returning each document's cleaned text and removed line count."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text", "source")
    )
    return cleaned.select(
        "doc_id", "text", length("text").cast("long").alias("n_chars"), "n_removed"
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity with a classifier trained on 80% of the labels."""
    docs = read_corpus_table(spark, tables, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        docs, read_corpus_table(spark, tables, "labels").filter(~is_held_out)
    )
    scored = spread(docs, "doc_id").select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def packed_documents(
    spark: SparkSession, tables: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, splitting only documents that exceed that length."""
    return packing_plan(read_corpus_table(spark, tables, "documents"), tokenizer_folder)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove later occurrences of 100-byte substrings and summarize the removed and retained bytes per document."""
    n_bytes = col("n_bytes")
    return remove_duplicate_substrings(
        read_corpus_table(spark, tables, "documents")
    ).select(
        "doc_id",
        n_bytes,
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and match position. Clean documents are omitted."""
    return find_contamination(
        *(read_corpus_table(spark, tables, name) for name in ("documents", "benchmark"))
    )
