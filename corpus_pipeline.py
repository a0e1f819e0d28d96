"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last
preserve their input columns, so any stage can be checkpointed to Parquet and the run resumed from there.
Stages process the full text, preserve extra columns regardless of name, and accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablecontext.llm.decontamination import find_contamination
from tablecontext.llm.frames import deduplicate_by_id, stage
from tablecontext.llm.jaccard_join import cluster_near_duplicates
from tablecontext.llm.language_id import fit_language_model
from tablecontext.llm.line_dedup import remove_boilerplate
from tablecontext.llm.packing import packing_plan
from tablecontext.llm.tables import read_corpus_table
from tablecontext.operators.execution import spread
from tablecontext.sources.store import temporary_tables

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where at least half of the text matches one of the languages in the ``lang`` column.

    Null texts and texts with no letters are dropped. If no document has a ``lang``, only those are dropped.
    Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return spread(docs, "doc_id").filter(
        model.predict("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, update ``n_chars``, and drop boilerplate-only documents.

    This stage also deduplicates by id and drops rows with a null id.
    """
    # Longer than any existing column name, so it cannot collide with one.
    removed_count_col = "_" + max(docs.columns, key=len).replace(".", "_")
    cleaned_df = remove_boilerplate(docs, count_column=removed_count_col)
    filtered_df = cleaned_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.drop(removed_count_col).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the lowest id.

    Null and blank texts are all kept. Rows with a null id are dropped.
    """
    duplicate_ids_df = (
        cluster_near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    )
    return deduplicate_by_id(docs, "doc_id", "text").join(
        duplicate_ids_df, "doc_id", "left_anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from an item in the ``benchmark`` table.

    Null and empty texts are kept. Rows that share an id, including a null id, are kept or dropped together.
    """
    contaminated_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).select("doc_id")
    return docs.join(
        contaminated_df,
        docs["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each one's result in the shared folder until the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_tables() as retain_only:
        for _, transform in STAGES:
            docs = retain_only(stage(transform(spark, docs, sf_dir)))
    return docs
