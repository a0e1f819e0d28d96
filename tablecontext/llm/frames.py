"""DataFrame helpers for deduplicating corpus input and staging intermediate results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from tablecontext.sources.store import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(df: DataFrame, id_col: str, *order_by: str) -> DataFrame:
    """Keep the row that sorts last by ``order_by`` for each id, dropping rows with a null id.

    Ids are usually unique, so the id column is checked for duplicates before shuffling full rows.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).agg(count("*").alias("_n")).filter("_n > 1").isEmpty():
        return df
    return (
        df.groupBy(id_col)
        .agg(max_by(struct("*"), struct(*order_by)).alias("_row"))
        .select("_row.*")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with the ``text`` that sorts last. Null text becomes an empty string."""
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def stage(df: DataFrame) -> DataFrame:
    """Write a frame to the shared folder, let Spark release the shuffle files behind it, and read it back.

    The table outlives any executor, and a job needs disk for one step at a time. Read back, it also has no
    partitioning, so adaptive execution is free to split the hot keys of a join with it.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
