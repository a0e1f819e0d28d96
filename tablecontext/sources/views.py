"""SQL generation for merge-on-read views over a keyed table's live parts."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from tablecontext.functions.sql_text import identifier


def build_merge_on_read_query(
    schema: StructType, key: Sequence[str], parts: Sequence[tuple[str, Sequence[str]]]
) -> str:
    """Build a query that returns each key's rows from the latest part containing that key.

    ``parts`` holds (Parquet directory, column names) pairs, ordered oldest first.
    """

    def build_select(part_cols: Sequence[str]) -> str:
        values = [
            identifier(name) if name in part_cols else "NULL" for name in schema.names
        ]
        types = [field.dataType.simpleString() for field in schema]
        names = map(identifier, schema.names)
        return "SELECT " + ", ".join(
            f"CAST({v} AS {t}) AS {n}" for v, t, n in zip(values, types, names)
        )

    if not parts:
        return f"{build_select([])} LIMIT 0"
    query, *newer_queries = [
        f"{build_select(part_cols)} FROM parquet.{identifier(path)}"
        for path, part_cols in parts
    ]
    join_cond = " AND ".join(
        f"older.{name} <=> newer.{name}" for name in map(identifier, key)
    )
    for subquery in newer_queries:
        query = f"SELECT * FROM ({query}) older LEFT ANTI JOIN ({subquery}) newer ON {join_cond} UNION ALL {subquery}"
    return query
