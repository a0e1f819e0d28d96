"""Incremental context updates from a stream of labelled rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tablecontext.operators.observations import RECENCY_ORDER, build_latest_contexts
from tablecontext.operators.sampling import CONTEXT_SIZE
from tablecontext.signature import Layout
from tablecontext.sources.store import KeyedTable, Store
from tablecontext.streaming.runner import start


def maintain_latest_contexts(
    stream_df: DataFrame,
    layout: Layout,
    contexts: KeyedTable,
    store: Store,
    context_size: int = CONTEXT_SIZE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each group's most recently observed examples in a table keyed by the group column.

    The table is the only state required, because an evicted example can never re-enter its context.
    Each micro-batch upserts only the affected groups, and the merge is idempotent.
    """
    (group,) = contexts.key

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if contexts.exists():
            batch_df = batch_df.unionByName(
                contexts.read()
                .join(batch_df.select(group).distinct(), group)
                .drop("pos")
            )
        contexts.upsert(
            build_latest_contexts(batch_df, layout.key, group, context_size)
        )

    valid_df = stream_df.filter(layout.can_teach() & isnotnull(group))
    examples_df = valid_df.select(
        group, layout.key, *RECENCY_ORDER, *layout.features, layout.target
    )
    return start(
        examples_df.writeStream.foreachBatch(merge_batch),
        store,
        "fresh_contexts",
        trigger_interval,
    )
