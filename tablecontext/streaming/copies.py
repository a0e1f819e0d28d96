"""Deduplicate a stream, regardless of how often or how late a row is delivered.

Unbounded lateness rules out a watermark, so the state stores every id seen so far, and no other columns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Unlike its batch counterpart, streaming ``dropDuplicates`` shuffles every row, which would send all
    duplicates of a hot key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    return deduplicate_within_batches(stream, key).dropDuplicates([key])
