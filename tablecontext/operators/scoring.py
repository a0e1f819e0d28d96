"""Score DataFrame rows against contexts of labelled examples.

Contexts are passed as a DataFrame of examples, as returned by ``as_examples``. If their total size is
small, they are broadcast and scoring is a narrow transformation. Otherwise, rows and examples are
co-partitioned by key, with hot keys salted. Where a shuffle is not possible (streaming queries and SQL
functions), tasks load the contexts they need from shared storage. All three strategies run the same
predictor and produce the same results.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tablecontext.operators.execution import repartition_for_compute
from tablecontext.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    SALT_COLUMN,
    salt_bucket_count,
    salt_hot_keys,
    compute_salt,
)
from tablecontext.predictors.base import Context, Predictor
from tablecontext.predictors.batches import (
    CachedContextScorer,
    SortedContextScorer,
    group_indices_by_key,
)
from tablecontext.signature import require_columns
from tablecontext.sources.local import collect_within_limit, create_local_df
from tablecontext.sources.store import new_scratch_path

# Maximum number of feature values to broadcast: 16 MB, or 500,000 examples with four features.
MAX_BROADCAST_VALUES = 2_000_000

_VECTOR_COL = "_vector"
_EXAMPLE_COL = "_example"


class ContextTooLargeError(ValueError):
    """Raised when an operation requires in-memory contexts but they exceed the broadcast limit."""


def feature_vector(features: Sequence[str]) -> Column:
    return array(*features).cast("array<double>")


def as_examples(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label_col: str | Column,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Project labelled rows to ``example_id``, ``features`` and ``label``.

    Use ``keep_cols`` to pass through grouping keys and ``members``.
    """
    label_col = col(label_col) if isinstance(label_col, str) else label_col
    return df.select(
        *keep_cols,
        col(id_col).alias("example_id"),
        feature_vector(features).alias("features"),
        label_col.alias("label"),
    )


class Scorer:
    """Scores DataFrames using a predictor and one context per distinct value of the ``by`` columns."""

    def __init__(
        self,
        examples: DataFrame,
        predictor: Predictor,
        features: Sequence[str],
        by: Sequence[str] = (),
        max_broadcast_values: int = MAX_BROADCAST_VALUES,
    ):
        self.examples = examples
        self.predictor = predictor
        self.features = list(features)
        self.by = list(by)
        self.outputs = StructType.fromDDL(predictor.returns)
        self._max_examples = max_broadcast_values // len(self.features)
        self._fetched = collect_within_limit(examples, self._max_examples)

    @property
    def is_broadcast(self) -> bool:
        return self._fetched is not None

    @cached_property
    def contexts(self) -> dict[tuple, Context]:
        """Mapping from grouping key to context. Without ``by`` columns, the only key is ``()``."""
        if self._fetched is None:
            raise ContextTooLargeError(
                f"this needs contexts of at most {self._max_examples} examples in all"
            )
        sorted_table = self._fetched.sort_by("example_id")
        columns = {
            name: sorted_table[name].combine_chunks()
            for name in sorted_table.column_names
        }
        keys = [columns.pop(name) for name in self.by]
        return {
            key: Context.from_arrow(
                {name: column.take(indices) for name, column in columns.items()}
            )
            for key, indices in group_indices_by_key(keys, sorted_table.num_rows)
        }

    @cached_property
    def load(self) -> Callable[[tuple], Context | None]:
        """Function that tasks call to load a context by key, from a broadcast variable or shared storage."""
        return self._broadcast() if self.is_broadcast else self._share()

    def count_examples(self) -> int:
        return (
            self.examples.count() if self._fetched is None else self._fetched.num_rows
        )

    def members(self) -> list[int]:
        """Return the distinct ensemble member IDs in the examples, in ascending order."""
        if self._fetched is None:
            member_ids = (
                self.examples.select(explode("members")).distinct().toArrow()[0]
            )
        else:
            member_ids = pc.list_flatten(self._fetched["members"]).unique()
        return sorted(member_ids.drop_null().to_pylist())

    def score(self, df: DataFrame, alias: str | None = None) -> DataFrame:
        """Append the predictor's output columns, renaming the first to ``alias`` if provided.

        Outputs are null for rows with no matching context or with missing or non-finite features.
        """
        require_columns(df.schema, self.features)
        vector = feature_vector(self.features)
        output_fields = self.outputs.names
        output_cols = [alias or output_fields[0], *output_fields[1:]]
        if self.is_broadcast or df.isStreaming:
            prediction = self.udf(struct(vector, *self.by))
            return df.withColumns(
                {
                    name: prediction[field]
                    for name, field in zip(output_cols, output_fields)
                }
            )
        keep_cols = [name for name in df.columns if name not in output_cols]
        by = self.by
        examples = self.examples
        if not by:
            by, df, examples = (
                ["_only"],
                df.withColumn("_only", lit(0)),
                examples.withColumn("_only", lit(0)),
            )
        return score_groups(df, examples, self.predictor, vector, by, keep_cols).toDF(
            *keep_cols, *output_cols
        )

    def score_with_each(self, df: DataFrame) -> DataFrame:
        """Score every row against every context.

        Returns one row per pair, with the context's key, ``n_context`` and the first output column.
        Each row is serialized to Python once and exploded afterwards, within the same task.
        """
        if self.is_broadcast:
            context_sizes = {
                key: len(context) for key, context in self.contexts.items()
            }
        else:
            context_sizes = {
                row[:-1]: row[-1]
                for row in self.examples.groupBy(*self.by).count().collect()
            }
        cached_scorer = self._held
        keys = list(context_sizes)
        output_field = self.outputs[0]

        def score_all_contexts(vectors: pa.Array) -> pa.Array:
            return cached_scorer.answer_with_each(vectors, keys)

        metadata_schema = self.examples.select(
            lit(0).alias("_context"), *self.by
        ).schema.add("n_context", "long")
        metadata_rows = [
            (index, *key, context_sizes[key]) for index, key in enumerate(keys)
        ]
        predictions = arrow_udf(score_all_contexts, ArrayType(output_field.dataType))(
            feature_vector(self.features)
        )
        exploded_df = df.select(
            "*", posexplode(predictions).alias("_context", output_field.name)
        )
        return exploded_df.join(
            create_local_df(df.sparkSession, metadata_rows, metadata_schema), "_context"
        ).drop("_context")

    @cached_property
    def udf(self) -> Callable[[Column], Column]:
        """Arrow UDF mapping struct(feature vector, key...) to a struct of the predictor's outputs."""
        cached_scorer = self._held
        output_cols = self.outputs.names

        def score_rows(batch: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                cached_scorer.answer(*batch.flatten()), output_cols
            )

        return arrow_udf(score_rows, self.outputs)

    @cached_property
    def list_udf(self) -> Callable[[Column], Column]:
        """Arrow UDF mapping struct(array of feature vectors, key...) to an array of the predictor's first output."""
        cached_scorer = self._held

        def score_lists(batch: pa.Array) -> pa.Array:
            vector_lists, *keys = batch.flatten()
            lengths = vector_lists.value_lengths().fill_null(0).to_numpy()
            parent_indices = np.arange(len(vector_lists)).repeat(lengths)
            predictions = cached_scorer.answer(
                vector_lists.flatten(), *[key.take(parent_indices) for key in keys]
            )[0]
            offsets = np.append(0, lengths).cumsum(dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, predictions, mask=vector_lists.is_null()
            )

        return arrow_udf(score_lists, ArrayType(self.outputs[0].dataType))

    @cached_property
    def sql_name(self) -> str:
        """Unique SQL function name for ``udf``, registered in the session on first access."""
        name = f"score_in_context_{uuid.uuid4().hex[:12]}"
        self.examples.sparkSession.udf.register(name, self.udf)
        return name

    @cached_property
    def _held(self) -> CachedContextScorer:
        return CachedContextScorer(
            self.load, self.predictor, to_arrow_schema(self.outputs), self._max_examples
        )

    def _broadcast(self) -> Callable[[tuple], Context | None]:
        # Broadcast variables pickle classes by reference, so send plain arrays instead of this package's types.
        context_arrays = {key: vars(context) for key, context in self.contexts.items()}
        broadcast_var = self.examples.sparkSession.sparkContext.broadcast(
            context_arrays
        )
        return lambda key: (
            Context(**broadcast_var.value[key]) if key in broadcast_var.value else None
        )

    def _share(self) -> Callable[[tuple], Context | None]:
        """Write the examples to the shared folder, in key order so that a reader can skip the other contexts."""
        path = new_scratch_path(self.examples.sparkSession)
        by = self.by
        self.examples.orderBy(*by, "example_id").write.parquet(path)

        def load_context(key: tuple) -> Context | None:
            predicate = pc.scalar(True)
            for name, value in zip(by, key):
                predicate &= (
                    pc.field(name).is_null()
                    if value is None
                    else pc.field(name) == value
                )
            table = pq.read_table(
                re.sub("^s3a:", "s3:", path), filters=predicate
            ).sort_by("example_id")
            columns = {
                name: table[name].combine_chunks() for name in table.column_names
            }
            return Context.from_arrow(columns) if table.num_rows else None

        return load_context


def score_groups(
    df: DataFrame,
    examples: DataFrame,
    predictor: Predictor,
    vector: Column,
    by: Sequence[str],
    keep_cols: Sequence[str],
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
    n_tasks: int | None = None,
) -> DataFrame:
    """Score each row against the examples with the same ``by`` key. Supports any number of contexts.

    Returns ``keep_cols`` and the predictor's output columns. Vector length may vary between groups.
    ``n_tasks`` sets the number of shuffle partitions, which is otherwise derived from the session config.
    """
    example_cols = [name for name in examples.columns if name not in (*by, "features")]
    df, examples = salt_hot_keys(
        df.select(*dict.fromkeys([*by, *keep_cols]), vector.alias(_VECTOR_COL)),
        examples.select(
            *by,
            col("features").alias(_VECTOR_COL),
            struct(*example_cols).alias(_EXAMPLE_COL),
        ),
        by,
        rows_per_bucket,
    )
    combined_df = df.unionByName(examples, allowMissingColumns=True)
    combined_df = (
        combined_df.repartition(n_tasks, *by, SALT_COLUMN)
        if n_tasks
        else repartition_for_compute(combined_df, [*by, SALT_COLUMN])
    )
    return _score_slices(combined_df, predictor, by, keep_cols)


def score_split_groups(
    df: DataFrame,
    predictor: Predictor,
    id_col: str,
    vector: Column,
    label_col: str,
    by: Sequence[str],
    keep_cols: Sequence[str],
    rows_per_bucket: int | None = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Score each row returned by ``split_groups`` against the context rows in its group.

    Scans the input once, using its ``group_size`` column to avoid recounting groups. If ``rows_per_bucket``
    is None, the shuffle is skipped and each group must already be in a single partition.
    """
    n_buckets = (
        salt_bucket_count(df, col("group_size"), rows_per_bucket)
        if rows_per_bucket
        else lit(1)
    )
    df = df.withColumn("_n_slices", n_buckets)
    # Copy -1 is the row to score. Context rows are also replicated to every salt bucket as examples.
    max_copy_index = when(col("used_as") == "context", col("_n_slices") - 1).otherwise(
        -1
    )
    is_example = col("_copy") >= 0
    example = struct(col(id_col).alias("example_id"), col(label_col).alias("label"))
    row_salt = compute_salt(df.select(id_col), col("_n_slices"))
    combined_df = df.withColumn(
        "_copy", explode(sequence(lit(-1), max_copy_index))
    ).select(
        *dict.fromkeys([*by, *keep_cols]),
        vector.alias(_VECTOR_COL),
        when(is_example, example).alias(_EXAMPLE_COL),
        when(is_example, col("_copy")).otherwise(row_salt).alias(SALT_COLUMN),
    )
    if rows_per_bucket:
        combined_df = repartition_for_compute(combined_df, [*by, SALT_COLUMN])
    return _score_slices(combined_df, predictor, by, keep_cols)


def _score_slices(
    combined_df: DataFrame,
    predictor: Predictor,
    by: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score each partition in salted-key order, so a task keeps only one context and one batch in memory."""
    salted_key_cols, keep_cols = [*by, SALT_COLUMN], list(keep_cols)
    output_schema = StructType.fromDDL(predictor.returns)
    arrow_schema = to_arrow_schema(output_schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SortedContextScorer(predictor, arrow_schema)
        for batch in batches:
            predictions = scorer.answer(
                batch[_VECTOR_COL],
                batch[_EXAMPLE_COL],
                [batch[name] for name in salted_key_cols],
            )
            passthrough_batch = batch.select(keep_cols).filter(
                batch[_EXAMPLE_COL].is_null()
            )
            yield pa.record_batch(
                passthrough_batch.columns + predictions, keep_cols + arrow_schema.names
            )

    passthrough_fields = [
        StructField(name, combined_df.schema[name].dataType) for name in keep_cols
    ]
    examples_first = col(f"{_EXAMPLE_COL}.example_id").asc_nulls_last()
    sorted_df = combined_df.sortWithinPartitions(*salted_key_cols, examples_first)
    return sorted_df.mapInArrow(
        score_partition, StructType(passthrough_fields + output_schema.fields)
    )
