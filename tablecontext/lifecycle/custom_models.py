"""Score with a custom model: any picklable object that predicts on a pandas DataFrame.

Unpickling a model can execute arbitrary code, so only use stores whose writers you trust.
"""

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, struct

from tablecontext.functions.sql_text import identifier
from tablecontext.lifecycle.registry import (
    ARTIFACT_SCHEMA,
    ModelNotFound,
    artifact_table,
)
from tablecontext.predictors.external import BatchModel, predict_batch
from tablecontext.signature import require_columns
from tablecontext.sources.local import create_local_df
from tablecontext.sources.store import Store


class PackagedModel:
    """A pickled model and its input columns. The model is broadcast once and unpickled once per task.

    Increase ``max_broadcast_bytes`` to score with a larger model, provided the executors have enough memory.
    """

    max_broadcast_bytes = 512 << 20

    def __init__(self, spark: SparkSession, pickled: bytes, inputs: Sequence[str]):
        self.spark = spark
        self.pickled = pickled
        self.inputs = list(inputs)

    @classmethod
    def of(
        cls, spark: SparkSession, model: BatchModel, inputs: Sequence[str]
    ) -> "PackagedModel":
        return cls(spark, cloudpickle.dumps(model), inputs)

    @classmethod
    def load(cls, store: Store, name: str, version: int) -> "PackagedModel":
        matches_version = (col("model_name") == name) & (
            col("model_version") == version
        )
        row = artifact_table(store).read().where(matches_version).first()
        if row is None:
            raise ModelNotFound(
                f"version {version} of '{name}' is not stored in {store.root}"
            )
        return cls(store.spark, bytes(row.pickled), row.inputs)

    def save(self, store: Store, name: str, version: int) -> None:
        row = (name, version, self.inputs, self.pickled)
        artifact_table(store).upsert(
            create_local_df(self.spark, [row], ARTIFACT_SCHEMA)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Only rows with finite inputs are passed to the model; the rest get null."""
        require_columns(df.schema, self.inputs)
        inputs = struct(*[col(name).cast("double").alias(name) for name in self.inputs])
        return df.withColumn("prediction", self._udf()(inputs))

    def register(self, name: str) -> None:
        """Register the model as a session-scoped SQL function ``name(input, ...)`` that returns a DOUBLE."""
        self.spark.udf.register(f"{name}_of_struct", self._udf())
        inputs = [identifier(column) for column in self.inputs]
        params_ddl = ", ".join(f"{column} DOUBLE" for column in inputs)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {identifier(name)}({params_ddl}) RETURNS DOUBLE "
            f"RETURN {identifier(f'{name}_of_struct')}(struct({', '.join(inputs)}))"
        )

    def _udf(self):
        if len(self.pickled) > self.max_broadcast_bytes:
            raise ValueError(
                f"the model takes {len(self.pickled)} bytes, more than max_broadcast_bytes"
            )
        broadcast_model = self.spark.sparkContext.broadcast(self.pickled)
        inputs = self.inputs

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            model = pickle.loads(broadcast_model.value)
            for batch in batches:
                features = batch.to_numpy(dtype=float)
                finite_mask = np.isfinite(features).all(axis=1)
                predictions = np.full(len(features), np.nan)
                if finite_mask.any():
                    predictions[finite_mask] = predict_batch(
                        model, features[finite_mask], inputs
                    )
                yield pd.Series(predictions)

        return pandas_udf(predict, "double")
