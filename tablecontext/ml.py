"""In-context prediction as ``pyspark.ml`` estimators. Fitting only samples the context; nothing is trained."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tablecontext.functions.numeric import all_finite, finite_or_null
from tablecontext.operators import sampling
from tablecontext.operators.scoring import Scorer, as_examples
from tablecontext.predictors.kernel import BANDWIDTH
from tablecontext.predictors.methods import METHODS, choose_predictor
from tablecontext.signature import Signature
from tablecontext.sources.store import materialize


class _ContextParams(HasInputCols, HasLabelCol, HasPredictionCol, HasSeed):
    idCol = Param(
        Params._dummy(),
        "idCol",
        "unique key by which rows are drawn",
        TypeConverters.toString,
    )
    taskCols = Param(
        Params._dummy(),
        "taskCols",
        "columns with one context per value",
        TypeConverters.toListString,
    )
    contextSize = Param(
        Params._dummy(), "contextSize", "examples per context", TypeConverters.toInt
    )
    method = Param(
        Params._dummy(), "method", f"one of {METHODS}", TypeConverters.toString
    )
    bandwidth = Param(
        Params._dummy(),
        "bandwidth",
        "kernel width in standard deviations",
        TypeConverters.toFloat,
    )
    nEstimators = Param(
        Params._dummy(),
        "nEstimators",
        "members of a kernel regression",
        TypeConverters.toInt,
    )
    rowsPerEstimator = Param(
        Params._dummy(), "rowsPerEstimator", "examples per member", TypeConverters.toInt
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            taskCols=[],
            contextSize=sampling.CONTEXT_SIZE,
            method="kernel",
            bandwidth=BANDWIDTH,
            nEstimators=1,
            rowsPerEstimator=sampling.ROWS_PER_ESTIMATOR,
            seed=sampling.SEED,
        )


class _ContextEstimator(
    Estimator, _ContextParams, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _label(self) -> Column:
        """Return the label as stored in the context, or null if the row is not a valid example."""
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> "ContextModel":
        features = Signature.of(*self.getInputCols()).infer(dataset).columns
        task_cols = self.getOrDefault("taskCols")
        size = self.getOrDefault("contextSize")
        seed = self.getSeed()
        valid_df = dataset.filter(all_finite(features))
        candidates = as_examples(
            valid_df, self.getOrDefault("idCol"), features, self._label(), task_cols
        ).dropna()
        if task_cols:
            examples = sampling.sample_contexts(
                candidates, "example_id", task_cols, size, seed
            )
        else:
            examples = sampling.sample_context(
                candidates, "example_id", size, seed
            ).drop("pos")
        if (n_estimators := self.getOrDefault("nEstimators")) > 1:
            rows_per_estimator = self.getOrDefault("rowsPerEstimator")
            examples = sampling.assign_ensemble_members(
                examples,
                "example_id",
                lit(n_estimators),
                task_cols,
                rows_per_estimator,
                seed,
            )
        return self._copyValues(
            ContextModel(materialize(examples) if task_cols else examples)
        )


class ContextRegressor(_ContextEstimator):
    """Samples labelled rows as context for regression. Without ``taskCols``, fitting fails on too few rows."""

    def _label(self) -> Column:
        return finite_or_null(col(self.getLabelCol()).cast("double"))


class ContextClassifier(_ContextEstimator):
    """Samples labelled rows as context for predicting a string class label and its ``probability``."""

    def _label(self) -> Column:
        return col(self.getLabelCol()).cast("string")


class ContextModel(Model, _ContextParams, MLReadable, MLWritable):
    """A fitted context model. Predicts null for rows with non-finite features or whose task has no examples."""

    def __init__(self, examples: DataFrame):
        super().__init__()
        self.examples = examples

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictor = choose_predictor(
            self.getOrDefault("method"),
            classifies=dict(self.examples.dtypes)["label"] == "string",
            is_ensemble="members" in self.examples.columns,
            bandwidth=self.getOrDefault("bandwidth"),
        )
        scorer = Scorer(
            self.examples, predictor, self.getInputCols(), self.getOrDefault("taskCols")
        )
        return scorer.score(dataset, self.getPredictionCol())

    def write(self) -> MLWriter:
        return _ContextModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ContextModelReader()


class _ContextModelWriter(MLWriter):
    def __init__(self, model: ContextModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        self._model.examples.write.parquet(f"{path}/examples")
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)


class _ContextModelReader(MLReader):
    def load(self, path: str) -> ContextModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ContextModel(
            self.sparkSession.read.parquet(f"{path}/examples")
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
