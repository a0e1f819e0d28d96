import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit, sin, when

from tablecontext.ml import ContextClassifier, ContextRegressor
from tablecontext.operators.evaluation import accuracy, regression_metrics
from tablecontext.operators.sampling import TooFewRows
from tablecontext.signature import Signature, SignatureError
from tablecontext.sources.local import create_local_df
from tests.support import assert_rows_equal, to_tuples

COLUMN_PARAMS = {"idCol": "id", "inputCols": ["x"], "labelCol": "y"}


@pytest.fixture
def waves(spark):
    """Return a DataFrame of two tasks with targets -sin(x) and sin(x)."""
    x, task = col("id") / 200, col("id") % 2
    return spark.range(1200).withColumns(
        {"x": x, "task": task, "y": sin(x) * (2 * task - 1)}
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"method": "robust_kernel"},
        {"method": "process"},
        {"contextSize": 300, "nEstimators": 4},
    ],
    ids=str,
)
def test_regressor_fits_separate_context_per_task(waves, settings):
    model = ContextRegressor(
        **COLUMN_PARAMS, taskCols=["task"], bandwidth=0.1, **settings
    ).fit(waves)
    assert regression_metrics(model.transform(waves), "y").first().r2 > 0.97
    assert model.transform(waves.withColumn("task", lit(9))).first().prediction is None


def test_classifier_predicts_string_labels(waves):
    labelled_df = waves.filter("task = 1").withColumn(
        "y", (col("y") > 0).cast("string")
    )
    model = ContextClassifier(**COLUMN_PARAMS, predictionCol="predicted_class").fit(
        labelled_df
    )
    assert accuracy(model.transform(labelled_df), "y").first().accuracy > 0.9


def test_pipeline_save_and_load_preserves_predictions(waves, tmp_path):
    Pipeline(
        stages=[ContextRegressor(**COLUMN_PARAMS, bandwidth=0.2, predictionCol="guess")]
    ).save(str(tmp_path / "plan"))
    fitted = Pipeline.load(str(tmp_path / "plan")).fit(waves)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    before, after = (
        to_tuples(model.transform(waves).select("id", "guess"))
        for model in (fitted, loaded)
    )
    assert after == before


def test_context_excludes_rows_with_non_finite_labels(waves):
    mostly_unlabelled = waves.withColumn(
        "y", when(col("id") < 99, 1.0).otherwise(math.inf)
    )
    with pytest.raises(TooFewRows):
        ContextRegressor(**COLUMN_PARAMS).fit(mostly_unlabelled)


def test_signature_requires_1_to_500_distinct_features():
    assert len(Signature.of(*map(str, range(500))).columns) == 500
    for columns in ([], ["a", "a"], map(str, range(501))):
        with pytest.raises(SignatureError):
            Signature.of(*columns)


def test_r2_is_not_a_correlation_and_is_null_for_constant_labels(spark):
    rows = [("shifted", y, y + 10) for y in (1.0, 2.0, 3.0)] + [
        ("constant", 0.1, 1.1)
    ] * 3
    rows += [("shifted", math.nan, 1.0), ("none", 1.0, None)]
    metrics = regression_metrics(
        create_local_df(spark, rows, "name string, y double, prediction double"),
        "y",
        ["name"],
    )
    assert_rows_equal(
        metrics,
        [
            ("shifted", 3, 1, 10.0, -149.0),
            ("constant", 3, 0, 1.0, None),
            ("none", 0, 1, None, None),
        ],
    )
