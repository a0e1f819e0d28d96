"""Operators for tables holding multiple independent prediction tasks with different feature counts.

Each row has a ``row_id``, a ``task_id``, a ``features`` array, and optionally a ``target_value`` or
``target_class``. Rows are only compared when they have the same task and feature count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tablecontext.functions.numeric import (
    MAX_FEATURES,
    finite_or_null,
    is_feature_vector,
    is_finite,
)
from tablecontext.operators.evaluation import approximate_quantiles
from tablecontext.operators.holdout import split_and_score_groups
from tablecontext.operators.ranking import get_top_k_per_group
from tablecontext.operators.sampling import CONTEXT_SIZE
from tablecontext.operators.scoring import score_groups
from tablecontext.predictors.base import Predictor
from tablecontext.predictors.kernel import KernelRegressor, WithContextSize

GROUP_KEYS = ["task_id", "width"]


def _with_width(df: DataFrame) -> DataFrame:
    return df.withColumn("width", array_size("features"))


def filter_usable_rows(df: DataFrame, is_labelled: Column) -> DataFrame:
    """Return labelled rows with a valid feature vector, adding its length as ``width``."""
    return _with_width(df.filter(is_labelled & is_feature_vector("features")))


def infer_signatures(df: DataFrame) -> DataFrame:
    """Infer each task's most common feature count, conforming row count, output type and whether it is supported."""
    missing_positions = array_compact(
        transform(
            "features", lambda value, pos: when(finite_or_null(value).isNull(), pos)
        )
    )
    # Exploding yields one row per null or non-finite feature, so only the first counts towards n_rows.
    exploded_df = _with_width(df).select(
        "*", posexplode_outer(missing_positions).alias("repetition", "gap")
    )
    width_stats_df = exploded_df.groupBy(*GROUP_KEYS).agg(
        count_if(coalesce("repetition", lit(0)) == 0).alias("n_rows"),
        count_if(isnull("gap")).alias("n_conforming"),
        count_distinct("gap").cast("int").alias("n_optional"),
        bool_or(is_finite("target_value")).alias("has_value"),
        bool_or(isnotnull("target_class")).alias("has_class"),
    )
    width_stats = when(
        isnotnull("width"), struct("n_rows", "width", "n_conforming", "n_optional")
    )
    has_value = bool_or("has_value")
    has_class = bool_or("has_class")
    output_type = (
        when(has_value & has_class, "mixed")
        .when(has_value, "double")
        .when(has_class, "string")
    )
    task_stats_df = width_stats_df.groupBy("task_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max(width_stats).alias("usual"),
        output_type.otherwise("none").alias("output_type"),
    )
    is_supported_width = col("usual.width").between(1, MAX_FEATURES).eqNullSafe(True)
    return task_stats_df.select(
        "task_id",
        "n_rows",
        col("usual.width").alias("n_features"),
        coalesce("usual.n_conforming", lit(0)).alias("n_conforming"),
        coalesce("usual.n_optional", lit(0)).alias("n_optional"),
        "output_type",
        (is_supported_width & col("output_type").isin("double", "string")).alias(
            "supported"
        ),
    )


def profile_features(df: DataFrame) -> DataFrame:
    """Compute finite and invalid value counts, min, max and approximate quartiles per task and feature position."""
    exploded_df = df.select("task_id", posexplode("features").alias("pos", "element"))
    value = finite_or_null("element")
    return exploded_df.groupBy("task_id", "pos").agg(
        count(value).alias("n"),
        count_if(value.isNull()).alias("n_bad"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *approximate_quantiles(value, {"q25": 0.25, "q50": 0.5, "q75": 0.75}),
    )


def predict_unlabelled(
    df: DataFrame,
    predictor: Predictor = KernelRegressor(),
    context_size: int = CONTEXT_SIZE,
) -> DataFrame:
    """Score unlabelled rows, using each task's most recently loaded labelled rows as the context."""
    labelled_df = filter_usable_rows(df, is_finite("target_value"))
    examples = get_top_k_per_group(
        labelled_df, GROUP_KEYS, [desc("row_id")], context_size
    ).select(
        *GROUP_KEYS,
        col("row_id").alias("example_id"),
        "features",
        col("target_value").alias("label"),
    )
    unlabelled_df = _with_width(
        df.filter(isnull("target_value") & isnull("target_class"))
    )
    keep_cols = ["row_id", "task_id"]
    scored_df = score_groups(
        unlabelled_df,
        examples,
        WithContextSize(predictor),
        col("features"),
        GROUP_KEYS,
        keep_cols,
    )
    return scored_df.fillna({"n_context": 0})


def benchmark_tasks(
    df: DataFrame, label_col: str, is_labelled: Column, predictor: Predictor
) -> DataFrame:
    """Split each task's data, sample a context, and score all of the task's usable rows against it."""
    usable_df = filter_usable_rows(df, is_labelled)
    keep_cols = ["row_id", "task_id", "used_as", "n_context", label_col]
    return split_and_score_groups(
        usable_df,
        predictor,
        "row_id",
        col("features"),
        label_col,
        GROUP_KEYS,
        keep_cols,
    )


def find_oversized_tasks(df: DataFrame) -> DataFrame:
    """Return the tasks that have rows rejected for exceeding ``MAX_FEATURES``."""
    oversized_df = _with_width(df).filter(col("width") > MAX_FEATURES)
    return oversized_df.groupBy("task_id").agg(
        F.max("width").alias("n_features"), count("*").alias("n_refused")
    )
