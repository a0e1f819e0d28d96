"""Score a labelled table using a context sampled from its own rows, with a held-out test set."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from tablecontext.operators import sampling
from tablecontext.operators.execution import spread
from tablecontext.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    find_hot_keys,
    join_null_safe,
)
from tablecontext.operators.scoring import (
    Scorer,
    as_examples,
    feature_vector,
    score_split_groups,
)
from tablecontext.predictors.base import Predictor
from tablecontext.predictors.kernel import KernelEnsemble
from tablecontext.signature import Layout

HYPERPARAMETER_COLUMNS = ["context_size", "n_estimators"]


def predict_with_holdout(
    df: DataFrame, is_labelled: Column, estimator: Estimator
) -> tuple[DataFrame, sampling.TrainTestSplit]:
    """Split the labelled rows, fit a context estimator on the training set, and score every row.

    All features must be finite. Adds a ``used_as`` column: 'test', 'context', 'train' or 'unlabelled'.
    """
    labelled = df.filter(is_labelled)
    split = sampling.split(
        labelled, estimator.getOrDefault("idCol"), seed=estimator.getSeed()
    )
    model = estimator.fit(labelled.filter(~split.is_test()))
    used_as = when(is_labelled, split.role(model.examples)).otherwise("unlabelled")
    return model.transform(df.withColumn("used_as", used_as)), split


def split_and_score_groups(
    df: DataFrame,
    predictor: Predictor,
    key: str,
    vector: Column,
    label: str,
    by: Sequence[str],
    keep_cols: Sequence[str],
    eligible: Column | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Apply ``split_groups`` followed by ``score_split_groups``.

    A regular group is shuffled once, then ranked and scored within a single task. Only hot groups are ranked
    in bands and salted for scoring.
    """

    def split_and_score(groups: DataFrame, is_hot: bool) -> DataFrame:
        split = sampling.split_groups(groups, key, by, eligible, in_bands=is_hot)
        return score_split_groups(
            split,
            predictor,
            key,
            vector,
            label,
            by,
            keep_cols,
            rows_per_slice if is_hot else None,
        )

    hot_keys = find_hot_keys(df, by, rows_per_slice)
    if hot_keys is None:
        return split_and_score(df, False)
    regular_df, hot_df = (
        join_null_safe(df, hot_keys, by, how) for how in ("left_anti", "left_semi")
    )
    return split_and_score(regular_df, False).unionByName(split_and_score(hot_df, True))


def predict_per_group(
    df: DataFrame, layout: Layout, group_col: str, predictor: Predictor
) -> DataFrame:
    """Split each group, sample its context, and score each row using its own group's context.

    Returns the key, the group, ``used_as`` and ``n_context`` as set by ``split_groups``, and the
    predictor's output columns. Rows with a null group have no context.
    """
    projected = df.select(layout.key, group_col, *layout.features, layout.target)
    vector = feature_vector(layout.features)
    keep_cols = [layout.key, group_col, "used_as", "n_context"]
    eligible = layout.can_teach() & isnotnull(group_col)
    return split_and_score_groups(
        projected,
        predictor,
        layout.key,
        vector,
        layout.target,
        [group_col],
        keep_cols,
        eligible,
    )


def predict_over_grid(
    valid_df: DataFrame, layout: Layout, grid: Sequence[tuple[int, int]]
) -> DataFrame:
    """Score one test set with every (``context_size``, ``n_estimators``) pair in a single pass.

    Smaller contexts are prefixes of larger ones, so differences reflect context size rather than sampling noise.
    """
    split = sampling.split(valid_df, layout.key)
    max_size = max(size for size, _ in grid)
    pool = sampling.sample_context(
        valid_df.filter(~split.is_test()), layout.key, max_size, allow_fewer=True
    )
    param_structs = [
        struct(
            *[
                lit(value).alias(name)
                for name, value in zip(HYPERPARAMETER_COLUMNS, pair)
            ]
        )
        for pair in grid
    ]
    contexts = (
        pool.coalesce(1)
        .select("*", inline(array(*param_structs)))
        .filter("pos < context_size")
    )
    ensembles = sampling.assign_ensemble_members(
        contexts, layout.key, col("n_estimators"), HYPERPARAMETER_COLUMNS
    )
    examples = as_examples(
        ensembles,
        layout.key,
        layout.features,
        layout.target,
        [*HYPERPARAMETER_COLUMNS, "members"],
    )
    scorer = Scorer(examples, KernelEnsemble(), layout.features, HYPERPARAMETER_COLUMNS)
    return scorer.score_with_each(
        spread(valid_df.filter(split.is_test()), layout.key)
    ).drop(*layout.features)
