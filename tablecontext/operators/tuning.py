"""Tune contexts to reduce scoring cost, evaluating them on a labelled holdout set of any size.

Each scan evaluates all candidates for a step, and tasks return only their sums of squared errors.
Tasks load the examples from a ``Scorer`` with no grouping keys, so the driver only tracks the
selections made so far. The holdout set must contain only usable rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, collect_list, lit, sort_array, sqrt

from tablecontext.operators.scoring import Scorer
from tablecontext.predictors.base import Context, blocks
from tablecontext.predictors.kernel import (
    Attention,
    build_ensemble_members,
    leave_one_out_means,
    member_means,
)
from tablecontext.signature import Layout
from tablecontext.sources.local import create_local_df

# Candidate IDs for one step, and a function mapping (features, labels) to one error sum per candidate.
Trial = tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _evaluate_candidates(
    holdout_df: DataFrame,
    layout: Layout,
    pool: Scorer,
    build_trial: Callable[[Context], Trial],
) -> DataFrame:
    """Return each ``candidate`` with its ``mean`` over the holdout set, or no rows if the holdout set is empty.

    Partial sums are added in sorted order, so candidates with equal sums in every partition get
    identical floating-point totals and ties remain exact.
    """
    load_context = pool.load

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates, sum_errors = build_trial(load_context(()))
        n_rows, total = 0, 0.0
        for batch in batches:
            matrix = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).astype(float)
            n_rows = n_rows + len(matrix)
            total = total + sum_errors(matrix[:, :-1], matrix[:, -1])
        if n_rows:
            yield pa.record_batch(
                [candidates, total, np.full(len(total), n_rows)],
                ["candidate", "part", "n_rows"],
            )

    labelled_df = holdout_df.select(*layout.features, layout.target)
    partial_sums_df = labelled_df.mapInArrow(
        sum_partition, "candidate long, part double, n_rows long"
    )
    ordered_sum = aggregate(
        sort_array(collect_list("part")), lit(0.0), lambda acc, x: acc + x
    )
    return partial_sums_df.groupBy("candidate").agg(
        (ordered_sum / F.sum("n_rows")).alias("mean")
    )


def _build_context_size_trial(sizes: Sequence[int], pool: Context) -> Trial:
    contexts = [Attention(pool.first(size)) for size in sizes]

    def sum_squared_errors(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.array(
            [np.square(context.means(features) - labels).sum() for context in contexts]
        )

    return np.array(sizes), sum_squared_errors


def _iter_errors_by_size(
    holdout_df: DataFrame, layout: Layout, pool: Scorer, step: int
) -> Iterator[tuple[int, float]]:
    """Lazily yield (context size, RMSE) pairs, evaluating two sizes per scan."""
    n_examples = pool.count_examples()
    for sizes in (
        batched(chain(range(step, n_examples, step), [n_examples]), 2)
        if n_examples
        else ()
    ):
        mse_rows = sorted(
            _evaluate_candidates(
                holdout_df, layout, pool, partial(_build_context_size_trial, sizes)
            ).collect()
        )
        if not mse_rows:
            return
        yield from ((size, math.sqrt(mse)) for size, mse in mse_rows)


def grow_context_until_plateau(
    holdout_df: DataFrame,
    layout: Layout,
    pool: Scorer,
    step: int = 50,
    min_improvement: float = 0.01,
) -> DataFrame:
    """Grow the context by ``step`` examples until the relative drop in RMSE no longer exceeds ``min_improvement``."""
    rmse_by_size, previous_rmse = {}, math.inf
    for size, rmse in _iter_errors_by_size(holdout_df, layout, pool, step):
        rmse_by_size[size] = rmse
        if not rmse < (1 - min_improvement) * previous_rmse:
            break
        previous_rmse = rmse
    best_size = min(rmse_by_size, key=rmse_by_size.get, default=None)
    history = [
        (round_no, size, rmse, size == best_size)
        for round_no, (size, rmse) in enumerate(rmse_by_size.items(), 1)
    ]
    return create_local_df(
        holdout_df.sparkSession,
        history,
        "round_no int, n_context int, rmse double, chosen boolean",
    )


def _build_error_product_trial(context: Context) -> Trial:
    members = build_ensemble_members(context)

    def sum_error_products(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        errors = member_means(members, features) - labels
        return np.einsum("ir,jr->ij", errors, errors).ravel()

    return np.arange(len(members) ** 2), sum_error_products


def prune_ensemble(
    holdout_df: DataFrame, layout: Layout, ensemble: Scorer, max_members: int = 4
) -> DataFrame:
    """Choose ensemble members by greedy forward selection until RMSE stops improving (Caruana et al. 2004).

    The squared error of an averaged ensemble equals the mean of its members' pairwise error products.
    These are aggregated in a single pass, so any subset can be evaluated without rescanning the table.
    """
    members = ensemble.members()
    product_rows = (
        sorted(
            _evaluate_candidates(
                holdout_df, layout, ensemble, _build_error_product_trial
            ).collect()
        )
        if members
        else []
    )
    error_products = (
        np.reshape([mean for _, mean in product_rows], (len(members), -1))
        if product_rows
        else None
    )
    selected, history = [], []
    while error_products is not None and len(selected) < min(max_members, len(members)):
        rmse, best_index = min(
            (
                float(
                    np.sqrt(
                        max(
                            error_products[
                                np.ix_([*selected, index], [*selected, index])
                            ].mean(),
                            0,
                        )
                    )
                ),
                index,
            )
            for index in range(len(members))
            if index not in selected
        )
        if history and not rmse < history[-1][2]:
            break
        selected.append(best_index)
        history.append((len(selected), members[best_index], rmse))
    return create_local_df(
        holdout_df.sparkSession, history, "round_no int, member_no int, rmse double"
    )


def _build_leave_one_out_trial(dropped_ids: Sequence[int], context: Context) -> Trial:
    remaining = np.flatnonzero(~np.isin(context.ids, dropped_ids))
    attention = Attention(context, among=remaining)

    def sum_squared_errors(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        total = np.zeros(len(remaining))
        for logits, block_labels in zip(
            attention.logits(features), blocks(labels, len(remaining)), strict=True
        ):
            errors = (
                leave_one_out_means(logits, attention.labels) - block_labels[:, None]
            )
            total += np.einsum("re,re->e", errors, errors)
        return total

    return context.ids[remaining].astype(np.int64), sum_squared_errors


def prune_context(
    holdout_df: DataFrame,
    layout: Layout,
    context: Scorer,
    target_size: int = 50,
    drops_per_step: int = 10,
) -> DataFrame:
    """Prune the context to ``target_size`` examples by backward elimination.

    Each step removes up to ``drops_per_step`` examples with the lowest leave-one-out RMSE. Returns every
    example with the step that dropped it and its ``loss`` at that step; both are null for retained examples.
    Feature scales always come from the full context, so losses are comparable across steps.
    """
    dropped = []
    for step, excess in enumerate(
        range(context.count_examples() - target_size, 0, -drops_per_step), 1
    ):
        build_trial = partial(
            _build_leave_one_out_trial, [example_id for example_id, _, _ in dropped]
        )
        losses_df = _evaluate_candidates(
            holdout_df, layout, context, build_trial
        ).select("candidate", sqrt("mean").alias("loss"))
        to_drop = (
            losses_df.orderBy("loss", "candidate")
            .limit(min(drops_per_step, excess))
            .collect()
        )
        if not to_drop:
            break
        dropped += [(example_id, step, loss) for example_id, loss in to_drop]
    dropped_df = create_local_df(
        holdout_df.sparkSession,
        dropped,
        "example_id bigint, dropped_in int, loss double",
    )
    return context.examples.select("example_id").join(dropped_df, "example_id", "left")
