"""What-if forecasts for hand-written cases, with label statistics from similar labelled rows."""

import operator
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from tablecontext.functions.payloads import decode_forecast
from tablecontext.functions.sql_text import identifier
from tablecontext.lifecycle.sql_functions import SqlFunction
from tablecontext.signature import Layout

CASES_PER_PASS = 200


def forecast_with_evidence(
    cases: DataFrame,
    key: str,
    function: SqlFunction,
    labelled: DataFrame,
    layout: Layout,
    tolerance: float = 0.2,
) -> DataFrame:
    """Add ``forecast``, plus ``n_similar`` and ``mean_label`` over the labelled rows within a relative tolerance.

    Runs one table aggregation per ``CASES_PER_PASS`` cases. For many cases, ``nearest_neighbours`` is cheaper.
    """

    def summarize_similar_rows(case: Row) -> Column:
        conditions = [
            F.abs(col(name) - case[name]) <= tolerance * abs(case[name])
            for name in layout.features
        ]
        label = when(reduce(operator.and_, conditions), col(layout.target))
        case_key = lit(case[key]).cast(cases.schema[key].dataType)
        return struct(
            case_key.alias(key),
            count(label).alias("n_similar"),
            avg(label).alias("mean_label"),
        )

    label_stats = cases.selectExpr(
        identifier(key), "0L AS n_similar", "0D AS mean_label"
    ).limit(0)
    for batch in batched(
        cases.filter(layout.can_score()).toLocalIterator(), CASES_PER_PASS
    ):
        summaries = layout.usable(labelled).agg(
            array(*map(summarize_similar_rows, batch)).alias("summaries")
        )
        label_stats = label_stats.union(summaries.select(inline("summaries")))
    return cases.join(label_stats, key, "left").withColumn(
        "forecast", decode_forecast(function.call())
    )
