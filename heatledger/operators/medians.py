"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heatledger.operators.joins import as_skew_join_lookup
from heatledger.operators.ordering import OrderedRows


def weighted_medians(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the ``median`` and ``size`` of each group from value frequencies. The input must not contain nulls.

    Spark's built-in exact median collects all of a group's values in one task. This version uses a distributed
    sort and keeps the one or two values at which the cumulative count crosses the midpoint.
    """
    ordered = OrderedRows.sort(
        counts.select(*group_cols, value_col, weight_col), group_cols, [value_col]
    )
    group_sizes = as_skew_join_lookup(
        ordered.rows().groupBy(*group_cols).agg(F.sum(weight_col).alias("size"))
    )
    running_totals = (
        ordered.with_running_sum("through", col(weight_col))
        .rows()
        .join(group_sizes, list(group_cols))
    )
    cum_weight, size = col("through"), col("size")
    median_rows = running_totals.filter(
        (2 * cum_weight >= size) & (2 * (cum_weight - col(weight_col)) <= size)
    )
    return median_rows.groupBy(*group_cols, "size").agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
