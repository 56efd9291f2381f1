"""Skew-tolerant row numbers, running sums and lag/lead for arbitrarily large groups.

A window function processes a whole group in one task, and a single report or defect may account for a third
of all rows. This module uses a distributed sort instead, which splits a large group into consecutive, evenly
sized range partitions called *slices*. Each slice is processed independently, and a one-row summary carries
the required state over to the next slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from heatledger.functions.common import row_hash
from heatledger.session import get_shuffle_partitions
from heatledger.sources.scratch import ZSTD_OPTIONS, materialize

_GLOBAL_GROUP = ("_everything",)


@dataclass(frozen=True)
class OrderedRows:
    """Sorted rows tagged with their slice and position. Create with ``sort`` and read with ``rows`` or ``numbered``.

    ``stored`` is the materialized sort output. ``worked`` has one slice per partition and the columns added so far.
    """

    stored: DataFrame
    group: tuple[str, ...]
    worked: DataFrame | None = None

    @classmethod
    def sort(
        cls, df: DataFrame, group: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Sort the rows of each group, ascending with nulls last. If ``group`` is empty, all rows form one group.

        The slices are materialized because Spark chooses range boundaries by sampling, and every downstream
        step must see the same boundaries.
        """
        return cls(
            materialize(_sort_into_partitions(df, group, order_by)),
            tuple(group) or _GLOBAL_GROUP,
        )

    def rows(self) -> DataFrame:
        """Return the rows with the added columns, dropping the internal ones."""
        return self._current().drop("_slice", "_position", *_GLOBAL_GROUP)

    def numbered(self, name: str = "row_no") -> DataFrame:
        """Like ``rows``, with a 1-based row number within each group."""
        if self.group != _GLOBAL_GROUP or self.worked is not None:
            return self._running_sum(name, lit(1), self.stored).rows()
        # Positions in a slice are consecutive, so a single group needs no window, only one offset per slice.
        offset = F.sum("_summary").over(self._across_slices()) - col("_last")
        with_offsets = self._with_carries(
            self.stored, self._pieces(self.stored, count("*")), offset
        )
        return with_offsets.select(
            *self.rows().columns, (col("_position") + col("_carried")).alias(name)
        )

    def with_running_sum(self, name: str, value: Column) -> OrderedRows:
        """Add the running sum of a non-null value within each group, including the current row."""
        return self._running_sum(name, value, self._current())

    def with_previous(self, name: str, *columns: str) -> OrderedRows:
        """Add a struct of the previous row's ``columns`` from ``stored``; null on a group's first row."""
        return self._neighbour(name, columns, 1)

    def with_next(self, name: str, *columns: str) -> OrderedRows:
        """Add a struct of the next row's ``columns`` from ``stored``; null on a group's last row."""
        return self._neighbour(name, columns, -1)

    def _running_sum(
        self, name: str, value: Column, source_df: DataFrame
    ) -> OrderedRows:
        preceding_sum = F.sum("_summary").over(
            self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        )
        local_sum = F.sum(value).over(
            self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        )
        summaries = self._pieces(source_df, F.sum(value))
        return self._add(
            name, summaries, preceding_sum, local_sum + coalesce("_carried", lit(0))
        )

    def _neighbour(
        self, name: str, columns: Sequence[str], lag_offset: int
    ) -> OrderedRows:
        values = struct(*columns)
        summaries = self._pieces(
            self.stored, max_by(values, col("_position") * lag_offset)
        )
        result = coalesce(
            lag(values, lag_offset).over(self._within_slice()), "_carried"
        )
        return self._add(
            name,
            summaries,
            lag("_summary", lag_offset).over(self._across_slices()),
            result,
        )

    def _add(
        self, name: str, summaries: DataFrame, carry_expr: Column, result: Column
    ) -> OrderedRows:
        """Add a column that combines a window within the slice with the ``_carried`` value from other slices."""
        partitioned = self.worked
        if partitioned is None:
            partitioned = self.stored.repartitionById(
                get_shuffle_partitions(self.stored.sparkSession), "_slice"
            )
        updated = self._with_carries(partitioned, summaries, carry_expr).withColumn(
            name, result
        )
        return replace(self, worked=updated.drop("_carried"))

    def _pieces(self, df: DataFrame, summary_expr: Column) -> DataFrame:
        """Compute the position bounds and a ``_summary`` aggregate for each group within each slice."""
        bound_cols = F.min("_position").alias("_first"), F.max("_position").alias(
            "_last"
        )
        return df.groupBy("_slice", *self.group).agg(
            *bound_cols, summary_expr.alias("_summary")
        )

    @staticmethod
    def _with_carries(
        df: DataFrame, summaries: DataFrame, carry_expr: Column
    ) -> DataFrame:
        """Add ``_carried``, the value that each row's group carries over from other slices.

        Only one group can span a given slice boundary, so the broadcast has at most one row per
        shuffle partition.
        """
        carries = summaries.select(
            col("_slice").alias("_into"),
            "_first",
            "_last",
            carry_expr.alias("_carried"),
        )
        carries = broadcast(carries.filter(isnotnull("_carried")))
        join_condition = (col("_slice") == col("_into")) & col("_position").between(
            col("_first"), col("_last")
        )
        return df.join(carries, join_condition, "left").drop("_into", "_first", "_last")

    def _current(self) -> DataFrame:
        return self.stored if self.worked is None else self.worked

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.group).orderBy("_position")

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")


def number_rows(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Number the rows of each group from 1, ascending with nulls last, using one shuffle and one materialization.

    Each slice is numbered locally after the sort, and groups that continue from earlier slices are then offset.
    """
    if not group:
        return OrderedRows.sort(df, group, order_by).numbered(name)
    locally_numbered = _sort_into_partitions(df, group, order_by).withColumn(
        name, _row_number_in_partition(row_hash(*group))
    )
    ordered = OrderedRows(materialize(locally_numbered, ZSTD_OPTIONS), tuple(group))
    offset = F.sum("_summary").over(
        ordered._across_slices().rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = ordered._with_carries(
        ordered.stored, ordered._pieces(ordered.stored, count("*")), offset
    )
    return with_offsets.select(
        *df.columns, (col(name) + zeroifnull("_carried")).alias(name)
    )


def _sort_into_partitions(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    internal_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    if not group:
        internal_cols.update(dict.fromkeys(_GLOBAL_GROUP, lit(True)))
    return df.orderBy(*map(asc_nulls_last, [*group, *order_by])).withColumns(
        internal_cols
    )


def _row_number_in_partition(key: Column) -> Column:
    """Number a partition's rows from 1, restarting when the key changes. A window function would add a shuffle."""

    @arrow_udf("bigint")
    def assign_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_row_number = 0, 0
        for batch in batches:
            keys = batch.to_numpy()
            indices = np.arange(len(batch))
            group_starts = np.where(
                np.diff(keys, prepend=last_key) != 0, indices, -last_row_number
            )
            row_numbers = indices - np.maximum.accumulate(group_starts) + 1
            last_key = keys[-1]
            last_row_number = row_numbers[-1]
            yield pa.array(row_numbers)

    return assign_row_numbers.asNondeterministic()(key)
