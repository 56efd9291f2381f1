"""Scopes that assign rows to reports, for a single report or a batch of requests."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from heatledger.functions.times import PeriodRule, day_part_bucket
from heatledger.operators.findings import visits
from heatledger.operators.ordering import OrderedRows, number_rows
from heatledger.operators.periods import join_periods
from heatledger.sources.report_rows import with_report_bucket
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables


@dataclass(frozen=True)
class SingleReportScope:
    """The scope of a single report, with ``report_id`` 0. Plant and period filters are pushed down to the scans."""

    plant_name: str
    period_start: date
    period_end: date
    include_developing: bool = False
    stored_visits: DataFrame | None = None

    is_selective: ClassVar = True

    def with_stored_visits(self, tables: Tables) -> Self:
        """Materialize the report's visits so that multiple outputs are built from the same snapshot."""
        covered_visits = self.select(
            visits(tables, is_selective=True), PeriodRule.DEFECT_TABLE
        )
        return replace(self, stored_visits=materialize(covered_visits))

    def visits(self, tables: Tables) -> DataFrame:
        """Return the materialized visits if available, otherwise build them from ``tables``."""
        return (
            visits(tables, is_selective=True)
            if self.stored_visits is None
            else self.stored_visits
        )

    def select(self, df: DataFrame, rule: PeriodRule) -> DataFrame:
        """Filter rows to this report by ``plant_name`` and ``started_at``, and add the report columns."""
        in_period = rule.covers(
            col("started_at"), lit(self.period_start), lit(self.period_end)
        )
        report_columns = {
            "report_id": lit(0).cast("bigint"),
            "include_developing": lit(self.include_developing),
        }
        return df.filter(
            (col("plant_name") == self.plant_name) & in_period
        ).withColumns(report_columns)

    def tally(
        self,
        df: DataFrame,
        rule: PeriodRule,
        group_columns: Sequence[str],
        sum_columns: Sequence[str],
    ) -> DataFrame:
        """Like ``select``, for callers that only aggregate ``sum_columns`` by day and ``group_columns``."""
        return self.select(
            df.select("plant_name", "started_at", *group_columns, *sum_columns), rule
        )

    def sort(self, df: DataFrame, sort_columns: Sequence[str]) -> OrderedRows:
        """Sort the report's rows by ``sort_columns``."""
        return OrderedRows.sort(df, [], sort_columns)

    def number(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Add ``row_no`` to the report's rows."""
        return number_rows(df, [], sort_columns)


@dataclass(frozen=True)
class BatchScope:
    """The scope of a batch of accepted requests. A row is repeated for each report that covers it.

    Set ``is_selective`` when the batch is expected to cover only a small part of the inspection history.
    """

    reports: DataFrame
    is_selective: bool = False
    stored_visits: DataFrame | None = None

    def with_stored_visits(self, tables: Tables) -> Self:
        """Materialize a data subset's joined visits for reuse, keeping only the equipment names shown in reports."""
        return replace(
            self,
            stored_visits=materialize(
                self.visits(tables).drop("name", "equipment_path")
            ),
        )

    def visits(self, tables: Tables) -> DataFrame:
        """Return the materialized visits if available, otherwise build them from ``tables``."""
        return (
            visits(tables, is_selective=self.is_selective)
            if self.stored_visits is None
            else self.stored_visits
        )

    def select(self, df: DataFrame, rule: PeriodRule) -> DataFrame:
        """Join rows to the reports that cover their ``plant_name`` and ``started_at``."""
        return join_periods(df, self.reports, rule, is_selective=self.is_selective)

    def tally(
        self,
        df: DataFrame,
        rule: PeriodRule,
        group_columns: Sequence[str],
        sum_columns: Sequence[str],
    ) -> DataFrame:
        """Like ``select``, but pre-aggregate by day-part bucket to reduce join fan-out from overlapping reports."""
        keys = ["plant_name", day_part_bucket().alias("started_at"), *group_columns]
        sums = [F.sum(name).alias(name) for name in sum_columns]
        return self.select(
            df.groupBy(*keys).agg(*sums) if sums else df.select(*keys).distinct(), rule
        )

    def sort(self, df: DataFrame, sort_columns: Sequence[str]) -> OrderedRows:
        """Sort by bucket, report and ``sort_columns``, matching the storage layout to avoid a second sort on write."""
        return OrderedRows.sort(
            with_report_bucket(df), ["shelf", "report_id"], sort_columns
        )

    def number(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Add ``row_no`` within each report, leaving the rows in the same order as ``sort``."""
        return number_rows(with_report_bucket(df), ["shelf", "report_id"], sort_columns)


Scope = SingleReportScope | BatchScope
