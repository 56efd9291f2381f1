"""Date and time helpers for timezone-naive timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, expr, lit, trunc, when

SECONDS_PER_DAY = 86_400


class PeriodRule(Enum):
    """The inclusive cutoff of a reporting period, as an offset in days from 00:00 on its end date.

    The defect table covers the entire end date, up to and including the following midnight. The summary and
    the list of days cut off at 00:00 on the end date. Issued protocols depend on both rules, so both are
    kept; the ``period_rule_gap`` job reports what falls between the two cutoffs.
    """

    SUMMARY = 0
    DEFECT_TABLE = 1

    def closing_day(self, period_end: Column) -> Column:
        return date_add(period_end, self.value)

    def covers(
        self, timestamp: Column, period_start: Column, period_end: Column
    ) -> Column:
        return timestamp.between(
            start_of_day(period_start), start_of_day(self.closing_day(period_end))
        )


def now_as_text() -> str:
    """Return the current UTC time in ISO 8601 format, for use as a report's generation timestamp."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def truncate_to_day(timestamp_col: str = "started_at") -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str = "started_at") -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def list_month_starts(start_date: date, end_date: date) -> list[date]:
    """List the first day of each month from the month of ``start_date`` through that of ``end_date``."""
    if end_date < start_date:
        raise ValueError(f"{end_date} lies before {start_date}")
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def day_part_bucket(timestamp_col: str = "started_at") -> Column:
    """Bucket a timestamp to noon of its day, leaving exact midnights unchanged.

    Periods start and end at midnight, so all timestamps in a bucket belong to the same periods. Pre-aggregating
    by bucket reduces any table to at most two rows per plant and day before it is joined to the periods.
    """
    midnight = start_of_day(truncate_to_day(timestamp_col))
    return when(col(timestamp_col) == midnight, midnight).otherwise(
        midnight + expr("INTERVAL 12 HOURS")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return (end - start).cast("decimal(18, 6)")
