"""Audit protocols for late-arriving data and grade changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    last,
    lit,
    struct,
    when,
)

from heatledger.functions.common import first_match
from heatledger.functions.grading import (
    CRITICAL,
    grade_name,
    has_grade,
    is_reported_grade,
)
from heatledger.functions.times import PeriodRule, truncate_to_day
from heatledger.operators import protocol
from heatledger.operators.findings import filter_known_start, findings
from heatledger.operators.requests import get_accepted_requests
from heatledger.operators.scopes import BatchScope
from heatledger.operators.tracks import TRACK_KEY, TRACK_ORDER
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables


def stale_reports(spark: SparkSession, source: str) -> DataFrame:
    """Find protocols that need to be reissued because some of their rows arrived after the request.

    A row's arrival time is the later of its step and inspection sync timestamps.
    """
    tables = Tables(spark, source)
    sync_columns = ["step_synced_at", "inspection_synced_at"]
    arrived_at = greatest(*sync_columns)
    is_late = arrived_at > col("requested_at")
    return (
        protocol.build_numbered_defect_rows(
            tables,
            BatchScope(get_accepted_requests(tables)),
            [*sync_columns, "requested_at"],
        )
        .groupBy("report_id")
        .agg(
            count("*").alias("data_rows"),
            count_if(is_late).alias("late_rows"),
            count_if(is_late & has_grade(CRITICAL)).alias("late_critical_rows"),
            F.max(arrived_at).alias("last_arrival"),
            F.min(when(is_late, col("row_no"))).alias("first_changed_row_no"),
        )
        .filter(col("late_rows") > 0)
    )


def report_defect_changes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each protocol row as new, worse, same or better against its track's last reading before the period."""
    tables = Tables(spark, source)
    findings_df = filter_known_start(findings(tables))
    findings_df = materialize(
        findings_df.select(
            "step_id", *TRACK_KEY, *TRACK_ORDER, "plant_name", "criticality_numeric"
        )
    )
    defect_rows = (
        BatchScope(get_accepted_requests(tables))
        .select(findings_df, PeriodRule.DEFECT_TABLE)
        .filter(is_reported_grade())
    )
    defect_rows = materialize(
        defect_rows.select(
            "report_id", "step_id", *TRACK_KEY, "period_start", "criticality_numeric"
        )
    )

    grade = col("criticality_numeric")
    previous_grade = col("previous_grade")
    trend = first_match(
        [
            (previous_grade.isNull(), "new"),
            (grade < previous_grade, "worse"),
            (grade > previous_grade, "better"),
        ]
    )
    return defect_rows.join(
        _get_prior_readings(defect_rows, findings_df), [*TRACK_KEY, "period_start"]
    ).select(
        "report_id",
        "step_id",
        "defect_id",
        grade_name().alias("criticality"),
        "previous_started_at",
        grade_name(previous_grade).alias("previous_criticality"),
        trend.otherwise("same").alias("trend"),
    )


def _get_prior_readings(defect_rows: DataFrame, findings_df: DataFrame) -> DataFrame:
    """For each track and ``period_start`` in ``defect_rows``, return the latest reading before that date.

    The as-of lookup keys and findings are aggregated to one row per track and day, keeping window partitions small.
    """
    severity = (-col("criticality_numeric")).alias("severity")
    readings = findings_df.select(
        *TRACK_KEY,
        truncate_to_day().alias("day"),
        struct(*TRACK_ORDER, severity).alias("reading"),
    )
    lookup_keys = defect_rows.select(
        *TRACK_KEY, col("period_start").alias("day"), lit(True).alias("is_asked")
    )
    daily = readings.unionByName(lookup_keys, allowMissingColumns=True).groupBy(
        *TRACK_KEY, "day"
    )
    daily = daily.agg(
        F.max("reading").alias("reading"), F.max("is_asked").alias("is_asked")
    )
    prior_days_window = (
        Window.partitionBy(*TRACK_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_readings = daily.withColumn(
        "previous", last("reading", ignorenulls=True).over(prior_days_window)
    ).filter("is_asked")
    return prior_readings.select(
        *TRACK_KEY,
        col("day").alias("period_start"),
        col("previous.started_at").alias("previous_started_at"),
        (-col("previous.severity")).alias("previous_grade"),
    )
