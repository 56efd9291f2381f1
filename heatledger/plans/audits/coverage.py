"""Audit the requested report periods for coverage, gaps and overlaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from heatledger.functions.common import total
from heatledger.functions.grading import is_reported_grade, is_severe
from heatledger.functions.times import (
    PeriodRule,
    truncate_to_day,
    day_part_bucket,
    start_of_day,
)
from heatledger.operators.findings import (
    findings,
    is_equipment,
    get_labelled_equipment,
    visits,
)
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.operators.periods import join_periods
from heatledger.operators.requests import validate_requests, get_accepted_requests
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

PERIOD_KEY = ["plant_name", "period_start", "period_end"]


def period_rule_gap(spark: SparkSession, source: str) -> DataFrame:
    """Count the inspections included in each report's defect table but excluded from its summary and inspection days."""
    tables = Tables(spark, source)
    reports = get_accepted_requests(tables).select("report_id", *PERIOD_KEY)
    started_at = col("started_at")
    period_end = col("period_end")
    summary_cutoff = start_of_day(PeriodRule.SUMMARY.closing_day(period_end))
    table_cutoff = start_of_day(PeriodRule.DEFECT_TABLE.closing_day(period_end))
    conditions = {
        "summary_inspections": started_at <= summary_cutoff,
        "protocol_inspections": started_at <= table_cutoff,
        "missed_last_day": (started_at > summary_cutoff) & (started_at < table_cutoff),
        "after_period": started_at == table_cutoff,
    }
    sums = [
        F.sum(when(condition, col("inspections"))).alias(name)
        for name, condition in conditions.items()
    ]
    counts = _count_covered_inspections(tables, reports).groupBy("report_id").agg(*sums)
    return (
        reports.select("report_id")
        .join(counts, "report_id", "left")
        .fillna(0, list(conditions))
    )


def expired_camera_reports(spark: SparkSession, source: str) -> DataFrame:
    """Find protocols that include inspections performed after the camera's certificate expired."""
    tables = Tables(spark, source)
    expiry_column = "thermal_device_certificate_valid_until"
    reports = validate_requests(tables).filter("accepted")
    reports = reports.select(
        "report_id",
        *[f"typed.{name}" for name in PERIOD_KEY],
        col(f"typed.{expiry_column}").alias("valid_until"),
        nullif(expiry_column, lit("")).isNull().alias("uses_default"),
    )
    is_expired = truncate_to_day() > col("valid_until")
    return (
        _count_covered_inspections(tables, reports)
        .groupBy("report_id", "valid_until", "uses_default")
        .agg(
            F.sum("inspections").alias("inspections"),
            F.sum(when(is_expired, col("inspections"))).alias("uncovered"),
            F.min(when(is_expired, truncate_to_day())).alias("first_uncovered_day"),
        )
        .filter(col("uncovered") > 0)
    )


def _count_covered_inspections(tables: Tables, reports: DataFrame) -> DataFrame:
    """Count ``inspections`` per day-part bucket within each report's defect table period."""
    counts = (
        visits(tables)
        .groupBy("plant_name", day_part_bucket().alias("started_at"))
        .count()
    )
    return join_periods(
        counts.withColumnRenamed("count", "inspections"),
        reports,
        PeriodRule.DEFECT_TABLE,
    )


def report_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of each facility's distinct equipment inspected during each protocol's period."""
    tables = Tables(spark, source)
    reports = get_accepted_requests(tables).select("report_id", *PERIOD_KEY)
    inventory = (
        get_labelled_equipment(tables)
        .filter(is_equipment())
        .groupBy("plant_name", "facility_name")
    )
    inventory = inventory.agg(
        count("*").alias("equipment_count"),
        F.sum("total_point_count").alias("point_count"),
    )
    inspected = (
        join_periods(
            visits(tables).filter(is_equipment()), reports, PeriodRule.DEFECT_TABLE
        )
        .groupBy("report_id", "facility_name", "equipment_id")
        .agg(
            lit(1).alias("inspected_count"),
            (count("*") > 1).cast("int").alias("rechecked_count"),
            F.max("total_point_count").alias("inspected_points"),
        )
    )
    count_columns = (
        "equipment_count",
        "inspected_count",
        "rechecked_count",
        "point_count",
        "inspected_points",
    )
    return (
        reports.join(inventory, "plant_name")
        .unionByName(inspected, allowMissingColumns=True)
        .groupBy("report_id", "facility_name")
        .agg(*[total(name).alias(name) for name in count_columns])
        .withColumn("coverage", col("inspected_count") / col("equipment_count"))
    )


def unreported_severe_steps(spark: SparkSession, source: str) -> DataFrame:
    """Return the critical and emergency findings not covered by any requested protocol."""
    tables = Tables(spark, source)
    # Only the longest period per start date affects coverage, so keep at most one period per plant and day.
    periods = get_accepted_requests(tables).groupBy("plant_name", "period_start")
    periods = periods.agg(F.max("period_end").alias("period_end"))
    unreported = join_periods(
        findings(tables).filter(is_severe()),
        periods,
        PeriodRule.DEFECT_TABLE,
        "left_anti",
    )
    return unreported.select(
        "step_id",
        "plant_name",
        "equipment_id",
        "started_at",
        "criticality",
        "t_over_max_excess",
    )


def overlapping_reports(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of protocols for the same plant that overlap by at least a day, and count their shared rows.

    Shared rows are those that fall in the overlapping period and pass the stricter of the two grade filters.
    They are counted from daily aggregates, once per distinct overlap and grade filter.
    """
    tables = Tables(spark, source)
    overlap_key = [*PERIOD_KEY, "include_developing"]
    reports = materialize(
        get_accepted_requests(tables).select(
            "report_id", "protocol_number", *overlap_key
        )
    )
    pairs = materialize(_find_overlapping_pairs(reports))
    daily_counts = (
        findings(tables)
        .groupBy(
            "plant_name", day_part_bucket().alias("started_at"), "criticality_numeric"
        )
        .count()
    )
    shared_counts = (
        join_periods(
            daily_counts, pairs.select(*overlap_key).distinct(), PeriodRule.DEFECT_TABLE
        )
        .filter(is_reported_grade())
        .groupBy(*overlap_key)
        .agg(F.sum("count").alias("shared_steps"))
    )
    return pairs.join(as_skew_join_lookup(shared_counts), overlap_key, "left").select(
        "report_id",
        "other_report_id",
        "plant_name",
        (datediff("period_end", "period_start") + 1).alias("overlap_days"),
        "same_number",
        coalesce("shared_steps", lit(0)).alias("shared_steps"),
    )


def _find_overlapping_pairs(reports: DataFrame) -> DataFrame:
    """Return pairs of overlapping reports with the intersection of their periods.

    Two periods overlap if and only if one starts within the other, so a range join on the start date finds
    every pair without comparing reports that are far apart in time.
    """
    reports = reports.filter(col("period_start") <= col("period_end"))
    details = struct(
        "period_start",
        "report_id",
        "period_end",
        "protocol_number",
        "include_developing",
    )
    period_starts = reports.select(
        "plant_name",
        start_of_day(col("period_start")).alias("started_at"),
        details.alias("later"),
    )
    periods = reports.select(*PERIOD_KEY, details.alias("earlier"))
    earlier, later = col("earlier"), col("later")
    pairs = join_periods(period_starts, periods, PeriodRule.SUMMARY).filter(
        earlier < later
    )
    return pairs.select(
        least(earlier.report_id, later.report_id).alias("report_id"),
        greatest(earlier.report_id, later.report_id).alias("other_report_id"),
        "plant_name",
        later.period_start.alias("period_start"),
        least(earlier.period_end, later.period_end).alias("period_end"),
        (earlier.include_developing & later.include_developing).alias(
            "include_developing"
        ),
        (earlier.protocol_number == later.protocol_number).alias("same_number"),
    )
