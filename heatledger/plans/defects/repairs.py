"""Repair analysis for severe defects: safe operating currents, repair times and unconfirmed repairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_diff,
    desc,
    isnotnull,
    product,
    sqrt,
    struct,
    when,
)

from heatledger.functions.common import first_match
from heatledger.functions.grading import MEDIUM_LOAD_THRESHOLD, grade_name, is_severe
from heatledger.functions.times import truncate_to_day
from heatledger.operators.tracks import (
    TRACK_KEY,
    TRACK_ORDER,
    build_episodes,
    sort_by_track,
    readings,
)
from heatledger.sources.tables import Tables


def safe_currents(spark: SparkSession, source: str) -> DataFrame:
    """Compute the safe operating current, pending repair, for each defect whose latest reading is severe.

    Contact heating scales with the square of the current, so the safe current is the measured current times
    ``sqrt(allowed rise / measured rise)``. The latest reading's step with the lowest safe current is used, with ties
    broken by the smallest id. ``safe_load`` is the safe current as a fraction of that step's rated current. Both are
    null if no step has a positive current, rise and limit.
    """
    current = col("measured_current")
    rise = col("t_observed_excess")
    allowed_rise = col("t_excess")
    safe_current = current * sqrt(allowed_rise / rise)
    safe_load = when(col("nominal_current") > 0, safe_current / col("nominal_current"))
    step_limit = struct(
        safe_current.alias("safe_current"), "step_id", safe_load.alias("safe_load")
    )
    limiting_step = F.min(
        when((current > 0) & (rise > 0) & (allowed_rise > 0), step_limit)
    ).alias("weakest")
    tracks = readings(Tables(spark, source), limiting_step).groupBy(
        *TRACK_KEY, "plant_name"
    )
    latest = tracks.agg(
        F.max(struct(*TRACK_ORDER, "grade", "weakest")).alias("last")
    ).filter(is_severe("last.grade"))
    return latest.select(
        *TRACK_KEY,
        "plant_name",
        "last.started_at",
        grade_name("last.grade").alias("criticality"),
        *[f"last.weakest.{name}" for name in ("step_id", "safe_current", "safe_load")],
    )


def repair_times(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of severe defects still open by elapsed calendar days and initial grade.

    Uses the Kaplan-Meier estimator: an episode that was never cleared is right-censored at its last reading, whereas
    a plain mean would omit the slow repairs. There is one row for each number of ``days`` after which an episode was
    ``cleared`` or ``last_seen_open``, so window partition sizes are bounded by the date range.
    """
    days = date_diff(
        coalesce(truncate_to_day("cleared_at"), truncate_to_day("last_seen")),
        truncate_to_day("first_seen"),
    ).alias("days")
    by_duration = build_episodes(Tables(spark, source)).groupBy(
        grade_name("first_grade").alias("criticality"), days
    )
    counts = by_duration.agg(
        count("cleared_at").alias("cleared"), count("*").alias("ended")
    )

    grade_window = Window.partitionBy("criticality")
    counts = counts.withColumn(
        "at_risk", F.sum("ended").over(grade_window.orderBy(desc("days")))
    )
    open_share = product(1 - col("cleared") / col("at_risk")).over(
        grade_window.orderBy("days")
    )
    last_seen_open = (col("ended") - col("cleared")).alias("last_seen_open")
    return counts.select(
        "criticality",
        "days",
        "at_risk",
        "cleared",
        last_seen_open,
        open_share.alias("open_share"),
    )


def unconfirmed_repairs(spark: SparkSession, source: str) -> DataFrame:
    """List the readings that cleared a severe defect but were unlikely to detect it.

    A step without measurements is graded as developing, so an empty form looks like a repair. ``doubt`` is
    ``not_measured`` if no step of the reading has a thermal margin, and ``low_load`` if all steps with one were below
    the medium load threshold. ``came_back`` indicates whether the next reading was severe, or is null if there is none.
    """
    is_measured = isnotnull("thermal_margin")
    is_loaded = ~(col("load_factor") < MEDIUM_LOAD_THRESHOLD).eqNullSafe(True)
    reason = first_match(
        [
            (~bool_or(is_measured), "not_measured"),
            (~bool_or(is_measured & is_loaded), "low_load"),
        ]
    )
    tracks = sort_by_track(
        readings(Tables(spark, source), reason.alias("doubt")), ["plant_name", "doubt"]
    )
    track_readings = (
        tracks.with_previous("previous", "grade").with_next("next", "grade").rows()
    )
    return track_readings.filter(
        is_severe("previous.grade") & ~is_severe("grade") & isnotnull("doubt")
    ).select(
        *TRACK_KEY,
        *("inspection_id", "plant_name", "started_at", "doubt"),
        grade_name("previous.grade").alias("previous_criticality"),
        is_severe("next.grade").alias("came_back"),
    )
