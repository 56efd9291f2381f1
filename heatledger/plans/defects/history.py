"""Defect history jobs: grade transitions, severe episodes, repair backlog and heating trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    regr_slope,
    struct,
    try_element_at,
    unix_date,
    when,
)

from heatledger.functions.grading import (
    CRITICAL,
    EMERGENCY,
    MEDIUM_LOAD_THRESHOLD,
    grade_name,
)
from heatledger.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_day,
    truncate_to_month,
    list_month_starts,
    seconds_between,
)
from heatledger.operators.findings import filter_known_start, inspections, visits
from heatledger.operators.grades import graded_steps, get_steps_with_load_metrics
from heatledger.operators.tracks import (
    TRACK_KEY,
    build_episodes,
    sort_by_track,
    latest_reading,
    readings,
)
from heatledger.sources.tables import Tables

DAYS_PER_YEAR = 365.25
ZERO_TOLERANCE = 1e-9


def defect_histories(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per registered defect: when and how often it was seen, and its first, last and worst grade.

    The defect table is joined after aggregation to avoid skew from the catch-all defect.
    """
    tables = Tables(spark, source)
    observations = graded_steps(tables).groupBy("defect_id", "inspection_id")
    observations = observations.agg(
        count("*").alias("findings"),
        F.min("criticality_numeric").alias("grade"),
        F.max("t_over_max_excess").alias("excess"),
    )
    first = F.min(struct("started_at", "grade"))
    last = F.max(struct("started_at", (-col("grade")).alias("severity")))
    histories = observations.join(
        filter_known_start(visits(tables)), "inspection_id"
    ).groupBy("defect_id")
    histories = histories.agg(
        F.sum("findings").alias("findings"),
        count("*").alias("inspections"),
        first.started_at.alias("first_seen"),
        grade_name(first.grade).alias("first_criticality"),
        last.started_at.alias("last_seen"),
        grade_name(-last.severity).alias("last_criticality"),
        grade_name(F.min("grade")).alias("worst_criticality"),
        F.max("excess").alias("max_excess"),
    )
    defects = tables["equipment_defect"].select(col("id").alias("defect_id"))
    return defects.join(histories, "defect_id", "left").fillna(
        0, ["findings", "inspections"]
    )


def grade_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, share and mean duration of grade transitions between consecutive visits."""
    tracks = sort_by_track(readings(Tables(spark, source)), ["is_panel"])
    reading_pairs = (
        tracks.with_previous("previous", "grade", "started_at")
        .rows()
        .filter(isnotnull("previous"))
    )
    seconds = seconds_between(col("previous.started_at"), col("started_at"))
    transition_stats = reading_pairs.groupBy(
        "is_panel",
        grade_name("previous.grade").alias("from_criticality"),
        grade_name("grade").alias("to_criticality"),
    ).agg(
        count("*").alias("transitions"), F.sum(seconds).cast("double").alias("seconds")
    )
    transitions = col("transitions")
    from_grade_total = F.sum(transitions).over(
        Window.partitionBy("is_panel", "from_criticality")
    )
    metrics = {
        "share": transitions / from_grade_total,
        "mean_days": col("seconds") / transitions / SECONDS_PER_DAY,
    }
    return transition_stats.withColumns(metrics).drop("seconds")


def severe_episodes(spark: SparkSession, source: str) -> DataFrame:
    """List the continuous periods in which a defect stayed critical or emergency, and when each was cleared."""
    worst_criticality = grade_name("worst_grade").alias("worst_criticality")
    episode_columns = (
        "episode_no",
        "first_seen",
        "last_seen",
        "readings",
        worst_criticality,
        "cleared_at",
    )
    return build_episodes(Tables(spark, source)).select(*TRACK_KEY, *episode_columns)


def repair_backlog(
    spark: SparkSession, source: str, *, first_month: date, last_month: date
) -> DataFrame:
    """Count, per plant and month, the defects awaiting repair as of their latest reading.

    A track's grade carries forward through months without a visit. Instead of forward-filling every track, the job
    computes monthly count deltas and takes their running total per plant.
    """
    months = list_month_starts(first_month, last_month)
    plant_readings = readings(Tables(spark, source)).filter(isnotnull("plant_name"))
    states = plant_readings.groupBy(
        "plant_name",
        *TRACK_KEY,
        greatest(truncate_to_month(), lit(months[0])).alias("month_start")
    )
    states = states.agg(latest_reading().grade.alias("grade"))
    states = states.withColumn(
        "before",
        lag("grade").over(Window.partitionBy(*TRACK_KEY).orderBy("month_start")),
    )

    current = _backlog_counts(col("grade"))
    previous = _backlog_counts(col("before"))
    delta = struct(
        *[F.sum(current[name] - previous[name]).alias(name) for name in current]
    )
    deltas = states.groupBy("plant_name", "month_start").agg(delta.alias("change"))
    deltas_by_month = map_from_entries(collect_list(struct("month_start", "change")))
    plants = deltas.groupBy("plant_name").agg(deltas_by_month.alias("changes"))
    plant_months = plants.withColumn("month_start", explode(lit(months)))

    month_delta = try_element_at("changes", "month_start")
    running_window = Window.partitionBy("plant_name").orderBy("month_start")
    totals = [
        F.sum(coalesce(month_delta[name], lit(0))).over(running_window).alias(name)
        for name in current
    ]
    return plant_months.select("plant_name", "month_start", *totals)


def _backlog_counts(grade: Column) -> dict[str, Column]:
    """Return a 0/1 indicator for each backlog count. A null grade contributes 0 to all of them."""
    conditions = {
        "known_tracks": grade.isNotNull(),
        "open_critical": grade.eqNullSafe(CRITICAL),
        "open_emergency": grade.eqNullSafe(EMERGENCY),
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}


def heating_trends(
    spark: SparkSession, source: str, *, fewest_days: int = 3
) -> DataFrame:
    """Fit a linear trend to each track's full-load temperature rise, to plan repairs before it reaches its limit.

    Low-load readings are excluded because extrapolating them to full load mostly amplifies noise.
    """
    tables = Tables(spark, source)
    full_load_rise = col("t_observed_excess_100")
    steps = get_steps_with_load_metrics(tables).filter(
        (col("load_factor") >= MEDIUM_LOAD_THRESHOLD) & full_load_rise.isNotNull()
    )
    points = steps.join(filter_known_start(inspections(tables)), "inspection_id")
    points = points.filter(
        isnotnull("defect_id") & isnotnull("equipment_id")
    ).withColumn("day", truncate_to_day())
    trends = points.groupBy(*TRACK_KEY).agg(
        count("*").alias("points"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        _snap_to_zero(avg(full_load_rise)).alias("mean_excess"),
        _snap_to_zero(
            regr_slope(full_load_rise, unix_date("day")) * DAYS_PER_YEAR
        ).alias("slope_per_year"),
        count_distinct("day").alias("days"),
    )
    return trends.filter(col("days") >= fewest_days).drop("days")


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
