"""Inspection activity by plant, campaign and inspector."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lag,
    lit,
    when,
)

from heatledger.functions.common import total
from heatledger.functions.formatting import iso_date, iso_datetime, whole_number
from heatledger.functions.grading import is_severe
from heatledger.functions.times import truncate_to_day, truncate_to_month
from heatledger.operators.findings import (
    filter_known_start,
    inspections,
    is_equipment,
    get_labelled_equipment,
    aggregate_by_inspection,
    visits,
)
from heatledger.operators.grades import graded_steps
from heatledger.operators.requests import get_selectable_plants
from heatledger.sources.tables import Tables


def plant_activity_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return each selectable plant's inspection count, point count and date range, formatted for display."""
    tables = Tables(spark, source)
    activity = visits(tables).groupBy("plant_name")
    activity = activity.agg(
        F.count("*").alias("inspections"),
        F.sum(when(is_equipment(), col("total_point_count"))).alias("points"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )
    plants = (
        get_selectable_plants(tables)
        .select(col("name").alias("plant_name"))
        .dropna()
        .distinct()
    )
    overview = plants.join(activity, "plant_name", "left").fillna(
        0, ["inspections", "points"]
    )
    return overview.select(
        "plant_name",
        whole_number(col("inspections")).alias("inspections_text"),
        whole_number(col("points")).alias("points_text"),
        iso_date(col("first_start")).alias("first_day_text"),
        iso_datetime(col("last_start")).alias("last_start_text"),
    )


def inspection_campaigns(
    spark: SparkSession, source: str, *, longest_gap_days: int = 3
) -> DataFrame:
    """Sessionize each plant's inspections into campaigns, the natural reporting periods for its protocols.

    Gaps are detected over a plant's distinct days, so window partition sizes are bounded by the date range.
    """
    plant_visits = (
        filter_known_start(visits(Tables(spark, source)))
        .filter(isnotnull("plant_name"))
        .withColumn("day", truncate_to_day())
    )
    plant_window = Window.partitionBy("plant_name").orderBy("day")
    exceeds_max_gap = datediff("day", lag("day").over(plant_window)) > longest_gap_days
    days = (
        plant_visits.select("plant_name", "day")
        .distinct()
        .withColumn("is_break", exceeds_max_gap)
    )
    days = days.withColumn("campaign_no", count_if("is_break").over(plant_window) + 1)
    return (
        plant_visits.join(days, ["plant_name", "day"])
        .groupBy("plant_name", "campaign_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count_distinct("day").alias("active_days"),
            F.count("*").alias("inspections"),
            count_distinct("equipment_id").alias("equipment_count"),
            count_distinct("inspector_id").alias("inspector_count"),
        )
    )


def inspector_workload(spark: SparkSession, source: str) -> DataFrame:
    """Count each inspector's work days, plants, inspections, measurements and severe findings per month."""
    tables = Tables(spark, source)
    step_counts = (
        tables["inspection_step"]
        .groupBy("inspection_id")
        .agg(F.count("*").alias("steps"))
    )
    severe_counts = aggregate_by_inspection(
        graded_steps(tables).filter(is_severe()), tables, F.count("*").alias("severe")
    )
    equipment = get_labelled_equipment(tables).withColumn("has_equipment", lit(True))
    by_inspector_month = (
        filter_known_start(inspections(tables))
        .join(step_counts, "inspection_id", "left")
        .join(severe_counts, "inspection_id", "left")
        .join(equipment, "equipment_id", "left")
        .groupBy("inspector_id", truncate_to_month().alias("month_start"))
    )
    counts = {
        "inspections": F.count("*"),
        "work_days": count_distinct(truncate_to_day()),
        "plant_count": count_distinct("plant_name"),
        "step_count": total("steps"),
        "severe_findings": total(when(col("has_equipment"), col("severe"))),
    }
    workload = by_inspector_month.agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    inspectors = tables["inspector"].withColumnRenamed("id", "inspector_id")
    return workload.join(inspectors, "inspector_id", "left").select(
        "inspector_id", "month_start", "full_name", *counts
    )
