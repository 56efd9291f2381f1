"""Plant and equipment condition metrics derived from findings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    least,
    lit,
    month,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    when,
    year,
)

from heatledger.functions.common import total
from heatledger.functions.grading import (
    CRITICAL,
    DEVELOPING,
    EMERGENCY,
    grade_name,
    has_grade,
    is_severe,
)
from heatledger.functions.labels import PATH_SEPARATOR
from heatledger.functions.times import truncate_to_day, truncate_to_month
from heatledger.operators.findings import (
    filter_known_start,
    findings,
    inspections,
    is_equipment,
    get_labelled_equipment,
    aggregate_by_inspection,
)
from heatledger.operators.grades import graded_steps
from heatledger.session import ROWS_PER_TASK
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables


def plant_monthly_grades(spark: SparkSession, source: str) -> DataFrame:
    """Count each plant's findings by month and grade, with a trailing twelve-month total of severe ones."""
    monthly = filter_known_start(findings(Tables(spark, source))).groupBy(
        "plant_name", truncate_to_month().alias("month_start")
    )
    monthly = monthly.agg(
        count_if(has_grade(CRITICAL)).alias("critical"),
        count_if(has_grade(EMERGENCY)).alias("emergency"),
        count_if(has_grade(DEVELOPING)).alias("developing"),
        (count_if(is_severe()) / count("*")).alias("severe_share"),
        count_distinct(when(is_severe(), col("equipment_id"))).alias(
            "severe_equipment"
        ),
        F.max("t_over_max_excess").alias("max_excess"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    trailing_window = (
        Window.partitionBy("plant_name").orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly.withColumn(
        "severe_last_12_months",
        F.sum(col("critical") + col("emergency")).over(trailing_window),
    )


def folder_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up equipment, control point and finding counts to every level of the plant, facility and folder hierarchy.

    Equipment is pre-aggregated by its immediate folder, so only the subtotals are exploded to ancestor levels.
    """
    tables = Tables(spark, source)
    count_columns = "equipment_count", "point_count", "findings", "severe_findings"
    sums = [total(name).alias(name) for name in count_columns]
    finding_counts = aggregate_by_inspection(
        graded_steps(tables),
        tables,
        count("*").alias("findings"),
        count_if(is_severe()).alias("severe_findings"),
    )
    finding_counts = (
        finding_counts.join(inspections(tables), "inspection_id")
        .groupBy("equipment_id")
        .agg(*sums[2:])
    )

    hierarchy_columns = ["plant_name", "facility_name", "equipment_path"]
    equipment = (
        get_labelled_equipment(tables)
        .filter(is_equipment())
        .dropna(subset=hierarchy_columns)
    )
    segments = split("equipment_path", PATH_SEPARATOR)
    levels = concat(array("facility_name"), F.slice(segments, 1, size(segments) - 1))
    folder_totals = (
        equipment.join(finding_counts, "equipment_id", "left")
        .withColumns(
            {"equipment_count": lit(1), "point_count": col("total_point_count")}
        )
        .groupBy("plant_name", levels.alias("levels"))
        .agg(*sums)
    )
    node_path = array_join(F.slice("levels", 1, col("depth")), PATH_SEPARATOR)
    return (
        folder_totals.withColumn("depth", explode(sequence(lit(0), size("levels"))))
        .groupBy("plant_name", "depth", node_path.alias("node_path"))
        .agg(*sums)
    )


def equipment_current_state(
    spark: SparkSession, source: str, *, today: date, allowed_gap_days: int = 365
) -> DataFrame:
    """Return the latest inspection result for each piece of equipment, and whether the next inspection is overdue."""
    tables = Tables(spark, source)
    sort_key = struct(col("started_at").alias("last_started_at"), "inspection_id")
    latest = (
        filter_known_start(inspections(tables))
        .groupBy("equipment_id")
        .agg(F.max(sort_key).alias("latest"))
    )
    finding_stats = aggregate_by_inspection(
        graded_steps(tables),
        tables,
        grade_name(F.min("criticality_numeric")).alias("worst_criticality"),
        count_if(is_severe()).alias("severe_findings"),
    )
    latest = latest.select("equipment_id", "latest.*").join(
        finding_stats, "inspection_id", "left"
    )
    days_since = datediff(lit(today), truncate_to_day("last_started_at"))
    equipment = get_labelled_equipment(tables).filter(is_equipment())
    return equipment.join(latest, "equipment_id", "left").select(
        "equipment_id",
        "plant_name",
        col("inspection_id").alias("last_inspection_id"),
        "last_started_at",
        days_since.alias("days_since"),
        coalesce(days_since > allowed_gap_days, lit(True)).alias("is_overdue"),
        "worst_criticality",
        coalesce("severe_findings", lit(0)).alias("severe_findings"),
    )


def worst_findings(spark: SparkSession, source: str, *, top: int = 10) -> DataFrame:
    """Return the ``top`` worst severe findings per plant, ranked separately for motors and panels.

    Spark applies the rank limit in each task before the shuffle, so few rows are shuffled even for a large plant.
    """
    rank_window = Window.partitionBy("plant_name", "is_panel").orderBy(
        "criticality_numeric", F.round("t_over_max_excess", 6).desc(), "step_id"
    )
    ranked = (
        findings(Tables(spark, source))
        .filter(is_severe())
        .withColumn("rank_no", row_number().over(rank_window))
    )
    return ranked.filter(col("rank_no") <= top).select(
        "step_id",
        "plant_name",
        "is_panel",
        "rank_no",
        "criticality",
        "t_over_max_excess",
        "full_equipment_name",
        "unit_name",
        "started_at",
    )


def review_sample(
    spark: SparkSession, source: str, *, per_stratum: int = 5
) -> DataFrame:
    """Return a deterministic sample of findings, stratified by plant and grade, for a second engineer to review.

    Rows are ranked by the SHA-256 hash of the step id, so the sample does not depend on row order or partitioning.
    ``weight`` is the number of findings that each sampled row represents.
    """
    stratum = struct("plant_name", "criticality").alias("stratum")
    population = materialize(
        findings(Tables(spark, source)).select("plant_name", "criticality", "step_id")
    )
    stratified = population.select("step_id", stratum)
    # Each task sorts a bounded partition and shuffles only its top rows per stratum. A large stratum spans partitions.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, population.count() // ROWS_PER_TASK + 2
    )
    partitioned = population.repartitionByRange(
        num_partitions, *population.columns
    ).select("step_id", stratum)
    hash_window = Window.partitionBy("stratum").orderBy(
        sha2(col("step_id").cast("string"), 256)
    )
    sample = partitioned.withColumn("draw_no", row_number().over(hash_window)).filter(
        col("draw_no") <= per_stratum
    )
    stratum_sizes = stratified.groupBy("stratum").agg(
        count("step_id").alias("stratum_size")
    )
    weight = (col("stratum_size") / least("stratum_size", lit(per_stratum))).alias(
        "weight"
    )
    return sample.join(stratum_sizes, "stratum").select(
        "step_id", "stratum.*", "draw_no", "stratum_size", weight
    )
