"""Referential integrity checks: orphaned foreign keys and the protocol rows dropped because of them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from heatledger.functions.common import first_match, total
from heatledger.functions.grading import is_severe
from heatledger.functions.labels import normalise_name
from heatledger.operators.findings import findings, inspections, get_labelled_equipment
from heatledger.operators.joins import find_orphan_keys
from heatledger.operators.requests import get_selectable_plants
from heatledger.sources.tables import Tables

# Join keys that the reports depend on, as foreign key column -> referenced column.
FOREIGN_KEYS = {
    "inspection.equipment_id": "equipment.id",
    "inspection.inspector_id": "inspector.id",
    "inspection_step.inspection_id": "inspection.id",
    "inspection_step.defect_id": "equipment_defect.id",
    "inspection_step.defect_type_id": "defect_type.id",
    "inspection_step.sticker_type_id": "sticker_type.id",
    "inspection_image_link.inspection_step_id": "inspection_step.id",
    "inspection_image_link.image_id": "inspection_image.id",
    "equipment.plant_name": "plant.name",
}

# Flags required for a step to be printed, in check order. The first missing flag determines the outcome.
DROP_REASONS = {
    "has_inspection": "no_inspection",
    "has_equipment": "no_equipment",
    "has_defect": "no_defect",
    "has_defect_type": "no_defect_type",
    "has_start": "no_start",
    "is_listed": "plant_not_listed",
    "has_sticker_type": "pdf_only",
}


def reference_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Count the null and orphaned values of every foreign key that the reports depend on.

    Rows are pre-aggregated by key, so hot keys cannot skew the joins.
    """
    tables = Tables(spark, source)

    def select_keys(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return tables[table].select(col(column).alias("key"))

    def check_foreign_key(foreign_key: str, referenced_key: str) -> DataFrame:
        key_counts = (
            select_keys(foreign_key).groupBy("key").agg(count("*").alias("uses"))
        )
        is_orphan = isnotnull("key") & isnull("exists")
        return _with_match_flag(
            key_counts, select_keys(referenced_key).distinct(), "key", "exists"
        ).select(
            lit(foreign_key).alias("reference_name"),
            total("uses").alias("row_count"),
            total(when(isnull("key"), col("uses"))).alias("null_rows"),
            total(when(is_orphan, col("uses"))).alias("dangling_rows"),
            count_if(is_orphan).alias("dangling_values"),
        )

    return reduce(
        DataFrame.union, [check_foreign_key(*pair) for pair in FOREIGN_KEYS.items()]
    )


def protocol_row_losses(spark: SparkSession, source: str) -> DataFrame:
    """Count each plant's steps by the first reason that excludes them from one or both protocol editions."""
    tables = Tables(spark, source)
    steps = tables["inspection_step"]
    orphan_keys = find_orphan_keys(steps, "defect_id", tables["equipment_defect"])
    has_defect = when(isnotnull("defect_id") & isnull("is_unknown"), True)
    steps = _with_match_flag(steps, orphan_keys, "defect_id", "is_unknown").withColumn(
        "has_defect", has_defect
    )
    type_lookups = {
        "has_defect_type": ("defect_type", "defect_type_id"),
        "has_sticker_type": ("sticker_type", "sticker_type_id"),
    }
    for flag, (table, key) in type_lookups.items():
        steps = _with_match_flag(
            steps, tables[table].select(col("id").alias(key)), key, flag
        )
    flags = ["has_defect", *type_lookups]
    counts = steps.groupBy("inspection_id", *flags).agg(count("*").alias("step_count"))

    inspection_details = _with_match_flag(
        inspections(tables),
        get_labelled_equipment(tables),
        "equipment_id",
        "has_equipment",
    )
    inspection_details = inspection_details.withColumn(
        "has_start", when(isnotnull("started_at"), True)
    )
    step_count = F.sum("step_count").alias("step_count")
    plant_counts = (
        _with_match_flag(counts, inspection_details, "inspection_id", "has_inspection")
        .groupBy("plant_name", "has_inspection", "has_equipment", "has_start", *flags)
        .agg(step_count)
    )
    selectable_plants = (
        get_selectable_plants(tables).select(col("name").alias("plant_name")).distinct()
    )
    outcome = first_match(
        (isnull(flag), reason) for flag, reason in DROP_REASONS.items()
    ).otherwise("both_editions")
    flagged_counts = _with_match_flag(
        plant_counts, selectable_plants, "plant_name", "is_listed"
    )
    return flagged_counts.groupBy("plant_name", outcome.alias("outcome")).agg(
        step_count
    )


def misspelled_plants(spark: SparkSession, source: str) -> DataFrame:
    """Find plant names in the equipment table that differ from a selectable plant only by case or whitespace.

    Protocols match on the exact name, so findings on such equipment are never printed. Each row has the suggested
    correction (the first in sort order if several match) and the counts of affected equipment and severe findings.
    """
    tables = Tables(spark, source)
    selectable_plants = get_selectable_plants(tables).select(
        col("name").alias("plant_name")
    )
    normalised_name = normalise_name("plant_name").alias("spelling")
    canonical_names = selectable_plants.groupBy(normalised_name).agg(
        F.min("plant_name").alias("intended_name")
    )
    misspelled = (
        get_labelled_equipment(tables)
        .groupBy("plant_name", normalised_name)
        .agg(count("*").alias("equipment_count"))
        .join(selectable_plants, "plant_name", "left_anti")
        .join(canonical_names, "spelling")
    )
    severe_counts = (
        findings(tables)
        .filter(is_severe())
        .groupBy("plant_name")
        .agg(count("*").alias("severe_findings"))
    )
    affected_plants = misspelled.join(severe_counts, "plant_name", "left").fillna(
        0, ["severe_findings"]
    )
    return affected_plants.select(
        "plant_name", "intended_name", "equipment_count", "severe_findings"
    )


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag: str
) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``join_key``; ``flag`` is true on a match, otherwise null."""
    return df.join(lookup_df.withColumn(flag, lit(True)), join_key, "left")
