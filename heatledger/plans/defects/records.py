"""Deduplication of defect records registered more than once for the same unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lower, regexp_replace

from heatledger.operators.components import connected_components
from heatledger.operators.findings import inspections
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

UNIT_KEY = ["equipment_id", "defect_type_id", "unit"]


def defect_record_merge(spark: SparkSession, source: str) -> DataFrame:
    """Map defect records that share a unit, directly or transitively, to the smallest id in their group.

    A unit is identified by equipment, defect type and unit name, ignoring case and whitespace. A step links its
    record to a unit only if it was measured on the equipment that the record is registered on, which excludes
    the catch-all record. Each output row includes its group's counts of records, units and linking steps.
    """
    tables = Tables(spark, source)
    unit = regexp_replace(lower("unit_name"), r"\p{IsWhite_Space}+", "")
    steps = tables["inspection_step"].select(
        "inspection_id", "defect_id", "defect_type_id", unit.alias("unit")
    )
    valid_steps = (
        steps.dropna()
        .filter(col("unit") != "")
        .join(inspections(tables), "inspection_id")
    )
    records = tables["equipment_defect"].withColumnRenamed("id", "defect_id")
    links = valid_steps.groupBy(*UNIT_KEY, "defect_id").agg(count("*").alias("steps"))
    links = materialize(links.join(records, ["defect_id", "equipment_id"]))

    # Linking each record to its unit's smallest defect id connects the group without generating all pairs.
    units = materialize(
        links.groupBy(*UNIT_KEY).agg(
            F.min("defect_id").alias("first_id"), F.sum("steps").alias("steps")
        )
    )
    members = connected_components(
        links.join(units, UNIT_KEY).select("defect_id", "first_id")
    )
    members = members.toDF("defect_id", "merged_defect_id")
    group_stats = members.join(
        units, col("defect_id") == col("first_id"), "left"
    ).groupBy("merged_defect_id")
    group_stats = group_stats.agg(
        F.max("equipment_id").alias("equipment_id"),
        count_distinct("defect_id").alias("group_records"),
        count("unit").alias("group_units"),
        F.sum("steps").alias("group_steps"),
    )
    merged = members.join(materialize(group_stats), "merged_defect_id")
    return merged.select(
        "defect_id",
        "equipment_id",
        "merged_defect_id",
        "group_records",
        "group_units",
        "group_steps",
    )
