"""Enrich graded steps with their inspection, equipment and plant.

A *visit* is an inspection whose equipment exists. A *finding* is a graded step of a visit that references a
registered defect. Only findings are printed in protocols.

Every table here grows with the fleet, so no join uses a broadcast hint. Spark broadcasts a narrow side when it
is small enough, and otherwise splits the skewed partitions of hot keys such as the catch-all defect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from heatledger.functions import labels
from heatledger.operators.grades import graded_steps
from heatledger.operators.joins import find_orphan_keys, never_broadcast
from heatledger.sources.tables import Tables


def get_labelled_equipment(tables: Tables) -> DataFrame:
    """Return the equipment table, keyed by ``equipment_id``, with the display names used in protocols."""
    label_cols = {
        "full_equipment_name": labels.full_equipment_name(),
        "full_folder_name": labels.folder_name(),
        "is_panel": labels.equipment_kind(),
    }
    return (
        tables["equipment"]
        .withColumnRenamed("id", "equipment_id")
        .withColumns(label_cols)
    )


def is_equipment() -> Column:
    """Return true for actual equipment, false for rooms and folders, and null where ``is_container`` is null."""
    return ~col("is_container")


def inspections(tables: Tables) -> DataFrame:
    """Return all inspections, keyed by ``inspection_id``."""
    renames = {"id": "inspection_id", "synced_at": "inspection_synced_at"}
    return tables["inspection"].withColumnsRenamed(renames)


def visits(tables: Tables, *, is_selective: bool = False) -> DataFrame:
    """Join inspections to their equipment.

    Equipment names compress so well that Spark would underestimate their size and broadcast half a gigabyte of them.
    Broadcasting is allowed only with ``is_selective``, which is meant for a single plant or delivery.
    """
    equipment = get_labelled_equipment(tables)
    return inspections(tables).join(
        equipment if is_selective else never_broadcast(equipment), "equipment_id"
    )


def filter_known_start(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null inspection start time."""
    return df.filter(isnotnull("started_at"))


def filter_registered_defects(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep rows whose ``defect_id`` exists in ``equipment_defect``.

    Ids are unique, so an inner join acts as an existence check. Unlike a semi join, it is not pushed down by
    the optimizer, so it runs after the joins and aggregations that reduce the row count.
    """
    return df.join(
        tables["equipment_defect"].select(col("id").alias("defect_id")), "defect_id"
    )


def filter_registered_defects_by_distinct_ids(
    df: DataFrame, tables: Tables
) -> DataFrame:
    """Like ``filter_registered_defects``, for large or wide inputs that are cheap to read twice.

    Only distinct defect ids are joined to the defect table, which avoids skew from the catch-all defect.
    """
    orphan_ids = find_orphan_keys(df, "defect_id", tables["equipment_defect"])
    return df.filter(isnotnull("defect_id")).join(orphan_ids, "defect_id", "left_anti")


def findings(tables: Tables, *, is_selective: bool = False) -> DataFrame:
    """Return all findings in the fleet. Visits are joined last to avoid shuffling their long names twice."""
    return filter_registered_defects(graded_steps(tables), tables).join(
        visits(tables, is_selective=is_selective), "inspection_id"
    )


def aggregate_by_inspection(
    steps: DataFrame, tables: Tables, *aggregates: Column
) -> DataFrame:
    """Aggregate the steps with a registered defect by ``inspection_id``, before any wide table is joined."""
    return (
        filter_registered_defects(steps, tables)
        .groupBy("inspection_id")
        .agg(*aggregates)
    )
