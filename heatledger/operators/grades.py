"""Grade measurements. Grading is a row-level transformation, so it runs in the scan stage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, when

from heatledger.functions import grading
from heatledger.functions.common import first_match
from heatledger.sources.tables import Tables


def with_load_metrics(steps: DataFrame) -> DataFrame:
    """Add each step's load factor, load band and load-adjusted temperature rises."""
    return steps.withColumn("load_factor", grading.load_factor()).withColumns(
        grading.build_load_metrics()
    )


def get_steps(tables: Tables) -> DataFrame:
    """Return all raw steps, keyed by ``step_id``."""
    return tables["inspection_step"].withColumnsRenamed(
        {"id": "step_id", "synced_at": "step_synced_at"}
    )


def get_steps_with_load_metrics(tables: Tables) -> DataFrame:
    """Return all steps with their load metrics."""
    return with_load_metrics(get_steps(tables))


def with_defect_type(steps: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add the names and the limits ``t_max`` and ``t_excess`` of each step's defect type."""
    renames = {
        "id": "defect_type_id",
        "name": "defect_type_name",
        "short_name": "defect_type_short_name",
    }
    return steps.join(
        tables["defect_type"].withColumnsRenamed(renames), "defect_type_id", how
    )


def with_sticker_type(steps: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add the ``sticker_name`` of each step's sticker type."""
    renames = {"id": "sticker_type_id", "name": "sticker_name"}
    return steps.join(
        tables["sticker_type"].withColumnsRenamed(renames), "sticker_type_id", how
    )


def with_grades(steps: DataFrame) -> DataFrame:
    """Grade each step's camera and sticker readings against its limit columns. The overall grade is the more severe."""
    rules = grading.build_thermal_rules()
    sticker_margin = col("t_sticker_min") - col("t_max")
    thermal_cols = {
        "grading_rule": first_match((rule.applies, rule.name) for rule in rules),
        "thermal_margin": first_match((rule.applies, rule.margin) for rule in rules),
        "criticality_load_numeric": first_match(
            (rule.applies, rule.grade()) for rule in rules
        ),
    }
    sticker_grade = when(sticker_margin >= 0, grading.EMERGENCY).otherwise(
        grading.DEVELOPING
    )
    excess_cols = {
        "t_sticker_excess": grading.excess(sticker_margin),
        "t_thermal_excess": grading.excess(col("thermal_margin")),
    }
    combined_cols = {
        "criticality_numeric": least(
            "criticality_load_numeric", "criticality_sticker_numeric"
        ),
        "t_over_max_excess": greatest(*excess_cols),
    }
    return (
        steps.withColumns(
            {
                **thermal_cols,
                "t_sticker_min": grading.parse_sticker_reading("t_sticker"),
            }
        )
        .withColumns({**excess_cols, "criticality_sticker_numeric": sticker_grade})
        .withColumns(combined_cols)
        .withColumn("criticality", grading.grade_name())
    )


def graded_steps(tables: Tables, steps: DataFrame | None = None) -> DataFrame:
    """Add metrics and grades to ``steps`` (all steps by default), dropping those with no matching defect type."""
    steps_with_metrics = with_load_metrics(
        get_steps(tables) if steps is None else steps
    )
    return with_grades(with_defect_type(steps_with_metrics, tables))
