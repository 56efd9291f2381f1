"""Fleet-wide jobs that expose each grading stage as a separate table."""

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators.grades import graded_steps, get_steps_with_load_metrics
from heatledger.sources.tables import Tables


def step_load_measures(spark: SparkSession, source: str) -> DataFrame:
    """Return each step's load factor, load band, and temperature rise scaled to half and full load."""
    return get_steps_with_load_metrics(Tables(spark, source)).select(
        "step_id",
        "load_factor",
        "load_factor_range",
        "t_observed_excess",
        "t_observed_excess_100",
        "t_observed_excess_50",
        "t_observed_excess_medium_fallback",
    )


def step_grades(spark: SparkSession, source: str) -> DataFrame:
    """Return the camera and sticker grades and the excess over the limit for each step with a known defect type."""
    return graded_steps(Tables(spark, source)).select(
        "step_id",
        "t_sticker_min",
        "criticality_load_numeric",
        "criticality_sticker_numeric",
        "t_thermal_excess",
        "t_sticker_excess",
        "t_over_max_excess",
        "criticality_numeric",
        "criticality",
    )
