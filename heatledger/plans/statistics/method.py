"""Grading method diagnostics: rule usage, sticker and camera agreement, sensitivity and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from heatledger.functions.grading import grade_name, is_severe
from heatledger.operators.grades import graded_steps, with_grades, with_load_metrics
from heatledger.operators.medians import weighted_medians
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

PEER_GROUP_KEY = ["defect_type_id", "load_factor_range"]

# Degrees by which an outlier must exceed its threshold, so that rounding errors cannot cause false positives.
OUTLIER_TOLERANCE = 0.001


def grading_rule_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each thermal rule applies, and how many grades are defaults due to a missing value."""
    raised_by_sticker = col("criticality_sticker_numeric") < col(
        "criticality_load_numeric"
    )
    grouped_steps = graded_steps(Tables(spark, source)).groupBy(
        "defect_type_id", "grading_rule", "criticality"
    )
    return grouped_steps.agg(
        count("*").alias("step_count"),
        count_if(raised_by_sticker).alias("raised_by_sticker"),
        count_if(isnull("thermal_margin")).alias("missing_value"),
        count_if(col("t_over_max_excess") == 0).alias("without_excess"),
    )


def sticker_camera_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Measure how well each sticker type agrees with the camera, over the units that have both readings."""
    tables = Tables(spark, source)
    expects_both_readings = col("is_sticker_present") & col("is_test_ready")
    steps = graded_steps(tables).filter(
        expects_both_readings & isnotnull("t_sticker") & isnotnull("t_observed")
    )
    sticker_alarm = is_severe("criticality_sticker_numeric")
    camera_alarm = is_severe("criticality_load_numeric")
    confusion_matrix = {
        "both_alarm": sticker_alarm & camera_alarm,
        "sticker_only": sticker_alarm & ~camera_alarm,
        "camera_only": ~sticker_alarm & camera_alarm,
        "neither_alarm": ~sticker_alarm & ~camera_alarm,
    }
    true_positives = count_if(confusion_matrix["both_alarm"])
    counts = steps.groupBy("sticker_type_id").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in confusion_matrix.items()
        ],
        (count_if(sticker_alarm == camera_alarm) / count("*")).alias("agreement"),
        try_divide(true_positives, count_if(camera_alarm)).alias("sticker_recall"),
    )
    sticker_types = tables["sticker_type"].toDF("sticker_type_id", "sticker_name")
    return sticker_types.join(counts, "sticker_type_id", "left").fillna(
        0, list(confusion_matrix)
    )


def limit_change_impact(
    spark: SparkSession, source: str, *, shifts: Sequence[int] = (-10, -5, 5, 10)
) -> DataFrame:
    """Regrade all steps with both limits of each defect type shifted, and count them by old and new grade.

    All shifts are evaluated in a single scan of the steps.
    """
    shift = col("limit_shift")
    shifted_steps = (
        graded_steps(Tables(spark, source))
        .withColumnRenamed("criticality_numeric", "old_grade")
        .withColumn("limit_shift", explode(lit(sorted(set(shifts))).cast("array<int>")))
        .withColumns(
            {"t_max": col("t_max") + shift, "t_excess": col("t_excess") + shift}
        )
    )
    counts = (
        with_grades(shifted_steps)
        .groupBy("limit_shift", "defect_type_id", "old_grade", "criticality_numeric")
        .count()
    )
    return counts.select(
        "limit_shift",
        "defect_type_id",
        grade_name("old_grade").alias("old_criticality"),
        grade_name().alias("new_criticality"),
        col("count").alias("step_count"),
    )


def borderline_grades(
    spark: SparkSession, source: str, *, camera_error: float = 2.0
) -> DataFrame:
    """Find the steps whose grade would change within the camera's margin of error, so that they can be remeasured.

    Each step is regraded twice in the same scan, with its observed temperature ``camera_error`` degrees lower and
    higher.
    """
    steps = graded_steps(Tables(spark, source))
    steps = steps.withColumnsRenamed(
        {"t_observed": "as_read", "criticality": "as_graded"}
    )
    for name, offset in (
        ("criticality_if_cooler", -camera_error),
        ("criticality_if_warmer", camera_error),
    ):
        shifted_steps = with_load_metrics(
            steps.withColumn("t_observed", col("as_read") + offset)
        )
        steps = with_grades(shifted_steps).withColumnRenamed("criticality", name)
    return steps.filter(
        col("criticality_if_cooler") != col("criticality_if_warmer")
    ).select(
        "step_id",
        col("as_read").alias("t_observed"),
        col("as_graded").alias("criticality"),
        "criticality_if_cooler",
        "criticality_if_warmer",
    )


def peer_outliers(
    spark: SparkSession, source: str, *, deviations: float = 6.0, fewest_peers: int = 10
) -> DataFrame:
    """Find temperature rise outliers within each defect type and load band, regardless of grade.

    An outlier is more than ``deviations`` median absolute deviations (MAD) above the median. Both medians are exact
    and are computed from value counts, so the steps themselves are never sorted.
    """
    rise = col("t_observed_excess")
    steps = graded_steps(Tables(spark, source)).filter(
        isnotnull("load_factor") & rise.isNotNull()
    )
    value_counts = materialize(steps.groupBy(*PEER_GROUP_KEY, rise).count())
    medians = weighted_medians(
        value_counts, PEER_GROUP_KEY, "t_observed_excess", "count"
    ).filter(col("size") >= fewest_peers)
    medians = materialize(
        medians.select(*PEER_GROUP_KEY, col("median").alias("peer_median"))
    )
    abs_deviations = value_counts.join(medians, PEER_GROUP_KEY).withColumn(
        "distance", F.abs(rise - col("peer_median"))
    )
    mads = weighted_medians(abs_deviations, PEER_GROUP_KEY, "distance", "count")
    peer_stats = materialize(
        medians.join(
            mads.select(*PEER_GROUP_KEY, col("median").alias("peer_mad")),
            PEER_GROUP_KEY,
        )
    )
    threshold = col("peer_median") + deviations * col("peer_mad")
    outliers = steps.join(peer_stats, PEER_GROUP_KEY).filter(
        rise - threshold > OUTLIER_TOLERANCE
    )
    return outliers.select(
        "step_id", *PEER_GROUP_KEY, rise, "peer_median", "peer_mad", "criticality"
    )
