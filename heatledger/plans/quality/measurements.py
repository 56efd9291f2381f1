"""Measurement quality checks: invalid values, duplicates and free-text sticker readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    size,
    struct,
    when,
    xxhash64,
)

from heatledger.functions.common import all_matches
from heatledger.functions.grading import DEVELOPING, EMERGENCY, parse_sticker_reading
from heatledger.functions.times import seconds_between
from heatledger.operators.grades import (
    get_steps_with_load_metrics,
    with_defect_type,
    with_grades,
)
from heatledger.operators.joins import as_skew_join_lookup, bloom_prefilter
from heatledger.sources.scratch import materialize, new_scratch_path, write_by_outcome
from heatledger.sources.tables import Tables

TEMPERATURE_COLUMNS = ("t_observed", "t_environment", "t_similar_unit")


def measurement_quarantine(
    spark: SparkSession,
    source: str,
    *,
    coldest: float = -60.0,
    hottest: float = 500.0,
    output: str | None = None
) -> DataFrame:
    """Quarantine invalid measurements and return them with their failure reasons.

    A single pass writes every step, unchanged, to the ``outcome=accepted`` or ``outcome=quarantined`` partition
    under ``output``.
    """
    failure_conditions = {
        "impossible_temperature": (least(*TEMPERATURE_COLUMNS) < coldest)
        | (greatest(*TEMPERATURE_COLUMNS) > hottest),
        "impossible_sticker": parse_sticker_reading("t_sticker") > hottest,
        "negative_current": least("measured_current", "nominal_current") < 0,
        "missing_reading": col("is_test_ready") & isnull("t_observed"),
    }
    checked_steps = (
        Tables(spark, source)["inspection_step"]
        .withColumn("reasons", all_matches(failure_conditions))
        .withColumn(
            "outcome", when(size("reasons") > 0, "quarantined").otherwise("accepted")
        )
    )
    output = output or new_scratch_path(spark, "screened-steps")
    quarantined = write_by_outcome(checked_steps, output).filter(
        col("outcome") == "quarantined"
    )
    return quarantined.select(col("id").alias("step_id"), "inspection_id", "reasons")


def duplicate_steps(spark: SparkSession, source: str) -> DataFrame:
    """Find measurements that were resubmitted under a new id and are therefore printed twice.

    Duplicates match on every column except id and arrival time. The earliest is treated as the original and the
    rest are returned. Counting 64-bit row hashes yields a small candidate set, and only that is compared in full.
    """
    steps = Tables(spark, source)["inspection_step"].filter(isnotnull("inspection_id"))
    content_columns = [
        name for name in steps.columns if name not in ("id", "synced_at")
    ]
    steps = steps.withColumn("fingerprint", xxhash64(*content_columns))
    duplicate_hashes = materialize(
        steps.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    candidates = bloom_prefilter(steps, duplicate_hashes, "fingerprint").join(
        duplicate_hashes, "fingerprint", "left_semi"
    )
    candidates = materialize(
        candidates.select("id", "synced_at", struct(*content_columns).alias("content"))
    )
    duplicate_groups = candidates.groupBy("content").agg(
        F.min(struct("synced_at", "id")).alias("kept"), count("*").alias("copies")
    )
    duplicates = candidates.join(
        as_skew_join_lookup(duplicate_groups), "content"
    ).filter(col("id") != col("kept.id"))
    return duplicates.select(
        col("id").alias("step_id"),
        col("kept.id").alias("kept_step_id"),
        "content.inspection_id",
        "copies",
        floor(seconds_between(col("kept.synced_at"), col("synced_at")))
        .cast("bigint")
        .alias("delay_seconds"),
    )


def sticker_spellings(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct raw sticker reading with its parsed value and the number of emergency grades it causes."""
    tables = Tables(spark, source)
    steps = with_grades(
        with_defect_type(
            get_steps_with_load_metrics(tables).filter(isnotnull("t_sticker")),
            tables,
            "left",
        )
    )
    is_sticker_emergency = col("criticality_sticker_numeric") == EMERGENCY
    is_camera_developing = col("criticality_load_numeric") == DEVELOPING
    return steps.groupBy("t_sticker").agg(
        parse_sticker_reading("t_sticker").alias("t_sticker_min"),
        count("*").alias("step_count"),
        count_if(is_sticker_emergency).alias("at_limit"),
        count_if(is_sticker_emergency & is_camera_developing).alias(
            "sticker_only_emergencies"
        ),
    )
