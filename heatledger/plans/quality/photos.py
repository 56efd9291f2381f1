"""Photo quality checks: unused, missing and reused photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
)

from heatledger.functions import labels
from heatledger.functions.common import first_match
from heatledger.functions.grading import is_severe
from heatledger.operators.components import connected_components
from heatledger.operators.findings import findings
from heatledger.operators.galleries import images, get_image_links
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables


def unused_images(spark: SparkSession, source: str) -> DataFrame:
    """List the photos excluded from every gallery, with the first matching reason, so that they can be archived."""
    tables = Tables(spark, source)
    steps = tables["inspection_step"].select("id")
    link_counts = (
        get_image_links(tables)
        .join(steps, col("step_id") == col("id"), "left")
        .groupBy("image_id")
        .agg(count("*").alias("link_count"), count("id").alias("links_to_steps"))
    )
    reasons = [
        (isnull("link_count"), "no_link"),
        (col("links_to_steps") == 0, "no_step"),
        (isnull("original_file_name"), "no_name"),
        (labels.is_companion_image(), "side_picture"),
        (~labels.is_gallery_photo().eqNullSafe(True), "other_type"),
    ]
    classified_images = (
        images(tables)
        .join(link_counts, "image_id", "left")
        .withColumn("reason", first_match(reasons))
    )
    return (
        classified_images.filter(isnotnull("reason"))
        .select(
            "image_id",
            "reason",
            labels.photo_file_name().alias("file_name"),
            "link_count",
        )
        .fillna(0, ["link_count"])
    )


def photo_evidence_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the severe findings that would be printed without a visual photo or without a thermogram.

    ``hidden_links`` counts the step's links that produce no gallery entry; the missing photo may be among them.
    """
    tables = Tables(spark, source)
    photos = (
        images(tables)
        .filter(labels.is_gallery_photo())
        .select("image_id", "image_type")
    )
    photo_counts = (
        get_image_links(tables)
        .join(photos, "image_id", "left")
        .groupBy("step_id")
        .agg(
            count_if(col("image_type") == "VISUAL").alias("visual"),
            count_if(col("image_type") == "THERMAL").alias("thermal"),
            count_if(isnull("image_type")).alias("hidden_links"),
        )
    )
    no_visual = col("visual") == 0
    no_thermal = col("thermal") == 0
    missing_type = first_match(
        [
            (no_visual & no_thermal, "BOTH"),
            (no_visual, "VISUAL"),
            (no_thermal, "THERMAL"),
        ]
    )
    return (
        findings(tables)
        .filter(is_severe())
        .join(photo_counts, "step_id", "left")
        .fillna(0, ["visual", "thermal", "hidden_links"])
        .filter(no_visual | no_thermal)
        .select(
            "step_id",
            "plant_name",
            "inspector_id",
            "criticality",
            missing_type.alias("lacks"),
            "hidden_links",
        )
    )


def shared_photo_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group steps that share photos, directly or transitively, into connected components.

    A group that spans several inspections indicates reused evidence. Each step is connected only to the anchor
    (lowest step id) of each of its photos, so a photo with n steps produces n edges rather than n^2.
    """
    tables = Tables(spark, source)
    steps = tables["inspection_step"].select(
        col("id").alias("step_id"), "inspection_id"
    )
    links = get_image_links(tables).select("step_id", "image_id").distinct()
    links = materialize(
        links.join(steps, "step_id").join(images(tables).select("image_id"), "image_id")
    )
    anchors = materialize(
        links.groupBy("image_id").agg(F.min("step_id").alias("anchor"))
    )
    edges = links.join(anchors, "image_id").select("anchor", "step_id")
    members = connected_components(edges).toDF("step_id", "group_id")

    # A photo belongs to its anchor step's group, so counting it only on that step avoids double counting.
    image_counts = anchors.groupBy(col("anchor").alias("step_id")).agg(
        count("*").alias("images")
    )
    members = materialize(
        members.join(steps, "step_id").join(image_counts, "step_id", "left")
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_steps"),
        F.sum("images").alias("group_images"),
        count_distinct("inspection_id").alias("group_inspections"),
    )
    return members.join(as_skew_join_lookup(group_stats), "group_id").select(
        "step_id", *group_stats.columns
    )
