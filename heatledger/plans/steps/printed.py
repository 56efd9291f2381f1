"""Display values for a protocol's defect table, for every step and every piece of equipment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from heatledger.functions import printing, wording
from heatledger.functions.grading import is_severe
from heatledger.functions.labels import display_name
from heatledger.operators import galleries
from heatledger.operators.findings import get_labelled_equipment
from heatledger.operators.grades import graded_steps, with_sticker_type
from heatledger.sources.tables import Tables


def equipment_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the display names of each piece of equipment, and whether it is classified as a motor."""
    return get_labelled_equipment(Tables(spark, source)).select(
        "equipment_id",
        "full_equipment_name",
        display_name(col("full_equipment_name")).alias("display_name"),
        "full_folder_name",
        "is_panel",
    )


def image_galleries(spark: SparkSession, source: str) -> DataFrame:
    """List the visual and thermal photo files of each step, excluding the camera's companion images."""
    tables = Tables(spark, source)
    return galleries.galleries(galleries.get_image_links(tables), tables)


def sticker_photo_section(spark: SparkSession, source: str) -> DataFrame:
    """Return the printed sticker and photo values for each step, with placeholder notes where they are missing."""
    tables = Tables(spark, source)
    counts = galleries.count_images_per_step(galleries.get_image_links(tables), tables)
    steps = with_sticker_type(graded_steps(tables), tables).join(
        counts, "step_id", "left"
    )
    image_count = coalesce("image_count", lit(0))
    columns = {
        **printing.sticker_values(),
        "image_count": image_count,
        "image_note": printing.photo_note(image_count),
    }
    return steps.withColumns(columns).select("step_id", *columns)


def thermal_section(spark: SparkSession, source: str) -> DataFrame:
    """Return the formatted camera values for each step, with zero and missing values hidden."""
    steps = graded_steps(Tables(spark, source)).withColumn(
        "adjusted_rise", printing.adjusted_rise()
    )
    columns = printing.camera_values()
    return steps.withColumns(columns).select("step_id", *columns)


def defect_conclusions(spark: SparkSession, source: str) -> DataFrame:
    """Return the conclusion printed under each step, and flag severe grades whose text has no warning."""
    steps = graded_steps(Tables(spark, source)).withColumn(
        "conclusion", printing.conclusion()
    )
    has_no_warning = isnull("conclusion") | (col("conclusion") == wording.WITHIN_LIMITS)
    contradicts_grade = (is_severe() & has_no_warning).alias("contradicts_grade")
    return steps.select(
        "step_id", "criticality", "t_over_max_excess", "conclusion", contradicts_grade
    )
