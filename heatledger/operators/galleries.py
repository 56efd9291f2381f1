"""Build the photo galleries shown with each step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, size, sort_array, when

from heatledger.functions import labels
from heatledger.operators.joins import prefilter_by_foreign_key, prefilter_by_join_key
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

GALLERY_COLUMNS = {kind: f"{kind.lower()}_image_ids" for kind in labels.PHOTO_KINDS}


def get_image_links(tables: Tables) -> DataFrame:
    """Return all links between a ``step_id`` and an ``image_id``, including duplicates."""
    return tables["inspection_image_link"].withColumnRenamed(
        "inspection_step_id", "step_id"
    )


def images(tables: Tables) -> DataFrame:
    """Return all image records, keyed by ``image_id``."""
    return tables["inspection_image"].withColumnRenamed("id", "image_id")


def filter_gallery_links(step_links: DataFrame, tables: Tables) -> DataFrame:
    """Keep the links to gallery photos and add their ``image_type``."""
    photos = (
        images(tables)
        .filter(labels.is_gallery_photo())
        .select("image_id", "image_type")
    )
    return step_links.join(photos, "image_id")


def gallery_arrays() -> list[Column]:
    """Return aggregates over gallery links that collect the sorted file names per image type, or null if none."""
    arrays = []
    for kind, column in GALLERY_COLUMNS.items():
        file_names = collect_list(
            when(col("image_type") == kind, labels.photo_file_name())
        )
        arrays.append(when(size(file_names) > 0, sort_array(file_names)).alias(column))
    return arrays


def galleries(step_links: DataFrame, tables: Tables) -> DataFrame:
    """Build both galleries for each step in a single aggregation."""
    return (
        filter_gallery_links(step_links, tables)
        .groupBy("step_id")
        .agg(*gallery_arrays())
    )


def count_images_per_step(step_links: DataFrame, tables: Tables) -> DataFrame:
    """Compute ``image_count`` for each step that has a gallery, without building the arrays."""
    return (
        filter_gallery_links(step_links, tables)
        .groupBy("step_id")
        .agg(count("*").alias("image_count"))
    )


def build_galleries(steps: DataFrame, tables: Tables) -> DataFrame:
    """Build galleries for a small, materialized set of steps, without shuffling links or photos if sizes allow."""
    steps = steps.select("step_id")
    step_links = prefilter_by_join_key(get_image_links(tables), steps, "step_id").join(
        steps, "step_id", "left_semi"
    )
    step_links = materialize(step_links.select("step_id", "image_id"))
    photos = prefilter_by_foreign_key(
        tables["inspection_image"], step_links, "image_id"
    )
    return galleries(step_links, tables.substitute(inspection_image=photos))
