"""Streaming job that incrementally updates galleries as step-to-image links arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators.galleries import (
    gallery_arrays,
    get_image_links,
    filter_gallery_links,
)
from heatledger.operators.joins import prefilter_by_foreign_key
from heatledger.sources.scratch import materialize
from heatledger.sources.store import Load, StoredTable
from heatledger.sources.tables import Tables
from heatledger.streaming.feeds import Feed

GALLERIES = StoredTable(
    "galleries",
    "step_id bigint, visual_image_ids array<string>, thermal_image_ids array<string>, complete_at timestamp_ntz",
    key=("step_id",),
)
KNOWN_LINKS = StoredTable(
    "known_links",
    "step_id bigint, image_id bigint, image_type string, synced_at timestamp_ntz",
    key=("step_id", "image_id"),
)


def collect_galleries(
    spark: SparkSession, source: str, *, feed: Feed, output: str
) -> StreamingQuery:
    """Maintain each step's image lists in ``GALLERIES``, deduplicating links within and across batches.

    Previously seen links are stored in ``KNOWN_LINKS``, and only the steps affected by a batch are recomputed.
    ``complete_at`` is the latest first-seen timestamp among a step's images.
    """

    def upsert_galleries(batch_df: DataFrame, load: Load) -> None:
        tables = Tables(spark, source)
        images_df = prefilter_by_foreign_key(
            tables["inspection_image"], batch_df, "image_id"
        )
        tables = tables.substitute(
            inspection_image_link=batch_df, inspection_image=images_df
        )
        incoming_df = materialize(filter_gallery_links(get_image_links(tables), tables))
        existing_df = load.store.read(KNOWN_LINKS, keys=incoming_df.select("step_id"))
        grouped_links = existing_df.unionByName(incoming_df).groupBy(
            "step_id", "image_id", "image_type"
        )
        links_df = load.write(
            KNOWN_LINKS, grouped_links.agg(F.min("synced_at").alias("synced_at"))
        )
        load.write(
            GALLERIES,
            links_df.groupBy("step_id").agg(
                *gallery_arrays(), F.max("synced_at").alias("complete_at")
            ),
        )

    return feed.start_loading(
        feed.read(spark, "inspection_image_link"), output, upsert_galleries
    )
