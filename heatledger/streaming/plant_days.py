"""Daily totals per plant, updated incrementally as inspections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.common import total
from heatledger.functions.times import SECONDS_PER_DAY, truncate_to_day, seconds_between
from heatledger.operators.findings import filter_known_start, is_equipment, visits
from heatledger.operators.joins import prefilter_by_foreign_key
from heatledger.sources.store import Load, StoredTable
from heatledger.sources.tables import Tables
from heatledger.streaming.feeds import Feed

PLANT_DAYS = StoredTable(
    "plant_days",
    """plant_name string, inspection_date date, inspections bigint, point_count bigint, sticker_count bigint,
    late_inspections bigint""",
    key=("plant_name", "inspection_date"),
)


def total_plant_days(
    spark: SparkSession, source: str, *, feed: Feed, output: str
) -> StreamingQuery:
    """Maintain each plant's daily inspection, point and sticker totals in the stored table ``PLANT_DAYS``.

    Late data is never dropped. An inspection counts as late if it arrived more than 24 hours after it started.
    """

    def upsert_batch(batch: DataFrame, load: Load) -> None:
        delay_seconds = seconds_between(col("started_at"), col("inspection_synced_at"))
        metrics = {
            "inspections": lit(1),
            "point_count": when(is_equipment(), col("total_point_count")),
            "sticker_count": when(is_equipment(), col("total_sticker_count")),
            "late_inspections": (delay_seconds > SECONDS_PER_DAY).cast("int"),
        }
        tables = Tables(spark, source)
        equipment = prefilter_by_foreign_key(tables["equipment"], batch, "equipment_id")
        inspections = filter_known_start(
            visits(
                tables.substitute(inspection=batch, equipment=equipment),
                is_selective=True,
            )
        )
        increments = inspections.withColumns(
            {"inspection_date": truncate_to_day(), **metrics}
        )
        load.fold(PLANT_DAYS, increments, [total(name).alias(name) for name in metrics])

    return feed.start_loading(feed.read(spark, "inspection"), output, upsert_batch)
