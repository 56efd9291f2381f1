"""An incrementally refreshed findings table that handles late-arriving inspections, steps and images."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heatledger.functions.common import first_match
from heatledger.functions.times import truncate_to_month, timestamp_ntz_literal
from heatledger.operators.arrivals import get_high_watermark, filter_arrived_before
from heatledger.operators.findings import (
    filter_registered_defects_by_distinct_ids,
    visits,
)
from heatledger.operators.galleries import count_images_per_step, get_image_links
from heatledger.operators.grades import graded_steps, get_steps
from heatledger.sources.scratch import materialize, new_scratch_path
from heatledger.sources.store import Store, StoredTable
from heatledger.sources.tables import Tables

FINDINGS = StoredTable(
    "findings",
    """step_id bigint, plant_name string, inspection_month date, criticality string, image_count bigint,
    inserted_in bigint, changed_in bigint""",
    key=("step_id",),
)
INCREMENTAL_TABLES = ("inspection", "inspection_step", "inspection_image_link")


def refresh_findings(
    spark: SparkSession, source: str, *, output: str, until: datetime | None = None
) -> DataFrame:
    """Upsert the rows that arrived since the last refresh into the stored findings, and return the table.

    A refresh covers arrivals up to ``until`` (exclusive), by default all of them. The store saves this watermark,
    so refreshes are idempotent. Only changed findings are written; ``inserted_in`` and ``changed_in`` hold the
    numbers of the loads that inserted and last changed each row. Equipment, defects, types and image records have no
    arrival timestamp and are read in their current state; after changing those, rebuild the table in a new folder.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    watermark = store.last_load().notes.get("until")
    since = datetime.fromisoformat(watermark) if watermark else datetime.min
    until = until or get_high_watermark(tables, INCREMENTAL_TABLES)
    if until > since:
        tables = filter_arrived_before(tables, until)
        with store.load() as load:
            load_no = lit(load.record.load_no)
            inserts = _get_new_findings(
                tables, timestamp_ntz_literal(since)
            ).withColumn("inserted_in", load_no)
            updates = _update_image_counts(store, tables, timestamp_ntz_literal(since))
            changes = inserts.unionByName(updates.drop("changed_in"))
            load.write(FINDINGS, changes.withColumn("changed_in", load_no))
            load.record.notes["until"] = until.isoformat()
    return store.read(FINDINGS)


def graded_store_refresh(
    spark: SparkSession,
    source: str,
    *,
    first_load_until: datetime,
    output: str | None = None
) -> DataFrame:
    """Load findings up to ``first_load_until``, refresh incrementally, and label each row with its change type."""
    output = output or new_scratch_path(spark, "findings")
    refresh_findings(spark, source, output=output, until=first_load_until)
    cases = [(col("inserted_in") > 0, "inserted"), (col("changed_in") > 0, "updated")]
    table = refresh_findings(spark, source, output=output)
    return table.withColumn(
        "change_kind", first_match(cases).otherwise("unchanged")
    ).drop("inserted_in", "changed_in")


def _get_new_findings(tables: Tables, since: Column) -> DataFrame:
    """Return findings whose step or inspection is new, counting all their images, including earlier arrivals.

    The two cases are joined separately so that one side of each join is bounded by the size of the incremental load.
    """
    steps = graded_steps(
        tables, filter_registered_defects_by_distinct_ids(get_steps(tables), tables)
    )
    all_visits = visits(tables)
    step_is_new = col("step_synced_at") >= since
    with_new_step = steps.filter(step_is_new).join(all_visits, "inspection_id")
    with_late_inspection = steps.filter(~step_is_new).join(
        all_visits.filter(col("inspection_synced_at") >= since), "inspection_id"
    )
    new_findings = with_new_step.union(with_late_inspection)
    new_findings = materialize(
        new_findings.select(
            "step_id",
            "plant_name",
            truncate_to_month().alias("inspection_month"),
            "criticality",
        )
    )
    image_counts = count_images_per_step(
        get_image_links(tables).join(new_findings, "step_id", "left_semi"), tables
    )
    return new_findings.join(image_counts, "step_id", "left").fillna(0, ["image_count"])


def _update_image_counts(store: Store, tables: Tables, since: Column) -> DataFrame:
    """Return the stored findings that have new gallery entries, with ``image_count`` incremented."""
    deltas = count_images_per_step(
        get_image_links(tables).filter(col("synced_at") >= since), tables
    ).toDF("step_id", "gain")
    deltas = materialize(deltas)
    stored = store.read(FINDINGS, keys=deltas.select("step_id"))
    return (
        stored.join(deltas, "step_id")
        .withColumn("image_count", col("image_count") + col("gain"))
        .drop("gain")
    )
