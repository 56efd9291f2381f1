"""Resumable publishing of the three result tables for every requested report."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, lit, pmod, xxhash64

from heatledger.operators import protocol, requests
from heatledger.operators.excerpts import prune_tables_to_scope
from heatledger.operators.protocol import Edition
from heatledger.operators.scopes import BatchScope
from heatledger.sources.scratch import materialize, new_scratch_path
from heatledger.sources.store import Load, Store, StoredTable
from heatledger.sources.tables import SCHEMAS, Tables

DATA = StoredTable(
    "data",
    """report_id bigint, step_id bigint, row_no bigint, criticality string, is_panel string,
    full_equipment_name string, equipment_type_name string, defect_type_name string, unit_name string,
    is_sticker_present boolean, sticker_name string, full_name string, t_over_max_excess double,
    visual_image_ids array<string>, thermal_image_ids array<string>""",
    by_report=True,
    compacted=False,
)
DOCX_DATA = replace(
    DATA,
    schema=f"{DATA.schema}, defect_type_short_name string, is_attention_required boolean",
)
SUMMARY = StoredTable(
    "inspection_summary",
    """report_id bigint, row_no bigint, facility_name string, full_folder_name string,
    total_point_count bigint, total_sticker_count bigint, starts_facility boolean""",
    by_report=True,
    compacted=False,
)
INSPECTION_DATES = StoredTable(
    "inspection_dates",
    "report_id bigint, row_no bigint, inspection_date date",
    by_report=True,
    compacted=False,
)
COMPLETED_REPORTS = StoredTable("complete", "report_id bigint, finished_in_run int")
REJECTED_REQUESTS = StoredTable(
    "rejected", f"{SCHEMAS['report_request']}, problems array<string>"
)


def publish_reports(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    edition: Edition = Edition.PDF,
    waves: int = 2,
    stop_after: int | None = None,
) -> DataFrame:
    """Build and store the reports that are not in ``output`` yet, and return the stored row counts per report.

    Pending requests are hash-partitioned into ``waves`` batches. Each wave commits its results, rejected requests and
    completion records atomically, so an interruption loses at most the wave in progress. Each wave shuffles only
    the data its reports need. ``stop_after`` limits the number of waves in this run, to fit a maintenance window.
    """
    if waves < 1:
        raise ValueError("waves must be at least 1")
    tables = Tables(spark, source)
    store = Store(spark, output)
    run_no = store.last_load().notes.get("run_no", 0) + 1
    processed = (
        store.read(COMPLETED_REPORTS)
        .select("report_id")
        .union(store.read(REJECTED_REQUESTS).select("report_id"))
    )
    pending = requests.validate_requests(tables).join(
        processed, "report_id", "left_anti"
    )
    pending = materialize(
        pending.withColumn("wave", pmod(xxhash64("report_id"), waves))
    )
    pending_waves = sorted(pending.agg(collect_set("wave")).first()[0])
    for wave in pending_waves[:stop_after]:
        with store.load() as load:
            load.record.notes["run_no"] = run_no
            _publish_wave(
                tables, pending.filter(col("wave") == wave), load, Edition(edition)
            )
    return get_published_counts(store)


def store_defect_tables(
    tables: Tables, scope: BatchScope, load: Load, edition: Edition
) -> DataFrame:
    """Append the reports' rows to ``DATA``, or to ``DOCX_DATA`` with its extra columns. A store holds one edition."""
    if load.record.notes.setdefault("edition", edition) != edition:
        raise ValueError(
            f"{load.store.folder} holds the {load.record.notes['edition']} edition"
        )
    return load.write(
        DOCX_DATA if edition is Edition.DOCX else DATA,
        protocol.defect_table(tables, scope, edition),
    )


def _publish_wave(
    tables: Tables, validated_requests: DataFrame, load: Load, edition: Edition
) -> None:
    scope = BatchScope(requests.accepted(validated_requests))
    tables = prune_tables_to_scope(tables, scope)
    scope = scope.with_stored_visits(tables)
    load.write(REJECTED_REQUESTS, requests.rejected(validated_requests))
    store_defect_tables(tables, scope, load, edition)
    load.write(SUMMARY, protocol.summary_rows(tables, scope))
    load.write(INSPECTION_DATES, protocol.inspection_days(tables, scope))
    load.write(
        COMPLETED_REPORTS,
        scope.reports.withColumn("finished_in_run", lit(load.record.notes["run_no"])),
    )


def get_published_counts(store: Store) -> DataFrame:
    """Return each completed report's stored row counts and the run that finished it."""
    critical_count = count_if(col("criticality") == "CRITICAL").alias("critical_rows")
    table_counts = [
        store.read(DATA)
        .groupBy("report_id")
        .agg(count("*").alias("data_rows"), critical_count),
        store.read(SUMMARY).groupBy("report_id").agg(count("*").alias("summary_rows")),
        store.read(INSPECTION_DATES)
        .groupBy("report_id")
        .agg(count("*").alias("date_rows")),
    ]
    reports = store.read(COMPLETED_REPORTS)
    for counts in table_counts:
        reports = reports.join(counts, "report_id", "left")
    columns = (
        "report_id",
        "data_rows",
        "critical_rows",
        "summary_rows",
        "date_rows",
        "finished_in_run",
    )
    return reports.select(*columns).fillna(0)


def report_publish_resume(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Publish all requested reports in two runs: one that stops after its first wave and one that resumes."""
    output = output or new_scratch_path(spark, "published")
    publish_reports(spark, source, output=output, stop_after=1)
    return publish_reports(spark, source, output=output)
