"""Versioned protocols, revised as late inspections, steps and photos arrive. Revisions are immutable."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from heatledger.functions.common import checksum
from heatledger.functions.times import PeriodRule, timestamp_ntz_literal
from heatledger.operators import protocol
from heatledger.operators.arrivals import get_high_watermark, filter_arrived_before
from heatledger.operators.excerpts import prune_tables_to_scope
from heatledger.operators.findings import visits
from heatledger.operators.galleries import GALLERY_COLUMNS, get_image_links
from heatledger.operators.grades import get_steps
from heatledger.operators.joins import build_id_prefilter
from heatledger.operators.requests import get_accepted_requests
from heatledger.operators.scopes import BatchScope
from heatledger.plans.publishing import results
from heatledger.sources.report_rows import fetch_report
from heatledger.sources.scratch import ZSTD_OPTIONS, materialize, new_scratch_path
from heatledger.sources.store import Load, Store, StoredTable
from heatledger.sources.tables import Tables

DATA, SUMMARY, DAYS = (
    replace(table, schema=f"{table.schema}, revision int")
    for table in (results.DATA, results.SUMMARY, results.INSPECTION_DATES)
)
REVISIONS = StoredTable(
    "revisions",
    """report_id bigint, revision int, run_no int, data_rows bigint, summary_rows bigint, date_rows bigint,
    added_rows bigint, photo_changes bigint, checksum string""",
)
ROW_COUNT_COLUMNS = {DATA: "data_rows", SUMMARY: "summary_rows", DAYS: "date_rows"}


def revise_protocols(
    spark: SparkSession, source: str, *, output: str, until: datetime | None = None
) -> DataFrame:
    """Write a new revision of each protocol whose content has changed, and return all revisions.

    A run reads the rows that arrived before ``until`` (all rows by default). This watermark is saved in the store, so
    a rerun is a no-op. Only new reports and those possibly affected by late-arriving data are built, and they are
    written only if their checksum differs from the latest revision's. ``added_rows`` counts the steps new to a revision;
    ``photo_changes`` counts existing steps whose photos changed. Tables without an arrival timestamp are read as is.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    watermark = store.last_load().notes.get("until")
    until = until or get_high_watermark(tables)
    if not watermark or until > datetime.fromisoformat(watermark):
        tables = filter_arrived_before(tables, until)
        with store.load() as load:
            reports = materialize(get_accepted_requests(tables))
            if watermark:
                reports = materialize(
                    _find_affected_reports(
                        reports,
                        tables,
                        timestamp_ntz_literal(datetime.fromisoformat(watermark)),
                    )
                )
            scope = BatchScope(reports)
            pruned_tables = prune_tables_to_scope(tables, scope)
            _write_revisions(
                pruned_tables, scope.with_stored_visits(pruned_tables), load
            )
            load.record.notes["until"] = until.isoformat()
    return store.read(REVISIONS).drop("checksum")


def protocol_revisions(
    spark: SparkSession,
    source: str,
    *,
    cutoffs: Sequence[datetime],
    output: str | None = None,
) -> DataFrame:
    """Revise the protocols as of each of the ``cutoffs`` in order, then with all data, and return all revisions."""
    output = output or new_scratch_path(spark, "revisions")
    for cutoff in sorted(cutoffs):
        revise_protocols(spark, source, output=output, until=cutoff)
    return revise_protocols(spark, source, output=output)


def stored_revision(
    spark: SparkSession,
    source: str,
    *,
    report_id: int,
    revision: int,
    result: str = DATA.name,
) -> DataFrame:
    """Fetch one revision's ``data``, ``inspection_summary`` or ``inspection_dates`` from the store at ``source``."""
    table = {stored_table.name: stored_table for stored_table in ROW_COUNT_COLUMNS}[
        result
    ]
    return fetch_report(
        Store(spark, source).read(table).filter(col("revision") == revision), report_id
    )


def _find_affected_reports(
    reports: DataFrame, tables: Tables, since: Column
) -> DataFrame:
    """Return the reports that are new, or that cover an inspection which is new or has a new step or photo.

    Each table is scanned once. Only the links and steps relevant to the newly arrived rows are materialized.
    """
    is_new_report = col("requested_at") >= since
    is_new_step = col("step_synced_at") >= since
    is_new_visit = (col("inspection_synced_at") >= since).alias("is_new")
    report_visits = BatchScope(reports.filter(~is_new_report)).select(
        visits(tables), PeriodRule.DEFECT_TABLE
    )
    report_visits = materialize(
        report_visits.select("report_id", "inspection_id", is_new_visit)
    )
    new_links = materialize(
        get_image_links(tables).filter(col("synced_at") >= since).select("step_id")
    )
    steps = build_id_prefilter(report_visits, "inspection_id")(
        get_steps(tables), "inspection_id"
    )
    steps = build_id_prefilter(new_links, "step_id")(steps, "step_id", also=is_new_step)
    steps = materialize(
        steps.select("step_id", "inspection_id", is_new_step.alias("is_new"))
    )

    existing_steps = steps.filter(~col("is_new"))
    relinked_steps = existing_steps.join(
        build_id_prefilter(existing_steps, "step_id")(new_links, "step_id"),
        "step_id",
        "semi",
    )
    changed_inspections = [
        df.select("inspection_id")
        for df in (
            report_visits.filter("is_new"),
            steps.filter("is_new"),
            relinked_steps,
        )
    ]
    affected_ids = (
        report_visits.join(
            reduce(DataFrame.union, changed_inspections).distinct(), "inspection_id"
        )
        .select("report_id")
        .distinct()
    )
    return reports.join(
        affected_ids.union(reports.filter(is_new_report).select("report_id")),
        "report_id",
        "left_semi",
    )


def _write_revisions(tables: Tables, scope: BatchScope, load: Load) -> None:
    result_dfs = {
        DATA: protocol.defect_table(tables, scope),
        SUMMARY: materialize(protocol.summary_rows(tables, scope), ZSTD_OPTIONS),
        DAYS: materialize(protocol.inspection_days(tables, scope)),
    }
    latest = load.store.read(REVISIONS).groupBy("report_id")
    latest = latest.agg(
        F.max("revision").alias("previous"),
        max_by("checksum", "revision").alias("previous_checksum"),
    )
    comparison = _compute_counts_and_checksums(scope.reports, result_dfs).join(
        latest, "report_id", "left"
    )
    comparison = materialize(
        comparison.withColumn(
            "is_same", col("checksum").eqNullSafe(col("previous_checksum"))
        )
    )
    revision = zeroifnull("previous") + 1

    # Join only to previously stored reports. They are few enough to broadcast, which avoids shuffling the wide rows.
    existing_reports = materialize(
        comparison.dropna(subset="previous").select("report_id", "previous", "is_same")
    )
    written_dfs = {}
    for table, df in result_dfs.items():
        df = df.join(existing_reports, "report_id", "left").filter(
            ~col("is_same").eqNullSafe(True)
        )
        written_dfs[table] = load.write(table, df.withColumn("revision", revision))

    superseded = existing_reports.filter(~col("is_same")).select(
        "report_id", col("previous").alias("revision")
    )
    previous_df = load.store.read(DATA).join(superseded, superseded.columns)
    change_counts = _count_changes(
        written_dfs[DATA].filter(col("revision") > 1), previous_df
    )
    added_rows = when(isnull("previous"), col("data_rows")).otherwise(
        zeroifnull("added_rows")
    )
    revisions = (
        comparison.filter(~col("is_same"))
        .join(change_counts, "report_id", "left")
        .fillna(0, ["photo_changes"])
    )
    revisions = revisions.withColumns({"revision": revision, "added_rows": added_rows})
    load.write(REVISIONS, revisions.withColumn("run_no", lit(load.record.load_no + 1)))


def _compute_counts_and_checksums(
    reports: DataFrame, result_dfs: dict[StoredTable, DataFrame]
) -> DataFrame:
    """Return the row counts and content ``checksum`` of each report, including empty reports."""
    combined_df = reports.select("report_id")
    for table, df in result_dfs.items():
        serialized_df = df.select(
            "report_id",
            lit(table.name).alias("result"),
            to_json(struct("*")).alias("row"),
        )
        combined_df = combined_df.unionByName(serialized_df, allowMissingColumns=True)
    counts = [
        count_if(col("result") == table.name).alias(name)
        for table, name in ROW_COUNT_COLUMNS.items()
    ]
    return combined_df.groupBy("report_id").agg(
        *counts, checksum("row").alias("checksum")
    )


def _count_changes(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    photos = struct(*GALLERY_COLUMNS.values())
    previous_photos = previous_df.select(
        "report_id", "step_id", photos.alias("earlier")
    )
    by_report = current_df.join(
        previous_photos, ["report_id", "step_id"], "left"
    ).groupBy("report_id")
    return by_report.agg(
        count_if(isnull("earlier")).alias("added_rows"),
        count_if(photos != col("earlier")).alias("photo_changes"),
    )
