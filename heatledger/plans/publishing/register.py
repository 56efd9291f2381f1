"""The register of issued protocols, in which a reissue replaces the earlier entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from heatledger.operators.requests import get_accepted_requests
from heatledger.sources.scratch import materialize, new_scratch_path
from heatledger.sources.store import Store, StoredTable
from heatledger.sources.tables import Tables

REGISTER = StoredTable(
    "register",
    """plant_name string, protocol_number string, report_id bigint, requested_at timestamp_ntz,
    period_start date, period_end date, include_developing boolean, issues bigint,
    first_requested_at timestamp_ntz""",
    key=("plant_name", "protocol_number"),
)
COUNTED_REPORTS = StoredTable("counted", "report_id bigint")

# Columns taken from a protocol's latest issue. The first two form the sort key that determines the latest.
_ISSUE_COLUMNS = (
    "requested_at",
    "report_id",
    "period_start",
    "period_end",
    "include_developing",
)


def register_reports(store: Store, reports: DataFrame) -> None:
    """Upsert accepted reports into the stored register.

    The store tracks processed report ids, so loads are idempotent and may overlap or arrive out of order.
    """
    unseen = reports.select(*REGISTER.key, *_ISSUE_COLUMNS).join(
        store.read(COUNTED_REPORTS), "report_id", "left_anti"
    )
    new_reports = materialize(unseen)
    if new_reports.isEmpty():
        return
    entries = new_reports.withColumns(
        {"issues": lit(1), "first_requested_at": col("requested_at")}
    )
    latest = F.max(struct(*_ISSUE_COLUMNS))
    merge_exprs = [
        *[latest[name].alias(name) for name in _ISSUE_COLUMNS],
        F.sum("issues").alias("issues"),
        F.min("first_requested_at").alias("first_requested_at"),
    ]
    with store.load() as load:
        load.write(COUNTED_REPORTS, new_reports)
        load.fold(REGISTER, entries, merge_exprs)


def protocol_register_upsert(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert accepted requests into the protocol register in yearly batches, and return the register.

    The earliest year is replayed at the end, which must be a no-op.
    """
    store = Store(spark, output or new_scratch_path(spark, "register"))
    reports = materialize(get_accepted_requests(Tables(spark, source)))
    years = sorted(reports.agg(collect_set(F.year("requested_at"))).first()[0])
    for year in years + years[:1]:
        register_reports(store, reports.filter(F.year("requested_at") == year))
    return store.read(REGISTER)
