"""Entry points for scheduled runs, with the plant and date parameters bound to each job.

The underlying jobs have no default plant, period or date, so omitting one is an error. Each wrapper here
takes only a session and a source, which is all a scheduler needs to supply.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from heatledger.models import defect_types, escalation, steps
from heatledger.operators.protocol import Edition
from heatledger.plans.defects import history
from heatledger.plans.fleet import condition
from heatledger.plans.folders import contexts
from heatledger.plans.folders.run import run_report_folder
from heatledger.plans.publishing import contexts as protocol_contexts
from heatledger.plans.publishing import documents, graded_store, revisions
from heatledger.plans.single import queries, run

PLANT_NAME = "Ольмарская ТЭЦ"
PERIOD = {
    "plant_name": PLANT_NAME,
    "period_start": date(2024, 4, 1),
    "period_end": date(2026, 9, 30),
}
FORM = {
    **{name: str(value) for name, value in PERIOD.items()},
    "protocol_number": "7/26",
    "include_developing": "true",
}
FOLDER_PARAMETERS = {"plant_name": PLANT_NAME, "since": "2025-01-01"}

# Month range for planning reports, and the as-of date for flagging overdue inspections.
PLANNING_MONTHS = {"first_month": date(2024, 1, 1), "last_month": date(2026, 12, 1)}
PLANNING_DAY = date(2027, 1, 1)

# Rows before this cutoff are used for model training and the initial load.
HISTORY_END = datetime(2026, 1, 1)
REVISION_CUTOFFS = (datetime(2025, 1, 1), HISTORY_END)


def thermal_protocol(spark: SparkSession, source: str) -> DataFrame:
    """Return defects of all three grades for the print edition."""
    return queries.plant_protocol(spark, source, **PERIOD, include_developing=True)


def thermal_protocol_docx(spark: SparkSession, source: str) -> DataFrame:
    """Return defects that need repair for the DOCX edition."""
    return queries.plant_protocol(spark, source, **PERIOD, edition=Edition.DOCX)


def inspection_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the control points and stickers checked in the period, by facility and folder."""
    return queries.inspection_summary(spark, source, **PERIOD)


def inspection_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the plant's inspection dates within the period."""
    return queries.inspection_dates(spark, source, **PERIOD)


def protocol_report_run(spark: SparkSession, source: str) -> DataFrame:
    """Run the full protocol report from its form parameters, producing three stored results and the title page."""
    return run.protocol_report_run(spark, source, parameters=FORM)


def protocol_documents(spark: SparkSession, source: str) -> DataFrame:
    """Render HTML protocols for the whole fleet and store them compressed."""
    return documents.protocol_documents(spark, source, compressed=True)


def report_contexts(spark: SparkSession, source: str) -> DataFrame:
    """Build protocol template contexts for the whole fleet and store them compressed."""
    return protocol_contexts.report_contexts(spark, source, compressed=True)


def protocol_reprints(spark: SparkSession, source: str) -> DataFrame:
    """Re-render the defect cells of the whole fleet's protocols from a compressed archive of both editions."""
    return protocol_contexts.protocol_reprints(spark, source, compressed=True)


def report_package_run(spark: SparkSession, source: str) -> DataFrame:
    """Run the two scheduled report folders and return the union of their cells."""
    site_activity_df = run_report_folder(
        spark, source, folder="site_activity", parameters=FOLDER_PARAMETERS
    )
    return site_activity_df.union(
        run_report_folder(spark, source, folder="fleet_totals")
    )


def report_folder_contexts(spark: SparkSession, source: str) -> DataFrame:
    """Build a compressed template context for each site's report folder, or record why it has none."""
    return contexts.report_folder_contexts(
        spark, source, parameters=FOLDER_PARAMETERS, compressed=True
    )


def repair_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return the backlog of defects awaiting repair, by plant and planning month."""
    return history.repair_backlog(spark, source, **PLANNING_MONTHS)


def equipment_current_state(spark: SparkSession, source: str) -> DataFrame:
    """Return each equipment item's latest inspection and whether the next is overdue as of ``PLANNING_DAY``."""
    return condition.equipment_current_state(spark, source, today=PLANNING_DAY)


def graded_store_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Load historical findings into the store, then refresh it incrementally with newer data."""
    return graded_store.graded_store_refresh(
        spark, source, first_load_until=HISTORY_END
    )


def protocol_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Return the revisions of all protocols as of each year-end cutoff and as of now."""
    return revisions.protocol_revisions(spark, source, cutoffs=REVISION_CUTOFFS)


def attention_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each post-cutoff measurement needs attention, training on inspectors' labels."""
    return steps.attention_model(spark, source, history_end=HISTORY_END)


def similar_unit_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the similar-unit temperature for post-cutoff measurements."""
    return steps.similar_unit_model(spark, source, history_end=HISTORY_END)


def fallback_regrades(spark: SparkSession, source: str) -> DataFrame:
    """Return post-cutoff steps whose grade would change with the estimated similar-unit temperature."""
    return steps.fallback_regrades(spark, source, history_end=HISTORY_END)


def escalation_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the risk that a developing defect will be severe at its next inspection."""
    return escalation.escalation_model(spark, source, history_end=HISTORY_END)


def defect_type_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the defect type of post-cutoff and unlabeled steps from their unit name."""
    return defect_types.defect_type_model(spark, source, history_end=HISTORY_END)
