"""Queries for a single protocol and for the list of selectable plants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import protocol
from heatledger.operators.ordering import number_rows
from heatledger.operators.protocol import FOLDER_KEY, FOLDER_COUNT_COLUMNS, Edition
from heatledger.operators.requests import get_selectable_plants
from heatledger.operators.scopes import SingleReportScope
from heatledger.sources.tables import Tables


def plant_protocol(
    spark: SparkSession,
    source: str,
    *,
    plant_name: str,
    period_start: date,
    period_end: date,
    include_developing: bool = False,
    edition: Edition = Edition.PDF,
) -> DataFrame:
    """Grade every defect measured at a plant in a period and list them in protocol order.

    Returns one row per finding, most severe first, with its photos, inspector and intermediate grading values.
    Unless ``include_developing`` is set, only defects that need repair are listed. The word-processor
    edition adds the defect type's short name and the inspector's own assessment.
    """
    scope = SingleReportScope(plant_name, period_start, period_end, include_developing)
    return protocol.build_ordered_report_rows(
        Tables(spark, source), scope, Edition(edition)
    )


def inspection_summary(
    spark: SparkSession,
    source: str,
    *,
    plant_name: str,
    period_start: date,
    period_end: date,
) -> DataFrame:
    """Sum the control points and stickers checked at a plant in a period, by facility and folder."""
    totals = protocol.folder_totals(
        Tables(spark, source), SingleReportScope(plant_name, period_start, period_end)
    )
    return (
        number_rows(totals, [], FOLDER_KEY)
        .select("row_no", *FOLDER_KEY, *FOLDER_COUNT_COLUMNS)
        .orderBy("row_no")
    )


def inspection_dates(
    spark: SparkSession,
    source: str,
    *,
    plant_name: str,
    period_start: date,
    period_end: date,
) -> DataFrame:
    """List the calendar days on which a plant was inspected in a period."""
    days = protocol.inspection_days(
        Tables(spark, source), SingleReportScope(plant_name, period_start, period_end)
    )
    return days.select("inspection_date", "row_no").orderBy("row_no")


def plant_list(spark: SparkSession, source: str) -> DataFrame:
    """Return the sorted names of the plants for which a protocol can be requested."""
    plants = get_selectable_plants(Tables(spark, source))
    return (
        number_rows(plants, [], ["name", "id"])
        .select("row_no", "name")
        .orderBy("row_no")
    )
