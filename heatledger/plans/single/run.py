"""End-to-end run of a single protocol, from raw form parameters to stored results and a title page."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, when

from heatledger.functions import wording
from heatledger.functions.common import collect_ordered_list
from heatledger.operators import protocol, title_page
from heatledger.operators.parameters import validate_values
from heatledger.operators.protocol import FOLDER_KEY, Edition
from heatledger.operators.requests import (
    FORM_VERSION,
    PROTOCOL_PARAMETERS,
    get_selectable_plants,
)
from heatledger.operators.scopes import SingleReportScope
from heatledger.sources.report_runs import ReportRun
from heatledger.sources.scratch import new_scratch_path
from heatledger.sources.tables import Tables

log = logging.getLogger(__name__)

TITLE_PAGE_SCHEMA = """
    title string, data_rows bigint, summary_rows bigint, date_rows bigint, point_count bigint,
    sticker_count bigint, dates_text string, equipment_types array<string>, inspectors_text string"""


def protocol_report_run(
    spark: SparkSession,
    source: str,
    *,
    parameters: Mapping[str, str],
    edition: Edition = Edition.PDF,
    report_id: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Run one protocol from its raw parameters, write its three result tables and return its title page.

    Parameters are validated before any query runs. Missing or malformed ones raise ``ParameterError``; for a plant
    that is not selectable, the result is empty and nothing is written. The tables ``data``, ``inspection_summary``
    and ``inspection_dates`` are written to ``output``, followed last by the run metadata in ``run.json``.
    Stored rows include ``row_no``, and ``report_id`` so that several runs can be read together.
    """
    edition = Edition(edition)
    tables = Tables(spark, source)
    parsed_params = validate_values(spark, parameters, PROTOCOL_PARAMETERS)
    if (
        get_selectable_plants(tables)
        .filter(col("name") == parsed_params["plant_name"])
        .isEmpty()
    ):
        log.warning(
            "no protocol was made: %r is not in the plant list",
            parsed_params["plant_name"],
        )
        return spark.createDataFrame([], TITLE_PAGE_SCHEMA)

    scope_args = (
        parsed_params[name]
        for name in ("plant_name", "period_start", "period_end", "include_developing")
    )
    scope = SingleReportScope(*scope_args).with_stored_visits(tables)
    results = {
        "data": protocol.build_full_defect_rows(tables, scope, edition),
        "inspection_summary": scope.number(
            protocol.folder_totals(tables, scope), FOLDER_KEY
        ),
        "inspection_dates": protocol.inspection_days(tables, scope),
    }
    results = {
        name: df.withColumn("report_id", lit(report_id).cast("bigint"))
        for name, df in results.items()
    }
    run = ReportRun(
        edition.template_name, edition.report_name, FORM_VERSION, parsed_params, results
    )
    stored_run = run.store(spark, output or new_scratch_path(spark, "protocol"))

    report = spark.range(report_id, report_id + 1, numPartitions=1).toDF("report_id")
    report = report.withColumns(
        {name: lit(value) for name, value in parsed_params.items()}
    )
    return _build_title_page(report, *stored_run.results.values())


def _build_title_page(
    report: DataFrame, defect_rows: DataFrame, summary: DataFrame, days: DataFrame
) -> DataFrame:
    row_no = col("row_no")
    equipment_types = title_page.equipment_types(defect_rows, row_no).agg(
        collect_ordered_list("equipment_type_name", "first_place")
    )
    inspector_names = title_page.inspectors(defect_rows, row_no).agg(
        collect_ordered_list("full_name", "first_place")
    )
    inspectors_text = when(
        col("data_rows") > 0, array_join(inspector_names.scalar(), ", ")
    ).otherwise(wording.UNNAMED_INSPECTORS)
    return title_page.with_date_line(
        title_page.with_totals(report, defect_rows, summary), days
    ).select(
        title_page.title().alias("title"),
        "data_rows",
        "summary_rows",
        col("day_count").alias("date_rows"),
        "point_count",
        "sticker_count",
        "dates_text",
        equipment_types.scalar().alias("equipment_types"),
        inspectors_text.alias("inspectors_text"),
    )
