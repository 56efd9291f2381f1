"""Layout data for each requested protocol: title page, table of contents, signatures and image manifest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnull, lit, row_number

from heatledger.functions.common import nulls_last_key
from heatledger.functions.grading import grade_name
from heatledger.functions.labels import PHOTO_KINDS, photo_file_name
from heatledger.functions.printing import group_label
from heatledger.operators import galleries, protocol, title_page
from heatledger.operators.ordering import number_rows
from heatledger.operators.protocol import Edition
from heatledger.operators.requests import get_accepted_requests
from heatledger.operators.scopes import BatchScope
from heatledger.sources.tables import Tables


def report_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the point and sticker totals for each protocol's title page, and the basis used to compute them."""
    tables = Tables(spark, source)
    scope = BatchScope(get_accepted_requests(tables))
    defect_rows = protocol.build_defect_rows(tables, scope, ["is_sticker_present"])
    totals = title_page.with_totals(
        scope.reports, defect_rows, protocol.folder_totals(tables, scope)
    )
    return totals.select(
        "report_id",
        "data_rows",
        "summary_rows",
        "basis",
        "point_count",
        "sticker_count",
    )


def report_date_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each protocol's title and formatted inspection dates, falling back to its period if there are none."""
    tables = Tables(spark, source)
    scope = BatchScope(get_accepted_requests(tables))
    date_lines = title_page.with_date_line(
        scope.reports, protocol.inspection_days(tables, scope)
    )
    return date_lines.select(
        "report_id", title_page.title().alias("title"), "day_count", "dates_text"
    )


def report_equipment_types(spark: SparkSession, source: str) -> DataFrame:
    """List the equipment types on each protocol's title page, in order of first appearance."""
    tables = Tables(spark, source)
    defect_rows = protocol.build_numbered_defect_rows(
        tables, BatchScope(get_accepted_requests(tables)), ["equipment_type_name"]
    )
    equipment_types = title_page.equipment_types(defect_rows, col("row_no"))
    return number_rows(
        equipment_types, ["report_id"], ["first_place"], "list_no"
    ).select(
        "report_id",
        "list_no",
        "equipment_type_name",
        col("first_place").alias("first_row_no"),
    )


def report_signatures(spark: SparkSession, source: str) -> DataFrame:
    """List the inspectors who sign each protocol, in order of first appearance.

    A protocol without rows gets one blank signature. Names are ordered by their minimum sort key,
    which avoids sorting the defect rows themselves.
    """
    tables = Tables(spark, source)
    scope = BatchScope(get_accepted_requests(tables))
    defect_rows = protocol.build_defect_rows(
        tables, scope, [*Edition.PDF.order, "full_name"]
    )
    inspector_names = title_page.first_appearances(
        defect_rows, "full_name", nulls_last_key(Edition.PDF.order)
    )
    signers = scope.reports.select("report_id").join(
        inspector_names, "report_id", "left"
    )
    signers = signers.filter((col("full_name") != "") | isnull("first_place"))
    numbered = number_rows(signers, ["report_id"], ["first_place"], "signature_no")
    return numbered.select("report_id", "signature_no", "full_name")


def report_sections(spark: SparkSession, source: str) -> DataFrame:
    """Build each protocol's table of contents: one section per grade and equipment kind, with its row range.

    Grade and kind are the leading sort keys, so the ranges can be derived from at most six counts per report.
    """
    tables = Tables(spark, source)
    defect_rows = protocol.build_defect_rows(
        tables,
        BatchScope(get_accepted_requests(tables)),
        ["criticality_numeric", "is_panel"],
    )
    sections = defect_rows.groupBy("report_id", "criticality_numeric", "is_panel").agg(
        count("*").alias("row_count")
    )
    section_window = Window.partitionBy("report_id").orderBy(
        "criticality_numeric", "is_panel"
    )
    last_row_no = F.sum("row_count").over(section_window)
    return sections.withColumn("criticality", grade_name()).select(
        "report_id",
        row_number().over(section_window).cast("bigint").alias("section_no"),
        "criticality",
        "is_panel",
        group_label().alias("group_label"),
        (last_row_no - col("row_count") + 1).alias("first_row_no"),
        last_row_no.alias("last_row_no"),
        "row_count",
    )


def report_image_manifest(spark: SparkSession, source: str) -> DataFrame:
    """List each protocol's distinct photo files in print order, for prefetching."""
    tables = Tables(spark, source)
    defect_rows = protocol.build_numbered_defect_rows(
        tables, BatchScope(get_accepted_requests(tables)), []
    )
    image_links = defect_rows.join(
        galleries.filter_gallery_links(galleries.get_image_links(tables), tables),
        "step_id",
    )
    files = image_links.groupBy("report_id", "image_id", "image_type").agg(
        F.min("row_no").alias("first_row_no"), count("*").alias("uses")
    )
    kind_no = array_position(lit(list(PHOTO_KINDS)), col("image_type"))
    files = files.withColumns(
        {"kind_no": kind_no, "file_name": photo_file_name()}
    ).drop("image_id")
    numbered = number_rows(
        files, ["report_id"], ["first_row_no", "kind_no", "file_name"], "fetch_no"
    )
    return numbered.select(
        "report_id", "file_name", "image_type", "fetch_no", "first_row_no", "uses"
    )
