"""Validate report requests and build the defect tables and summaries for the accepted ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from heatledger.functions.printing import PRINTED_VALUES, debug_values
from heatledger.operators import protocol, requests
from heatledger.operators.protocol import Edition
from heatledger.operators.requests import get_accepted_requests
from heatledger.operators.scopes import BatchScope
from heatledger.sources.report_rows import fetch_report, write_report_rows
from heatledger.sources.scratch import materialize, new_scratch_path
from heatledger.sources.tables import Tables


def report_request_check(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Cast and validate each request's parameters, apply defaults and report validation errors.

    Writes two tables under ``output``: ``accepted`` with typed values, and ``rejected`` with raw values and
    their errors. Returns one row per request, with null for each invalid parameter.
    """
    output = output or new_scratch_path(spark, "requests")
    validated_requests = materialize(requests.validate_requests(Tables(spark, source)))
    requests.accepted(validated_requests).write.parquet(f"{output}/accepted")
    requests.rejected(validated_requests).write.parquet(f"{output}/rejected")
    free_text_columns = (
        "thermal_device_type",
        "thermal_device_serial",
        "thermal_device_certificate",
    )
    return validated_requests.select(
        "report_id", "accepted", "problems", "typed.*"
    ).drop(*free_text_columns)


def batch_protocols(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Build and write the defect tables of all requested protocols.

    Each report contains the same rows that ``plant_protocol`` returns for its plant, period and grade filter.
    Use ``stored_protocol`` to read a single report back from ``output``.
    """
    tables = Tables(spark, source)
    defect_rows = protocol.defect_table(
        tables, BatchScope(get_accepted_requests(tables))
    )
    return write_report_rows(
        defect_rows, output or new_scratch_path(spark, "protocols")
    )


def stored_protocol(spark: SparkSession, source: str, *, report_id: int) -> DataFrame:
    """Read a single report's rows, in order, from the ``batch_protocols`` output directory at ``source``."""
    return fetch_report(spark.read.parquet(source), report_id)


def batch_protocols_docx(spark: SparkSession, source: str) -> DataFrame:
    """Build the DOCX edition of all requested protocols and flag the rows that need a group heading.

    A new group starts whenever the grade or equipment kind changes. This edition interleaves motors and
    panels, so the same heading can appear many times; ``group_no`` is the running count of groups.
    """
    tables = Tables(spark, source)
    heading_columns = ["criticality", "is_panel"]
    output_columns = [
        *heading_columns,
        "full_equipment_name",
        "defect_type_short_name",
        "sticker_name",
        "is_attention_required",
    ]
    starts_group = ~struct(*heading_columns).eqNullSafe(col("previous"))
    return (
        protocol.build_sorted_defect_rows(
            tables,
            BatchScope(get_accepted_requests(tables)),
            output_columns,
            Edition.DOCX,
        )
        .with_previous("previous", *heading_columns)
        .with_running_sum("group_no", starts_group.cast("bigint"))
        .numbered()
        .select(
            "report_id",
            "step_id",
            "row_no",
            *output_columns,
            starts_group.alias("starts_group"),
            "group_no",
        )
    )


def batch_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Build the folder summaries of all requested protocols and flag the rows that need a facility heading."""
    tables = Tables(spark, source)
    return protocol.summary_rows(tables, BatchScope(get_accepted_requests(tables)))


def debug_fields(spark: SparkSession, source: str) -> DataFrame:
    """Format the values used to compute each grade, for protocols requested in debug mode."""
    tables = Tables(spark, source)
    scope = BatchScope(get_accepted_requests(tables).filter("debug"))
    defect_rows = protocol.build_defect_rows(
        tables, scope, ["step_id", *PRINTED_VALUES]
    )
    return defect_rows.select(
        "report_id",
        "step_id",
        *[text.alias(name) for name, text in debug_values().items()],
    )
