"""Build the three datasets of a protocol: the defect table, the folder summary and the inspection days.

Each is keyed by ``report_id`` and selects its visits through a ``Scope``, so a single plant's protocol and a
batch of a million requests share the same code path.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, row_number, when

from heatledger.functions import wording
from heatledger.functions.grading import grade_name, is_reported_grade
from heatledger.functions.times import PeriodRule, truncate_to_day
from heatledger.operators.findings import (
    is_equipment,
    filter_registered_defects,
    filter_registered_defects_by_distinct_ids,
)
from heatledger.operators.galleries import (
    GALLERY_COLUMNS,
    galleries,
    build_galleries,
    get_image_links,
)
from heatledger.operators.grades import (
    graded_steps,
    get_steps,
    with_defect_type,
    with_sticker_type,
)
from heatledger.operators.joins import prefilter_by_join_key
from heatledger.operators.ordering import OrderedRows
from heatledger.operators.scopes import SingleReportScope, Scope
from heatledger.session import bounded_tasks
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

FOLDER_KEY = ("facility_name", "full_folder_name")
FOLDER_COUNT_COLUMNS = ("total_point_count", "total_sticker_count")
DEFECT_TABLE_COLUMNS = """
    report_id step_id row_no criticality is_panel full_equipment_name equipment_type_name defect_type_name
    unit_name is_sticker_present sticker_name full_name t_over_max_excess visual_image_ids thermal_image_ids
""".split()
# Schema of a defect row, including every intermediate value used to compute its grade.
DEFECT_ROW_SCHEMA = """
    step_id bigint, row_no bigint, full_equipment_name string, defect_type_name string, unit_name string,
    visual_image_ids array<string>, thermal_image_ids array<string>, is_sticker_present boolean, sticker_name string,
    t_sticker string, is_test_ready boolean, t_environment double, t_similar_unit double, t_observed double,
    t_max double, t_excess double, measured_current double, nominal_current double, load_factor double,
    t_observed_excess double, equipment_type_name string, is_panel string, full_name string, t_sticker_min double,
    load_factor_range string, t_observed_excess_100 double, t_observed_excess_50 double,
    t_observed_excess_medium_fallback double, criticality_sticker_numeric int, criticality_load_numeric int,
    t_sticker_excess double, t_thermal_excess double, t_over_max_excess double, criticality_numeric int,
    criticality string, criticality_sort int"""
DOCX_EXTRA_COLUMNS = ("defect_type_short_name", "is_attention_required")


class Edition(StrEnum):
    """The output format of a protocol.

    The PDF edition lists motors before panels. The DOCX edition interleaves them and includes only
    steps with a known sticker type.
    """

    PDF = "pdf"
    DOCX = "docx"

    @property
    def template_name(self) -> str:
        return "thermal_protocol" if self is Edition.PDF else "thermal_protocol_docx"

    @property
    def report_name(self) -> str:
        return (
            wording.FORM_NAME if self is Edition.PDF else f"{wording.FORM_NAME} (DOCX)"
        )

    @property
    def order(self) -> list[str]:
        """The sort columns of the defect table. ``step_id`` breaks ties, so numbering is deterministic."""
        kind_columns = ["is_panel"] if self is Edition.PDF else []
        return [
            "criticality_numeric",
            *kind_columns,
            "full_equipment_name",
            "defect_type_name",
            "unit_name",
            "step_id",
        ]

    @property
    def extras(self) -> tuple[str, ...]:
        """The columns specific to this edition."""
        return DOCX_EXTRA_COLUMNS if self is Edition.DOCX else ()

    @property
    def columns(self) -> list[str]:
        """All defect table columns, including the measurements."""
        return [
            *(field.split()[0] for field in DEFECT_ROW_SCHEMA.split(",")),
            *self.extras,
        ]


def build_defect_rows(
    tables: Tables, scope: Scope, columns: Sequence[str], edition: Edition = Edition.PDF
) -> DataFrame:
    """Return each report's unsorted defect rows with ``report_id`` and ``columns``.

    Inspector, sticker type and gallery lookups are joined only when needed for the requested output.
    """
    columns = list(dict.fromkeys(["report_id", *columns]))
    get_findings = (
        _get_findings_by_lookup if scope.is_selective else _get_findings_by_full_scan
    )
    return get_findings(
        tables, _get_covered_inspections(tables, scope, columns), columns, edition
    ).select(*columns)


def build_ordered_report_rows(
    tables: Tables, scope: SingleReportScope, edition: Edition
) -> DataFrame:
    """Return a single report's defect rows with all of the edition's columns, ordered by ``row_no``.

    Row numbers are computed from the sort keys alone and then joined to the other columns and the photos, so the
    wide rows are sorted only once, in the final step.
    """
    candidates = _get_candidate_steps(
        tables,
        _get_covered_inspections(tables, scope, edition.columns),
        edition.columns,
        edition,
    )
    sort_keys_df = filter_registered_defects(candidates, tables).select(*edition.order)
    defect_rows = candidates.join(
        scope.number(sort_keys_df, edition.order).select("step_id", "row_no"), "step_id"
    )
    defect_rows = defect_rows.join(
        build_galleries(candidates, tables), "step_id", "left"
    )
    return (
        _with_criticality_sort_key(defect_rows)
        .select(*edition.columns)
        .orderBy("row_no")
    )


def _get_covered_inspections(
    tables: Tables, scope: Scope, columns: list[str]
) -> DataFrame:
    covered = scope.select(scope.visits(tables), PeriodRule.DEFECT_TABLE)
    if "full_name" not in columns:
        return covered
    return covered.join(
        tables["inspector"].withColumnRenamed("id", "inspector_id"),
        "inspector_id",
        "left",
    )


def _get_findings_by_full_scan(
    tables: Tables, covered: DataFrame, columns: list[str], edition: Edition
) -> DataFrame:
    """Get findings for a broad scope: process all steps while the rows are narrow, then join visits and names."""
    steps = graded_steps(
        tables, filter_registered_defects_by_distinct_ids(get_steps(tables), tables)
    )
    if _needs_galleries(columns):
        steps = steps.join(
            galleries(get_image_links(tables), tables), "step_id", "left"
        )
    reported_steps = steps.join(covered, "inspection_id").filter(is_reported_grade())
    return _with_stickers(
        _with_type_names(reported_steps, tables), tables, columns, edition
    )


def _get_findings_by_lookup(
    tables: Tables, covered: DataFrame, columns: list[str], edition: Edition
) -> DataFrame:
    """Get findings for a selective scope: look up the covered visits' steps, then their defects and photos."""
    candidates = _get_candidate_steps(tables, covered, columns, edition)
    defect_rows = filter_registered_defects_by_distinct_ids(candidates, tables)
    return (
        defect_rows.join(build_galleries(candidates, tables), "step_id", "left")
        if _needs_galleries(columns)
        else defect_rows
    )


def _get_candidate_steps(
    tables: Tables, covered: DataFrame, columns: list[str], edition: Edition
) -> DataFrame:
    """Return the reportable steps of a small set of visits, before filtering to registered defects.

    Each stage is materialized so that Spark knows its size and can broadcast it if it is small enough, instead of
    shuffling a large table to match a few rows. Unless the measurements are requested, steps are graded before the
    join so that those columns can be pruned.
    """

    def prune_and_materialize(df: DataFrame, *keys: str) -> DataFrame:
        return materialize(
            df.select([name for name in df.columns if name in (*keys, *columns)])
        )

    covered = prune_and_materialize(covered, "inspection_id", "include_developing")
    steps = prefilter_by_join_key(get_steps(tables), covered, "inspection_id")
    if "t_observed" in columns:
        steps = graded_steps(tables, steps.join(covered, "inspection_id"))
    else:
        steps = _with_type_names(
            graded_steps(tables, steps).join(covered, "inspection_id"), tables
        )
    reported_steps = _with_stickers(steps, tables, columns, edition).filter(
        is_reported_grade()
    )
    return prune_and_materialize(
        reported_steps.filter(isnotnull("defect_id")), "step_id", "defect_id"
    )


def _with_type_names(steps: DataFrame, tables: Tables) -> DataFrame:
    """Rejoin the defect type to graded steps, so that only its ID passes through the upstream shuffles."""
    return with_defect_type(
        steps.drop("defect_type_name", "defect_type_short_name", "t_max", "t_excess"),
        tables,
    )


def _with_stickers(
    steps: DataFrame, tables: Tables, columns: list[str], edition: Edition
) -> DataFrame:
    if edition is Edition.DOCX:
        return with_sticker_type(steps, tables, "inner")
    return with_sticker_type(steps, tables) if "sticker_name" in columns else steps


def _needs_galleries(columns: list[str]) -> bool:
    return any(name in columns for name in GALLERY_COLUMNS.values())


def _with_criticality_sort_key(df: DataFrame) -> DataFrame:
    return df.withColumn("criticality_sort", col("criticality_numeric"))


def build_sorted_defect_rows(
    tables: Tables, scope: Scope, columns: Sequence[str], edition: Edition = Edition.PDF
) -> OrderedRows:
    """Return each report's defect rows in the edition's sort order, with the sort keys and ``columns``."""
    return scope.sort(
        build_defect_rows(tables, scope, [*edition.order, *columns], edition),
        edition.order,
    )


def build_numbered_defect_rows(
    tables: Tables, scope: Scope, columns: Sequence[str], edition: Edition = Edition.PDF
) -> DataFrame:
    """Return each report's defect rows with ``row_no``, the sort keys and ``columns``.

    For a non-selective scope, the number of join and sort tasks scales with the step count.
    """
    required_columns = [*edition.order, *(name for name in columns if name != "row_no")]
    with (
        nullcontext()
        if scope.is_selective
        else bounded_tasks(tables.spark, get_steps(tables).count())
    ):
        return scope.number(
            build_defect_rows(tables, scope, required_columns, edition), edition.order
        )


def defect_table(
    tables: Tables, scope: Scope, edition: Edition = Edition.PDF
) -> DataFrame:
    """Build the defect table for storage and downstream use, with row numbers, display names and photo IDs."""
    columns = [*DEFECT_TABLE_COLUMNS, *edition.extras]
    defect_rows = build_numbered_defect_rows(
        tables, scope, [name for name in columns if name != "criticality"], edition
    )
    return defect_rows.withColumn("criticality", grade_name()).select(*columns)


def build_full_defect_rows(tables: Tables, scope: Scope, edition: Edition) -> DataFrame:
    """Return the numbered defect rows with ``report_id`` and all of the edition's columns."""
    defect_rows = build_numbered_defect_rows(
        tables,
        scope,
        [name for name in edition.columns if name != "criticality_sort"],
        edition,
    )
    return _with_criticality_sort_key(defect_rows).select("report_id", *edition.columns)


def folder_totals(tables: Tables, scope: Scope) -> DataFrame:
    """Sum control points and stickers per report and folder. Equipment is counted once per inspection."""
    covered = scope.tally(
        scope.visits(tables).filter(is_equipment()),
        PeriodRule.SUMMARY,
        FOLDER_KEY,
        FOLDER_COUNT_COLUMNS,
    )
    return covered.groupBy("report_id", *FOLDER_KEY).agg(
        *[F.sum(name).alias(name) for name in FOLDER_COUNT_COLUMNS]
    )


def summary_rows(tables: Tables, scope: Scope) -> DataFrame:
    """Return the folder totals with ``row_no`` and a ``starts_facility`` flag for rows that need a facility heading.

    The heading is initially an empty string, so a first facility with an empty name gets no heading.
    """
    totals = (
        scope.sort(folder_totals(tables, scope), FOLDER_KEY)
        .with_previous("previous", "facility_name")
        .numbered()
    )
    previous_facility = when(isnull("previous"), "").otherwise(
        col("previous.facility_name")
    )
    starts_facility = ~col("facility_name").eqNullSafe(previous_facility)
    return totals.select(
        "report_id",
        "row_no",
        *FOLDER_KEY,
        *FOLDER_COUNT_COLUMNS,
        starts_facility.alias("starts_facility"),
    )


def inspection_days(tables: Tables, scope: Scope) -> DataFrame:
    """Number each report's distinct inspection dates. One row per date keeps the window partitions small."""
    covered = scope.tally(scope.visits(tables), PeriodRule.SUMMARY, (), ())
    days = covered.select(
        "report_id", "plant_name", truncate_to_day().alias("inspection_date")
    ).distinct()
    row_no = row_number().over(
        Window.partitionBy("report_id", "plant_name").orderBy("inspection_date")
    )
    return days.select(
        "report_id", "inspection_date", row_no.cast("bigint").alias("row_no")
    )
