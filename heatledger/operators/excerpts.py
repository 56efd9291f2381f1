"""Prune the tables to the rows needed by a batch of reports."""

from pyspark.sql import functions as F

from heatledger.functions.grading import is_severe
from heatledger.functions.times import PeriodRule
from heatledger.operators.grades import graded_steps, get_steps
from heatledger.operators.joins import build_id_prefilter
from heatledger.operators.scopes import BatchScope
from heatledger.sources.scratch import ZSTD_OPTIONS, materialize
from heatledger.sources.tables import Tables


def prune_tables_to_scope(tables: Tables, scope: BatchScope) -> Tables:
    """Drop most rows that the scope's reports do not need, without changing their three outputs.

    Rows are prefiltered at scan time, so a job that builds its reports in several batches shuffles only the rows each
    batch prints instead of the full history every time. The remaining steps and links are read several times, so
    they are materialized, without their arrival times, and their source tables are scanned only once.
    """
    scoped_visits = scope.select(scope.visits(tables), PeriodRule.DEFECT_TABLE)
    scoped_visits = materialize(
        scoped_visits.select("inspection_id", "equipment_id", "include_developing"),
        ZSTD_OPTIONS,
    )
    visit_prefilter = build_id_prefilter(scoped_visits, "inspection_id")
    include_developing_prefilter = build_id_prefilter(
        scoped_visits.filter("include_developing"), "inspection_id"
    )

    steps = (
        get_steps(tables).dropna(subset=["step_id", "defect_id"]).drop("step_synced_at")
    )
    graded = graded_steps(
        _with_strictest_limits(tables), visit_prefilter(steps, "inspection_id")
    )
    report_steps = include_developing_prefilter(
        graded, "inspection_id", also=is_severe()
    ).select(*steps.columns)
    report_steps = materialize(
        report_steps.withColumnRenamed("step_id", "id"), ZSTD_OPTIONS
    )
    links = build_id_prefilter(report_steps, "id")(
        tables["inspection_image_link"], "inspection_step_id"
    )
    links = materialize(links.drop("synced_at"))
    return tables.substitute(
        equipment=build_id_prefilter(scoped_visits, "equipment_id")(
            tables["equipment"], "id"
        ),
        inspection=visit_prefilter(tables["inspection"], "id"),
        inspection_step=report_steps,
        inspection_image_link=links,
        inspection_image=build_id_prefilter(links, "image_id")(
            tables["inspection_image"], "id"
        ),
    )


def _with_strictest_limits(tables: Tables) -> Tables:
    """Deduplicate defect types, keeping the lowest limits, so that the join does not duplicate steps."""
    limits = [F.min(name).alias(name) for name in ("t_max", "t_excess")]
    return tables.substitute(
        defect_type=tables["defect_type"].groupBy("id").agg(*limits)
    )
