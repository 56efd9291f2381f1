"""Track defect severity over time.

A *reading* is the worst grade recorded for a registered defect in a visit with a known start time. A *track* is the
time series of readings for one defect on one piece of equipment. An *episode* is a run of consecutive severe readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from heatledger.functions.grading import is_severe
from heatledger.operators.findings import (
    filter_known_start,
    filter_registered_defects,
    visits,
)
from heatledger.operators.grades import graded_steps
from heatledger.operators.ordering import OrderedRows
from heatledger.sources.tables import Tables

TRACK_KEY = ("defect_id", "equipment_id")
TRACK_ORDER = ("started_at", "inspection_id")


def readings(tables: Tables, *aggregates: Column) -> DataFrame:
    """Return all readings with their ``grade``, any additional step ``aggregates`` and the visit columns."""
    worst_grade = F.min("criticality_numeric").alias("grade")
    grouped = (
        graded_steps(tables)
        .groupBy("defect_id", "inspection_id")
        .agg(worst_grade, *aggregates)
    )
    return filter_registered_defects(grouped, tables).join(
        filter_known_start(visits(tables)), "inspection_id"
    )


def sort_by_track(df: DataFrame, columns: Sequence[str]) -> OrderedRows:
    """Sort readings chronologically within each track, keeping ``grade`` and ``columns``."""
    return OrderedRows.sort(
        df.select(*TRACK_KEY, *TRACK_ORDER, "grade", *columns), TRACK_KEY, TRACK_ORDER
    )


def latest_reading() -> Column:
    """Return an aggregate for the latest reading, as a struct of ``started_at``, ``inspection_id`` and ``grade``."""
    return F.max(struct(*TRACK_ORDER, "grade"))


def build_episodes(tables: Tables) -> DataFrame:
    """Return one row per track and ``episode_no``, with its time range, first and worst grades, and ``cleared_at``."""
    severe = is_severe("grade")
    starts_episode = severe & ~is_severe("previous.grade").eqNullSafe(True)
    tracks = sort_by_track(readings(tables), [])
    numbered = tracks.with_previous("previous", "grade").with_running_sum(
        "episode_no", starts_episode.cast("bigint")
    )
    # Non-severe readings inherit the preceding episode's number, so the earliest one gives cleared_at.
    grouped = (
        numbered.rows().filter(col("episode_no") > 0).groupBy(*TRACK_KEY, "episode_no")
    )
    return grouped.agg(
        F.min("started_at").alias("first_seen"),
        F.max(when(severe, col("started_at"))).alias("last_seen"),
        count_if(severe).alias("readings"),
        F.min(when(starts_episode, col("grade"))).alias("first_grade"),
        F.min("grade").alias("worst_grade"),
        F.min(when(~severe, col("started_at"))).alias("cleared_at"),
    )
