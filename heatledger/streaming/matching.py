"""Streaming join of inspection steps with their inspections.

Both sides are persisted in the store rather than in streaming state, so no watermark drops out-of-order rows and a
skewed inspection's steps are split at run time like those of any other skewed join key.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.times import SECONDS_PER_DAY, seconds_between
from heatledger.sources.scratch import materialize
from heatledger.sources.store import Load, StoredTable
from heatledger.streaming.feeds import Feed

MATCHES = StoredTable(
    "matches",
    """step_id bigint, inspection_id bigint, is_matched boolean, equipment_id bigint, started_at timestamp_ntz,
    step_came_first boolean, is_waiting boolean, step_synced_at timestamp_ntz""",
    key=("inspection_id", "step_id"),
)
KNOWN_INSPECTIONS = StoredTable(
    "known_inspections",
    "inspection_id bigint, equipment_id bigint, started_at timestamp_ntz, synced_at timestamp_ntz",
    key=("inspection_id",),
)
STEP_COLUMNS = ("step_id", "inspection_id", "step_synced_at")


def match_steps(
    spark: SparkSession, *, feed: Feed, output: str, window_days: int = 7
) -> StreamingQuery:
    """Match each step with its inspection if the two were synced within ``window_days``, in either order.

    Every step is written to ``MATCHES`` immediately. It is flagged ``is_waiting`` until its inspection arrives, at
    which point the row is updated. A step still waiting ``window_days`` after its ``step_synced_at`` is overdue.
    The result does not depend on file order or micro-batch boundaries.
    """
    steps = (
        feed.read(spark, "inspection_step")
        .select("id", "inspection_id", "synced_at")
        .toDF(*STEP_COLUMNS)
    )
    inspections = (
        feed.read(spark, "inspection")
        .withColumnRenamed("id", "inspection_id")
        .drop("inspector_id")
    )
    events = steps.unionByName(inspections, allowMissingColumns=True)
    return feed.start_loading(
        events, output, partial(_match_steps, window_days=window_days)
    )


def _match_steps(batch: DataFrame, load: Load, window_days: int) -> None:
    """Upsert match results for the batch's steps and for stored steps that were waiting for its inspections."""
    batch, store = materialize(batch), load.store
    steps = batch.filter(isnotnull("step_id")).select(*STEP_COLUMNS)
    new_inspections = load.write(KNOWN_INSPECTIONS, batch.filter(isnull("step_id")))
    stored_inspections = store.read(
        KNOWN_INSPECTIONS, keys=steps.select("inspection_id")
    )
    inspections = materialize(
        stored_inspections.unionByName(new_inspections).dropDuplicates(
            ["inspection_id"]
        )
    )
    waiting_steps = (
        store.read(MATCHES, keys=new_inspections.select("inspection_id"))
        .filter("is_waiting")
        .select(*STEP_COLUMNS)
    )

    lead_seconds = seconds_between(col("step_synced_at"), col("synced_at"))
    is_matched = coalesce(
        F.abs(lead_seconds) <= window_days * SECONDS_PER_DAY, lit(False)
    )
    details = {
        "equipment_id": col("equipment_id"),
        "started_at": col("started_at"),
        "step_came_first": lead_seconds > 0,
    }
    match_columns = {
        "is_matched": is_matched,
        "is_waiting": isnotnull("inspection_id") & isnull("synced_at"),
        **{name: when(is_matched, value) for name, value in details.items()},
    }
    load.write(
        MATCHES,
        steps.union(waiting_steps)
        .join(inspections, "inspection_id", "left")
        .withColumns(match_columns),
    )
