"""Streaming jobs that raise alerts and track each defect's current grade from incoming measurements.

Each step is joined to a snapshot of the other tables taken on arrival, scanning only the ID ranges its
micro-batch references. A step that arrives before its inspection is stored as pending. Later batches retry the
lookup, but write the step only once more, as a tombstone when it is resolved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.grading import grade_number, is_severe
from heatledger.operators.findings import filter_known_start, findings
from heatledger.operators.grades import graded_steps
from heatledger.operators.joins import find_orphan_keys, prefilter_by_foreign_key
from heatledger.sources.scratch import materialize
from heatledger.sources.store import Load, StoredTable
from heatledger.sources.tables import SCHEMAS, Tables
from heatledger.streaming.feeds import Feed

PENDING_STEPS = StoredTable(
    "waiting_steps",
    f"{SCHEMAS['inspection_step']}, is_settled boolean",
    key=("inspection_id", "id"),
    tombstone="is_settled",
)
ALERTS = StoredTable(
    "alerts",
    """step_id bigint, plant_name string, full_equipment_name string, unit_name string, started_at timestamp_ntz,
    criticality string, t_over_max_excess double""",
    compacted=False,
)
DEFECT_STATES = StoredTable(
    "defect_states",
    """defect_id bigint, last_step_id bigint, last_started_at timestamp_ntz, criticality string,
    t_over_max_excess double, findings bigint, severe_findings bigint""",
    key=("defect_id",),
)
CURRENT_FINDING_COLUMNS = (
    "last_step_id",
    "last_started_at",
    "criticality",
    "t_over_max_excess",
)


def raise_alerts(
    spark: SparkSession, source: str, *, feed: Feed, output: str
) -> StreamingQuery:
    """Grade incoming steps and append each critical or emergency finding to ``ALERTS`` exactly once.

    Grading needs only the step and its defect type, so non-severe steps are filtered out before any writes or further
    lookups and are never stored as pending.
    """

    def append_alerts(batch_df: DataFrame, load: Load) -> None:
        tables = Tables(spark, source)
        severe_df = (
            graded_steps(tables, batch_df).filter(is_severe()).select(batch_df.columns)
        )
        load.write(
            ALERTS, _resolve_new_findings(tables, severe_df, load).filter(is_severe())
        )

    return feed.start_loading(
        feed.read(spark, "inspection_step"), output, append_alerts
    )


def follow_defects(
    spark: SparkSession, source: str, *, feed: Feed, output: str
) -> StreamingQuery:
    """Maintain each defect's current grade and finding counts in ``DEFECT_STATES``.

    The current finding has the latest start time, with ties broken by highest severity, then highest step ID. It is
    computed as a maximum, so the result does not depend on arrival order.
    """

    def upsert_defect_states(batch_df: DataFrame, load: Load) -> None:
        findings_df = filter_known_start(
            _resolve_new_findings(Tables(spark, source), batch_df, load)
        )
        df = findings_df.withColumnsRenamed(
            {"step_id": "last_step_id", "started_at": "last_started_at"}
        )
        df = df.withColumns(
            {"findings": lit(1), "severe_findings": is_severe().cast("int")}
        )
        severity = -grade_number()
        latest = F.max(
            struct(
                "last_started_at",
                severity,
                "last_step_id",
                "criticality",
                "t_over_max_excess",
            )
        )
        agg_cols = [latest[name].alias(name) for name in CURRENT_FINDING_COLUMNS]
        load.fold(
            DEFECT_STATES,
            df,
            agg_cols
            + [F.sum(name).alias(name) for name in ("findings", "severe_findings")],
        )

    return feed.start_loading(
        feed.read(spark, "inspection_step"), output, upsert_defect_states
    )


def _resolve_new_findings(tables: Tables, batch_df: DataFrame, load: Load) -> DataFrame:
    """Return findings for new and pending steps, keeping those with no inspection yet in ``PENDING_STEPS``."""
    incoming_df = materialize(
        batch_df.dropna(subset=["inspection_id", "defect_id", "defect_type_id"])
    )
    pending_df = load.store.read(PENDING_STEPS).drop("is_settled")
    keys_df = materialize(
        incoming_df.unionByName(pending_df)
        .select(col("inspection_id").alias("id"))
        .distinct()
    )
    inspections_df = materialize(
        prefilter_by_foreign_key(tables["inspection"], keys_df, "id").join(
            keys_df, "id"
        )
    )

    matched_keys_df = inspections_df.select(col("id").alias("inspection_id"))
    resolved_df = pending_df.join(matched_keys_df, "inspection_id").withColumn(
        "is_settled", lit(True)
    )
    orphan_keys_df = find_orphan_keys(
        keys_df.toDF("inspection_id"), "inspection_id", inspections_df
    )
    unmatched_df = incoming_df.join(
        orphan_keys_df, "inspection_id", "left_semi"
    ).withColumn("is_settled", lit(False))
    changes_df = load.write(PENDING_STEPS, resolved_df.unionByName(unmatched_df))
    steps_df = incoming_df.unionByName(
        changes_df.filter("is_settled").drop("is_settled")
    )
    return findings(
        tables.substitute(
            inspection_step=steps_df,
            inspection=inspections_df,
            equipment=prefilter_by_foreign_key(
                tables["equipment"], inspections_df, "equipment_id"
            ),
            equipment_defect=prefilter_by_foreign_key(
                tables["equipment_defect"], steps_df, "defect_id"
            ),
        ),
        is_selective=True,
    )
