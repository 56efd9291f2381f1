"""Streaming job that processes incoming report requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.common import first_match
from heatledger.operators import requests
from heatledger.operators.protocol import Edition
from heatledger.operators.scopes import BatchScope
from heatledger.plans.publishing.results import REJECTED_REQUESTS, store_defect_tables
from heatledger.sources.scratch import materialize
from heatledger.sources.store import Load, StoredTable
from heatledger.sources.tables import Tables
from heatledger.streaming.feeds import Feed

ANSWERS = StoredTable(
    "answers",
    """report_id bigint, outcome string, problems array<string>, data_rows bigint, critical_rows bigint,
    emergency_rows bigint""",
)


def serve_requests(
    spark: SparkSession,
    source: str,
    *,
    feed: Feed,
    output: str,
    edition: Edition = Edition.PDF
) -> StreamingQuery:
    """Process each incoming request exactly once: reject it, or build and store its defect table.

    A single load writes the defect rows to ``DATA``, invalid requests to ``REJECTED_REQUESTS`` and one row per
    request to ``ANSWERS``. Requests already present in ``ANSWERS`` are skipped.
    """

    def process_batch(batch: DataFrame, load: Load) -> None:
        tables = Tables(spark, source).substitute(report_request=batch)
        existing_answers = load.store.read(ANSWERS, keys=batch.select("report_id"))
        new_requests = materialize(
            requests.validate_requests(tables).join(
                existing_answers, "report_id", "left_anti"
            )
        )
        load.write(REJECTED_REQUESTS, requests.rejected(new_requests))
        scope = BatchScope(requests.accepted(new_requests), is_selective=True)
        defect_rows = store_defect_tables(tables, scope, load, Edition(edition))
        load.write(ANSWERS, _build_answers(new_requests, defect_rows))

    return feed.start_loading(feed.read(spark, "report_request"), output, process_batch)


def _build_answers(validated_requests: DataFrame, defect_rows: DataFrame) -> DataFrame:
    count_exprs = {
        "data_rows": count("*"),
        "critical_rows": count_if(col("criticality") == "CRITICAL"),
        "emergency_rows": count_if(col("criticality") == "EMERGENCY"),
    }
    report_counts = defect_rows.groupBy("report_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    is_accepted = col("accepted")
    outcome = first_match(
        [(~is_accepted, "rejected"), (isnull("data_rows"), "empty")]
    ).otherwise("built")
    filled_counts = {
        name: when(is_accepted, coalesce(name, lit(0))) for name in count_exprs
    }
    return validated_requests.join(report_counts, "report_id", "left").withColumns(
        {"outcome": outcome, **filled_counts}
    )
