"""Test the number of rows processed per job and per task."""

import pyarrow.parquet as pq
import pytest

from heatledger import session
from heatledger.operators import joins, ordering, protocol
from heatledger.operators.excerpts import prune_tables_to_scope
from heatledger.operators.requests import get_accepted_requests
from heatledger.operators.scopes import BatchScope
from heatledger.plans.audits.changes import stale_reports
from heatledger.plans.batch.layout import report_equipment_types
from heatledger.plans.publishing.results import publish_reports
from heatledger.plans.publishing.revisions import revise_protocols
from heatledger.sources.scratch import materialize
from heatledger.sources.store import Store
from heatledger.sources.tables import Tables
from heatledger.streaming import findings
from heatledger.streaming.feeds import Feed
from tests.examples import (
    DEVELOPING,
    DEFAULT_TABLES,
    parse_timestamp,
    make_image_links,
    make_image,
    make_equipment,
    make_request,
    make_step,
    make_inspection,
)
from tests.support import arrow_table, assert_same_rows, create_df, write_tables

PREFILTERED_TABLES = (
    "inspection",
    "inspection_step",
    "inspection_image_link",
    "inspection_image",
)


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """Write 40 steps with one image each. Only step 0 is reported; the rest are low severity or predate the period."""
    excluded_steps = [
        make_step(step_id, 1, DEVELOPING) if step_id % 2 else make_step(step_id, 2)
        for step_id in range(1, 40)
    ]
    fleet = {
        "inspection": [make_inspection(1, "06-10"), make_inspection(2, "01-10")],
        "inspection_step": [make_step(0, 1), *excluded_steps],
        "inspection_image": [make_image(image_id) for image_id in range(40)],
        "inspection_image_link": make_image_links(*enumerate(range(40))),
    }
    return write_tables(tmp_path_factory.mktemp("history"), **DEFAULT_TABLES | fleet)


@pytest.fixture
def swept(monkeypatch):
    """Record the join input row counts of ``PREFILTERED_TABLES`` for each defect table built during the test."""
    row_counts = []
    original_defect_table = protocol.defect_table

    def count_and_build(tables, *args):
        row_counts.append(
            [tables[table_name].count() for table_name in PREFILTERED_TABLES]
        )
        return original_defect_table(tables, *args)

    monkeypatch.setattr(protocol, "defect_table", count_and_build)
    return row_counts


def test_revise_protocols_joins_only_reported_rows(
    spark, long_history, tmp_path, swept
):
    assert revise_protocols(spark, long_history, output=str(tmp_path)).collect() == [
        (1, 1, 1, 1, 1, 1, 1, 0)
    ]
    assert swept == [[1, 1, 1, 1]]


def test_id_prefilter_supports_full_bigint_range(spark):
    target_ids = [-(2**63), -65, -1, 0, 63, 64, 2**40 + 5, 2**63 - 1]
    prefilter = joins.build_id_prefilter(
        create_df(spark, [(value,) for value in (*target_ids, None)], "wanted bigint"),
        "wanted",
    )
    df = create_df(
        spark, [(value,) for value in (*target_ids, -2, 7, None)], "id bigint"
    )
    assert sorted(row.id for row in prefilter(df, "id").collect()) == target_ids


def test_pruning_preserves_results_with_saturated_prefilters(spark, odd, monkeypatch):
    monkeypatch.setattr(joins, "_ID_SIEVE_WORDS", 2)
    tables = Tables(spark, odd)
    scope = BatchScope(get_accepted_requests(tables).filter("report_id % 3 = 0"))
    pruned_tables = prune_tables_to_scope(tables, scope)
    for build_result in (
        protocol.defect_table,
        protocol.folder_totals,
        protocol.inspection_days,
    ):
        expected = build_result(tables, scope).collect()
        assert expected
        assert_same_rows(build_result(pruned_tables, scope).collect(), expected)


def test_pruning_with_materialized_scope_preserves_results_with_null_keys_and_duplicate_ids(
    spark, tmp_path
):
    (contact_type,) = DEFAULT_TABLES["defect_type"]
    incomplete_inspections = [
        make_inspection(3, None),
        make_inspection(4, "06-12", None),
    ]
    null_key_steps = [
        make_step(6, None),
        make_step(7, 1, defect_id=None),
        make_step(8, 2, defect_type_id=None),
    ]
    duplicate_key_steps = [
        make_step(1, 1),
        make_step(1, 1),
        make_step(1, 2, DEVELOPING),
        make_step(2, 1, DEVELOPING, defect_type_id=2),
    ]
    fleet = {
        "defect_type": [
            contact_type,
            contact_type,
            contact_type | {"id": 2},
            contact_type | {"id": 2, "t_excess": 5.0},
        ],
        "equipment": [make_equipment(1, total_point_count=3)] * 2,
        "inspection": [
            make_inspection(1, "06-10"),
            make_inspection(1, "06-11"),
            make_inspection(2, "03-10"),
            *incomplete_inspections,
        ],
        "inspection_step": [
            *duplicate_key_steps,
            *null_key_steps,
            make_step(3, 1, DEVELOPING),
            make_step(4, 3),
            make_step(5, 4),
        ],
        "inspection_image": [make_image(1), make_image(2, name=None)],
        "inspection_image_link": make_image_links(
            (1, 1), (1, 1), (1, 2), (2, None), (None, 1)
        ),
        "report_request": [
            make_request(1),
            make_request(1),
            make_request(2, "03-01", "03-31", include_developing="true"),
        ],
    }
    tables = Tables(spark, write_tables(tmp_path, **DEFAULT_TABLES | fleet))
    scope = BatchScope(materialize(get_accepted_requests(tables)))
    pruned_tables = prune_tables_to_scope(tables, scope)
    materialized_scope = scope.with_stored_visits(pruned_tables)
    for build_result in (
        protocol.defect_table,
        protocol.folder_totals,
        protocol.inspection_days,
    ):
        expected = build_result(tables, scope).collect()
        assert {row.report_id for row in expected} == {1, 2}
        assert_same_rows(
            build_result(pruned_tables, materialized_scope).collect(), expected
        )


def test_pruning_drops_steps_with_null_id(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            **DEFAULT_TABLES
            | {"inspection_step": [make_step(1, 1), make_step(None, 1)]}
        ),
    )
    pruned_tables = prune_tables_to_scope(
        tables, BatchScope(get_accepted_requests(tables))
    )
    assert [row.id for row in pruned_tables["inspection_step"].collect()] == [1]


def test_publish_reports_joins_only_reported_rows(spark, long_history, tmp_path, swept):
    assert publish_reports(spark, long_history, output=str(tmp_path)).collect() == [
        (1, 1, 1, 1, 1, 1)
    ]
    assert swept == [[1, 1, 1, 1]]


@pytest.fixture
def long_report(spark, tmp_path):
    """Return a session with two shuffle partitions and source data for a 2,000-row report (last 500 arrive late)."""
    steps = [
        make_step(
            step_id,
            1,
            synced_at=parse_timestamp("01-01" if step_id < 1500 else "07-01"),
        )
        for step_id in range(2000)
    ]
    two_partition_spark = spark.newSession()
    two_partition_spark.conf.set("spark.sql.shuffle.partitions", "2")
    two_partition_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    )
    return two_partition_spark, write_tables(
        tmp_path, **DEFAULT_TABLES | {"inspection_step": steps}
    )


@pytest.fixture
def sorted_per_task(monkeypatch):
    """Record the number of steps each task sorts during the test, with a target of 100 rows per task."""
    partition_sizes = []

    def materialize_and_count(df, *args):
        materialized_df = materialize(df, *args)
        if "step_id" in materialized_df.columns:
            partition_sizes.extend(
                row["count"]
                for row in materialized_df.groupBy("_slice").count().collect()
            )
        return materialized_df

    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(session, "SORTED_BYTES_PER_TASK", 100)
    monkeypatch.setattr(ordering, "materialize", materialize_and_count)
    return partition_sizes


def test_report_equipment_types_bounds_sort_partition_size(
    long_report, sorted_per_task
):
    assert report_equipment_types(*long_report).collect() == [(1, 1, None, 1)]
    assert sum(sorted_per_task) == 2000 and max(sorted_per_task) <= 200
    assert session.get_shuffle_partitions(long_report[0]) == 2


def test_stale_reports_bounds_sort_partition_size(long_report, sorted_per_task):
    assert stale_reports(*long_report).collect() == [
        (1, 2000, 500, 500, parse_timestamp("07-01"), 1501)
    ]
    assert sum(sorted_per_task) == 2000 and max(sorted_per_task) <= 200


def test_alerts_filter_low_severity_steps_before_materialization_and_lookup(
    spark, tmp_path, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(findings, "materialize", materialize_and_count)
    fleet = {
        "inspection": [
            make_inspection(inspection_id, "06-10") for inspection_id in range(30)
        ]
    }
    source = write_tables(tmp_path / "fleet", **DEFAULT_TABLES | fleet)
    output = str(tmp_path / "out")
    steps = [make_step(0, 0), *(make_step(i, i, DEVELOPING) for i in range(1, 30))]
    (tmp_path / "inspection_step").mkdir()
    pq.write_table(
        arrow_table("inspection_step", steps),
        tmp_path / "inspection_step" / "0.parquet",
    )
    findings.raise_alerts(
        spark, source, feed=Feed(str(tmp_path)), output=output
    ).awaitTermination()
    assert [
        row.step_id for row in Store(spark, output).read(findings.ALERTS).collect()
    ] == [0]
    assert set(row_counts) == {1}
