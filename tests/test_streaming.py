"""Compare streaming results with batch recomputation under out-of-order data, restarts and micro-batch replays."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heatledger import crosscheck
from heatledger.plans.publishing.results import DATA, REJECTED_REQUESTS
from heatledger.sources.files import StoragePath
from heatledger.sources.store import Store
from heatledger.streaming.feeds import Feed
from heatledger.streaming.findings import (
    ALERTS,
    DEFECT_STATES,
    PENDING_STEPS,
    follow_defects,
    raise_alerts,
)
from heatledger.streaming.galleries import GALLERIES, collect_galleries
from heatledger.streaming.matching import MATCHES, match_steps
from heatledger.streaming.plant_days import PLANT_DAYS, total_plant_days
from heatledger.streaming.requests import ANSWERS, serve_requests
from tests import examples
from tests.odd_fleet import make_edge_case_fleet
from tests.support import (
    arrow_table,
    assert_matches_sql,
    collect_by_key,
    run_reference_sql,
    write_tables,
)

FLEET = make_edge_case_fleet()


class StreamRunner:
    """Test harness that restarts a streaming query from its checkpoint for each delivery of input files."""

    def __init__(self, spark, folder, start):
        self.arrivals = folder / "arrivals"
        self.output = str(folder / "output")
        self.start = partial(start, feed=Feed(str(self.arrivals)), output=self.output)
        self.store = Store(spark, self.output)

    def deliver(self, **tables):
        for table_name, rows in tables.items():
            table_dir = self.arrivals / table_name
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(table_name, rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        self.start().awaitTermination()

    def deliver_and_fail(self, after_commit, **tables):
        """Fail a micro-batch just before or after its load is committed; Spark replays it in both cases."""
        original_create_text = StoragePath.create_text

        def failing_create_text(path, text):
            if after_commit:
                original_create_text(path, text)
            raise OSError("the cluster went down")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(StoragePath, "create_text", failing_create_text)
            self.deliver(**tables)

    def deliver_shuffled(self, table_name):
        """Deliver all rows of a table in three random batches, failing the second batch twice."""
        rows = random.Random(4).sample(FLEET[table_name], len(FLEET[table_name]))
        self.deliver(**{table_name: rows[0::3]})
        self.deliver_and_fail(False, **{table_name: rows[1::3]})
        self.deliver_and_fail(True)
        self.deliver(**{table_name: rows[2::3]})


def test_each_severe_finding_raises_one_alert(spark, odd, tmp_path):
    runner = StreamRunner(spark, tmp_path, partial(raise_alerts, spark, odd))
    runner.deliver(inspection_step=FLEET["inspection_step"][1::2])
    runner.deliver()
    runner.deliver(inspection_step=FLEET["inspection_step"][0::2])
    alerts_df = runner.store.read(ALERTS)
    severe_findings = [
        row
        for row in run_reference_sql("all_findings", odd)
        if row["criticality"] != "DEVELOPING"
    ]
    assert collect_by_key(alerts_df, "step_id") == {
        row["step_id"]: {name: row[name] for name in alerts_df.columns}
        for row in severe_findings
    }


def test_running_stream_alerts_on_pending_step_when_inspection_arrives(
    spark, odd, tmp_path
):
    source = write_tables(
        tmp_path / "tables", **{**FLEET, "inspection": FLEET["inspection"][0::2]}
    )
    input_dir = tmp_path / "arrivals" / "inspection_step"
    output = str(tmp_path / "output")
    input_dir.mkdir(parents=True)
    query = raise_alerts(
        spark, source, feed=Feed(str(input_dir.parent), every="1 second"), output=output
    )
    try:
        for batch_id in range(3):
            pq.write_table(
                arrow_table("inspection_step", FLEET["inspection_step"][batch_id::3]),
                input_dir / "_draft",
            )
            (input_dir / "_draft").rename(input_dir / f"{batch_id}.parquet")
            while Store(spark, output).last_load().load_no < batch_id:
                query.processAllAvailable()
            write_tables(tmp_path / "tables", **FLEET)
    finally:
        query.stop()
    severe_step_ids = {
        row["step_id"]
        for row in run_reference_sql("all_findings", odd)
        if row["criticality"] != "DEVELOPING"
    }
    assert (
        set(collect_by_key(Store(spark, output).read(ALERTS), "step_id"))
        == severe_step_ids
    )


def test_pending_step_is_written_only_on_state_change(spark, tmp_path):
    source = write_tables(tmp_path / "tables", **examples.DEFAULT_TABLES)
    runner = StreamRunner(spark, tmp_path, partial(raise_alerts, spark, source))
    runner.deliver(
        inspection_step=[examples.make_step(1, 2), examples.make_step(2, 99)]
    )
    runner.deliver(inspection_step=[examples.make_step(3, 1)])
    write_tables(
        tmp_path / "tables",
        **examples.DEFAULT_TABLES
        | {"inspection": [examples.make_inspection(2, "06-10")]},
    )
    for step_id in (4, 5):
        runner.deliver(inspection_step=[examples.make_step(step_id, 2)])
    versions_df = runner.store.read_parts(
        PENDING_STEPS, runner.store.last_load().parts[PENDING_STEPS.name]
    )
    written_rows = sorted(versions_df.select("load_no", "id", "is_settled").collect())
    assert written_rows == [(0, 1, False), (0, 2, False), (2, 1, True)]
    assert list(collect_by_key(runner.store.read(PENDING_STEPS), "id")) == [2]
    assert set(collect_by_key(runner.store.read(ALERTS), "step_id")) == {1, 3, 4, 5}


def test_late_finding_is_counted_without_overwriting_latest_state(
    spread, odd, tmp_path
):
    runner = StreamRunner(spread, tmp_path, partial(follow_defects, spread, odd))
    runner.deliver_shuffled("inspection_step")
    findings_by_defect = defaultdict(list)
    for row in run_reference_sql("all_findings", odd):
        if row["started_at"]:
            findings_by_defect[row["defect_id"]].append(row)
    states = collect_by_key(runner.store.read(DEFECT_STATES), "defect_id")
    assert set(states) == set(findings_by_defect)
    for defect_id, rows in findings_by_defect.items():
        latest_finding = max(
            rows,
            key=lambda row: (
                row["started_at"],
                -row["criticality_numeric"],
                row["step_id"],
            ),
        )
        latest_values = [
            latest_finding[name]
            for name in ("step_id", "started_at", "criticality", "t_over_max_excess")
        ]
        severe_count = sum(row["criticality"] != "DEVELOPING" for row in rows)
        assert list(states[defect_id].values()) == [
            defect_id,
            *latest_values,
            len(rows),
            severe_count,
        ]


def test_late_inspections_update_daily_totals(spread, odd, tmp_path):
    runner = StreamRunner(spread, tmp_path, partial(total_plant_days, spread, odd))
    runner.deliver_shuffled("inspection")
    expected = defaultdict(Counter)
    for visit in run_reference_sql("visits", odd):
        if visit["started_at"]:
            is_equipment = visit["is_container"] is False
            expected[visit["plant_name"], visit["started_at"].date()].update(
                inspections=1,
                point_count=is_equipment * (visit["total_point_count"] or 0),
                sticker_count=is_equipment * (visit["total_sticker_count"] or 0),
                late_inspections=visit["inspection_synced_at"] - visit["started_at"]
                > timedelta(hours=24),
            )
    daily_totals = collect_by_key(runner.store.read(PLANT_DAYS), *PLANT_DAYS.key)
    assert {
        key: dict(list(row.items())[2:]) for key, row in daily_totals.items()
    } == expected


def test_stream_rejects_store_ahead_of_checkpoint(spark, odd, tmp_path):
    runner = StreamRunner(spark, tmp_path, partial(total_plant_days, spark, odd))
    for _ in range(2):
        with runner.store.load():
            pass
    with pytest.raises(StreamingQueryException, match="does not belong"):
        runner.deliver(inspection=FLEET["inspection"])


def test_stream_rejects_store_owned_by_another_stream(spark, odd, tmp_path):
    runner = StreamRunner(spark, tmp_path, partial(total_plant_days, spark, odd))
    with runner.store.load() as load:
        load.record.notes["stream_id"] = "another"
    with pytest.raises(StreamingQueryException, match="does not belong"):
        runner.deliver(inspection=FLEET["inspection"])


def test_image_links_are_deduplicated_keeping_earliest_sync(spark, odd, tmp_path):
    runner = StreamRunner(spark, tmp_path, partial(collect_galleries, spark, odd))
    runner.deliver_shuffled("inspection_image_link")
    first_synced_at = defaultdict(dict)
    for link in sorted(
        run_reference_sql("shown_links", odd), key=lambda link: link["synced_at"]
    ):
        first_synced_at[link["step_id"]].setdefault(
            (link["image_type"], link["file_name"]), link["synced_at"]
        )
    galleries = collect_by_key(runner.store.read(GALLERIES), "step_id")
    assert set(galleries) == set(first_synced_at)
    for step_id, images in first_synced_at.items():
        file_lists = [
            sorted(name for image_type, name in images if image_type == target_type)
            or None
            for target_type in ("VISUAL", "THERMAL")
        ]
        assert list(galleries[step_id].values()) == [
            step_id,
            *file_lists,
            max(images.values()),
        ]


def test_each_request_is_processed_exactly_once(spark, odd, tmp_path):
    runner = StreamRunner(spark, tmp_path, partial(serve_requests, spark, odd))
    runner.deliver(report_request=FLEET["report_request"][:45])
    runner.deliver_and_fail(True, report_request=FLEET["report_request"][30:])
    runner.deliver()
    assert_matches_sql(
        runner.store.read(DATA).drop("shelf"),
        crosscheck.build_sql_statement("batch_protocols"),
        odd,
    )
    responses = collect_by_key(runner.store.read(ANSWERS), "report_id")
    rejected = collect_by_key(runner.store.read(REJECTED_REQUESTS), "report_id")
    row_counts = {
        row["report_id"]: row["data_rows"]
        for row in run_reference_sql("report_totals", odd)
    }
    assert len(responses) == len(rejected) + len(row_counts) == 70
    for report_id, response in responses.items():
        expected_outcome = {None: "rejected", 0: "empty"}.get(
            row_counts.get(report_id), "built"
        )
        assert (response["outcome"], response["data_rows"]) == (
            expected_outcome,
            row_counts.get(report_id),
        )
        assert bool(response["problems"]) == (report_id in rejected)


def test_steps_match_within_one_week_tolerance_and_stay_pending_until_resolved(
    spread, tmp_path
):
    start = datetime(2025, 3, 26, 2, 30)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)

    def make_step(step_id, inspection_id, offset):
        return {
            "id": step_id,
            "inspection_id": inspection_id,
            "synced_at": start + offset,
        }

    def make_inspection(inspection_id, offset):
        return {
            "id": inspection_id,
            "equipment_id": 10 * inspection_id,
            "synced_at": start + offset,
        }

    def read_match_states():
        get_state = itemgetter(
            "is_matched", "equipment_id", "step_came_first", "is_waiting"
        )
        return {
            key: get_state(row)
            for key, row in collect_by_key(
                runner.store.read(MATCHES), "step_id"
            ).items()
        }

    pending = (False, None, None, True)
    unmatched = (False, None, None, False)
    runner = StreamRunner(spread, tmp_path, partial(match_steps, spread))
    early_steps = [
        make_step(1, 1, 0 * week),
        make_step(2, 2, 0 * week),
        make_step(3, 3, 0 * week),
        make_step(4, None, 0 * week),
    ]
    runner.deliver(
        inspection_step=early_steps, inspection=[make_inspection(1, 0 * week)]
    )
    assert read_match_states() == {
        1: (True, 10, False, False),
        2: pending,
        3: pending,
        4: unmatched,
    }

    late_steps = [make_step(5, 1, week), make_step(6, 1, week + microsecond)]
    runner.deliver_and_fail(
        True,
        inspection_step=late_steps,
        inspection=[make_inspection(2, week), make_inspection(3, week + microsecond)],
    )
    runner.deliver(
        inspection_step=[make_step(7, 9, 5 * week)],
        inspection=[make_inspection(4, 5 * week)],
    )
    assert read_match_states() == {
        1: (True, 10, False, False),
        2: (True, 20, True, False),
        3: unmatched,
        4: unmatched,
        5: (True, 10, False, False),
        6: unmatched,
        7: pending,
    }


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_no_match_is_lost_when_files_arrive_out_of_order(
    spark, tmp_path, files_per_batch
):
    for table_name, months in {
        "inspection": [9, 1, 6, 3],
        "inspection_step": [6, 9, 3, 1],
    }.items():
        (tmp_path / table_name).mkdir()
        for file_index, month in enumerate(months):
            row = {
                "id": month,
                "inspection_id": month,
                "synced_at": datetime(2025, month, 1),
            }
            pq.write_table(
                arrow_table(table_name, [row]),
                tmp_path / table_name / f"{file_index}.parquet",
            )
    output = str(tmp_path / "output")
    match_steps(
        spark, feed=Feed(str(tmp_path), files_per_batch=files_per_batch), output=output
    ).awaitTermination()
    matches_df = (
        Store(spark, output).read(MATCHES).select("step_id", "is_matched", "is_waiting")
    )
    assert sorted(matches_df.collect()) == [
        (month, True, False) for month in (1, 3, 6, 9)
    ]
