"""Tests for the defect history and fleet overview jobs, using hand-computed examples."""

from functools import partial

from heatledger.plans.defects import history, repairs
from heatledger.plans.defects.records import defect_record_merge
from heatledger.plans.fleet import activity, condition
from tests.examples import (
    CRITICAL,
    DEVELOPING,
    EMERGENCY,
    MOTOR,
    parse_timestamp,
    day,
    make_equipment,
    plant,
    make_step,
    make_inspection,
)


def make_track(*readings: tuple[str | None, str]) -> dict:
    """Build one inspection with a single step for each (start time, grade) pair."""
    return {
        "inspection": [
            make_inspection(row_id, start) for row_id, (start, _) in enumerate(readings)
        ],
        "inspection_step": [
            make_step(row_id, row_id, grade)
            for row_id, (_, grade) in enumerate(readings)
        ],
    }


def test_defect_histories(worked_example):
    empty_history = (0, 0, *[None] * 6)
    readings = (
        ("01-01", EMERGENCY),
        ("01-01", DEVELOPING),
        ("02-01", CRITICAL),
        ("03-01", DEVELOPING),
    )
    worked_example(
        history.defect_histories,
        [
            (
                1,
                4,
                4,
                parse_timestamp("01-01"),
                EMERGENCY,
                parse_timestamp("03-01"),
                DEVELOPING,
                CRITICAL,
                40.0,
            ),
            (2, *empty_history),
            (3, *empty_history),
        ],
        **make_track(*readings, (None, CRITICAL)),
    )


def test_grade_transitions(worked_example):
    readings = (
        ("01-01", DEVELOPING),
        ("01-01", CRITICAL),
        ("01-02 12:00", CRITICAL),
        ("01-05", CRITICAL),
    )
    worked_example(
        history.grade_transitions,
        [
            ("PANEL", DEVELOPING, CRITICAL, 1, 1.0, 0.0),
            ("PANEL", CRITICAL, CRITICAL, 2, 2 / 3, 2.0),
            ("PANEL", CRITICAL, EMERGENCY, 1, 1 / 3, 0.25),
        ],
        **make_track(*readings, ("01-05 06:00", EMERGENCY), (None, CRITICAL)),
    )


def test_severe_episodes(worked_example):
    readings = (
        ("01-01", DEVELOPING),
        ("02-01", EMERGENCY),
        ("03-01", CRITICAL),
        ("03-01", DEVELOPING),
    )
    worked_example(
        history.severe_episodes,
        [
            (
                1,
                1,
                1,
                parse_timestamp("02-01"),
                parse_timestamp("03-01"),
                2,
                CRITICAL,
                parse_timestamp("03-01"),
            ),
            (
                1,
                1,
                2,
                parse_timestamp("05-01"),
                parse_timestamp("05-01"),
                1,
                EMERGENCY,
                None,
            ),
        ],
        **make_track(*readings, ("04-01", DEVELOPING), ("05-01", EMERGENCY)),
    )


def test_repair_backlog(worked_example):
    worked_example(
        partial(
            history.repair_backlog, first_month=day("01-01"), last_month=day("04-01")
        ),
        [
            ("A", day(f"0{month}-01"), *counts)
            for month, counts in enumerate([(1, 1, 0)] * 2 + [(2, 0, 1)] * 2, 1)
        ],
        inspection=[
            make_inspection(1, "2020-01-01"),
            make_inspection(2, "03-01"),
            make_inspection(3, "03-31 23:59"),
            make_inspection(4, "05-01"),
        ],
        inspection_step=[
            *(
                make_step(1, 1),
                make_step(2, 2),
                make_step(3, 3, DEVELOPING),
                make_step(5, 4),
            ),
            make_step(4, 2, EMERGENCY, defect_id=2),
        ],
    )


def test_heating_trends(worked_example):
    def make_step_with_load(
        step_id, inspection_id, temperature_rise, current=100.0, **overrides
    ):
        currents = {"measured_current": current, "nominal_current": 100.0}
        return make_step(
            step_id,
            inspection_id,
            t_observed=20.0 + temperature_rise,
            **currents,
            **overrides,
        )

    worked_example(
        history.heating_trends,
        [(1, 1, 4, day("01-01"), day("01-03"), 12.0, 730.5)],
        inspection=[
            make_inspection(1, "01-01 23:00"),
            make_inspection(2, "01-02"),
            make_inspection(3, "01-03"),
        ],
        inspection_step=[
            *(
                make_step_with_load(1, 1, 10),
                make_step_with_load(2, 2, 12),
                make_step_with_load(3, 2, 3, 50.0),
                make_step_with_load(4, 3, 14),
                make_step_with_load(5, 3, 99, 29.0),
            ),
            *(
                make_step_with_load(step_id, 1 + step_id % 2, 10, defect_id=2)
                for step_id in (6, 7, 8)
            ),
        ],
    )


def test_safe_currents(worked_example):
    # A temperature rise of 160 is four times the limit, so the safe current is half the measured current.
    overheated_fields = {"t_observed": 180.0, "nominal_current": 200.0}
    worked_example(
        repairs.safe_currents,
        [
            (1, 1, "A", parse_timestamp("02-01"), CRITICAL, 3, 75.0, 0.375),
            (3, 1, "A", parse_timestamp("01-01"), EMERGENCY, None, None, None),
        ],
        inspection=[make_inspection(1, "01-01"), make_inspection(2, "02-01")],
        inspection_step=[
            make_step(1, 1, measured_current=100.0, **overheated_fields),
            *(
                make_step(step_id, 2, measured_current=current, **overheated_fields)
                for step_id, current in enumerate([180.0, 150.0, 150.0, -9.0], 2)
            ),
            *(
                make_step(6, 1, defect_id=2),
                make_step(7, 2, DEVELOPING, defect_id=2),
                make_step(8, 1, EMERGENCY, defect_id=3),
            ),
        ],
    )


def test_repair_times(worked_example):
    grades_by_defect = {
        1: [CRITICAL, DEVELOPING],
        2: [CRITICAL, EMERGENCY],
        3: [CRITICAL, CRITICAL, DEVELOPING, EMERGENCY],
    }
    worked_example(
        repairs.repair_times,
        [
            (CRITICAL, 10, 3, 1, 1, 2 / 3),
            (CRITICAL, 30, 1, 1, 0, 0.0),
            (EMERGENCY, 0, 1, 0, 1, 1.0),
        ],
        inspection=[
            make_inspection(inspection_id, start)
            for inspection_id, start in enumerate(
                ["01-01 23:00", "01-11", "01-31", "03-01"]
            )
        ],
        inspection_step=[
            make_step(
                10 * defect_id + inspection_id,
                inspection_id,
                grade,
                defect_id=defect_id,
            )
            for defect_id, grades in grades_by_defect.items()
            for inspection_id, grade in enumerate(grades)
        ],
    )


def test_unconfirmed_repairs(worked_example):
    def make_non_severe_step(row_id, current):
        return make_step(
            row_id,
            row_id,
            t_observed=21.0,
            measured_current=current,
            nominal_current=100.0,
        )

    worked_example(
        repairs.unconfirmed_repairs,
        [
            (1, 1, 2, "A", parse_timestamp("02-01"), "low_load", CRITICAL, True),
            (1, 1, 6, "A", parse_timestamp("06-01"), "not_measured", EMERGENCY, None),
        ],
        inspection=[make_inspection(month, f"0{month}-01") for month in range(1, 7)],
        inspection_step=[
            *(
                make_step(1, 1),
                make_non_severe_step(2, 29.0),
                make_step(3, 3),
                make_non_severe_step(4, 30.0),
            ),
            *(make_step(5, 5, EMERGENCY), make_step(6, 6, t_observed=None)),
        ],
    )


def test_defect_record_merge(worked_example):
    defect_units = [
        (1, "Фаза А"),
        (2, "фаза а"),
        (2, "фазаа "),
        (2, "Ввод"),
        (3, "ВВОД "),
        (3, "Нож"),
        (4, " "),
        (1, " "),
    ]
    worked_example(
        defect_record_merge,
        [(defect_id, 1, 1, 3, 3, 6) for defect_id in (1, 2, 3)],
        equipment_defect=[
            {"id": defect_id, "equipment_id": equipment_id}
            for defect_id, equipment_id in enumerate([1, 1, 1, 1, 1, 2, None], 1)
        ],
        inspection_step=[
            *(
                make_step(step_id, 1, defect_id=defect_id, unit_name=name)
                for step_id, (defect_id, name) in enumerate(defect_units)
            ),
            make_step(20, 1, defect_id=5, unit_name="Ввод", defect_type_id=9),
            *(
                make_step(20 + defect_id, 1, defect_id=defect_id, unit_name="Ввод")
                for defect_id in (6, 7)
            ),
        ],
    )


def test_plant_activity_overview(worked_example):
    worked_example(
        activity.plant_activity_overview,
        [
            ("A", "3", "2,400", "2025-01-02", "2025-03-04 15:06:07"),
            ("B", "0", "0", None, None),
        ],
        plant=[
            plant(1, "A"),
            plant(2, "A"),
            plant(3, "B"),
            plant(4, None),
            plant(5, "C", True),
        ],
        equipment=[
            make_equipment(1, total_point_count=1200),
            make_equipment(2, total_point_count=5, is_container=True),
        ],
        inspection=[
            make_inspection(1, "01-02"),
            make_inspection(2, None),
            make_inspection(3, "03-04 15:06:07.999", 2),
        ],
    )


def test_inspection_campaigns(worked_example):
    worked_example(
        activity.inspection_campaigns,
        [
            ("A", 1, day("01-01"), day("01-04"), 2, 3, 2, 1),
            ("A", 2, day("01-08"), day("01-08"), 1, 1, 1, 0),
        ],
        equipment=[make_equipment(1), make_equipment(2), make_equipment(3, None)],
        inspection=[
            *(
                make_inspection(1, "01-01", inspector_id=7),
                make_inspection(2, "01-04 23:59", inspector_id=7),
                make_inspection(3, "01-04", 2),
            ),
            *(
                make_inspection(4, "01-08"),
                make_inspection(5, "01-06", 3),
                make_inspection(6, None),
            ),
        ],
    )


def test_inspector_workload(worked_example):
    worked_example(
        activity.inspector_workload,
        [
            (7, day("01-01"), "Орлов", 3, 2, 1, 4, 1),
            (None, day("02-01"), None, 1, 1, 1, 0, 0),
        ],
        inspector=[{"id": 7, "full_name": "Орлов"}],
        inspection=[
            *(
                make_inspection(1, "01-01", inspector_id=7),
                make_inspection(2, "01-01 09:00", inspector_id=7),
            ),
            *(
                make_inspection(3, "01-31", None, inspector_id=7),
                make_inspection(4, "02-01"),
                make_inspection(5, None, inspector_id=7),
            ),
        ],
        inspection_step=[
            make_step(1, 1),
            make_step(2, 1, DEVELOPING),
            make_step(3, 1, defect_id=None),
            make_step(4, 3),
            make_step(5, 5),
        ],
    )


def test_plant_monthly_grades(worked_example):
    worked_example(
        condition.plant_monthly_grades,
        [
            (None, day("01-01"), 1, 0, 1, 0.5, 1, 40.0, 1),
            (None, day("12-01"), 0, 1, 0, 1.0, 1, 10.0, 2),
            (None, day("2026-01-01"), 0, 0, 1, 0.0, 0, 0.0, 1),
        ],
        equipment=[make_equipment(1, None)],
        **make_track(
            ("01-31", CRITICAL),
            ("01-01", DEVELOPING),
            ("12-31", EMERGENCY),
            ("2026-01-01", DEVELOPING),
        ),
    )


def test_folder_rollup(worked_example):
    worked_example(
        condition.folder_rollup,
        [
            ("A", 0, "", 2, 5, 2, 1),
            ("A", 1, "Цех", 2, 5, 2, 1),
            ("A", 2, "Цех > РУ", 1, 5, 2, 1),
            ("A", 3, "Цех > РУ > U>1", 1, 5, 2, 1),
        ],
        equipment=[
            make_equipment(
                1,
                facility_name="Цех",
                equipment_path="РУ > U>1 > Щит",
                total_point_count=5,
            ),
            make_equipment(2, facility_name="Цех", equipment_path="Насос"),
            make_equipment(3, equipment_path="Насос"),
        ],
        **make_track(("01-01", CRITICAL), (None, DEVELOPING)),
    )


def test_equipment_current_state(worked_example):
    worked_example(
        partial(condition.equipment_current_state, today=day("2026-01-01")),
        [
            (1, "A", 2, parse_timestamp("01-01 23:00"), 365, False, EMERGENCY, 1),
            (2, "A", 3, parse_timestamp("2024-12-31"), 366, True, None, 0),
            (3, "A", None, None, None, True, None, 0),
        ],
        equipment=[
            make_equipment(1),
            make_equipment(2),
            make_equipment(3),
            make_equipment(4, is_container=True),
        ],
        inspection=[
            make_inspection(1, "01-01 23:00"),
            make_inspection(2, "01-01 23:00"),
            make_inspection(3, "2024-12-31", 2),
            make_inspection(4, None, 3),
        ],
        inspection_step=[
            make_step(1, 1),
            make_step(2, 2, EMERGENCY),
            make_step(3, 2, DEVELOPING),
            make_step(4, 4),
        ],
    )


def test_worst_findings(worked_example):
    def build_expected_row(step_id, equipment_kind, rank_no, grade, excess):
        return step_id, "A", equipment_kind, rank_no, grade, excess, None, None, None

    # Step 0's sticker reading gives it the largest excess, but its grade is only EMERGENCY. Steps 1-11 differ by less than 1e-6.
    worked_example(
        condition.worst_findings,
        [
            *(
                build_expected_row(20, "PANEL", 1, CRITICAL, 40.0),
                build_expected_row(0, "PANEL", 2, EMERGENCY, 120.0),
            ),
            *(
                build_expected_row(
                    step_id, "PANEL", step_id + 2, EMERGENCY, 10 + step_id * 1e-8
                )
                for step_id in range(1, 9)
            ),
            build_expected_row(21, "MOTOR", 1, EMERGENCY, 10.0),
        ],
        equipment=[make_equipment(1), make_equipment(2, equipment_type_name=MOTOR)],
        inspection=[make_inspection(1, None), make_inspection(2, None, 2)],
        inspection_step=[
            *(
                make_step(0, 1, DEVELOPING, t_sticker="200"),
                make_step(20, 1),
                make_step(21, 2, EMERGENCY),
                make_step(22, 2, DEVELOPING),
            ),
            *(
                make_step(step_id, 1, t_observed=70 + step_id * 1e-8)
                for step_id in range(1, 12)
            ),
        ],
    )


def test_review_sample(worked_example):
    # The SHA-256 digests of "1" to "7" begin with 6b, d4, 4e, 4b, ef, e7 and 79.
    sampled_rows = [
        (step_id, "A", CRITICAL, draw_no, 7, 1.4)
        for draw_no, step_id in enumerate([4, 3, 1, 7, 2], 1)
    ]
    worked_example(
        condition.review_sample,
        [*sampled_rows, (8, "A", DEVELOPING, 1, 1, 1.0)],
        inspection_step=[
            *(make_step(step_id, 1) for step_id in range(1, 8)),
            make_step(8, 1, DEVELOPING),
        ],
    )
