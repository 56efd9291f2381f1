"""Tests for the data quality and grading method checks, using hand-computed examples."""

from heatledger.plans.quality import integrity, measurements, photos
from heatledger.plans.statistics import method
from tests.examples import (
    CRITICAL,
    DEVELOPING,
    EMERGENCY,
    parse_timestamp,
    make_image_links,
    make_image,
    make_equipment,
    plant,
    make_step,
    make_inspection,
)


def test_reference_integrity(worked_example):
    worked_example(
        integrity.reference_integrity,
        [
            ("equipment.plant_name", 3, 1, 1, 1),
            ("inspection.equipment_id", 3, 0, 2, 1),
            ("inspection.inspector_id", 3, 3, 0, 0),
            ("inspection_step.inspection_id", 2, 1, 0, 0),
            ("inspection_step.defect_id", 2, 0, 1, 1),
            ("inspection_step.defect_type_id", 2, 0, 0, 0),
            ("inspection_step.sticker_type_id", 2, 2, 0, 0),
            ("inspection_image_link.inspection_step_id", 3, 0, 2, 1),
            ("inspection_image_link.image_id", 3, 0, 3, 2),
        ],
        plant=[plant(1, "A", True), plant(2, "A", True)],
        equipment=[make_equipment(1), make_equipment(2, "a"), make_equipment(3, None)],
        inspection=[
            make_inspection(1, None),
            make_inspection(2, None, 9),
            make_inspection(3, None, 9),
        ],
        inspection_step=[make_step(1, 1), make_step(2, None, defect_id=9)],
        inspection_image_link=make_image_links((1, 5), (9, 6), (9, 6)),
    )


def test_protocol_row_losses(worked_example):
    outcomes = "no_defect", "no_defect_type", "no_start", "pdf_only", "both_editions"
    plant_a_rows = [("A", outcome, 1) for outcome in outcomes]
    worked_example(
        integrity.protocol_row_losses,
        [
            (None, "no_inspection", 2),
            (None, "no_equipment", 1),
            ("B", "plant_not_listed", 1),
            *plant_a_rows,
        ],
        plant=[plant(1, "A"), plant(2, "A"), plant(3, "B", None)],
        equipment=[make_equipment(1), make_equipment(2, "B")],
        inspection=[
            make_inspection(1, "06-10"),
            make_inspection(2, None),
            make_inspection(3, None, 9),
            make_inspection(4, "06-10", 2),
        ],
        inspection_step=[
            *(
                make_step(1, None),
                make_step(2, 9),
                make_step(3, 3, defect_id=None),
                make_step(4, 2, defect_id=9, defect_type_id=9),
            ),
            *(
                make_step(5, 2, defect_type_id=None),
                make_step(6, 2),
                make_step(7, 4),
                make_step(8, 1),
                make_step(9, 1, sticker_type_id=1),
            ),
        ],
    )


def test_misspelled_plants(worked_example):
    worked_example(
        integrity.misspelled_plants,
        [("тэц  1 ", "ТЭЦ 1", 2, 1)],
        plant=[plant(1, "Тэц 1"), plant(2, "ТЭЦ 1"), plant(3, "ГЭС", True)],
        equipment=[
            make_equipment(1, "тэц  1 "),
            make_equipment(2, "тэц  1 "),
            make_equipment(3, "Тэц 1"),
            make_equipment(4, "гэс"),
            make_equipment(5, None),
        ],
        inspection_step=[make_step(1, 1), make_step(2, 1, DEVELOPING)],
    )


def test_unused_images(worked_example):
    reasons = [
        ("no_link", 0),
        ("no_step", 2),
        ("no_name", 2),
        ("side_picture", 1),
        ("other_type", 1),
    ]
    worked_example(
        photos.unused_images,
        [
            (image_id, reason, f"{image_id}.jpg", count)
            for image_id, (reason, count) in enumerate(reasons, 1)
        ],
        inspection_step=[make_step(1, 1)],
        inspection_image=[
            *(
                make_image(1, name=None),
                make_image(2, name=None),
                make_image(3, None, None),
            ),
            *(
                make_image(4, None, "a_CCD.jpg"),
                make_image(5, "visual"),
                make_image(6, name="ccd.jpg"),
            ),
        ],
        inspection_image_link=make_image_links(
            (9, 2), (9, 2), (9, 3), (1, 3), (1, 4), (1, 5), (1, 6)
        ),
    )


def test_photo_evidence_gaps(worked_example):
    gaps = [(2, "THERMAL", 3), (3, "VISUAL", 0), (4, "BOTH", 0)]
    worked_example(
        photos.photo_evidence_gaps,
        [
            (step_id, "A", None, CRITICAL, missing_type, hidden_count)
            for step_id, missing_type, hidden_count in gaps
        ],
        inspection_step=[
            *(make_step(step_id, 1) for step_id in range(1, 5)),
            make_step(5, 1, DEVELOPING),
        ],
        inspection_image=[
            make_image(1),
            make_image(2, "THERMAL"),
            make_image(3, "THERMAL", "CCD.jpg"),
        ],
        inspection_image_link=make_image_links(
            (1, 1), (1, 2), (2, 1), (2, 3), (2, 3), (2, 9), (3, 2)
        ),
    )


def test_shared_photo_groups(worked_example):
    worked_example(
        photos.shared_photo_groups,
        [(step_id, 2, 3, 3, 1) for step_id in (2, 3, 4)],
        inspection_step=[
            make_step(1, 1),
            make_step(2, 1),
            make_step(3, 1),
            make_step(4, None),
            make_step(5, 2),
        ],
        inspection_image=[
            make_image(1),
            make_image(2, None, None),
            make_image(3),
            make_image(4),
        ],
        inspection_image_link=make_image_links(
            (2, 1),
            (4, 1),
            (4, 2),
            (3, 2),
            (3, 3),
            (1, 9),
            (2, 9),
            (5, 4),
            (5, 4),
            (9, 4),
        ),
    )


def test_sticker_spellings(worked_example):
    texts = [">80", ">80", "-070,5", "", "٩٠", None]
    worked_example(
        measurements.sticker_spellings,
        [
            (">80", 80.0, 4, 3, 2),
            ("-070,5", 70.0, 1, 0, 0),
            ("", None, 1, 0, 0),
            ("٩٠", None, 1, 0, 0),
        ],
        inspection_step=[
            *(
                make_step(step_id, 1, DEVELOPING, t_sticker=text)
                for step_id, text in enumerate(texts)
            ),
            *(
                make_step(8, 1, t_sticker=">80"),
                make_step(9, 1, t_sticker=">80", defect_type_id=9),
            ),
        ],
    )


def test_duplicate_steps(worked_example):
    worked_example(
        measurements.duplicate_steps,
        [(1, 2, 1, 3, 61), (3, 2, 1, 3, 0)],
        inspection_step=[
            *(
                make_step(1, 1, synced_at=parse_timestamp("01-01 00:01:01.9")),
                make_step(2, 1),
                make_step(3, 1),
            ),
            *(make_step(4, 1, unit_name=""), make_step(5, None), make_step(6, None)),
        ],
    )


def test_grading_rule_usage(worked_example):
    def make_step_with_current(step_id, current, **overrides):
        return make_step(
            step_id,
            1,
            DEVELOPING,
            measured_current=current,
            nominal_current=100.0,
            **overrides,
        )

    developing_rows = [
        (1, rule, DEVELOPING, 1, 0, 0, 1)
        for rule in ("LOW", "MEDIUM_SIMILAR", "MEDIUM_FALLBACK", "OVERLOAD")
    ]
    worked_example(
        method.grading_rule_usage,
        [
            *developing_rows,
            (1, "HIGH", DEVELOPING, 2, 0, 0, 2),
            (1, "UNKNOWN_LOAD", EMERGENCY, 2, 1, 1, 1),
        ],
        inspection_step=[
            *(
                make_step_with_current(1, 29.0),
                make_step_with_current(2, 30.0, t_similar_unit=30.0),
                make_step_with_current(3, 59.0),
                make_step_with_current(4, 60.0),
            ),
            *(
                make_step_with_current(5, 100.0),
                make_step_with_current(6, 101.0),
                make_step_with_current(7, 0.0, t_observed=None, t_sticker="80"),
            ),
            make_step(8, 1, EMERGENCY, t_sticker="90"),
        ],
    )


def test_peer_outliers(worked_example):
    rises = [9, 9, 9, 10, 10, 11, 11, 19.5005, 20, 80]
    common_fields = {"nominal_current": 1.0}
    peers = [
        make_step(n, 1, t_observed=20.0 + rise, measured_current=2.0, **common_fields)
        for n, rise in enumerate(rises)
    ]
    undersized_group = [
        make_step(
            20 + n,
            1,
            DEVELOPING if n else CRITICAL,
            measured_current=1.0,
            **common_fields,
        )
        for n in range(9)
    ]
    worked_example(
        method.peer_outliers,
        [
            (8, 1, "OVERLOAD", 20.0, 10.5, 1.5, DEVELOPING),
            (9, 1, "OVERLOAD", 80.0, 10.5, 1.5, CRITICAL),
        ],
        inspection_step=[*peers, *undersized_group, make_step(40, 1)],
    )


def test_sticker_camera_agreement(worked_example):
    sticker_fields = {
        "sticker_type_id": 1,
        "is_sticker_present": True,
        "is_test_ready": True,
    }
    readings = [
        (CRITICAL, "80"),
        (DEVELOPING, "90"),
        (EMERGENCY, "79"),
        (EMERGENCY, "нет"),
        (DEVELOPING, ""),
    ]
    worked_example(
        method.sticker_camera_agreement,
        [(1, "ТИН-1", 1, 1, 2, 1, 0.4, 1 / 3), (2, None, 0, 0, 0, 0, None, None)],
        sticker_type=[{"id": 1, "name": "ТИН-1"}, {"id": 2}],
        inspection_step=[
            *(
                make_step(step_id, 1, grade, t_sticker=text, **sticker_fields)
                for step_id, (grade, text) in enumerate(readings)
            ),
            *(
                make_step(8, 1, **sticker_fields),
                make_step(
                    9, 1, t_sticker="90", sticker_type_id=1, is_sticker_present=True
                ),
            ),
        ],
    )


def test_limit_change_impact(worked_example):
    grades = {-10: CRITICAL, -5: EMERGENCY, 5: EMERGENCY, 10: EMERGENCY}
    worked_example(
        method.limit_change_impact,
        [
            *((shift, 1, EMERGENCY, grade, 1) for shift, grade in grades.items()),
            *(
                (shift, 2, EMERGENCY, EMERGENCY if shift <= 5 else DEVELOPING, 1)
                for shift in grades
            ),
        ],
        defect_type=[{"id": 1, "t_excess": 40.0}, {"id": 2, "t_max": 0.0}],
        inspection_step=[
            make_step(1, 1, t_observed=85.0),
            make_step(2, 1, defect_type_id=2, t_sticker="5"),
        ],
    )
