"""Row factories for minimal fleets whose expected results can be computed by hand.

The defaults are one selectable plant "A", one panel, and a defect type with a maximum temperature of 80 degrees and a
maximum rise of 40. The ambient temperature is 20 degrees and the load is unknown, so the three grades exceed the limit
by 40, 10 and 0.
"""

from datetime import date, datetime

CRITICAL = "CRITICAL"
EMERGENCY = "EMERGENCY"
DEVELOPING = "DEVELOPING"
OBSERVED_TEMP_BY_GRADE = {CRITICAL: 100.0, EMERGENCY: 70.0, DEVELOPING: 30.0}
MOTOR = "Электродвигатель"


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to 2025 if the year is omitted."""
    return datetime.fromisoformat(text if text[:4].isdigit() else f"2025-{text}")


def day(text: str) -> date:
    return parse_timestamp(text).date()


def plant(plant_id: int, name: str | None, is_deleted: bool | None = False) -> dict:
    return {"id": plant_id, "name": name, "is_deleted": is_deleted}


def make_equipment(
    equipment_id: int, plant_name: str | None = "A", **overrides: object
) -> dict:
    return {
        "id": equipment_id,
        "plant_name": plant_name,
        "is_container": False,
        **overrides,
    }


def make_inspection(
    inspection_id: int,
    start: str | None,
    equipment_id: int | None = 1,
    **overrides: object,
) -> dict:
    return {
        "id": inspection_id,
        "equipment_id": equipment_id,
        "started_at": start and parse_timestamp(start),
        **overrides,
    }


def make_step(
    step_id: int, inspection_id: int | None, grade: str = CRITICAL, **overrides: object
) -> dict:
    defaults = {
        "defect_id": 1,
        "defect_type_id": 1,
        "t_environment": 20.0,
        "t_observed": OBSERVED_TEMP_BY_GRADE[grade],
    }
    return {"id": step_id, "inspection_id": inspection_id, **defaults, **overrides}


def make_image(
    image_id: int, image_type: str | None = "VISUAL", name: str | None = "a.jpg"
) -> dict:
    return {"id": image_id, "image_type": image_type, "original_file_name": name}


def make_image_links(*pairs: tuple[int, int], **overrides: object) -> list[dict]:
    return [
        {"inspection_step_id": step_id, "image_id": image_id, **overrides}
        for step_id, image_id in pairs
    ]


def make_request(
    request_id: int, start: str = "06-01", end: str = "06-30", **overrides: object
) -> dict:
    period = {"period_start": str(day(start)), "period_end": str(day(end))}
    return {
        "report_id": request_id,
        "plant_name": "A",
        "protocol_number": "1",
        **period,
        **overrides,
    }


DEFAULT_TABLES = {
    "plant": [plant(1, "A")],
    "equipment": [make_equipment(1)],
    "inspection": [make_inspection(1, "06-10")],
    "equipment_defect": [{"id": defect_id} for defect_id in (1, 2, 3)],
    "defect_type": [
        {"id": 1, "name": "Контакт", "short_name": "К", "t_max": 80.0, "t_excess": 40.0}
    ],
    "sticker_type": [{"id": 1, "name": "ТИН-1"}],
    "report_request": [make_request(1)],
}
