"""A small synthetic fleet dataset covering the edge cases that the table schemas allow.

Includes nulls in any nullable column, orphaned foreign keys, strings that differ only in case or whitespace, readings
exactly at their thresholds, tied and period-boundary timestamps, and skew towards one plant, defect, equipment and image key.
"""

import random
from datetime import date, datetime, timedelta

from heatledger.standing import PLANT_NAME

PLANTS = [PLANT_NAME, "Южная ПС 110/10", 'Site "A" #1', "Пустая", "Закрытая", ""]
DAYS = [
    *[
        date(2023, 12, 30),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 4, 4),
        date(2024, 4, 8),
    ],
    *[
        date(2025, 3, 30),
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ],
    *[date(2026, 9, 29), date(2026, 9, 30), date(2026, 10, 1), date(2027, 1, 2)],
]
# 02:30 falls in the daylight saving gap on two of the dates above, in time zones that switch on those dates.
TIMES = [timedelta(0)] * 2 + [
    timedelta(microseconds=1),
    timedelta(hours=2.5),
    timedelta(days=1, microseconds=-1),
]
DELAYS = [
    timedelta(0),
    timedelta(seconds=1.5),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=7, microseconds=1),
]
UNITS = [
    "Болт 1",
    "болт 1",
    " Болт\xa0 1\t",
    "",
    "Ёж",
    "яма",
    "𝒳",
    "￮",
    '<b>"a",\\\r\nb</b> & \\N',
]
STICKERS = [
    "80",
    ">100",
    "70-90",
    "<50",
    " 90,5",
    "нет",
    "",
    " ",
    "٨٠",
    "-85",
    "080",
    "123456789012345678901",
]


def make_edge_case_fleet(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table except ``report_file``, keyed by table name."""
    rng = random.Random(seed)

    def choose_or_null(values):
        return None if rng.random() < 0.07 else rng.choice(list(values))

    def make_foreign_key(max_id: int):
        """Return a random id that is usually valid, is 1 about a third of the time, and is sometimes orphaned or null."""
        return choose_or_null([1] * (max_id // 2) + list(range(1, max_id + 2)))

    def make_timestamp() -> datetime:
        return datetime.combine(rng.choice(DAYS), datetime.min.time()) + rng.choice(
            TIMES
        )

    def make_rows(count: int, row_factory) -> list[dict]:
        return [{"id": row_id, **row_factory()} for row_id in range(1, count + 1)]

    def make_equipment() -> dict:
        name = rng.choice(["Щит", "Щит 1", "Насос (*)", "a>b"])
        folders = rng.choices(
            ["РУ-6", "Щитовая", "Щит", "%", "", ">"], k=rng.randint(0, 3)
        )
        return {
            "name": choose_or_null([name]),
            "plant_name": choose_or_null(
                [PLANT_NAME] * 5 + PLANTS[1:3] * 2 + [PLANTS[4], PLANT_NAME.lower()]
            ),
            "facility_name": choose_or_null(["Цех", "цех", "", "Ёмкости", "Цех > 2"]),
            "equipment_path": choose_or_null([" > ".join([*folders, name])]),
            "equipment_type_name": choose_or_null(
                [
                    "Электродвигатель",
                    "ЭЛЕКТРОДВИГАТЕЛЬ",
                    "Двигатель",
                    "Щит",
                    "щит",
                    "Щит ",
                ]
            ),
            "is_container": choose_or_null([False] * 6 + [True]),
            "total_point_count": choose_or_null([0, 3, 1200]),
            "total_sticker_count": choose_or_null([None, 0, 2]),
        }

    def make_inspection() -> dict:
        started_at = make_timestamp()
        synced_at = started_at + rng.choice([*DELAYS, timedelta(days=200)])
        return {
            "equipment_id": make_foreign_key(40),
            "inspector_id": make_foreign_key(7),
            "started_at": choose_or_null([started_at]),
            "synced_at": synced_at,
        }

    inspections = make_rows(160, make_inspection)

    def make_step() -> dict:
        inspection_id = choose_or_null(range(1, 163))
        inspection_synced_at = inspections[min(inspection_id or 1, 160) - 1][
            "synced_at"
        ]
        return {
            "inspection_id": inspection_id,
            "defect_id": make_foreign_key(8),
            "defect_type_id": make_foreign_key(6),
            "sticker_type_id": make_foreign_key(3),
            "unit_name": choose_or_null(UNITS),
            "is_sticker_present": choose_or_null([True, True, False]),
            "is_test_ready": choose_or_null([True, True, False]),
            "is_attention_required": choose_or_null([True, False]),
            "t_sticker": choose_or_null(STICKERS + [None] * 10),
            "t_environment": choose_or_null([20.0] * 5 + [0.0, -0.04, 20.25]),
            "t_similar_unit": choose_or_null([None, 20.0, 20.0, 0.0, 31.35]),
            "t_observed": choose_or_null(
                [
                    0.0,
                    19.99,
                    20.0,
                    25.0,
                    25.0,
                    30.0,
                    31.0,
                    38.0,
                    50.0,
                    60.0,
                    90.0,
                    91.0,
                    -999.0,
                    610.0,
                ]
            ),
            "measured_current": choose_or_null(
                [0.0, -10.0, 10.0, 30.0, 50.0, 60.0, 87.5, 100.0, 120.0]
            ),
            "nominal_current": choose_or_null([100.0] * 8 + [0.0, 160.0]),
            "synced_at": inspection_synced_at
            + rng.choice([1, -1]) * rng.choice(DELAYS),
        }

    def make_request(report_id: int) -> dict:
        period_start, period_end = sorted(
            rng.choices(DAYS, k=2), reverse=rng.random() < 0.15
        )
        return {
            "report_id": report_id,
            "requested_at": make_timestamp(),
            "plant_name": choose_or_null([PLANT_NAME] * 4 + PLANTS + PLANTS[1:3]),
            "period_start": choose_or_null(
                [str(period_start)] * 12 + ["0001-01-01", "2025-02-30", "2025-4-1"]
            ),
            "period_end": choose_or_null(
                [str(period_end)] * 12
                + ["9999-12-31", f"{period_end}T00:00", f"{period_end}\n"]
            ),
            "protocol_number": choose_or_null(["1/25", "2/25", "%s <i>"]),
            "include_developing": choose_or_null(
                ["true", "TRUE", "False", ""] * 4 + ["да"]
            ),
            "debug": choose_or_null(["true", "false"] * 8 + [" true"]),
            "thermal_device_serial": choose_or_null(["", "Z-1"]),
            "thermal_device_certificate_valid_until": choose_or_null(
                ["", "2025-03-31", "2024-04-01"] * 4 + ["0000-01-01"]
            ),
        }

    steps = make_rows(1200, make_step)
    for step_id in range(1201, 1261):
        original = rng.choice(steps[:25])
        steps.append(
            {
                **original,
                "id": step_id,
                "synced_at": original["synced_at"] + rng.choice(DELAYS[:2]),
            }
        )
    links = [
        {
            "inspection_step_id": rng.randint(1, 1270),
            "image_id": rng.randint(1, 510),
            "synced_at": make_timestamp(),
        }
        for _ in range(700)
    ]
    links += [{**link, "image_id": 1} for link in links[:60]] + [
        {**link, "synced_at": make_timestamp()} for link in links[:80]
    ]
    requests = [make_request(report_id) for report_id in range(1, 71)]
    temperature_limits = [
        (80.0, 40.0),
        (80.0, 40.0),
        (None, 40.0),
        (80.0, None),
        (0.0, 0.0),
        (90.0, 10.0),
    ]
    equipment = make_rows(40, make_equipment)
    equipment[0].update(plant_name=PLANT_NAME, is_container=False)
    return {
        "plant": [
            {
                "id": plant_id,
                "name": name,
                "is_deleted": {"Закрытая": True, "Неясная": None}.get(name, False),
            }
            for plant_id, name in enumerate([*PLANTS, PLANT_NAME, None, "Неясная"])
        ],
        "equipment": equipment,
        "inspector": [
            {"id": inspector_id, "full_name": name}
            for inspector_id, name in enumerate(
                [
                    "Ильин А.",
                    "ИЛЬИН А.",
                    "Ильин А. ",
                    "",
                    None,
                    "Ёлкин <Б>",
                    "Ильин А.",
                ],
                1,
            )
        ],
        "inspection": inspections,
        "inspection_step": steps,
        "equipment_defect": [
            *make_rows(8, lambda: {"equipment_id": make_foreign_key(40)}),
            {"id": 99},
        ],
        "defect_type": [
            {
                "id": defect_type_id,
                "name": choose_or_null(["Стык", "Вывод", None]),
                "short_name": choose_or_null("АБ"),
            }
            | {"t_max": t_max, "t_excess": t_excess}
            for defect_type_id, (t_max, t_excess) in enumerate(temperature_limits, 1)
        ],
        "sticker_type": [
            {"id": 1, "name": "Точка"},
            {"id": 2},
            {"id": 3, "name": "Полоса"},
            {"id": 9, "name": "Овал"},
        ],
        "inspection_image": make_rows(
            500,
            lambda: {
                "image_type": choose_or_null(
                    ["VISUAL", "THERMAL"] * 4 + ["visual", "OTHER"]
                ),
                "original_file_name": choose_or_null(
                    ["IMG.jpg"] * 5 + ["IR_CCD.jpg", "ccd.jpg", ""]
                ),
            },
        ),
        "inspection_image_link": links + links[:30],
        "report_request": requests + requests[:10],
    }
