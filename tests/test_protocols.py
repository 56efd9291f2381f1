"""Tests for single and batch protocol reports and their request parameters."""

import json
from datetime import date, datetime

import pytest

from heatledger.operators.parameters import Parameter, ParameterError, validate_forms
from heatledger.operators.protocol import Edition
from heatledger.plans.batch.protocols import (
    batch_protocols,
    batch_summaries,
    report_request_check,
    stored_protocol,
)
from heatledger.plans.single.queries import (
    inspection_dates,
    inspection_summary,
    plant_protocol,
)
from heatledger.plans.single.run import protocol_report_run
from heatledger.standing import FORM, thermal_protocol
from tests.support import collect_by_key, create_df, collect_records, write_tables

JUNE_PERIOD = {
    "plant_name": "A",
    "period_start": date(2025, 6, 1),
    "period_end": date(2025, 6, 30),
}


@pytest.fixture(scope="module")
def borders(tmp_path_factory):
    """Write one inspection with one critical step for each boundary timestamp around the start and end of June."""
    start_times = [
        "05-31 23:59:59",
        "06-01 00:00",
        "06-30 00:00",
        "06-30 10:00",
        "07-01 00:00",
        "07-01 00:00:01",
    ]
    critical_fields = {
        "defect_id": 1,
        "defect_type_id": 1,
        "t_observed": 100.0,
        "t_environment": 20.0,
        "is_sticker_present": True,
    }
    return write_tables(
        tmp_path_factory.mktemp("borders"),
        plant=[{"id": 1, "name": "A", "is_deleted": False}],
        equipment=[
            {"id": 1, "plant_name": "A", "is_container": False, "total_point_count": 5}
        ],
        inspection=[
            {
                "id": i,
                "equipment_id": 1,
                "started_at": datetime.fromisoformat(f"2025-{start}"),
            }
            for i, start in enumerate(start_times)
        ],
        inspection_step=[
            {"id": i, "inspection_id": i, **critical_fields}
            for i in range(len(start_times))
        ],
        equipment_defect=[{"id": 1}],
        defect_type=[{"id": 1, "t_max": 80.0, "t_excess": 40.0}],
    )


def test_defect_table_covers_one_more_day_than_summary(spark, borders):
    assert [
        row["step_id"]
        for row in collect_records(plant_protocol(spark, borders, **JUNE_PERIOD))
    ] == [1, 2, 3, 4]
    assert [
        row["total_point_count"]
        for row in collect_records(inspection_summary(spark, borders, **JUNE_PERIOD))
    ] == [10]
    assert [
        row["inspection_date"].day
        for row in collect_records(inspection_dates(spark, borders, **JUNE_PERIOD))
    ] == [1, 30]


def test_rows_are_returned_in_protocol_order(spread, odd):
    row_numbers = [row.row_no for row in thermal_protocol(spread, odd).collect()]
    assert len(row_numbers) > 100
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_batch_matches_single_runs_and_supports_fetch_by_report_id(
    spark, odd, tmp_path
):
    output = str(tmp_path / "protocols")
    row_counts_df = (
        batch_protocols(spark, odd, output=output).groupBy("report_id").count()
    )
    largest_reports = row_counts_df.orderBy("count", "report_id").tail(8)
    requests = collect_by_key(report_request_check(spark, odd), "report_id")
    summaries = collect_records(batch_summaries(spark, odd).orderBy("row_no"))
    for report_id in (largest_reports[0].report_id, largest_reports[-1].report_id):
        params = {name: requests[report_id][name] for name in JUNE_PERIOD}
        single_run_df = plant_protocol(
            spark,
            odd,
            **params,
            include_developing=requests[report_id]["include_developing"],
        )
        stored_df = stored_protocol(spark, output, report_id=report_id).drop(
            "report_id"
        )
        assert collect_records(stored_df) == collect_records(
            single_run_df.select(stored_df.columns)
        )
        summary_df = inspection_summary(spark, odd, **params)
        batch_rows = [
            {name: row[name] for name in summary_df.columns}
            for row in summaries
            if row["report_id"] == report_id
        ]
        assert batch_rows == collect_records(summary_df)


def test_accepted_and_rejected_requests_are_written_separately(spark, odd, tmp_path):
    validated = collect_by_key(
        report_request_check(spark, odd, output=str(tmp_path)), "report_id"
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    rejected = collect_by_key(
        spark.read.parquet(str(tmp_path / "rejected")), "report_id"
    )
    assert set(collect_by_key(accepted_df, "report_id")) == {
        key for key, row in validated.items() if row["accepted"]
    }
    assert dict(accepted_df.dtypes)["period_end"] == "date"
    assert {key: row["problems"] for key, row in rejected.items()} == {
        key: row["problems"] for key, row in validated.items() if not row["accepted"]
    }
    assert "2025-02-30" in {row["period_start"] for row in rejected.values()}


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("integer", {"-7": -7, "007": 7}, ["1.5", " 1", "9" * 30, "٨"]),
        ("float", {"12.25": 12.25, "1e3": 1000.0, "-.5": -0.5}, ["1,5", "1d", "0x1p3"]),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "t", "true\n"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-01", "2025-01", "2025-01-01T00:00"],
        ),
        (
            "datetime",
            {"2026-03-29T02:30": datetime(2026, 3, 29, 2, 30)},
            ["2026-03-29T25:00", "12:00", "2026"],
        ),
    ],
)
def test_parameter_types_are_strict(spread, kind, good, bad):
    forms_df = create_df(spread, [(text,) for text in [*good, *bad]], "value string")
    validated = collect_by_key(
        validate_forms(forms_df, [Parameter("value", kind)]), "value"
    )
    assert {text: validated[text]["typed"]["value"] for text in good} == good
    assert all(validated[text]["problems"] == ["value:bad_type"] for text in bad)


def test_run_writes_results_and_metadata(spark, small, tmp_path):
    (title_page,) = collect_records(
        protocol_report_run(
            spark, small, parameters=FORM, edition=Edition.DOCX, output=str(tmp_path)
        )
    )
    stored_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name in ("data", "inspection_summary", "inspection_dates")
    ]
    assert [df.count() for df in stored_dfs] == [
        title_page["data_rows"],
        title_page["summary_rows"],
        title_page["date_rows"],
    ]
    assert "defect_type_short_name" in stored_dfs[0].columns
    run_metadata = json.loads((tmp_path / "run.json").read_text(encoding="utf-8"))
    assert (run_metadata["template_name"], run_metadata["version"]) == (
        "thermal_protocol_docx",
        "1.0",
    )
    assert run_metadata["parameters"]["debug"] is False
    assert (
        run_metadata["parameters"]["thermal_device_certificate_valid_until"]
        == "2026-12-03"
    )


def test_title_page_falls_back_to_row_count_when_summary_is_empty(spark, borders):
    form = {
        "plant_name": "A",
        "period_start": "2025-05-30",
        "period_end": "2025-05-31",
        "protocol_number": "1",
    }
    (title_page,) = collect_records(
        protocol_report_run(spark, borders, parameters=form)
    )
    assert list(title_page.values()) == [
        "ПРОТОКОЛ №1 A от 2025-05-31",
        2,
        0,
        0,
        2,
        2,
        "2025-05-30 — 2025-05-31",
        [None],
        "",
    ]


def test_invalid_parameters_abort_run_before_writing(spark, small, tmp_path):
    with pytest.raises(ParameterError) as exc_info:
        form = {**FORM, "period_end": "30.09.2026", "protocol_number": ""}
        protocol_report_run(spark, small, parameters=form, output=str(tmp_path))
    assert exc_info.value.problems == ["period_end:bad_type", "protocol_number:missing"]
    unknown_plant_form = {**FORM, "plant_name": "Нигде"}
    assert protocol_report_run(
        spark, small, parameters=unknown_plant_form, output=str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.iterdir())
