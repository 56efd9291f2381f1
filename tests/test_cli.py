"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from heatledger import cli
from heatledger.operators.protocol import Edition
from heatledger.plans.single.queries import inspection_dates
from heatledger.sources.store import Store
from heatledger.standing import PLANT_NAME
from heatledger.streaming.findings import ALERTS
from tests.support import assert_same_rows

SCOPE_ARGS = [
    "--plant-name",
    PLANT_NAME,
    "--period-start",
    "2025-01-01",
    "--period-end",
    "2025-06-30",
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_parses_options_into_typed_values():
    argv = [
        "plant_protocol",
        "--source",
        "s",
        *SCOPE_ARGS,
        "--include-developing",
        "--edition",
        "docx",
    ]
    options = cli.build_parser(cli.discover_jobs()).parse_args(argv)
    assert (options.period_end, options.include_developing, options.edition) == (
        date(2025, 6, 30),
        True,
        Edition.DOCX,
    )


@pytest.mark.parametrize("left_out", [0, 2, 4])
def test_rejects_missing_plant_or_period(capsys, left_out):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "plant_protocol",
                "--source",
                "s",
                *SCOPE_ARGS[:left_out],
                *SCOPE_ARGS[left_out + 2 :],
            ]
        )
    assert f"required: {SCOPE_ARGS[left_out]}" in capsys.readouterr().err


def test_save_option_writes_result_to_parquet(spark, small, tmp_path):
    output_path = str(tmp_path / "days")
    cli.main(
        ["inspection_dates", "--source", small, *SCOPE_ARGS, "--save", output_path]
    )
    period = {"period_start": date(2025, 1, 1), "period_end": date(2025, 6, 30)}
    expected_df = inspection_dates(spark, small, plant_name=PLANT_NAME, **period)
    assert_same_rows(spark.read.parquet(output_path).collect(), expected_df.collect())


def test_streaming_job_processes_available_files(spark, small, tmp_path):
    (tmp_path / "inspection_step").mkdir()
    pq.write_table(
        pq.read_table(f"{small}/inspection_step.parquet"),
        tmp_path / "inspection_step" / "1.parquet",
    )
    cli.main(
        [
            "raise_alerts",
            "--source",
            small,
            "--arrivals",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert not Store(spark, str(tmp_path / "out")).read(ALERTS).isEmpty()


def test_invalid_parameters_exit_with_error_message(small, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "protocol_report_run",
                "--source",
                small,
                "--parameters",
                "period_start=soon",
            ]
        )
    assert exc_info.value.code == 2
    assert "period_start:bad_type" in capsys.readouterr().err
