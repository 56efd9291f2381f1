"""Tests that compare catalog reports and sketch-based estimates with exact counts."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import year

from heatledger.plans.quality.catalog import (
    step_table_profile,
    table_listing,
    table_profile,
)
from heatledger.plans.statistics import estimates
from heatledger.sources.tables import SCHEMAS, column_types
from tests.support import collect_by_key, database, collect_records, run_reference_sql


@pytest.fixture(params=["medium", "odd", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_table_listing(spark, source):
    rows_by_table = collect_by_key(table_listing(spark, source), "table_name")
    assert set(rows_by_table) == set(SCHEMAS)
    for name, row in rows_by_table.items():
        metadata = pq.read_metadata(f"{source}/{name}.parquet")
        assert (row["row_count"], row["column_names"]) == (
            metadata.num_rows,
            metadata.schema.names,
        )
        assert row["total_bytes"] > 0


def test_table_profile(spread, source):
    steps = pq.read_table(f"{source}/inspection_step.parquet").to_pydict()
    profile = collect_by_key(step_table_profile(spread, source), "ordinal")
    for ordinal, (name, dtype) in enumerate(
        column_types("inspection_step").items(), start=1
    ):
        values = [value for value in steps[name] if value is not None]
        bounds = [min(values), max(values)] if values else []
        formatters = {
            "string": str,
            "boolean": lambda value: str(value).lower(),
            "timestamp_ntz": lambda value: str(value)[:19],
        }
        numeric_bounds, text_bounds = (
            ([], list(map(formatters[dtype], bounds)))
            if dtype in formatters
            else (bounds, [])
        )
        counts = [
            len(steps[name]),
            len(steps[name]) - len(values),
            approx_count(len(set(values))),
        ]
        expected_bounds = (numeric_bounds or [None, None]) + (
            text_bounds or [None, None]
        )
        assert list(profile[ordinal].values()) == [
            name,
            ordinal,
            dtype,
            *counts,
            *expected_bounds,
        ]


def test_rejects_unknown_tables_and_schemas(spark, small):
    with pytest.raises(ValueError, match="unknown table"):
        table_profile(spark, small, table_name="../orders")
    with pytest.raises(ValueError, match="unknown schema"):
        table_listing(spark, small, schema_name="private")


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    excess_by_group = defaultdict(list)
    for step in run_reference_sql("graded_steps", source):
        if step["t_observed_excess"] is not None:
            for load_range in (step["load_factor_range"], "ALL"):
                excess_by_group[step["defect_type_id"], load_range].append(
                    step["t_observed_excess"]
                )
    rows = collect_by_key(
        estimates.approx_heating_quantiles(spark, source),
        "defect_type_id",
        "load_factor_range",
    )
    assert {key: row["step_count"] for key, row in rows.items()} == {
        key: len(values) for key, values in excess_by_group.items()
    }
    for key, values in excess_by_group.items():
        for name, probability in estimates.QUANTILES.items():
            assert (
                sum(value < rows[key][name] for value in values)
                <= (probability + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= rows[key][name] for value in values)
                >= (probability - 0.005) * len(values) - 1
            )


def test_distinct_counts_are_within_five_percent_and_roll_up_from_monthly_sketches(
    spark, source, tmp_path
):
    with database(source) as connection:
        exact_counts = connection.sql("""
            SELECT label, count(*), count(DISTINCT equipment_id), count(DISTINCT defect_id)
            FROM (SELECT *, unnest([strftime(started_at, '%Y-%m'), strftime(started_at, '%Y'), 'ALL']) AS label
                  FROM inspection_step s JOIN inspection i ON i.id = s.inspection_id AND started_at IS NOT NULL)
            GROUP BY label""").fetchall()
    output_path = str(tmp_path / "months")
    rows = collect_by_key(
        estimates.approx_inspection_reach(spark, source, output=output_path),
        "period_label",
    )
    expected = {
        label: [label, n_steps, approx_count(n_equipment), approx_count(n_defects)]
        for label, n_steps, n_equipment, n_defects in exact_counts
    }
    assert {label: list(row.values()) for label, row in rows.items()} == (
        expected or {"ALL": ["ALL", 0, 0, 0]}
    )
    single_year_df = estimates.reach_by_period(
        spark.read.parquet(output_path).filter(year("month_start") == 2025)
    )
    assert (
        collect_by_key(single_year_df, "period_label")["ALL"]["step_count"]
        == rows.get("2025", rows["ALL"])["step_count"]
    )


def test_frequent_hot_units(spark, source):
    names = [
        row["unit_name"] or ""
        for row in run_reference_sql("graded_steps", source)
        if row["criticality_numeric"] < 3
    ]
    counts = Counter(
        filter(
            None,
            [re.sub("[ \xa0\t\r\n]+", " ", name.lower()).strip(" ") for name in names],
        )
    )
    rows = collect_records(estimates.approx_frequent_hot_units(spark, source))
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
        row["unit_key"] for row in rows
    }
    for row in rows:
        assert counts[row["unit_key"]] >= 0.0025 * total
        assert row["step_estimate"] == pytest.approx(
            counts[row["unit_key"]], abs=0.0025 * total
        )
        assert row["total_steps"] == total
