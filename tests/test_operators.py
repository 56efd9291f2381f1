"""Tests comparing the generic operators with brute-force results, using groups that span several partitions."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from heatledger.functions.times import PeriodRule
from heatledger.operators.components import connected_components, find_component_roots
from heatledger.operators.medians import weighted_medians
from heatledger.operators.ordering import OrderedRows, number_rows
from heatledger.operators.periods import join_periods
from tests.support import collect_by_key, create_df, collect_records


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed rows: about two thirds share one hot key, and another group has a null key."""
    rng = random.Random(3)
    groups = ["hot"] * 12 + [None, "a", "b", "x", "y", "z"]
    return [
        (row_id, rng.choice(groups), rng.choice([None, *range(40)]), rng.randint(0, 5))
        for row_id in range(900)
    ]


def test_ordered_rows_match_python_reference(spread, lopsided):
    df = create_df(
        spread, lopsided, "id bigint, team string, rank bigint, amount bigint"
    )
    ordered = OrderedRows.sort(df, ["team"], ["rank", "id"])
    ordered = ordered.with_previous("previous", "rank").with_next("next", "id")
    actual = collect_by_key(
        ordered.with_running_sum("so_far", col("amount")).numbered(), "id"
    )
    assert len(actual) == len(lopsided)
    for team in {row[1] for row in lopsided}:
        group_rows = [row for row in lopsided if row[1] == team]
        group_rows.sort(key=lambda row: (row[2] is None, row[2] or 0, row[0]))
        actual_rows = [actual[row[0]] for row in group_rows]
        assert [row["row_no"] for row in actual_rows] == list(
            range(1, len(group_rows) + 1)
        )
        assert [row["so_far"] for row in actual_rows] == list(
            accumulate(row[3] for row in group_rows)
        )
        assert [row["previous"] for row in actual_rows] == [None] + [
            {"rank": row[2]} for row in group_rows[:-1]
        ]
        assert [row["next"] for row in actual_rows] == [
            {"id": row[0]} for row in group_rows[1:]
        ] + [None]


def test_hot_key_is_split_into_balanced_partitions(spread, lopsided):
    df = create_df(
        spread, lopsided, "id bigint, team string, rank bigint, amount bigint"
    )
    partition_sizes = Counter(
        row["_slice"]
        for row in collect_records(
            OrderedRows.sort(df, ["team"], ["rank", "id"]).stored
        )
    )
    assert len(partition_sizes) == 5
    assert max(partition_sizes.values()) < 0.3 * len(lopsided)


def test_row_numbers_are_stable_when_shuffle_output_is_lost(spread, lopsided):
    df = create_df(
        spread, lopsided, "id bigint, team string, rank bigint, amount bigint"
    )
    numbered_df = number_rows(df, ["team"], ["rank", "id"])
    before = collect_by_key(numbered_df, "id")
    spark_env = spread._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_by_key(numbered_df, "id") == before


def test_tied_rows_get_consecutive_row_numbers(spread):
    names = ["б", None, "а", "б", "Я", None, "ё"] * 30
    rows = collect_by_key(
        number_rows(
            create_df(spread, [(name,) for name in names], "name string"), [], ["name"]
        ),
        "row_no",
    )
    assert [rows[i + 1]["name"] for i in range(len(names))] == sorted(
        filter(None, names)
    ) + [None] * 60


@pytest.mark.parametrize("rule", PeriodRule)
def test_period_join_matches_nested_loop_join(spread, rule):
    rng = random.Random(5)
    days = [date(2015, 1, 1) + timedelta(rng.randrange(5000)) for _ in range(25)]
    days += [day + timedelta(1) for day in days]
    timestamps = [
        datetime(*day.timetuple()[:3]) + timedelta(microseconds=offset)
        for day in days
        for offset in (-1, 0, 1)
    ]
    rows = [
        (row_id, rng.choice(["a", "a", "b", None]), timestamp)
        for row_id, timestamp in enumerate([*timestamps, None])
    ]
    date_ranges = [(rng.choice(days), rng.choice(days)) for _ in range(60)] + [
        (day + timedelta(1), day) for day in days
    ]
    periods = [
        (i, "ab"[i % 2], *date_range)
        for i, date_range in enumerate([(date.min, date.max), *date_ranges])
    ]
    joined_df = join_periods(
        create_df(
            spread, rows, "id bigint, plant_name string, started_at timestamp_ntz"
        ),
        create_df(
            spread,
            periods,
            "report_id bigint, plant_name string, period_start date, period_end date",
        ),
        rule,
    )
    expected = [
        (row_id, report_id)
        for row_id, plant, timestamp in rows
        for report_id, report_plant, start, end in periods
        if plant == report_plant and timestamp and start <= timestamp.date()
        if timestamp - timedelta(rule.value) <= datetime(*end.timetuple()[:3])
    ]
    assert (
        sorted((row["id"], row["report_id"]) for row in collect_records(joined_df))
        == expected
    )


def test_weighted_medians_are_exact(spread):
    rng = random.Random(9)
    counts = [
        (team, rng.randint(-20, 20) / 4, rng.randint(1, 4))
        for team in range(30)
        for _ in range(team % 5 + 1)
    ]
    counts += [(99, rng.random(), 1) for _ in range(400)]
    result_df = weighted_medians(
        create_df(spread, counts, "team bigint, value double, n bigint"),
        ["team"],
        "value",
        "n",
    )
    medians = collect_by_key(result_df, "team")
    assert set(medians) == {row[0] for row in counts}
    for team, row in medians.items():
        values = [
            value
            for group_key, value, weight in counts
            if group_key == team
            for _ in range(weight)
        ]
        assert (row["median"], row["size"]) == (statistics.median(values), len(values))


def propagate_min_labels(edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_single_batch_component_roots_match_label_propagation(edges):
    roots = find_component_roots(*np.array(edges).T, np.arange(30))
    assert all(
        roots[node] == label for node, label in propagate_min_labels(edges).items()
    )


@pytest.mark.parametrize("edges_per_task", [0, 50, 1000])
def test_connected_components_of_random_path_and_star_graphs(spark, edges_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    path_nodes = random.Random(2).sample(range(-500, 500), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(2**62, 1000 + leaf) for leaf in range(200)],
        (5000, 5001),
        (5001, 5000),
    ]
    result_df = connected_components(
        create_df(session, [*edges, (7000, 7000)], "a bigint, b bigint"), edges_per_task
    )
    assert {
        node: row["component"]
        for node, row in collect_by_key(result_df, "node").items()
    } == propagate_min_labels(edges)
