"""Tests for the models, using accuracy on a time-based holdout or a dense reference solution."""

from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from heatledger.models import steps as step_models
from heatledger.models.bias import inspector_bias
from heatledger.models.clusters import SHARE_COLUMNS, equipment_heat_clusters
from heatledger.standing import (
    HISTORY_END,
    attention_model,
    defect_type_model,
    escalation_model,
    fallback_regrades,
    similar_unit_model,
)
from tests.odd_fleet import make_edge_case_fleet
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_reference_sql,
    write_tables,
)


def read_table_rows(source, name) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def is_newer(step) -> bool:
    return step["synced_at"] >= HISTORY_END


def area_under_curve(scores, labels) -> float:
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_attention_scores_meet_auc_and_calibration_thresholds(spark, medium, tmp_path):
    model_path = str(tmp_path / "model")
    scores = collect_by_key(
        step_models.attention_model(
            spark, medium, history_end=HISTORY_END, output=model_path
        ),
        "step_id",
    )
    holdout_steps = list(filter(is_newer, read_table_rows(medium, "inspection_step")))
    assert set(scores) == {step["id"] for step in holdout_steps}
    labelled_steps = [
        step for step in holdout_steps if step["is_attention_required"] is not None
    ]
    predictions = [scores[step["id"]]["attention_score"] for step in labelled_steps]
    labels = [step["is_attention_required"] for step in labelled_steps]
    assert area_under_curve(predictions, labels) >= 0.75
    assert np.mean(predictions) == pytest.approx(np.mean(labels), abs=0.06)
    assert (
        collect_by_key(
            step_models.score_attention(
                spark, medium, model=model_path, since=HISTORY_END
            ),
            "step_id",
        )
        == scores
    )


def test_similar_unit_estimates_beat_mean_rise_baseline(spark, medium):
    estimates = collect_by_key(similar_unit_model(spark, medium), "step_id")
    steps = [
        step
        for step in read_table_rows(medium, "inspection_step")
        if step["t_environment"] is not None
    ]
    assert set(estimates) == {step["id"] for step in steps if is_newer(step)}
    measured = pd.DataFrame(
        [step for step in steps if step["t_similar_unit"] is not None]
    )
    rise = measured.t_similar_unit - measured.t_environment
    is_holdout = measured.synced_at >= HISTORY_END
    predictions = [
        estimates[step_id]["t_similar_estimate"] for step_id in measured.id[is_holdout]
    ]
    baseline_mae = (rise[is_holdout] - rise[~is_holdout].mean()).abs().mean()
    assert (
        measured.t_similar_unit[is_holdout] - predictions
    ).abs().mean() <= 0.7 * baseline_mae


def test_fallback_regrades_match_grades_changed_by_imputation(spark, odd, tmp_path):
    fleet = make_edge_case_fleet()
    estimates = {
        row["step_id"]: row["t_similar_estimate"]
        for row in collect_records(similar_unit_model(spark, odd))
    }
    for step in fleet["inspection_step"]:
        if step["t_similar_unit"] is None:
            step["t_similar_unit"] = estimates.get(step["id"])
    before, after = [
        {
            row["step_id"]: row["criticality"]
            for row in run_reference_sql("step_grades", source)
        }
        for source in (odd, write_tables(tmp_path, **fleet))
    ]
    expected = [
        (key, before[key], after[key]) for key in before if before[key] != after[key]
    ]
    assert expected
    assert_same_rows(
        fallback_regrades(spark, odd)
        .select("step_id", "by_fallback", "by_main_rule")
        .collect(),
        expected,
    )


def test_escalation_risk_meets_auc_threshold(spark, medium):
    risks = collect_by_key(
        escalation_model(spark, medium), "defect_id", "inspection_id"
    )
    readings = run_reference_sql("track_readings", medium)
    track_key = itemgetter("defect_id", "equipment_id")
    grades = {(track_key(row), row["reading_no"]): row["grade"] for row in readings}
    next_grades = {
        (row["defect_id"], row["inspection_id"]): grades.get(
            (track_key(row), row["reading_no"] + 1)
        )
        for row in readings
        if row["grade"] == 3 and row["started_at"] >= HISTORY_END
    }
    assert set(risks) == set(next_grades)
    labels = {key: grade < 3 for key, grade in next_grades.items() if grade}
    assert (
        area_under_curve([risks[key]["risk"] for key in labels], list(labels.values()))
        >= 0.62
    )


def test_defect_types_are_suggested_from_unit_names(spark, medium):
    suggestions = collect_by_key(defect_type_model(spark, medium), "step_id")
    type_ids = {row["id"] for row in read_table_rows(medium, "defect_type")}
    named_steps = [
        step for step in read_table_rows(medium, "inspection_step") if step["unit_name"]
    ]
    scored_steps = [
        step
        for step in named_steps
        if is_newer(step) or step["defect_type_id"] not in type_ids
    ]
    assert {key: row["has_type"] for key, row in suggestions.items()} == {
        step["id"]: step["defect_type_id"] in type_ids for step in scored_steps
    }
    predictions = {
        step["id"]: suggestions[step["id"]]["suggested_type_id"]
        for step in scored_steps
    }
    assert set(predictions.values()) <= type_ids
    is_correct = [
        predictions[step["id"]] == step["defect_type_id"]
        for step in scored_steps
        if step["defect_type_id"] in type_ids
    ]
    assert np.mean(is_correct) >= 0.65
    name_type_pairs = {
        (step["unit_name"].lower(), predictions[step["id"]]) for step in scored_steps
    }
    assert len(name_type_pairs) == len(dict(name_type_pairs))


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (attention_model, "is_attention_required"),
        (similar_unit_model, "t_similar_unit"),
        (defect_type_model, "defect_type_id"),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(spark, odd, tmp_path, job, answer):
    fleet = make_edge_case_fleet()
    fleet["inspection_step"] = [
        {**step, answer: None} if is_newer(step) else step
        for step in fleet["inspection_step"]
    ]
    sources = odd, write_tables(tmp_path, **fleet)
    with_labels, without_labels = [
        job(spark, source).drop("was_measured", "has_type").collect()
        for source in sources
    ]
    assert with_labels and np.isfinite(np.array(with_labels, dtype=float)).all()
    assert_same_rows(without_labels, with_labels)


def test_future_inspections_do_not_leak_into_escalation_risk(spark, odd, tmp_path):
    fleet = make_edge_case_fleet()
    cutoff = datetime(2026, 9, 30)
    fleet["inspection"] = [
        row
        for row in fleet["inspection"]
        if row["started_at"] and row["started_at"] < cutoff
    ]
    risks_at_cutoff = escalation_model(spark, write_tables(tmp_path, **fleet)).collect()
    ids_before_cutoff = {row["id"] for row in fleet["inspection"]}
    assert risks_at_cutoff
    assert_same_rows(
        risks_at_cutoff,
        [
            row
            for row in escalation_model(spark, odd).collect()
            if row.inspection_id in ids_before_cutoff
        ],
    )


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_inspector_bias_matches_ridge_solution(spark, request, data):
    source = request.getfixturevalue(data)
    valid_inspections = {
        row["id"]: row
        for row in read_table_rows(source, "inspection")
        if row["inspector_id"] and row["equipment_id"]
    }
    steps = [
        step
        for step in read_table_rows(source, "inspection_step")
        if step["t_similar_unit"] and step["t_environment"]
    ]
    steps = [
        valid_inspections[step["inspection_id"]] | step
        for step in steps
        if step["inspection_id"] in valid_inspections
    ]
    feature_index = defaultdict(lambda: len(feature_index))
    step_features = np.array(
        [
            [
                feature_index[name, step[name]]
                for name in ("inspector_id", "equipment_id")
            ]
            for step in steps
        ]
    )
    rises = np.array([step["t_similar_unit"] - step["t_environment"] for step in steps])
    normal_matrix = 20.0 * np.eye(len(feature_index))
    rhs = np.zeros(len(feature_index))
    np.add.at(normal_matrix, (step_features[:, :, None], step_features[:, None, :]), 1)
    np.add.at(rhs, step_features, (rises - rises.mean())[:, None])
    coefficients = np.linalg.solve(normal_matrix, rhs)
    estimates = collect_by_key(inspector_bias(spark, source), "inspector_id")
    assert {
        key: (row["step_count"], row["bias"]) for key, row in estimates.items()
    } == {
        inspector_id: (
            count,
            pytest.approx(
                coefficients[feature_index["inspector_id", inspector_id]], abs=0.01
            ),
        )
        for inspector_id, count in Counter(
            step["inspector_id"] for step in steps
        ).items()
    }


def test_clusters_are_compact_and_assign_points_to_nearest_centroid(spark, medium):
    clusters = (
        pd.DataFrame(collect_records(equipment_heat_clusters(spark, medium)))
        .set_index("equipment_id")
        .sort_index()
    )
    findings = pd.DataFrame(run_reference_sql("all_findings", medium))
    flags = [
        findings.criticality == "CRITICAL",
        findings.criticality == "EMERGENCY",
        findings.load_factor >= 0.6,
    ]
    points = (
        pd.DataFrame(dict(zip(SHARE_COLUMNS, flags)))
        .groupby(findings.equipment_id)
        .mean()
    )
    pd.testing.assert_frame_equal(clusters[list(SHARE_COLUMNS)], points)
    centroids = points.groupby(clusters.cluster_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clusters)), clusters.cluster_no - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_distinct_points_give_fewer_clusters(spark, tmp_path):
    equipment_ids = range(1, 31)
    source = write_tables(
        tmp_path,
        equipment=[{"id": i} for i in equipment_ids],
        inspection=[{"id": i, "equipment_id": i} for i in equipment_ids],
        inspection_step=[
            {
                "id": i,
                "inspection_id": i,
                "defect_id": 1,
                "defect_type_id": 1,
                "t_sticker": str(i),
            }
            for i in equipment_ids
        ],
        equipment_defect=[{"id": 1}],
        defect_type=[{"id": 1, "t_max": 30.0}],
    )
    assert Counter(
        row["cluster_no"]
        for row in collect_records(equipment_heat_clusters(spark, source))
    ) == {1: 29, 2: 1}


@pytest.mark.parametrize(
    "job",
    [
        attention_model,
        similar_unit_model,
        escalation_model,
        defect_type_model,
        inspector_bias,
        equipment_heat_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
