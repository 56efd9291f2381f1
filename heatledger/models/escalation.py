"""Predict which developing defects will need repair at their next inspection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, log, try_divide, when

from heatledger.functions.grading import DEVELOPING, MEDIUM_LOAD_THRESHOLD, is_severe
from heatledger.functions.times import timestamp_ntz_literal
from heatledger.models.fitting import (
    clip_feature,
    fit_logistic_regression,
    to_indicator,
    probability,
)
from heatledger.operators.tracks import sort_by_track, readings
from heatledger.sources.tables import Tables


def escalation_model(
    spark: SparkSession, source: str, *, history_end: datetime
) -> DataFrame:
    """Score each newer developing reading with the ``risk`` that its track's next reading is critical or emergency.

    The model is trained on pairs of consecutive readings that both started before ``history_end``. Features use
    only the current and previous readings, so no future data leaks in.
    """
    under_load = col("load_factor") >= MEDIUM_LOAD_THRESHOLD
    metrics = {
        "margin": F.max("thermal_margin"),
        "sticker_margin": F.max(col("t_sticker_min") - col("t_max")),
        "heat": F.max(
            when(under_load, try_divide("t_observed_excess_100", "t_excess"))
        ),
        "above_similar": F.max(col("t_observed") - col("t_similar_unit")),
        "load": F.max("load_factor"),
        "steps": count("*"),
    }
    readings_df = readings(
        Tables(spark, source), *[expr.alias(name) for name, expr in metrics.items()]
    )
    tracks = sort_by_track(readings_df, list(metrics)).with_previous(
        "previous", "grade", "heat"
    )
    is_developing = col("grade") == DEVELOPING
    cutoff = timestamp_ntz_literal(history_end)

    readings_with_next = tracks.with_next("next", "grade", "started_at").rows()
    train_df = readings_with_next.filter(
        is_developing & (col("next.started_at") < cutoff)
    )
    features = _build_features()
    risk = probability(
        fit_logistic_regression(train_df, features, is_severe("next.grade")), features
    )
    scoring_df = tracks.rows().filter(is_developing & (col("started_at") >= cutoff))
    return scoring_df.select(
        "defect_id", "inspection_id", "equipment_id", risk.alias("risk")
    )


def _build_features() -> list[Column]:
    clip_ranges = {
        "margin": (-60, 0),
        "sticker_margin": (-50, 0),
        "heat": (0, 2),
        "above_similar": (-10, 40),
        "load": (0, 1.5),
        "previous.heat": (0, 2),
    }
    return [
        log("steps"),
        to_indicator(isnull("previous")),
        to_indicator(is_severe("previous.grade")),
        *[
            clip_feature(col(name), low, high)
            for name, (low, high) in clip_ranges.items()
        ],
        *[to_indicator(isnull(name)) for name in clip_ranges],
    ]
