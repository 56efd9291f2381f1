"""Step-level models that predict whether a measurement needs attention and the temperature of a similar unit."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, when

from heatledger.functions.grading import CRITICAL, is_severe
from heatledger.functions.times import timestamp_ntz_literal
from heatledger.models.fitting import (
    clip_feature,
    fit_logistic_regression,
    fit_ridge_regression,
    to_indicator,
    linear_predictor,
    probability,
)
from heatledger.operators.grades import (
    get_steps_with_load_metrics,
    with_defect_type,
    with_grades,
    with_load_metrics,
)
from heatledger.sources.scratch import new_scratch_path
from heatledger.sources.tables import Tables

# Default allowed temperature rise, in degrees, for steps whose defect type does not specify one.
TYPICAL_ALLOWED_RISE = 40.0


def attention_model(
    spark: SparkSession,
    source: str,
    *,
    history_end: datetime,
    output: str | None = None
) -> DataFrame:
    """Train a classifier on the inspectors' historical attention labels and score newer steps.

    The model is saved to ``output`` for reuse by ``score_attention``.
    """
    history = _load_steps(spark, source).filter(
        _arrived_before(history_end) & isnotnull("is_attention_required")
    )
    output = output or new_scratch_path(spark, "attention-model")
    fit_logistic_regression(
        history, _attention_features(), col("is_attention_required")
    ).save(output)
    return score_attention(spark, source, model=output, since=history_end)


def score_attention(
    spark: SparkSession, source: str, *, model: str, since: datetime
) -> DataFrame:
    """Use a saved model to predict the probability that each step synced at or after ``since`` needs attention."""
    score = probability(LogisticRegressionModel.load(model), _attention_features())
    return (
        _load_steps(spark, source)
        .filter(~_arrived_before(since))
        .select("step_id", score.alias("attention_score"))
    )


def similar_unit_model(
    spark: SparkSession, source: str, *, history_end: datetime
) -> DataFrame:
    """Estimate the similar-unit temperature for newer steps, whether or not it was measured."""
    return _with_similar_estimate(spark, source, history_end).select(
        "step_id",
        isnotnull("t_similar_unit").alias("was_measured"),
        "t_similar_estimate",
    )


def fallback_regrades(
    spark: SparkSession, source: str, *, history_end: datetime
) -> DataFrame:
    """Find newer steps whose fallback grade differs from the grade the main rule would likely assign.

    At medium load with no similar-unit reading, the thermal grade can only be critical or developing. These steps
    are regraded with the estimated similar-unit temperature to show where it is worth measuring.
    """
    steps = _with_similar_estimate(spark, source, history_end).filter(
        col("grading_rule") == "MEDIUM_FALLBACK"
    )
    steps = steps.withColumns(
        {"by_fallback": col("criticality"), "t_similar_unit": col("t_similar_estimate")}
    )
    regraded = with_grades(with_load_metrics(steps)).withColumnRenamed(
        "criticality", "by_main_rule"
    )
    mismatches = regraded.filter(col("by_fallback") != col("by_main_rule"))
    return mismatches.select(
        "step_id", "t_observed", "t_similar_estimate", "by_fallback", "by_main_rule"
    )


def _with_similar_estimate(
    spark: SparkSession, source: str, history_end: datetime
) -> DataFrame:
    """Train on historical steps and add ``t_similar_estimate`` to the newer steps with an ambient temperature."""
    steps = _load_steps(spark, source).filter(isnotnull("t_environment"))
    rise = col("t_similar_unit") - col("t_environment")
    features = _healthy_unit_features()
    model = fit_ridge_regression(
        steps.filter(_arrived_before(history_end) & rise.isNotNull()),
        features,
        clip_feature(rise, -50, 150),
    )
    estimate = clip_feature(col("t_environment"), -1e6, 1e6) + linear_predictor(
        model, features
    )
    return steps.filter(~_arrived_before(history_end)).withColumn(
        "t_similar_estimate", estimate
    )


def _load_steps(spark: SparkSession, source: str) -> DataFrame:
    """Load all steps with their metrics and grades. Steps without a defect type have null limits."""
    tables = Tables(spark, source)
    return with_grades(
        with_defect_type(get_steps_with_load_metrics(tables), tables, "left")
    )


def _arrived_before(cutoff: datetime) -> Column:
    return col("step_synced_at") < timestamp_ntz_literal(cutoff)


def _attention_features() -> list[Column]:
    """Build features from the grades, each reading's margin to its limit, and missing-value indicators."""
    rise = col("t_observed_excess")
    feature_bounds = [
        (rise, -10, 100),
        (rise - col("t_excess"), -50, 50),
        (col("thermal_margin"), -50, 50),
        (col("t_observed") - col("t_max"), -80, 40),
        (col("t_sticker_min") - col("t_max"), -50, 30),
        (col("load_factor"), 0, 1.5),
    ]
    return [
        to_indicator(col("criticality_load_numeric") == CRITICAL),
        to_indicator(is_severe("criticality_load_numeric")),
        to_indicator(is_severe("criticality_sticker_numeric")),
        to_indicator(col("is_sticker_present")),
        to_indicator(col("is_test_ready")),
        *[clip_feature(*spec) for spec in feature_bounds],
        *[to_indicator(value.isNull()) for value, _, _ in feature_bounds],
    ]


def _healthy_unit_features() -> list[Column]:
    """Build features for predicting the temperature rise of a healthy unit.

    The rise scales with the square of the load and with the rise allowed for the type. The measured unit's own rise
    is also a predictor. It is capped at what a healthy unit could reach and has more weight when the load is unknown.
    """
    load = col("load_factor")
    rise = col("t_observed_excess")
    allowed_rise = when(
        col("t_excess") > 0, clip_feature(col("t_excess"), 0, 150)
    ).otherwise(TYPICAL_ALLOWED_RISE)
    load_squared = F.pow(clip_feature(F.abs(load), 0, 2), 2)
    load_missing = to_indicator(load.isNull())
    has_rise = to_indicator(rise.between(-20, 200))
    capped_rise = has_rise * least(
        clip_feature(rise, -20, 200), allowed_rise * (load_squared + load_missing)
    )
    return [
        load_squared,
        load_squared * allowed_rise,
        load_squared * allowed_rise * has_rise,
        capped_rise,
        has_rise,
        load_missing,
        load_missing * allowed_rise,
        load_missing * capped_rise,
        load_missing * has_rise,
    ]
