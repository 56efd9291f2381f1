"""Shared helpers for the linear models. Training aggregates over all rows, so no sampling is needed."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, greatest, least, lit, when

from heatledger.session import ROWS_PER_TASK, setting
from heatledger.sources.scratch import materialize

# Light regularization keeps the weights finite when a feature is constant or perfectly separates the labels.
REG_PARAM = 1e-3


def clip_feature(value: Column, low: float, high: float) -> Column:
    """Clip a feature to its plausible range to guard against data entry errors. Nulls become 0."""
    return when(
        value.isNotNull(), least(greatest(value, lit(low)), lit(high))
    ).otherwise(0.0)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression, adding one all-zero example per label to handle single-class training data."""
    training_df = _build_training_set(df, features, label, blank_labels=2)
    # Each iteration reads a task's examples uncompressed. A high open cost limits each task to one file.
    with setting(df.sparkSession, "spark.sql.files.openCostInBytes", "1t"):
        return LogisticRegression(
            family="binomial", regParam=REG_PARAM, maxIter=50, tol=1e-4
        ).fit(training_df)


def fit_ridge_regression(
    df: DataFrame, features: Sequence[Column], target: Column
) -> LinearRegressionModel:
    """Fit a ridge regression in one pass, adding one all-zero example to handle empty training data."""
    return LinearRegression(solver="normal", regParam=REG_PARAM).fit(
        _build_training_set(df, features, target, blank_labels=1)
    )


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's weighted sum as a column expression, so that scoring runs in the scan stage."""
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    ]
    return sum(terms, lit(model.intercept))


def probability(model: LogisticRegressionModel, features: Sequence[Column]) -> Column:
    return 1 / (1 + exp(-linear_predictor(model, features)))


def _build_training_set(
    df: DataFrame, features: Sequence[Column], label: Column, blank_labels: int
) -> DataFrame:
    """Build the labelled feature vectors. The examples are materialized because training reads them repeatedly."""
    feature_cols = [
        feature.cast("double").alias(f"feature_{index}")
        for index, feature in enumerate(features)
    ]
    labelled = df.select(label.cast("double").alias("label"), *feature_cols)
    examples = materialize(labelled, {"maxRecordsPerFile": str(ROWS_PER_TASK)})
    zero_examples = df.sparkSession.range(blank_labels, numPartitions=1).select(
        "id", *[lit(0.0)] * len(features)
    )
    return examples.union(zero_examples).select(
        "label", array_to_vector(array(*examples.columns[1:])).alias("features")
    )
