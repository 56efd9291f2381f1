"""Predict the defect type from the unit name entered by the inspector."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    upper,
)

from heatledger.functions.times import timestamp_ntz_literal
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

# Feature hashing fixes the model size at this many weights per defect type, regardless of vocabulary size.
NUM_HASH_FEATURES = 2**13


def defect_type_model(
    spark: SparkSession, source: str, *, history_end: datetime
) -> DataFrame:
    """Suggest a defect type for newer steps, and for older ones excluded from protocols because they have no type.

    A naive Bayes model predicts the type from the words in the unit name. Names are heavily duplicated, so the
    model is trained on count-weighted names and scores each distinct name once. If the history has no labelled
    steps, the suggestions are null.
    """
    tables = Tables(spark, source)
    types = tables["defect_type"].select(
        col("id").alias("defect_type_id"), lit(True).alias("has_type")
    )
    named_steps = tables["inspection_step"].filter(col("unit_name") != "")
    named_steps = named_steps.join(types, "defect_type_id", "left").fillna(
        False, ["has_type"]
    )
    is_training = col("has_type") & (
        col("synced_at") < timestamp_ntz_literal(history_end)
    )
    train_df = materialize(
        named_steps.filter(is_training).groupBy("unit_name", "defect_type_id").count()
    )
    scoring_df = named_steps.filter(~is_training)
    suggestions = materialize(
        _predict_defect_types(train_df, scoring_df.select("unit_name").distinct())
    )
    return scoring_df.join(suggestions, "unit_name").select(
        col("id").alias("step_id"), "has_type", "suggested_type_id", "confidence"
    )


def _predict_defect_types(train_df: DataFrame, unit_names: DataFrame) -> DataFrame:
    """Return the most likely defect type for each ``unit_name`` and its predicted probability."""
    suggestion, confidence = lit(None), lit(None)
    if not train_df.isEmpty():
        stages = [
            StringIndexer(inputCol="defect_type_id", outputCol="label"),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            NaiveBayes(weightCol="count", smoothing=0.01),
        ]
        model = Pipeline(stages=stages).fit(_with_tokens(train_df))
        unit_names = model.transform(_with_tokens(unit_names))
        suggestion = get(
            lit(list(model.stages[0].labels)), col("prediction").cast("int")
        )
        confidence = array_max(vector_to_array("probability"))
    return unit_names.select(
        "unit_name",
        suggestion.cast("bigint").alias("suggested_type_id"),
        confidence.cast("double").alias("confidence"),
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    """Tokenise ``unit_name`` into ``words``. Uppercasing first normalises letters that have two lowercase forms."""
    case_folded = lower(upper("unit_name"))
    return df.withColumn("words", regexp_extract_all(case_folded, lit(r"\p{L}+"), 0))
