"""Estimate each inspector's temperature measurement bias from readings of non-defective units.

A reading is modelled as an inspector offset plus an equipment offset, with a ridge penalty on all offsets.
There is one parameter per inspector and per piece of equipment, too many to hold on a single machine.
The equipment offsets are eliminated from the normal equations, and the reduced system is solved by
preconditioned conjugate gradients. Vectors are stored as DataFrames; only scalars are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from heatledger.operators.findings import inspections
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

MAX_ITERATIONS = 200


def inspector_bias(
    spark: SparkSession, source: str, *, penalty: float = 20.0, tolerance: float = 0.01
) -> DataFrame:
    """Estimate each inspector's ``bias`` in degrees, controlling for the equipment they inspected.

    Every estimate is guaranteed to be within ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    pairs = _aggregate_inspector_equipment_pairs(Tables(spark, source), penalty)
    steps = col("steps")
    weight = col("piece_weight")
    inspectors = pairs.groupBy("inspector_id").agg(
        F.sum(steps).alias("step_count"),
        (penalty + F.sum(steps - steps * (steps / weight))).alias("diagonal"),
        (penalty + F.sum(steps * penalty / weight)).alias("row_sum"),
        F.sum(col("deviation") - steps * col("piece_deviation") / weight).alias(
            "residual"
        ),
    )
    state = materialize(inspectors).withColumns(
        {"bias": lit(0.0), "direction": lit(0.0)}
    )

    residual = col("residual")
    direction = col("direction")
    product = col("product")
    preconditioned = residual / col("diagonal")
    prev_norm = math.inf
    for _ in range(MAX_ITERATIONS):
        # The matrix is diagonally dominant, so every error is bounded by max(|residual| / row_sum).
        norm, error_bound = state.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual) / col("row_sum"))
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state.select("inspector_id", "step_count", "bias")
        state = state.withColumn(
            "direction", preconditioned + direction * (norm / prev_norm)
        )
        state = materialize(_with_matrix_vector_product(state, pairs, penalty))
        step_size = norm / state.agg(F.sum(direction * product)).first()[0]
        state = state.withColumns(
            {
                "bias": col("bias") + step_size * direction,
                "residual": residual - step_size * product,
            }
        )
        prev_norm = norm
    raise RuntimeError(f"the offsets did not settle in {MAX_ITERATIONS} passes")


def _aggregate_inspector_equipment_pairs(tables: Tables, penalty: float) -> DataFrame:
    """Count ``steps`` and sum the ``deviation`` from the mean temperature rise for each inspector-equipment pair.

    ``piece_weight`` and ``piece_deviation`` are the matching per-equipment totals; the weight includes the penalty.
    """
    rise = col("t_similar_unit") - col("t_environment")
    is_valid = (
        (col("t_similar_unit") != 0) & (col("t_environment") != 0) & _is_finite(rise)
    )
    by_inspection = tables["inspection_step"].filter(is_valid).groupBy("inspection_id")
    by_inspection = by_inspection.agg(
        count("*").alias("steps"), F.sum(rise).alias("rise")
    )
    joined = by_inspection.join(
        inspections(tables).dropna(subset=["inspector_id", "equipment_id"]),
        "inspection_id",
    )
    sums = F.sum("steps").alias("steps"), F.sum("rise").alias("rise")
    pairs = materialize(joined.groupBy("inspector_id", "equipment_id").agg(*sums))

    mean_rise = pairs.agg(F.sum("rise") / F.sum("steps")).first()[0] or 0.0
    pairs = pairs.withColumn("deviation", col("rise") - col("steps") * mean_rise).drop(
        "rise"
    )
    equipment_totals = pairs.groupBy("equipment_id").agg(
        (F.sum("steps") + penalty).alias("piece_weight"),
        F.sum("deviation").alias("piece_deviation"),
    )
    return materialize(
        pairs.join(as_skew_join_lookup(equipment_totals), "equipment_id")
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def _with_matrix_vector_product(
    state: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add ``product``, the system matrix times ``direction``, by aggregating per equipment and then per inspector."""
    steps = col("steps")
    direction = col("direction")
    by_equipment = pairs.join(
        state.select("inspector_id", "direction"), "inspector_id"
    ).groupBy("equipment_id")
    equipment_terms = by_equipment.agg(
        F.sum(steps * direction / col("piece_weight")).alias("absorbed")
    )
    by_inspector = pairs.join(
        as_skew_join_lookup(equipment_terms), "equipment_id"
    ).groupBy("inspector_id")
    corrections = by_inspector.agg(F.sum(steps * col("absorbed")).alias("back"))
    product = (col("step_count") + penalty) * direction - col("back")
    return (
        state.join(corrections, "inspector_id")
        .withColumn("product", product)
        .drop("back")
    )
