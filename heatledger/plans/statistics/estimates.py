"""Approximate fleet-wide statistics. Steps are partially aggregated map-side before the shuffle."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
    when,
)

from heatledger.functions.common import total
from heatledger.functions.formatting import iso_date
from heatledger.functions.grading import LOAD_BANDS, is_severe
from heatledger.functions.labels import normalise_name
from heatledger.functions.sketches import distinct_sketch
from heatledger.functions.times import truncate_to_month
from heatledger.operators.findings import filter_known_start, inspections
from heatledger.operators.grades import graded_steps
from heatledger.sources.scratch import materialize, new_scratch_path, write_table
from heatledger.sources.tables import Tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_heating_quantiles(
    spark: SparkSession, source: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate temperature rise quantiles per defect type, by load band and over ``ALL`` bands.

    Bands are aggregated as columns, with one group per defect type. The low group count lets each task keep its
    sketches in a hash table instead of falling back to sort-based aggregation.
    """
    rise = col("t_observed_excess")
    rise_by_band = {
        **{band: when(col("load_factor_range") == band, rise) for band in LOAD_BANDS},
        "ALL": rise,
    }

    def summarise_band(band: str) -> Column:
        estimates = percentile_approx(
            rise_by_band[band], list(QUANTILES.values()), math.ceil(1 / rank_error)
        )
        quantiles = [
            estimates[index].alias(name) for index, name in enumerate(QUANTILES)
        ]
        return struct(
            lit(band).alias("load_factor_range"),
            count(rise_by_band[band]).alias("step_count"),
            *quantiles
        )

    by_defect_type = graded_steps(Tables(spark, source)).groupBy("defect_type_id")
    band_stats = by_defect_type.agg(
        array(*map(summarise_band, rise_by_band)).alias("bands")
    ).select("defect_type_id", inline("bands"))
    return band_stats.filter(col("step_count") > 0)


def approx_inspection_reach(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate how many distinct pieces of equipment and defects were measured per month, year and overall.

    The monthly HyperLogLog sketches are written to ``output``; ``reach_by_period`` can merge any subset later.
    """
    tables = Tables(spark, source)
    steps = tables["inspection_step"].join(
        filter_known_start(inspections(tables)), "inspection_id"
    )
    monthly_sketches = steps.groupBy(truncate_to_month().alias("month_start")).agg(
        count("*").alias("step_count"),
        distinct_sketch(col("equipment_id")).alias("equipment_sketch"),
        distinct_sketch(col("defect_id")).alias("defect_sketch"),
    )
    return reach_by_period(
        write_table(
            monthly_sketches, output or new_scratch_path(spark, "monthly-reach")
        )
    )


def reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into a row for each month, each year and ``ALL``."""
    aggregations = [
        total("step_count").alias("step_count"),
        hll_sketch_estimate(hll_union_agg("equipment_sketch")).alias(
            "equipment_estimate"
        ),
        hll_sketch_estimate(hll_union_agg("defect_sketch")).alias("defect_estimate"),
    ]
    month_start = iso_date(col("month_start"))
    labels = array(
        substring_index(month_start, "-", 2), substring_index(month_start, "-", 1)
    )
    period_stats = (
        monthly_sketches.withColumn("period_label", explode(labels))
        .groupBy("period_label")
        .agg(*aggregations)
    )
    return period_stats.union(monthly_sketches.agg(lit("ALL"), *aggregations))


def approx_frequent_hot_units(
    spark: SparkSession, source: str, *, share: float = 0.005
) -> DataFrame:
    """Find the normalised unit names that account for at least ``share`` of the severe steps.

    Names have low cardinality, so counting them map-side and normalising only the distinct values is cheaper than
    adding every step to a sketch. The estimates are therefore exact.
    """
    raw_name_counts = (
        graded_steps(Tables(spark, source))
        .filter(is_severe())
        .groupBy("unit_name")
        .count()
    )
    by_unit_key = raw_name_counts.groupBy(normalise_name("unit_name").alias("unit_key"))
    counts = materialize(by_unit_key.agg(F.sum("count").alias("step_estimate"))).filter(
        col("unit_key") != ""
    )
    counts = counts.withColumn(
        "total_steps", counts.agg(total("step_estimate")).scalar()
    )
    return counts.filter(col("step_estimate") / col("total_steps") >= share)
