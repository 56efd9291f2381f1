"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of any type into a HyperLogLog sketch that can be stored and merged."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)
