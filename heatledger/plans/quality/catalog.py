"""Table metadata and column profiling reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import BinaryType, NumericType, StructField, TimestampNTZType

from heatledger.functions.formatting import iso_datetime
from heatledger.functions.sketches import distinct_sketch
from heatledger.sources.files import StoragePath
from heatledger.sources.tables import SCHEMAS, Tables

INSPECTION_SCHEMA = "public"


def table_listing(
    spark: SparkSession, source: str, *, schema_name: str = INSPECTION_SCHEMA
) -> DataFrame:
    """List every table in the inspection schema with its row count, stored columns and size in bytes."""
    if schema_name != INSPECTION_SCHEMA:
        raise ValueError(
            f"unknown schema {schema_name!r}; the tables are in {INSPECTION_SCHEMA!r}"
        )
    tables = Tables(spark, source)

    def describe_table(name: str) -> DataFrame:
        df = spark.read.parquet(tables.path(name))
        return df.select(
            lit(schema_name).alias("schema_name"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            lit(df.columns).alias("column_names"),
            lit(StoragePath(spark, tables.path(name)).size())
            .cast("bigint")
            .alias("total_bytes"),
        )

    return reduce(DataFrame.union, map(describe_table, SCHEMAS))


def table_profile(spark: SparkSession, source: str, *, table_name: str) -> DataFrame:
    """Return each column's data type, null count, min, max and approximate distinct count in a single scan.

    The min and max of a binary column are hex-encoded.
    """
    df = Tables(spark, source)[table_name]
    profiles = [
        _column_profile(field, ordinal)
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def step_table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile ``inspection_step``, the table where most data entry errors appear."""
    return table_profile(spark, source, table_name="inspection_step")


def _column_profile(field: StructField, ordinal: int) -> Column:
    column = col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)

    def to_double(bound: Column) -> Column:
        return (bound if is_numeric else lit(None)).cast("double")

    def to_string(bound: Column) -> Column:
        if isinstance(field.dataType, TimestampNTZType):
            return iso_datetime(bound)
        if isinstance(field.dataType, BinaryType):
            return F.hex(bound)
        return (lit(None) if is_numeric else bound).cast("string")

    return struct(
        lit(field.name).alias("column_name"),
        lit(ordinal).alias("ordinal"),
        lit(field.dataType.simpleString()).alias("data_type"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        hll_sketch_estimate(distinct_sketch(column)).alias("distinct_count"),
        to_double(F.min(column)).alias("min_number"),
        to_double(F.max(column)).alias("max_number"),
        to_string(F.min(column)).alias("min_text"),
        to_string(F.max(column)).alias("max_text"),
    )
