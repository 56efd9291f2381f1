"""A bucketed Parquet layout for report rows that supports efficient single-report lookups.

Partitioning by report would produce millions of small files and one huge task. Instead, reports are hashed into
a fixed number of buckets (the ``shelf`` column), each sorted by report and row number. A lookup reads one bucket
and uses file statistics to skip irrelevant row groups. A large report can span several files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from heatledger.session import limit_sort_task_bytes
from heatledger.sources.scratch import ZSTD_OPTIONS

NUM_BUCKETS = 16


def _report_bucket(report_id: Column) -> Column:
    return pmod(xxhash64(report_id.cast("bigint")), NUM_BUCKETS).cast("int")


def with_report_bucket(df: DataFrame) -> DataFrame:
    """Add a ``shelf`` column containing the hash bucket of ``report_id``."""
    return df.withColumn("shelf", _report_bucket(col("report_id")))


def write_report_rows(df: DataFrame, path: str) -> DataFrame:
    """Write rows with ``report_id`` and ``row_no`` columns to a new directory and read them back.

    No shuffle is needed: row numbering leaves a batch clustered by bucket and adjacent reports, and
    each contiguous run becomes a file.
    """
    bucketed_df = with_report_bucket(df)
    sorted_df = bucketed_df.sortWithinPartitions("shelf", "report_id", "row_no")
    with limit_sort_task_bytes(df.sparkSession, "spark.sql.files.maxPartitionBytes"):
        sorted_df.write.options(**ZSTD_OPTIONS).partitionBy("shelf").parquet(path)
    return df.sparkSession.read.schema(bucketed_df.schema).parquet(path).drop("shelf")


def fetch_report(bucketed_df: DataFrame, report_id: int) -> DataFrame:
    """Return one report's rows from a table in this layout, ordered by ``row_no``."""
    predicate = (col("shelf") == _report_bucket(lit(report_id))) & (
        col("report_id") == report_id
    )
    return bucketed_df.filter(predicate).drop("shelf").orderBy("row_no")
