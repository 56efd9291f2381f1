"""Spark configuration tuned for these jobs. Results do not depend on these settings."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # AQE splits joins on skewed keys (the catch-all defect, the largest plant) across tasks at
    # runtime, and broadcasts a side only when its measured size allows it.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting steps when every partition of the other side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Micro-batches, waves and solver iterations rerun the same plans, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile longer methods, so a wide projection is faster when Spark splits it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Target rows per task, used when a table's compressed size is a poor estimate of the workload.
ROWS_PER_TASK = 250_000

# Target compressed bytes per sort task. Repeated names expand tenfold or more in memory.
SORTED_BYTES_PER_TASK = 16 * 2**20


def build_session(
    app_name: str = "heatledger", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from the cluster configuration."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def limit_sort_task_bytes(
    spark: SparkSession, name: str
) -> AbstractContextManager[None]:
    """Temporarily cap a bytes-per-task setting at ``SORTED_BYTES_PER_TASK``."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return setting(
        spark,
        name,
        min(int(number) * 1024 ** "bkmgtp".index(unit), SORTED_BYTES_PER_TASK),
    )


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily use one shuffle partition per ``ROWS_PER_TASK`` rows, or the configured count if higher.

    Also caps the AQE thresholds for coalescing small partitions and splitting skewed ones, keeping each cheap to sort.
    Larger inputs therefore increase the task count rather than the task size.
    """
    with (
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            max(get_shuffle_partitions(spark), rows // ROWS_PER_TASK + 1),
        ),
        limit_sort_task_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"),
        limit_sort_task_bytes(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
        ),
    ):
        yield


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer a shuffled hash join to a sort-merge join when every partition of one side is small.

    The preserved side of an outer join cannot be broadcast, so a task would otherwise sort all rows of a skewed key.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
