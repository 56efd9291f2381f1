"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from heatledger.session import setting
from heatledger.sources.files import StoragePath

# Parquet writer options for large tables with repetitive strings.
ZSTD_OPTIONS = {"compression": "zstd"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a new folder that goes away with the application.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = StoragePath(
        spark, f"file://{tempfile.gettempdir()}/heatledger-{uuid4().hex}"
    )
    temp_dir.create_temporary_folder()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root, for jobs with no output directory.

    Its contents are deleted when the application or the current ``scratch_scope`` exits.
    """
    temp_dir = f"{get_scratch_root(spark)}/heatledger/{uuid4().hex}"
    cleanup = StoragePath(spark, temp_dir).create_temporary_folder()
    if scope := _scope.get():
        scope.callback(cleanup)
    return f"{temp_dir}/{purpose}"


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists.

    Upstream shuffle files are no longer needed after the write, so they are cleaned up immediately.
    """
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_by_outcome(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table partitioned by the low-cardinality ``outcome`` column and read it back.

    Uses concurrent output writers, one per value, so Spark does not have to sort each task's rows first.
    """
    with setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 8):
        rows.write.partitionBy("outcome").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame to a scratch table, kept until the application or current ``scratch_scope`` exits.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the
    planner size statistics. ``options`` are passed to the Parquet writer.
    """
    return _write_scratch_table(
        new_scratch_path(rows.sparkSession, "scratch"), rows, options
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized within the block on exit, so long-running jobs do not accumulate scratch data."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a ``scratch_scope`` and yield a single-use ``materialize`` function whose result outlives the scope."""
    materialize_result = partial(
        _write_scratch_table, new_scratch_path(spark, "scratch")
    )
    with scratch_scope():
        yield materialize_result


def _write_scratch_table(
    path: str, rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    # Dictionary encoding could make gigabytes of repeated strings look small enough to broadcast.
    return write_table(
        rows, path, {"parquet.enable.dictionary": "false", **(options or {})}
    )
