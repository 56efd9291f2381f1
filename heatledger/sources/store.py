"""Parquet tables updated through atomic, sequentially numbered loads.

Each load writes to its own directories (parts), then commits by creating a small record that lists them. Readers
use the latest commit record, so they never see a partial load, and a restarted job skips load numbers
that are already committed. An upsert writes only the changed rows. Files are never overwritten or
deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct
from pyspark.sql.types import StructType

from heatledger.operators.joins import build_join_key_filter, as_skew_join_lookup
from heatledger.sources.files import StoragePath
from heatledger.sources.report_rows import write_report_rows
from heatledger.sources.scratch import materialize, scratch_scope

# When a write takes a table above this many parts, the newer parts are compacted to keep reads cheap.
COMPACT_AT_PARTS = 24


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a store. Rows are upserted by ``key``, or appended if there is no key.

    ``by_report`` selects the bucketed layout used by ``fetch_report``. Disable ``compacted`` for large tables that
    later loads never read. ``tombstone`` names a boolean column that marks a row's key as deleted.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    by_report: bool = False
    compacted: bool = True
    tombstone: str | None = None


@dataclass
class LoadRecord:
    """A load's commit record: the part directories of each table, plus job-specific metadata in ``notes``."""

    load_no: int = -1
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


class Store:
    """A directory of tables whose changes are committed together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_load(self) -> LoadRecord:
        """Return the latest commit record, or a record with ``load_no`` -1 if the store is empty.

        Load numbers are contiguous, so an exponential search needs few probes even after years of micro-batches.
        """

        def is_missing(load_no: int) -> bool:
            return not self._record_file(load_no).exists()

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        num_loads = bisect_left(range(upper_bound), True, key=is_missing)
        return (
            LoadRecord(**json.loads(self._record_file(num_loads - 1).read_text()))
            if num_loads
            else LoadRecord()
        )

    def read(self, table: StoredTable, keys: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by ``keys``, a materialized frame of leading key columns.

        Parts are sorted by key, so Parquet statistics let the scan skip data outside the ranges of ``keys``.
        """
        parts = self.last_load().parts.get(table.name, [])
        df = self.read_parts(table, parts)
        if keys is not None and parts:
            join_key = struct(*keys.columns)
            lookup_df = as_skew_join_lookup(
                keys.select(join_key.alias("_wanted")).distinct()
            )
            for column in keys.columns:
                df = df.filter(build_join_key_filter(keys, column))
            df = df.join(lookup_df, join_key == col("_wanted"), "left_semi")
        return _drop_tombstones(
            _current(df, table) if len(parts) > 1 else df.drop("load_no"), table
        )

    def read_parts(self, table: StoredTable, parts: list[str]) -> DataFrame:
        """Read all row versions from the given parts of a table, including their ``load_no``."""
        schema = f"{table.schema}, load_no bigint, attempt string" + (
            ", shelf int" if table.by_report else ""
        )
        base_path = f"{self.folder}/{table.name}"
        reader = self.spark.read.schema(schema)
        if parts:
            reader = reader.option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{part}" for part in parts]).drop(
            "attempt"
        )

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Begin the next load and commit it if the block exits without an error.

        Intermediate tables created within the block are deleted on exit.
        """
        record = self.last_load()
        record.load_no += 1
        with scratch_scope():
            yield Load(self, record)
        self._record_file(record.load_no).create_text(json.dumps(asdict(record)))

    def _record_file(self, load_no: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/loads/{load_no:012d}.json")


@dataclass(frozen=True)
class Load:
    """An uncommitted load. Entries in ``record.notes`` are committed with it and carried over to the next load."""

    store: Store
    record: LoadRecord

    def write(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Append or upsert rows, then read the written rows back."""
        parts = self.record.parts.setdefault(table.name, [])
        part = self._write_part(table, df)
        parts.append(part)
        if table.compacted and len(parts) > COMPACT_AT_PARTS:
            self._compact(table, parts)
        return self.store.read_parts(table, [part]).drop("load_no")

    def fold(
        self, table: StoredTable, df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Merge rows into a keyed table. ``aggregates`` must reduce each key's rows to one with the same schema."""
        incoming_df = materialize(df.groupBy(*table.key).agg(*aggregates))
        existing_df = self.store.read(table, keys=incoming_df.select(*table.key))
        return self.write(
            table,
            existing_df.unionByName(incoming_df).groupBy(*table.key).agg(*aggregates),
        )

    def _compact(self, table: StoredTable, parts: list[str]) -> None:
        """Compact recent parts. To limit write amplification, skip old parts larger than all newer ones combined."""
        sizes = [
            StoragePath(
                self.store.spark, f"{self.store.folder}/{table.name}/{part}"
            ).size()
            for part in parts
        ]
        start = 0
        while start < len(parts) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        merged_df = _current(self.store.read_parts(table, parts[start:]), table)
        if not start:
            merged_df = _drop_tombstones(merged_df, table)
        parts[start:] = [
            self._write_part(
                table,
                merged_df.repartitionByRange(*table.key) if table.key else merged_df,
            )
        ]

    def _write_part(self, table: StoredTable, df: DataFrame) -> str:
        part = f"load_no={self.record.load_no}/attempt={uuid4().hex}"
        path = f"{self.store.folder}/{table.name}/{part}"
        conformed_df = df.to(StructType.fromDDL(table.schema))
        if table.by_report:
            write_report_rows(conformed_df, path)
        else:
            (
                conformed_df.sortWithinPartitions(*table.key)
                if table.key
                else conformed_df
            ).write.parquet(path)
        return part


def _current(versions_df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the latest version of each key. Assumes keys are unique within each part."""
    if not table.key:
        return versions_df.drop("load_no")
    version_rank = row_number().over(
        Window.partitionBy(*table.key).orderBy(desc("load_no"))
    )
    return (
        versions_df.withColumn("_age", version_rank)
        .filter(col("_age") == 1)
        .drop("_age", "load_no")
    )


def _drop_tombstones(df: DataFrame, table: StoredTable) -> DataFrame:
    return df.filter(~col(table.tombstone)) if table.tombstone else df
