"""Shared streaming utilities: file sources, triggers and rate limits, and exactly-once writes to a store.

Parquet files land under ``<arrivals>/<table>/``. Each stream keeps its checkpoint in its output directory,
so restarting with the same directory resumes the stream.

Devices can be offline for months, so no watermark could safely finalize an aggregate. Aggregates are therefore
merged into stored tables instead of being held in streaming state. This also preserves adaptive query execution
and its skew handling, which Spark disables for stateful streams.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heatledger.sources.files import StoragePath
from heatledger.sources.store import Load, Store
from heatledger.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Feed:
    """Landing directory and trigger settings for a streaming file source.

    If ``every`` is a trigger interval such as ``5 minutes``, the stream keeps running. Otherwise it processes
    all available files and stops. Each micro-batch reads at most ``files_per_batch`` files per table.
    """

    arrivals: str
    every: str | None = None
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a table's incoming files as a stream, using its declared schema."""
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.arrivals}/{table_name}")

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def start_loading(
        self, stream: DataFrame, output: str, write: Callable[[DataFrame, Load], None]
    ) -> StreamingQuery:
        """Start a query that commits each micro-batch as one load to the store at ``output``.

        The batch ID is also the load number, so replaying a batch after a failure is idempotent.
        """
        store = Store(stream.sparkSession, output)

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                StoragePath(store.spark, f"{output}/checkpoint/metadata").read_text()
            )["id"]
            last_load = store.last_load()
            if last_load.notes.get(
                "stream_id", stream_id
            ) != stream_id or batch_id - last_load.load_no not in (0, 1):
                raise RuntimeError(
                    f"the checkpoint in {output} does not belong to the store beside it"
                )
            if batch_id == last_load.load_no:
                return
            with store.load() as load:
                load.record.notes["stream_id"] = stream_id
                write(batch_df, load)

        return self.start(stream.writeStream.foreachBatch(load_batch), output)
