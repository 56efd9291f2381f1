"""Split a corpus into stratified shards that preserve its source distribution.

The rows of each source are ranked in seeded random order, and row i of n gets the fractional rank (i - 1/2) / n.
Sorting by fractional rank interleaves the sources proportionally, so any contiguous range has the distribution of the
full corpus. Each shard is one such range. Both sorts shuffle only keys and spread large sources across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from heatledger.llm.columns import hint_shuffle_hash, deduplicate_by_key
from heatledger.operators.ordering import number_rows
from heatledger.sources.scratch import intermediate_tables, materialize


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) to every row, both numbered consecutively from 0.

    Shard sizes differ by at most one row; with fewer rows than shards, the last shards are empty. Existing ``shard``
    and ``slot`` columns are replaced. Null is treated as a separate stratum. Null ids, null texts and text length
    get no special handling, and each duplicate row gets its own slot. Ties between strata are broken by stratum
    value. The result does not depend on the order or partitioning of the input.
    """
    rows = docs.drop("shard", "slot").select(struct("*").alias("row"))
    key = struct(xxhash64(lit(seed), to_json("row")).alias("lot"), col("row.doc_id"))
    rows = rows.withColumn("key", key)
    with intermediate_tables(docs.sparkSession) as materialize_result:
        keys = materialize(
            rows.select(
                "key", struct(col("row")[stratum_col].alias("value")).alias("stratum")
            )
        )
        assignments = materialize_result(
            _split_into_shards(_interleave_strata(keys), keys.count(), n_shards)
        )
    return (
        deduplicate_by_key(rows)
        .join(hint_shuffle_hash(assignments), "key")
        .select("row.*", "shard", "slot")
    )


def repartition_for_write(sharded: DataFrame, rows_per_run: int = 128) -> DataFrame:
    """Repartition sharded rows for writing, colocating runs of consecutive slots and sorting each partition."""
    return sharded.repartition(
        "shard", floor(col("slot") / rows_per_run)
    ).sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Within a shard, file name order matches slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _interleave_strata(keys: DataFrame) -> DataFrame:
    """Return each ``key`` with its zero-based ``position`` in fractional rank order."""
    sizes = materialize(keys.groupBy("stratum").agg(count("*").alias("size")))
    ranked = number_rows(keys, ["stratum"], ["key"], "rank").join(sizes, "stratum")
    fractions = materialize(
        ranked.select(
            "key", "stratum", ((col("rank") - 0.5) / col("size")).alias("fraction")
        )
    )
    return number_rows(fractions, [], ["fraction", "stratum"]).select(
        "key", (col("row_no") - 1).alias("position")
    )


def _split_into_shards(positions: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Map each position to a shard and slot. The first shards get one extra row if the rows do not divide evenly."""
    base_size, n_larger = divmod(n_rows, n_shards)
    position = col("position")
    in_larger_shard = position < n_larger * (base_size + 1)
    offset = when(in_larger_shard, position).otherwise(position - n_larger)
    size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    return positions.select(
        "key",
        floor(offset / size).cast("int").alias("shard"),
        (offset % size).alias("slot"),
    )
