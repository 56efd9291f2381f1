"""Exact clustering of candidate neighbourhoods that are too large for one block.

Sets are first clustered within random blocks, which is enough for mutually similar duplicates. The remaining edges
between groups are found by prefix filtering. With shingles ordered from rare to common, two similar sets must share
a shingle in their prefixes to reach the required overlap (Xiao et al., "Efficient similarity joins", 2008). Only sets
that share a prefix shingle with another group need comparing, so most sets are pruned and no edge is lost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from heatledger.llm.arrays import iter_chunks, counts_to_offsets, concat_ranges
from heatledger.llm.shingles import SimilarityConfig, link_blocks, build_shingle_sets
from heatledger.operators.components import connected_components
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.scratch import materialize

_CONTRACTION_ROUNDS = 3
# A shingle is common if this fraction of a sampled block contains it. This affects the ordering, never the result.
_COMMON_SHINGLE_FRACTION = 0.25


def cluster_large_neighbourhoods(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``group`` of each linked ``set_id``, given sets with their ``neighbourhood`` and its ``n_blocks``."""
    replicated = candidates.withColumn(
        "deal", explode(lit(list(range(_CONTRACTION_ROUNDS))))
    )
    block = array("neighbourhood", "deal", _random_block(col("deal")))
    initial_groups = connected_components(
        link_blocks(replicated, block, similarity)
    ).toDF("set_id", "group")
    members = materialize(
        candidates.join(initial_groups, "set_id", "left").withColumn(
            "group", coalesce("group", "set_id")
        )
    )
    buckets = materialize(
        _build_candidate_buckets(_get_prefix_shingles(members, similarity))
    )
    is_overflow = col("meeting.holders") == 0
    if not buckets.filter(is_overflow).isEmpty():
        # A passage in a small fraction of the neighbourhood looks rare in the sample, even if many sets contain it.
        overflow_ids = buckets.filter(is_overflow).select("set_id")
        rebuilt_buckets = _build_candidate_buckets(
            _get_prefix_shingles_by_frequency(
                members.join(overflow_ids, "set_id", "semi"), similarity
            )
        )
        # The rebuilt buckets cover all edges among overflow sets, so keep an original only if it has a non-overflow set.
        required_buckets = buckets.join(overflow_ids, "set_id", "anti").select(
            "meeting"
        )
        buckets = materialize(
            buckets.filter(~is_overflow)
            .join(required_buckets, "meeting", "semi")
            .union(rebuilt_buckets)
            .distinct()
        )
    additional_edges = _compare_candidate_buckets(
        buckets, members.select("set_id", "text"), similarity
    )
    return connected_components(initial_groups.union(additional_edges)).toDF(
        "set_id", "group"
    )


def _random_block(seed: Column) -> Column:
    return pmod(xxhash64("set_id", seed), "n_blocks")


def _has_multiple_groups() -> Column:
    return F.min("group") < F.max("group")


def _get_prefix_shingles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix shingles with their ``reach``: the largest set size that can match from that position."""

    def find_common_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            build_shingle_sets(block["text"], similarity.shingle_words)[0],
            return_counts=True,
        )
        common_shingles = shingles[counts >= _COMMON_SHINGLE_FRACTION * len(block)]
        return pa.table(
            {
                "neighbourhood": block["neighbourhood"][:1],
                "common": [common_shingles.tobytes()],
            }
        )

    unresolved = (
        members.groupBy("neighbourhood")
        .agg(_has_multiple_groups().alias("is_open"))
        .filter("is_open")
    )
    sampled = (
        members.filter(_random_block(lit(-1)) == 0)
        .select("neighbourhood", "text")
        .groupBy("neighbourhood")
    )
    common_shingles = sampled.applyInArrow(
        find_common_shingles, "neighbourhood bigint, common binary"
    )
    candidates = members.join(
        as_skew_join_lookup(unresolved.join(common_shingles, "neighbourhood", "left")),
        "neighbourhood",
    )
    set_schema = "neighbourhood bigint, set_id bigint, group bigint, n_shingles bigint, load double"
    candidates = candidates.select(
        "neighbourhood", "set_id", "group", "n_shingles", "load", "text", "common"
    )
    return materialize(
        candidates.mapInArrow(
            partial(_iter_prefix_shingles, similarity),
            f"{set_schema}, shingle bigint, reach bigint",
        )
    )


def _iter_prefix_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 1 << 20):
        shingles, sizes = build_shingle_sets(chunk["text"], similarity.shingle_words)
        offsets = counts_to_offsets(sizes)
        for set_shingles, common_bytes in zip(
            np.split(shingles, offsets[1:-1]), chunk["common"].to_pylist()
        ):
            set_shingles[:] = set_shingles[
                np.argsort(
                    np.isin(
                        set_shingles, np.frombuffer(common_bytes or b"", np.uint64)
                    ),
                    kind="stable",
                )
            ]
        prefix_lengths = sizes * (100 - similarity.percent) // 100 + 1
        positions = concat_ranges(offsets[:-1], prefix_lengths)
        row_indices = np.repeat(np.arange(len(chunk)), prefix_lengths)
        max_match_size = (offsets[row_indices + 1] - positions) * (
            100 + similarity.percent
        ) // similarity.percent - sizes[row_indices]
        prefixes = chunk.drop_columns(["text", "common"]).take(row_indices)
        prefixes = prefixes.append_column(
            "shingle", [shingles[positions].view(np.int64)]
        )
        yield from prefixes.append_column("reach", [max_match_size]).to_batches()


def _get_prefix_shingles_by_frequency(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Like ``_get_prefix_shingles``, but ordered by exact frequency, which requires shuffling every shingle."""
    texts = members.select("set_id", "text")
    shingles = materialize(
        texts.mapInArrow(
            partial(_iter_shingles, similarity), "set_id bigint, shingle bigint"
        )
    )
    shared_counts = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        asc_nulls_first("n_holders"), "shingle"
    )
    ranked = shingles.join(
        as_skew_join_lookup(shared_counts), "shingle", "left"
    ).withColumn("place", row_number().over(frequency_window) - 1)

    sets = members.select("neighbourhood", "set_id", "group", "n_shingles", "load")
    percent = similarity.percent
    prefixes = ranked.join(sets, "set_id").filter(
        f"place <= n_shingles * {100 - percent} div 100"
    )
    max_match_size = expr(
        f"(n_shingles - place) * {100 + percent} div {percent} - n_shingles"
    )
    return materialize(
        prefixes.select(*sets.columns, "shingle", max_match_size.alias("reach"))
    )


def _iter_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 1 << 20):
        shingles, sizes = build_shingle_sets(chunk["text"], similarity.shingle_words)
        set_ids = np.repeat(chunk["set_id"].to_numpy(), sizes)
        yield pa.record_batch({"set_id": set_ids, "shingle": shingles.view(np.int64)})


def _build_candidate_buckets(prefixes: DataFrame) -> DataFrame:
    """Assign sets to candidate buckets, keyed by ``meeting``.

    A shingle whose sets fit in one block gets a bucket. All others share their neighbourhood's overflow bucket.
    """
    join_keys = ["neighbourhood", "shingle"]

    def join_cross_group_aggregate(
        df: DataFrame, name: str, agg_expr: Column
    ) -> DataFrame:
        aggregates = df.groupBy(*join_keys).agg(
            when(_has_multiple_groups(), agg_expr).alias(name)
        )
        return df.join(as_skew_join_lookup(aggregates.dropna()), join_keys)

    # Positional filter: in a matching pair, both sets have a ``reach`` of at least the smaller set's size.
    min_size = F.min(when(col("reach") >= col("n_shingles"), col("n_shingles")))
    eligible = materialize(
        join_cross_group_aggregate(prefixes, "smallest", min_size).filter(
            col("reach") >= col("smallest")
        )
    )
    # Shingles that occur in the same sets map to the same bucket.
    members_hash = when(F.sum("load") <= 1, bit_xor(xxhash64("set_id"))).otherwise(0)
    bucket_key = struct("neighbourhood", "holders").alias("meeting")
    return (
        join_cross_group_aggregate(eligible, "holders", members_hash)
        .select(bucket_key, "set_id", "group", "load")
        .distinct()
    )


def _compare_candidate_buckets(
    buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each bucket's blocks pairwise, skipping pairs where both blocks belong to its largest group."""
    group_loads = buckets.groupBy("meeting", "group").agg(F.sum("load").alias("load"))
    block_plans = group_loads.groupBy("meeting").agg(
        F.max(struct("load", "group"))["group"].alias("core"),
        ceil(F.max("load")).alias("n_inner"),
        ceil(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    candidates = buckets.join(as_skew_join_lookup(block_plans), "meeting").join(
        texts, "set_id"
    )

    in_largest_group = col("group") == col("core")
    n_outer = col("n_outer")
    set_hash = xxhash64("set_id")
    block_id = when(in_largest_group, n_outer + pmod(set_hash, "n_inner")).otherwise(
        pmod(set_hash, n_outer)
    )
    n_target_blocks = when(in_largest_group, n_outer).otherwise(
        n_outer + col("n_inner")
    )
    replicated = candidates.withColumn(
        "other", explode(sequence(lit(0), n_target_blocks - 1))
    ).filter(block_id != col("other"))
    replicated = replicated.withColumn(
        "pairing", struct("meeting", sort_array(array(block_id, "other")))
    )
    # Range partitioning balances row counts, so a few full blocks among many tiny ones do not land in the same task.
    return link_blocks(
        replicated.repartitionByRange("pairing"), col("pairing"), similarity
    )
