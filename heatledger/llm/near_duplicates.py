"""Group near-duplicate documents using a chosen-path similarity join on their word shingle sets.

1. Reduce each text to a shingle set digest and a MinHash sketch, and deduplicate identical sets.
2. Use ``chosen_path`` to find candidate pairs, whose connected components are called *neighbourhoods*.
3. Fetch only the texts that belong to a neighbourhood, once each, and verify matches on their full shingle sets.

Neighbourhoods too large for one task are handled by ``crowds``. The full list of pairs is never materialized.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
)

from heatledger.llm.arrays import iter_chunks, counts_to_offsets
from heatledger.llm.chosen_path import find_candidate_edges
from heatledger.llm.columns import (
    hint_shuffle_hash,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
)
from heatledger.llm.crowds import cluster_large_neighbourhoods
from heatledger.llm.shingles import SimilarityConfig, link_blocks, build_shingle_sets
from heatledger.operators.components import connected_components
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.scratch import intermediate_tables, materialize

_SKETCH_CHUNK_BYTES = 512 << 10


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Only A-Z are lowercased. A text with fewer words than the shingle size forms one shingle; a null or empty text has
    none and matches nothing. Duplicate rows get the same result. Null ids sort last, and different texts with the
    same id are treated as separate documents. Texts are never truncated. Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row (the smallest id) per ``find_near_duplicate_groups`` group, with all input columns."""
    canonical_keys = _assign_duplicate_groups(docs, similarity).filter(
        col("key") == col("keeper")
    )
    return (
        deduplicate_by_key(to_keyed_rows(docs))
        .join(hint_shuffle_hash(canonical_keys), "key", "semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper``, the key of its group's canonical row."""
    texts = docs.select(row_key().alias("key"), "text")
    key_type = texts.schema["key"].dataType.simpleString()
    with intermediate_tables(docs.sparkSession) as persist_result:
        schema = f"key {key_type}, n_shingles bigint, digest binary, roots array<bigint>, sketch binary"
        sketches = materialize(
            texts.mapInArrow(partial(_sketch_texts, similarity=similarity), schema)
        )
        first_row = F.min(struct("key", "n_shingles", "roots", "sketch")).alias("first")
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_row)
            .select("digest", "first.*")
        )
        distinct_sets = materialize(
            distinct_sets.withColumn("set_id", monotonically_increasing_id())
        )

        neighbourhoods = connected_components(
            find_candidate_edges(distinct_sets, similarity.forest())
        ).toDF("set_id", "neighbourhood")
        candidates = materialize(
            distinct_sets.select("set_id", "key", "digest", "n_shingles").join(
                neighbourhoods, "set_id"
            )
        )
        verified = materialize(
            candidates.join(
                _verify_candidates(candidates.drop("digest"), texts, similarity),
                "set_id",
            )
        )

        min_key = F.min("key").alias("keeper")
        group_keys = verified.join(
            as_skew_join_lookup(verified.groupBy("group").agg(min_key)), "group"
        ).select("digest", "keeper")
        canonical_keys = as_skew_join_lookup(
            distinct_sets.select("digest", "key")
            .union(group_keys)
            .groupBy("digest")
            .agg(min_key)
        )
        canonical_key = coalesce("keeper", "key").alias("keeper")
        return persist_result(
            sketches.join(canonical_keys, "digest", "left").select(
                "key", "n_shingles", canonical_key
            )
        )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``group`` of each ``set_id`` that has a verified match."""
    candidates = candidates.withColumn("load", similarity.load())
    large_neighbourhoods = candidates.groupBy("neighbourhood").agg(
        ceil(F.sum("load")).alias("n_blocks")
    )
    large_neighbourhoods = materialize(large_neighbourhoods.filter("n_blocks > 1"))
    candidate_texts = materialize(
        texts.join(hint_shuffle_hash(candidates), "key")
        .drop("key")
        .dropDuplicates(["set_id"])
    )
    groups = link_blocks(
        candidate_texts.join(large_neighbourhoods, "neighbourhood", "anti"),
        col("neighbourhood"),
        similarity,
    )
    if large_neighbourhoods.isEmpty():
        return groups
    return groups.union(
        cluster_large_neighbourhoods(
            candidate_texts.join(large_neighbourhoods, "neighbourhood"), similarity
        )
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    forest = similarity.forest()
    for chunk in iter_chunks(batches, "text", _SKETCH_CHUNK_BYTES):
        shingles, sizes = build_shingle_sets(chunk["text"], similarity.shingle_words)
        offsets = counts_to_offsets(sizes)
        roots, sketches = forest.sketch(shingles, offsets[:-1][sizes > 0])
        sketch_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        columns = {
            "key": chunk["key"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "roots": pa.array(list(roots), pa.list_(pa.int64())).take(sketch_indices),
            "sketch": pa.array(
                [sketch.tobytes() for sketch in sketches], pa.binary()
            ).take(sketch_indices),
        }
        yield from pa.table(columns).to_batches()
