"""Prefilters and hints for optimizing large joins. None of them changes the join result."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    pmod,
    shiftright,
    width_bucket,
)
from pyspark.sql.types import IntegralType

from heatledger.sources.scratch import materialize

# Ids that span more than about one row group are split into several ranges, up to _MAX_RANGES.
_IDS_PER_RANGE = 1_000_000
_MAX_RANGES = 32

# Ranges are built from blocks the size of the narrowest range. Block numbers wrap around to bound the block count.
_IDS_PER_BLOCK = _IDS_PER_RANGE // _MAX_RANGES
_MAX_BLOCKS = 1 << 14

# Maximum number of 64-bit words in a bitmap, which caps its broadcast size at a few tens of megabytes.
_BITMAP_WORDS = 1 << 19

# The equivalent limit for id bitmaps. Adjacent ids share a word, so these bitmaps grow slowly.
_ID_SIEVE_WORDS = 1 << 21


def build_join_key_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that keeps every row whose ``key`` occurs in the materialized ``keys_df``.

    When ids are assigned chronologically, the ranges for one period or delivery let the scan skip most row groups.
    A few outliers get their own ranges. ``keys_df`` is read once, or twice if distant ids collide in a block.
    """
    column = col(key)
    is_integral = isinstance(keys_df.schema[key].dataType, IntegralType)
    block_cols = (
        [pmod(floor(column / _IDS_PER_BLOCK), _MAX_BLOCKS)] if is_integral else []
    )
    bound_cols = F.min(key).alias("first"), F.max(key).alias("last")
    block_stats = (
        keys_df.groupBy(*block_cols)
        .agg(*bound_cols, bool_or(column.isNull()).alias("has_null"))
        .collect()
    )
    blocks = sorted(block for block in block_stats if block.first is not None)
    ranges = [_get_id_range(blocks)] if blocks else []
    if is_integral and blocks:
        min_id, max_id = ranges[0]
        if any(block.last - block.first > _IDS_PER_RANGE for block in blocks):
            bucket = width_bucket(
                column, lit(float(min_id)), lit(max_id + 1.0), _MAX_RANGES
            ).alias("stretch")
            ranges = (
                keys_df.dropna(subset=key)
                .groupBy(bucket)
                .agg(*bound_cols)
                .drop("stretch")
                .collect()
            )
        elif max_id - min_id > _IDS_PER_RANGE:
            buckets = groupby(
                blocks,
                lambda block: (block.first - min_id)
                * _MAX_RANGES
                // (max_id - min_id + 1),
            )
            ranges = [
                _get_id_range(list(bucket_blocks)) for _, bucket_blocks in buckets
            ]
    predicates = [column.between(*bounds) for bounds in ranges]
    return reduce(
        or_,
        predicates,
        column.isNull() if any(block.has_null for block in block_stats) else lit(False),
    )


def _get_id_range(blocks: list[Row]) -> tuple:
    return min(block.first for block in blocks), max(block.last for block in blocks)


def prefilter_by_join_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` with ``build_join_key_filter``. Apply this before joining on ``key``."""
    return rows.filter(build_join_key_filter(keys_df, key))


def prefilter_by_foreign_key(
    table: DataFrame, rows: DataFrame, foreign_key: str
) -> DataFrame:
    """Prefilter ``table`` to records whose ``id`` may be referenced by ``foreign_key`` in the materialized ``rows``."""
    return prefilter_by_join_key(table, rows.select(col(foreign_key).alias("id")), "id")


def find_orphan_keys(rows: DataFrame, foreign_key: str, table: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``foreign_key`` that have no matching ``id`` in ``table``.

    The result is materialized so that Spark knows its size. A small result is broadcast in later joins, however large
    ``table`` is; a large one uses a regular shuffle join. During the lookup, each task holds only its partition of ids.
    """
    referenced_ids = rows.select(foreign_key).dropna().distinct()
    # With any other join strategy, Spark may push the join below the ``distinct``, where hot keys are still skewed.
    existing_ids = table.select(col("id").alias(foreign_key)).hint("shuffle_hash")
    return materialize(
        referenced_ids.join(existing_ids, foreign_key, "left_anti").hint("rebalance")
    )


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose 64-bit hash ``key`` occurs in ``keys_df``, plus false positives. Apply before joining on ``key``.

    Each hash in ``keys_df`` sets one bit in a bounded bitmap. The false positive rate rises as the bitmap fills.
    """
    return _filter_by_bitmap(
        _build_bitmap(keys_df, key, _BITMAP_WORDS), _BITMAP_WORDS, rows, key
    )


def build_id_prefilter(keys_df: DataFrame, key: str) -> Callable[..., DataFrame]:
    """Build a filter like ``bloom_prefilter`` for the ids in column ``key``, materializing the bitmap for reuse.

    The returned function takes a DataFrame and the name of its id column. It keeps rows with a matching id, plus
    possible false positives. Rows that satisfy the optional condition ``also`` are kept regardless of their id.
    """
    return partial(
        _filter_by_bitmap,
        materialize(_build_bitmap(keys_df, key, _ID_SIEVE_WORDS)),
        _ID_SIEVE_WORDS,
    )


def _word_and_bit(key: str, words: int) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key, 64).cast("int")
    )
    return pmod(shiftright(key, 6), words), bit_mask


def _build_bitmap(keys_df: DataFrame, key: str, words: int) -> DataFrame:
    word_index, bit_mask = _word_and_bit(key, words)
    return keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )


def _filter_by_bitmap(
    sieve: DataFrame, words: int, rows: DataFrame, key: str, also: Column | None = None
) -> DataFrame:
    word_index, bit_mask = _word_and_bit(key, words)
    word_matches = word_index == col("_word")
    is_set = col("_bits").bitwiseAND(bit_mask) != 0
    if also is None:
        return rows.join(broadcast(sieve), word_matches & is_set, "left_semi")
    return (
        rows.join(broadcast(sieve), word_matches, "left")
        .filter(is_set | also)
        .drop(*sieve.columns)
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for an input that needs far more memory than Spark estimates from its file sizes.

    The input is shuffled and sorted regardless of size, so each task holds only its partition and can spill to disk.
    """
    return df.hint("merge")


def as_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it, on its grouping key, to rows that may be skewed on that key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle, and it would
    not otherwise reshuffle an aggregate on the same key.
    """
    return aggregated_df.hint("rebalance")
