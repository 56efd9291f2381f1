"""Aggregate counts by key across the blocks of a corpus using packed messages.

A block sends its sorted keys and counts to the buckets that own those keys, and receives a response for each key in
the same order. Each block sends a key once regardless of its frequency, and responses omit the keys. Messages are
sliced from, and concatenated into, whole arrays. They get shorter as the number of buckets grows, but never cost
more than one row per key would.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from heatledger.llm.arrays import (
    to_binary_array,
    from_binary_array,
    counts_to_offsets,
    find_runs,
)

# Each value is stored in the narrowest column that fits; narrower columns store their maximum as an overflow marker.
_VALUE_COLUMNS = {"bytes": "u1", "shorts": "<u2", "longs": "<i8"}
MESSAGE_SCHEMA = "block bigint, bucket bigint, keys binary, bytes binary, shorts binary, longs binary"
# Parquet settings for tables whose rows may take megabytes each.
PACKED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled": "false",
}


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Byte-shuffle and compress arrays of non-negative integers, omitting all-zero high-order byte planes."""
    widths = [(int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays]
    parts = [np.array([len(arrays), *map(len, arrays), *widths], "<i8").tobytes()]
    for array, width in zip(arrays, widths):
        planes = (
            np.ascontiguousarray(array, "<i8").view(np.uint8).reshape(-1, 8)[:, :width]
        )
        parts.append(np.ascontiguousarray(planes.T).tobytes())
    return zstandard.compress(b"".join(parts), 1)


def unpack_arrays(payload: bytes) -> list[np.ndarray]:
    raw = zstandard.decompress(payload)
    n_arrays = int.from_bytes(raw[:8], "little")
    lengths, widths = np.frombuffer(raw, "<i8", 2 * n_arrays, 8).reshape(2, -1).tolist()
    arrays, offset = [], 8 + 16 * n_arrays
    for length, width in zip(lengths, widths):
        planes = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            planes[:, plane] = np.frombuffer(raw, np.uint8, length, offset)
            offset += length
        arrays.append(planes.view("<i8").ravel())
    return arrays


def build_requests(
    block_id: int, n_buckets: int, keys: np.ndarray, *counts: np.ndarray
) -> pa.Table:
    """Build a block's requests by range-partitioning ``keys``, which must be sorted, distinct 63-bit hashes."""
    bucket_ids = keys // np.int64((2**63 - 1) // n_buckets)
    starts, lengths = find_runs(bucket_ids)
    offsets = counts_to_offsets(lengths)
    return _messages(
        np.full(len(starts), block_id),
        bucket_ids[starts],
        to_binary_array(keys, offsets),
        offsets,
        counts,
    )


class Bucket:
    """One bucket's requests, aggregated into distinct ``keys`` and per-key ``totals`` for each count.

    ``places`` maps each request entry to its index in ``keys``.
    """

    def __init__(self, messages: pa.Table):
        self._messages = messages.sort_by("block")
        self._bounds = counts_to_offsets(
            pc.binary_length(self._messages["keys"]).to_numpy() // 8
        )
        keys = from_binary_array(self._messages["keys"], "<i8")
        counts = _decode_values(self._messages, len(keys))
        self.keys, self.places = np.unique(keys, return_inverse=True)
        self.totals = [
            np.bincount(self.places, weights).astype(np.int64) for weights in counts
        ]

    def elect(self) -> np.ndarray:
        """Return a mask selecting one owner entry per key. The choice depends on the key, to balance load across blocks."""
        n_entries = np.bincount(self.places)
        is_owner = np.zeros(len(self.places), bool)
        is_owner[
            np.argsort(self.places, kind="stable")[
                counts_to_offsets(n_entries)[:-1] + self.keys % n_entries
            ]
        ] = True
        return is_owner

    def answer(self, *values: np.ndarray) -> pa.Table:
        """Build the response messages containing the values for each request entry."""
        null_keys = pa.nulls(len(self._messages), pa.binary())
        return _messages(
            self._messages["block"],
            self._messages["bucket"],
            null_keys,
            self._bounds,
            values,
        )


def decode_responses(messages: pa.Table, n_keys: int) -> np.ndarray:
    """Decode a block's responses into an array with one row per value field, in the block's key order."""
    return _decode_values(messages.sort_by("bucket"), n_keys)


def apply_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``block`` and apply ``func`` to each row of ``blocks`` and its responses."""

    def apply(block: pa.Table, messages: pa.Table) -> pa.Table:
        return func(block.to_pylist()[0], messages)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def _messages(
    block_ids: Sequence,
    bucket_ids: Sequence,
    keys: pa.Array,
    offsets: np.ndarray,
    values: Sequence,
) -> pa.Table:
    columns = {"block": block_ids, "bucket": bucket_ids, "keys": keys}
    remaining = np.stack(values, axis=1, dtype=np.int64, casting="unsafe").ravel()
    offsets = offsets * len(values)
    for name, dtype in _VALUE_COLUMNS.items():
        columns[name] = to_binary_array(
            np.minimum(remaining, np.iinfo(dtype).max).astype(dtype), offsets
        )
        overflow_indices = np.flatnonzero(remaining >= np.iinfo(dtype).max)
        remaining = remaining[overflow_indices]
        offsets = np.searchsorted(overflow_indices, offsets)
    return pa.table(columns)


def _decode_values(messages: pa.Table, n_keys: int) -> np.ndarray:
    values = np.zeros(0, np.int64)
    for name, dtype in reversed(_VALUE_COLUMNS.items()):
        overflow_values = values
        narrow_values = from_binary_array(messages[name], dtype)
        values = narrow_values.astype(np.int64)
        values[narrow_values == np.iinfo(dtype).max] = overflow_values
    return values.reshape(n_keys, -1).T
