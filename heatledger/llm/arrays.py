"""NumPy and Arrow helpers for the tasks that work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class TokenisedTexts(NamedTuple):
    """The words of some texts, end to end: ``ids`` into the ``spellings``, and the ``counts`` of words per text."""

    spellings: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.ChunkedArray) -> TokenisedTexts:
        """Split at ASCII white space. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts.combine_chunks())
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = pc.dictionary_encode(pc.list_flatten(lists))
        counts = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def spelling_hashes(self) -> np.ndarray:
        raw = self.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        return self.spelling_hashes()[self.ids]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``size`` bytes in ``column``, which bounds a task's memory."""
    pending, filled = [], 0
    for batch in batches:
        ends = filled + np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + np.int64(64)
        )
        start = 0
        while (last := int(np.searchsorted(ends, size))) < len(ends):
            yield pa.Table.from_batches([*pending, batch[start : last + 1]])
            pending = []
            start = last + 1
            ends = ends - ends[last]
        if start < len(batch):
            pending.append(batch[start:])
        filled = ends[-1] if len(ends) else filled
    if pending:
        yield pa.Table.from_batches(pending)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64, copy=False)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers from each start, as many as its count, end to end."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of rows that are equal in all columns."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for values in columns:
        is_first[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two neighbouring bounds, without a copy."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The values in a binary column, end to end."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    whole = pc.binary_join(
        pa.ListArray.from_arrays([0, len(column)], column), pa.scalar(b"", column.type)
    )
    return np.frombuffer(whole[0].as_buffer(), dtype)


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A seeded permutation of the 64-bit integers whose results look independent."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * _GOLDEN % (1 << 64))
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_1)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_2)
    return mixed ^ (mixed >> 31)


def compute_span_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """A rolling hash of each span of word hashes, which depends on the words alone and not on where they stand."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(_GOLDEN, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix_hash64((sums[starts + widths] - sums[starts]) * inverses[starts])
