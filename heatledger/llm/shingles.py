"""Word shingle sets and exact Jaccard comparison within bounded blocks. Shingles are stored as 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from heatledger.llm.arrays import (
    TokenisedTexts,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    compute_span_hashes,
)
from heatledger.llm.chosen_path import ChosenPathForest
from heatledger.operators.components import find_component_roots

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``recall`` is the target probability of finding a pair exactly at the threshold. Each block compared pairwise
    holds about ``block_sets`` sets, or fewer if they exceed ``block_shingles`` shingles in total.
    See ``ChosenPathForest`` for ``task_size``.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = ChosenPathForest.recall
    seed: int = 0
    block_sets: int = 128
    block_shingles: int = 500_000
    task_size: int = ChosenPathForest.task_size

    def forest(self) -> ChosenPathForest:
        return ChosenPathForest(
            self.percent / 100, self.recall, task_size=self.task_size, seed=self.seed
        )

    def load(self) -> Column:
        """Return the fraction of block capacity used by a set of ``n_shingles``, capped so that any two sets fit."""
        return least(
            greatest(lit(1 / self.block_sets), col("n_shingles") / self.block_shingles),
            lit(0.5),
        )


def build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the number of hashes per text."""
    words = TokenisedTexts.split(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    widths = np.repeat(np.minimum(words.counts, width), counts)
    hashes = compute_span_hashes(
        words.hashes(),
        concat_ranges(counts_to_offsets(words.counts)[:-1], counts),
        widths,
    )
    for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    distinct_indices, _ = find_runs(text_indices, hashes)
    return hashes[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(counts)
    )


def link_blocks(
    df: DataFrame, block_key: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Compare ``text`` pairwise per block and return each linked ``set_id`` with its connected component, ``group``."""

    def link_block(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("set_id")
        shingles, sizes = build_shingle_sets(sets["text"], similarity.shingle_words)
        intersection_sizes = _compute_intersection_sizes(shingles, sizes)
        is_similar = 100 * intersection_sizes >= similarity.percent * (
            sizes[:, None] + sizes - intersection_sizes
        )
        roots = find_component_roots(
            *np.nonzero(np.triu(is_similar, 1)), np.arange(len(sizes))
        )
        is_linked = np.bincount(roots)[roots] > 1
        set_ids = sets["set_id"].to_numpy()
        return pa.table(
            {"set_id": set_ids[is_linked], "group": set_ids[roots[is_linked]]}
        )

    blocks = df.select(block_key.alias("block"), "set_id", "text").groupBy("block")
    return blocks.applyInArrow(link_block, "set_id bigint, group bigint")


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    _, doc_freqs = find_runs(shingles[order])
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    batch_ids, columns = np.divmod(
        np.repeat(np.arange(len(doc_freqs)), doc_freqs), _SHINGLE_BATCH_SIZE
    )
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, length in zip(*find_runs(batch_ids)):
        incidence = np.zeros((len(sizes), columns[start + length - 1] + 1), np.float32)
        incidence[
            set_indices[start : start + length], columns[start : start + length]
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
