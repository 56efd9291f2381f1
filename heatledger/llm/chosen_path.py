"""Candidate generation for set similarity joins using chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash tokens. Each tree partitions all sets by one token. Nodes that are still large
are split again on further tokens, sending each set to 1 / threshold children on average, so that a similar pair is
expected to collide in one of them. Small nodes are searched by brute-force sketch comparison, and multiple
independent trees are used to reach the target recall.

Only connectivity matters here, because each connected component is compared exhaustively afterwards. A node whose sets
are already connected therefore needs no more work, and a cluster of n duplicates yields n - 1 edges.

Every split can separate a similar pair, so depth is capped at the level assumed by the recall calculation. At that
depth, a node that fits in a task is searched by brute force. All sets of a larger node are linked into one component
and left to the exact comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from heatledger.llm.arrays import (
    iter_chunks,
    from_binary_array,
    concat_ranges,
    find_runs,
    mix_hash64,
)
from heatledger.operators.components import find_component_roots
from heatledger.sources.scratch import materialize

SKETCH_TOKENS = 128
# Depth below a root assumed by the recall calculation. Most pairs are found at the first level.
_PLANNED_LEVELS = 2


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest that finds a pair with Jaccard similarity ``threshold`` with probability ``recall``.

    A node is searched by brute force once at most ``leaf_size`` of its sets are outside its largest component, or at
    the last level. No task receives a node with more than ``task_size`` sets. Neither setting affects recall.
    """

    threshold: float
    recall: float = 0.9999
    leaf_size: int = 32
    task_size: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def n_trees(self) -> int:
        """Return the number of trees, allocating half of the false negative budget to the tree search."""
        int_part, frac_part = divmod(1 / self.threshold, 1)
        hit_prob = self.threshold
        for _ in range(_PLANNED_LEVELS):
            hit_prob = self.threshold * (
                1 - (1 - hit_prob) ** int_part * (1 - frac_part * hit_prob)
            )
        required_trees = (
            math.log((1 - self.recall) / 2) / math.log1p(-hit_prob)
            if hit_prob < 1
            else 1
        )
        return min(math.ceil(required_trees), SKETCH_TOKENS)

    def min_agreement(self) -> int:
        """Return how many tokens a candidate pair must share, using the other half of the false negative budget."""
        cdf = 0.0
        for n_equal in range(SKETCH_TOKENS + 1):
            n_unequal = SKETCH_TOKENS - n_equal
            cdf += (
                math.comb(SKETCH_TOKENS, n_equal)
                * self.threshold**n_equal
                * (1 - self.threshold) ** n_unequal
            )
            if cdf > (1 - self.recall) / 2:
                break
        return n_equal

    def sketch(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's initial node in every tree and its MinHash sketch, with one byte per token.

        ``hashes`` holds the concatenated sets, which must be non-empty, and ``starts`` holds their offsets.
        """
        multipliers = mix_hash64(np.arange(SKETCH_TOKENS), self.seed) | np.uint64(1)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        tokens = mix_hash64(minhashes)
        return tokens[:, : self.n_trees()].view(np.int64), tokens.astype(np.uint8)

    def branch(
        self, nodes: np.ndarray, members: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each node's members to child nodes. A node's path determines which tokens it splits on."""
        n_selected = (1 / self.threshold + mix_hash64(nodes, 1) / 2.0**64).astype(
            np.int64
        )
        members = np.repeat(members, n_selected)
        paths = mix_hash64(
            np.repeat(nodes, n_selected)
            + concat_ranges(np.zeros_like(n_selected), n_selected),
            2,
        )
        return (
            mix_hash64(paths + sketches[members, paths % SKETCH_TOKENS]).view(np.int64),
            members,
        )


def find_candidate_edges(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return edges (``a``, ``b``) that connect potentially similar sets.

    ``sets`` should be materialized and must have the columns ``set_id``, ``roots`` and ``sketch``.
    """
    sketches = sets.select("set_id", "sketch")
    frontier = sets.select(explode("roots").alias("node"), "set_id")
    level_dfs = []
    for level in range(_PLANNED_LEVELS + 1):
        sizes = frontier.groupBy("node").agg(
            count("*").alias("size"), F.min("set_id").alias("smallest")
        )
        sizes = materialize(sizes.filter("size > 1"))
        fits_in_task = col("size") <= forest.task_size
        level_dfs.append(
            frontier.join(sizes.filter(fits_in_task), "node", "semi").withColumn(
                "level", lit(level)
            )
        )
        oversized = frontier.join(sizes.filter(~fits_in_task), "node")
        if level == _PLANNED_LEVELS or sizes.filter(~fits_in_task).isEmpty():
            break
        nodes_to_split = oversized.select("node", "set_id").join(sketches, "set_id")
        children = nodes_to_split.mapInArrow(
            partial(_branch_batches, forest=forest), "node bigint, set_id bigint"
        )
        frontier = materialize(children)
    nodes = (
        reduce(DataFrame.union, level_dfs)
        .join(sketches, "set_id")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    edges = nodes.mapInArrow(
        partial(_search_nodes, forest=forest), "a bigint, b bigint"
    )
    return edges.union(oversized.select("set_id", "smallest"))


def _to_sketch_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary_array(column, "u1").reshape(-1, SKETCH_TOKENS)


def _branch_batches(
    batches: Iterator[pa.RecordBatch], forest: ChosenPathForest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, rows = forest.branch(
            batch["node"].to_numpy(),
            np.arange(len(batch)),
            _to_sketch_matrix(batch["sketch"]),
        )
        yield pa.record_batch({"node": nodes, "set_id": batch["set_id"].take(rows)})


def _search_nodes(
    batches: Iterator[pa.RecordBatch], forest: ChosenPathForest
) -> Iterator[pa.RecordBatch]:
    """Find candidate edges in rows sorted by node. A chunk's last node may be incomplete, so it is carried over."""
    carryover = []
    for chunk in iter_chunks(batches, "sketch", 8 << 20):
        table = pa.concat_tables([*carryover, chunk])
        last_node_start = find_runs(table["node"].to_numpy())[0][-1]
        yield _grow_subtrees(table[:last_node_start], forest)
        carryover = [table[last_node_start:]]
    for table in carryover:
        yield _grow_subtrees(table, forest)


def _grow_subtrees(table: pa.Table, forest: ChosenPathForest) -> pa.RecordBatch:
    """Expand a batch of nodes breadth-first and return edges that span each connected component of candidates."""
    set_ids, first_rows, input_members = np.unique(
        table["set_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sketches = _to_sketch_matrix(table["sketch"].take(first_rows))
    input_nodes = table["node"].to_numpy()
    components = np.arange(len(set_ids))
    min_agreement = forest.min_agreement()
    nodes = input_nodes[:0]
    members = input_members[:0]
    for level in range(_PLANNED_LEVELS + 1):
        is_at_level = table["level"].to_numpy() == level
        nodes = np.append(nodes, input_nodes[is_at_level])
        members = np.append(members, input_members[is_at_level])
        if not len(nodes):
            continue
        nodes, members, n_comparisons, n_outside = _sort_for_comparison(
            nodes, members, components[members]
        )
        is_leaf = (n_outside <= forest.leaf_size) | (level == _PLANNED_LEVELS)
        for left, right in _iter_pair_batches(np.where(is_leaf, n_comparisons, 0)):
            left, right = members[left], members[right]
            is_disconnected = components[left] != components[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_candidate = (sketches[left] == sketches[right]).sum(
                axis=1, dtype=np.uint8
            ) >= min_agreement
            components = find_component_roots(
                left[is_candidate], right[is_candidate], components
            )
        # In large nodes, compare each set with one pseudorandom peer to quickly connect large duplicate clusters.
        nodes = nodes[~is_leaf]
        members = members[~is_leaf]
        starts, sizes = find_runs(nodes)
        random_values = (mix_hash64(nodes + members) >> 1).view(np.int64)
        peers = members[
            np.repeat(starts, sizes) + random_values % np.repeat(sizes, sizes)
        ]
        is_candidate = (sketches[members] == sketches[peers]).sum(
            axis=1, dtype=np.uint8
        ) >= min_agreement
        components = find_component_roots(
            members[is_candidate], peers[is_candidate], components
        )
        nodes, members = forest.branch(nodes, members, sketches)
    non_roots = np.flatnonzero(components != np.arange(len(components)))
    return pa.record_batch(
        {"a": set_ids[non_roots], "b": set_ids[components[non_roots]]}
    )


def _sort_for_comparison(
    nodes: np.ndarray, members: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort rows by node, placing each node's largest component last.

    For each row, also return the number of subsequent rows in its node to compare it with, and the number of rows in
    its node outside the largest component.
    """
    order = np.lexsort((components, nodes))
    _, component_sizes = find_runs(nodes[order], components[order])
    row_component_sizes = np.repeat(component_sizes, component_sizes)
    size_order = np.lexsort((row_component_sizes, nodes[order]))
    order = order[size_order]
    row_component_sizes = row_component_sizes[size_order]
    starts, sizes = find_runs(nodes[order])
    max_size = np.repeat(row_component_sizes[starts + sizes - 1], sizes)
    n_after = np.repeat(starts + sizes - 1, sizes) - np.arange(len(order))
    return (
        nodes[order],
        members[order],
        np.where(n_after >= max_size, n_after, 0),
        np.repeat(sizes, sizes) - max_size,
    )


def _iter_pair_batches(
    n_comparisons: np.ndarray, batch_size: int = 100_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs, pairing each row ``i`` with the next ``n_comparisons[i]`` rows."""
    rows = np.flatnonzero(n_comparisons)
    for start, length in zip(*find_runs(np.cumsum(n_comparisons[rows]) // batch_size)):
        batch = rows[start : start + length]
        yield np.repeat(batch, n_comparisons[batch]), concat_ranges(
            batch + 1, n_comparisons[batch]
        )
