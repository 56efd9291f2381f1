"""Connected components by iterative graph contraction.

Each iteration merges every node into a nearby representative and relabels the edges accordingly, until the
remaining edges fit in one task. Representatives are chosen by a hash that changes each iteration, which shrinks
any graph by a constant fraction on average (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), so even a long chain takes a logarithmic number of iterations. Rather than contracting single
edges, a task merges all nodes that are connected within one batch of sorted edges. Linked ids tend to be close
together, so two or three iterations are typical.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.scratch import materialize

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` has two non-null bigint columns. Direction, duplicates and self-loops are ignored. Contraction runs
    until at most ``edges_per_task`` edges remain; the result does not depend on this threshold.
    """
    edges = _normalise_edges(edges.toDF("a", "b"))
    mappings = []
    while edges.count() > edges_per_task:
        mappings.append(_find_representatives(edges, len(mappings)))
        edges = _normalise_edges(
            _relabel_endpoint(
                _relabel_endpoint(edges, "a", mappings[-1]), "b", mappings[-1]
            )
        )

    roots = materialize(
        edges.coalesce(1).mapInArrow(
            _merge_remaining_edges, "node bigint, representative bigint"
        )
    )
    if not mappings:
        return roots.toDF("node", "component")
    for mapping in reversed(mappings):
        root_lookup = roots.toDF("representative", "root")
        root = coalesce("root", "representative").alias("representative")
        roots = materialize(
            mapping.join(root_lookup, "representative", "left").select("node", root)
        )
    component_ids = as_skew_join_lookup(
        roots.groupBy("representative").agg(F.min("node").alias("component"))
    )
    return roots.join(component_ids, "representative").select("node", "component")


def find_component_roots(
    left: np.ndarray, right: np.ndarray, initial_roots: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each of the nodes 0, 1, ..., using union-find with path compression.

    ``initial_roots`` holds each node's root before the edges from ``left`` to ``right`` are added.
    """
    parent = initial_roots.copy()
    while not np.array_equal(parent[left], parent[right]):
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum-rank node connected to it in any batch. Sorting co-locates adjacent edges."""
    ranks = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(iteration))
        for endpoint in ("a", "b")
    }
    ranked = edges.orderBy("a", "b").withColumns(ranks)
    candidates = ranked.mapInArrow(
        _merge_batches, "node bigint, offer bigint, rank bigint"
    )
    representative = min_by("offer", "rank").alias("representative")
    return materialize(candidates.groupBy("node").agg(representative))


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF(endpoint, "_merged"), endpoint)
        .withColumn(endpoint, col("_merged"))
        .drop("_merged")
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate representative: the minimum-rank node of its component within the batch."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        endpoint_ranks = np.concatenate(
            [batch["a_rank"].to_numpy(), batch["b_rank"].to_numpy()]
        )
        # The hash is a permutation of the 64-bit integers, so ranks uniquely identify nodes.
        ranks, first_indices, node_indices = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(*np.split(node_indices, 2), np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes, "offer": nodes[roots], "rank": ranks[roots]}
        )


def _merge_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its component, once the remaining edges fit in one task."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, node_indices = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        roots = find_component_roots(*np.split(node_indices, 2), np.arange(len(nodes)))
        yield pa.record_batch({"node": nodes, "representative": nodes[roots]})
