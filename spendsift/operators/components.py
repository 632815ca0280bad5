"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration ranks the nodes in a new pseudo-random order, labels every node with the lowest-ranked
node known to be connected to it, and rewrites the edges using these labels. The graph shrinks by a
constant factor per iteration regardless of path length, and no task has to hold a whole component.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import Stored, store

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, *, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (node, component) for each node in the edges (a, b), using a node as component ID."""
    contractions: list[Stored] = []
    remaining_edges = store(_distinct_edges(edges))
    while remaining_edges.rows:
        labels = store(
            _contract_edges(remaining_edges.frame, len(contractions), edges_per_block)
        )
        contractions.append(labels)
        edges = _relabel(remaining_edges.frame, "a", labels, salt_by="b")
        edges = _relabel(edges, "b", labels, salt_by="a")
        remaining_edges = store(_distinct_edges(edges))

    if not contractions:
        return remaining_edges.frame.toDF("node", "component")
    # Propagate labels in reverse so each join is only as large as the graph was in that iteration.
    labels = contractions.pop()
    while contractions:
        labels = store(
            _relabel(contractions.pop().frame, "label", labels, salt_by="node")
        )
    return labels.frame.select("node", col("label").alias("component"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _relabel(df: DataFrame, column: str, labels: Stored, *, salt_by: str) -> DataFrame:
    label_mapping = labels.select(
        col("node").alias(column), col("label").alias("new_label")
    )
    joined = lookup_join(df, label_mapping, [column], salt_by=[salt_by])
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _contract_edges(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Compute node labels for one iteration. Paths within a block of edges are fully contracted."""
    ranked = edges.select(
        "a", "b", *(xxhash64(endpoint, lit(seed)) for endpoint in "ab")
    )
    candidates = ranked.mapInArrow(
        partial(_label_blocks, edges_per_block), "node long, label long"
    )
    min_rank_label = min_by("label", struct(xxhash64("label", lit(seed)), "label"))
    return candidates.groupBy("node").agg(min_rank_label.alias("label"))


def _label_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), size):
            pending.append(batch.slice(start, size))
            if sum(map(len, pending)) >= size:
                yield _label_block(pending)
                pending = []
    if pending:
        yield _label_block(pending)


def _label_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, endpoint_indices = np.unique(
        np.r_[a, b], return_index=True, return_inverse=True
    )
    order = np.argsort(np.r_[rank_a, rank_b][first_indices], kind="stable")
    nodes, (a, b) = nodes[order], np.split(np.argsort(order)[endpoint_indices], 2)
    roots = merge_roots(np.arange(len(nodes)), a, b)
    return pa.record_batch({"node": nodes, "label": nodes[roots]})


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges (a, b) into the union-find `roots` and return each node's smallest root."""
    roots = roots.copy()
    # Link each edge's higher-index root to its lower-index root, then apply path compression.
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
