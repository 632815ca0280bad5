"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs while counting their differing bits, and a pair is pruned as soon
as that count exceeds the maximum distance.

A single trie over all fingerprints would not fit in one task, so Spark handles the top levels. If
the bits are split into `max_distance + 1` blocks, two matching fingerprints agree on at least one
whole block. There is one trie per block, with that block's bits at the top, where no mismatch is
allowed: only a subtrie paired with itself survives those levels, so a shuffle finds the subtries.
A subtrie that is still too large, as in a huge corpus or a cluster of near-duplicates, is split
recursively on its remaining bits.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, from_json, lit, map_from_arrays

from spendsift.llm.batches import run_start_mask
from spendsift.operators.components import merge_roots
from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import store
from spendsift.sources.small import collect_at_most

MAX_LEAVES = 8_192
_PAIRS_PER_STEP = 1 << 16
_MAX_MASKS = 100_000
# A subtrie contains the fingerprints for which `fingerprint & mask == prefix`.
_SUBTRIE_KEY = ["mask", "prefix"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return edges (a, b) spanning the connected components of the distinct `fingerprint` values.

    Two values match if they differ in at most `max_distance` bits. A subtrie yields fewer edges
    than it has leaves, however many pairs match. `max_leaves` affects only the query plan.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    # More than 2^max_distance distinct leaves differ in enough bits to fill every block of a split.
    leaves = partition_into_subtries(
        fingerprints, max_distance, max(max_leaves, 1 << min(max_distance, 62))
    )
    sorted_leaves = leaves.repartition(*_SUBTRIE_KEY).sortWithinPartitions(
        *_SUBTRIE_KEY, "fingerprint"
    )
    return sorted_leaves.mapInArrow(
        partial(_build_subtrie_edges, max_distance), "a long, b long"
    )


def partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Assign fingerprints to subtries, returning rows of (mask, prefix, fingerprint).

    Every matching pair shares a subtrie, and no subtrie has more than `max_leaves` leaves.
    """
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    completed = []
    while True:
        leaves = _split_subtries(pending, masks, max_distance + 1)
        sizes = leaves.groupBy(*_SUBTRIE_KEY).count()
        oversized = store(sizes.filter(col("count") > max_leaves).drop("count"))
        if not oversized.rows:
            return reduce(DataFrame.unionByName, completed, leaves)
        completed.append(
            lookup_join(
                leaves, oversized, _SUBTRIE_KEY, "left_anti", salt_by=["fingerprint"]
            )
        )
        pending = lookup_join(
            leaves, oversized, _SUBTRIE_KEY, "left_semi", salt_by=["fingerprint"]
        )
        pending = store(pending).frame
        mask_rows = collect_at_most(
            oversized.frame.select("mask").distinct(), _MAX_MASKS, "trie masks"
        )
        masks = [row.mask for row in mask_rows]


def _split_subtries(leaves: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    """Explode each leaf into one row per block of bits outside its mask, adding that block to it."""
    # The value of each bit in a signed long.
    bits = [*(1 << n for n in range(63)), -(1 << 63)]
    free_bits_per_mask = ([bit for bit in bits if not mask & bit] for mask in masks)
    block_masks = [
        [sum(free_bits[block::num_blocks]) for block in range(num_blocks)]
        for free_bits in free_bits_per_mask
    ]
    blocks_by_mask = map_from_arrays(
        from_json(lit(json.dumps(masks)), "array<long>"),
        from_json(lit(json.dumps(block_masks)), "array<array<long>>"),
    )
    mask = col("mask").bitwiseOR(col("block"))
    return leaves.withColumn("block", explode(blocks_by_mask[col("mask")])).select(
        mask.alias("mask"),
        col("fingerprint").bitwiseAND(mask).alias("prefix"),
        "fingerprint",
    )


def _build_subtrie_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves, is_trie_start in _iter_complete_subtries(batches):
        roots = _TrieForest(leaves.view(np.uint64), is_trie_start).connect(max_distance)
        is_non_root = roots != np.arange(len(leaves))
        yield pa.record_batch(
            {"a": leaves[is_non_root], "b": leaves[roots[is_non_root]]}
        )


def _iter_complete_subtries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted leaves in chunks of whole subtries, with a mask of each subtrie's first leaf."""
    buffered = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in (*_SUBTRIE_KEY, "fingerprint")],
            ]
        )
        is_trie_start = run_start_mask(rows[0]) | run_start_mask(rows[1])
        last_start = np.flatnonzero(is_trie_start)[-1]
        yield rows[2, :last_start], is_trie_start[:last_start]
        buffered = rows[:, last_start:]
    yield buffered[2], np.arange(buffered.shape[1]) == 0


class _TrieForest:
    """Path-compressed binary tries over consecutive runs of sorted, distinct leaves.

    With `n` leaves, node `i` is leaf `i`, and node `n + i` is where leaves `i - 1` and `i` branch.
    Each node stores the bits that are 1 (`ones`) and that are 0 (`zeros`) in every leaf below it.
    """

    def __init__(self, leaves: np.ndarray, is_trie_start: np.ndarray):
        self.size = size = len(leaves)
        branch_bits = leaves ^ np.roll(leaves, 1)
        for shift in (1, 2, 4, 8, 16, 32):
            branch_bits |= branch_bits >> np.uint64(shift)
        self.height = np.r_[
            np.zeros(size, np.uint8), np.bitwise_count(branch_bits) * ~is_trie_start
        ]
        self.ones = np.tile(leaves, 2)
        self.zeros = np.tile(~leaves, 2)
        self.first, self.last, self.left, self.right = np.tile(np.arange(size), (4, 2))

        # Build bottom-up: a branch's children are the tallest nodes that end and start next to it.
        node_ending_at = np.arange(size)
        node_starting_at = np.arange(size)
        for height in np.unique(self.height[self.height > 0]):
            nodes = np.flatnonzero(self.height == height)
            left = node_ending_at[nodes - size - 1]
            right = node_starting_at[nodes - size]
            self.left[nodes], self.right[nodes] = left, right
            self.first[nodes], self.last[nodes] = self.first[left], self.last[right]
            self.ones[nodes] = self.ones[left] & self.ones[right]
            self.zeros[nodes] = self.zeros[left] & self.zeros[right]
            node_starting_at[self.first[nodes]] = node_ending_at[self.last[nodes]] = (
                nodes
            )

    def connect(self, max_distance: int) -> np.ndarray:
        """Return, for each leaf, the lowest leaf index in its connected component within its trie."""
        roots = np.arange(self.size)
        components = self._groups(roots)
        pending_edges: list[np.ndarray] = []
        num_pending = 0
        # Any two leaves diverge at exactly one branch, so sibling pairs cover every leaf pair once.
        branches = np.flatnonzero(self.height)
        stack = [(self.left[branches], self.right[branches])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_STEP:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            differing_bits = (self.ones[a] & self.zeros[b]) | (
                self.zeros[a] & self.ones[b]
            )
            within_distance = np.bitwise_count(differing_bits) <= max_distance
            candidates = np.flatnonzero(
                within_distance & (components[a] != components[b])
            )
            a, b = a[candidates], b[candidates]
            taller = np.where(self.height[a] < self.height[b], b, a)
            other = a + b - taller

            is_leaf_pair = taller < self.size
            pending_edges.append(np.stack([a[is_leaf_pair], b[is_leaf_pair]]))
            num_pending += pending_edges[-1].shape[1]
            taller = taller[~is_leaf_pair]
            other = other[~is_leaf_pair]
            if len(taller):
                stack.append(
                    (np.r_[self.left[taller], self.right[taller]], np.r_[other, other])
                )
            if num_pending >= self.size or not stack:
                roots = merge_roots(roots, *np.hstack(pending_edges))
                components = self._groups(roots)
                pending_edges = []
                num_pending = 0
        return roots

    def _groups(self, roots: np.ndarray) -> np.ndarray:
        """Return a component label for each node.

        Two nodes share a label if all their leaves are already connected, so the pair can be pruned.
        """
        run_ids = np.cumsum(run_start_mask(roots))
        is_single_component = run_ids[self.first] == run_ids[self.last]
        return np.where(
            is_single_component, roots[self.first], np.arange(2 * self.size)
        )
