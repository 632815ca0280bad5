"""Apply byte-pair merges to a batch of words using an index of pair occurrences.

The index maps the rank of each mergeable pair to all positions where the pair occurs. Ranks are
processed in ascending order. Each step merges all occurrences of one pair and indexes the new pairs
formed with its left and right neighbours. The cost is therefore proportional to the number of
merges applied, and no word is rescanned for its best pair.
"""

from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from spendsift.llm.batches import run_start_mask

# Word separator; never part of a merge.
BOUNDARY = -1
_ABSORBED = -2
_NO_RANK = -1
_PAIRS_PER_STEP = 1 << 17


class MergeTable:
    """BPE merges in rank order, each given as (left, right, result) token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.left, self.right, self.result = np.array(merges, np.int32).reshape(-1, 3).T
        rank_by_token = {result: rank for rank, (_, _, result) in enumerate(merges)}
        for rank, (left, right, _) in enumerate(merges):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(
                    f"Merge {rank} uses a token that only a later merge makes."
                )
        keys = _pair_keys(self.left, self.right)
        order = np.argsort(keys)
        # Append a sentinel so that `searchsorted` always returns a valid index.
        self._keys = np.r_[keys[order], np.iinfo(np.int64).max]
        self._ranks = np.r_[order, _NO_RANK].astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


def apply_merges(symbols: np.ndarray, merges: MergeTable) -> np.ndarray:
    """Merge `symbols` into tokens. Each word must have a `BOUNDARY` before and after it."""
    index = _PairIndex(symbols, merges)
    while index.active_ranks:
        index.merge(heappop(index.active_ranks))
    return index.symbols[index.symbols != _ABSORBED]


class _PairIndex:
    """A doubly linked list of all words' symbols, with pair positions indexed by merge rank."""

    def __init__(self, symbols: np.ndarray, merges: MergeTable):
        self.symbols = symbols.astype(np.int32)
        self.merges = merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.rank_at = np.full(len(symbols), _NO_RANK, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for chunk in np.array_split(
            positions[:-1], 1 + len(symbols) // _PAIRS_PER_STEP
        ):
            self._file(chunk)

    def merge(self, rank: int) -> None:
        positions = np.concatenate(self.occurrences.pop(rank))
        # Lazy deletion: occurrences invalidated by earlier merges are only dropped here.
        positions = positions[self.rank_at[positions] == rank]
        if not len(positions):
            return
        if self.merges.left[rank] == self.merges.right[rank]:
            positions = self._without_overlaps(np.sort(positions))
        absorbed = self.after[positions]
        following = self.after[absorbed]
        self.symbols[positions] = self.merges.result[rank]
        self.symbols[absorbed], self.rank_at[absorbed] = _ABSORBED, _NO_RANK
        self.after[positions], self.before[following] = following, positions
        preceding = self.before[positions]
        self._file(
            np.concatenate([positions, preceding[self.rank_at[preceding] != rank]])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run such as `aaaaa`, keep every other one from the left."""
        indices = np.arange(len(positions))
        continues_run = np.r_[False, self.after[positions[:-1]] == positions[1:]]
        run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that start at `positions` by their merge rank."""
        ranks = self.merges.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = run_start_mask(ranks).nonzero()[0]
        bounds = pairwise([*starts.tolist(), len(positions)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), bounds):
            if rank in self.occurrences:
                self.occurrences[rank].append(positions[start:stop])
            elif rank != _NO_RANK:
                self.occurrences[rank] = [positions[start:stop]]
                heappush(self.active_ranks, rank)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either symbol is a boundary."""
    return left.astype(np.int64) << 32 | right
