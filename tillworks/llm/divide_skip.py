"""T-occurrence search in one shard of an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tillworks.llm.arrays import lookup_sorted, row_numbers

# Cost of a binary search relative to a heap step, from the paper. Sets the number of long lists.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 4096


def merge_skip(
    lists: Sequence[Sequence[int]], min_count: int, block_size: int = 512
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value in at least `min_count` of the sorted, non-empty lists.

    A heap tracks the head of each list, and each step processes a block of `block_size` consecutive
    values. If too few lists contain the lowest block, no value below the `min_count`-th smallest
    head can qualify, so the lists skip ahead to that head's block.
    """
    heap = [
        (values[0] // block_size, list_id, 0) for list_id, values in enumerate(lists)
    ]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_block, popped, consumed = heap[0][0], [], []
        while heap and heap[0][0] == min_block:
            popped.append(heapq.heappop(heap))
        has_enough_lists = len(popped) >= min_count
        popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
        next_block = min_block + 1 if has_enough_lists else heap[0][0]
        for _, list_id, pos in popped:
            next_pos = bisect_left(lists[list_id], next_block * block_size, pos)
            consumed.append(lists[list_id][pos:next_pos])
            if next_pos < len(lists[list_id]):
                heapq.heappush(
                    heap, (lists[list_id][next_pos] // block_size, list_id, next_pos)
                )
        if has_enough_lists:
            counts = np.bincount(np.concatenate(consumed) % block_size)
            matches = np.flatnonzero(counts >= min_count)
            yield from zip(
                (min_block * block_size + matches).tolist(), counts[matches].tolist()
            )


class ShardIndex:
    """An inverted index over one shard's sets, which must be ordered by ascending size."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self.sizes = np.diff(offsets)
        self.threshold = threshold
        self.shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        # Concatenated posting lists: list n stores `n * len(sizes) + set_id` for each of its sets.
        self.postings = np.sort(shingle_ids * len(self.sizes) + row_numbers(offsets))
        self.members = memoryview(self.postings % len(self.sizes))

    def _required_overlap(
        self, query_size: int, set_ids: np.ndarray | int
    ) -> np.ndarray:
        numer, denom = self.threshold.as_integer_ratio()
        return -(-numer * (query_size + self.sizes[set_ids]) // (numer + denom))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Return the ids of the sets whose Jaccard similarity to `query` meets the threshold."""
        numer, denom = self.threshold.as_integer_ratio()
        size_bounds = [-(-len(query) * numer // denom), len(query) * denom // numer + 1]
        start_id, end_id = np.searchsorted(self.sizes, size_bounds)
        if start_id == end_id:
            return np.empty(0, np.int64)
        shingle_ids = lookup_sorted(self.shingles, query)
        bases = shingle_ids[shingle_ids >= 0] * len(self.sizes)
        starts, ends = np.searchsorted(
            self.postings, [bases + start_id, bases + end_id]
        )
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        min_overlap = int(self._required_overlap(len(query), start_id))
        if len(longest_first) < min_overlap:
            return np.empty(0, np.int64)

        long_count = int(
            min_overlap / (_PROBE_COST * math.log2((ends - starts).max()) + 1)
        )
        long, short = np.split(longest_first, [min(long_count, min_overlap - 1)])
        lists = [
            self.members[a:b]
            for a, b in zip(starts[short].tolist(), ends[short].tolist())
        ]
        merged = np.array(
            list(merge_skip(lists, min_overlap - len(long))), np.int64
        ).reshape(-1, 2)
        candidates = merged[:, 0]
        deficit = self._required_overlap(len(query), candidates) - merged[:, 1]
        while len(long) and len(candidates):
            probed, long = np.split(long, [1 + _PROBE_BATCH_SIZE // len(candidates)])
            deficit -= (
                lookup_sorted(self.postings, bases[probed, None] + candidates) >= 0
            ).sum(axis=0)
            candidates = candidates[deficit <= len(long)]
            deficit = deficit[deficit <= len(long)]
        return candidates[deficit <= 0]
