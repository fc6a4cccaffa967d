"""Bin-pack tokenized documents into fixed-capacity sequences, preferring exact fits.

Pieces (document chunks) of equal length are interchangeable, so planning needs only a length
histogram: at most `capacity` counts, regardless of corpus size. Spark numbers the pieces in length
order, and each position maps to a slot in the plan. Packing is global rather than per shard.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tillworks.llm.arrays import (
    as_binaries,
    from_lists,
    lengths_to_offsets,
    row_numbers,
)
from tillworks.llm.bpe import Vocabulary, encode_runs
from tillworks.llm.text import iter_batch_slices
from tillworks.operators.ordered import with_position
from tillworks.sources.tables import materialize


class Pattern(NamedTuple):
    """A combination of piece `lengths` and the number of sequences (`copies`) that use it."""

    lengths: tuple[int, ...]
    copies: int


class _PieceInventory:
    """Remaining piece counts by length, with an index of the sums of two or three lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.singles = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: len(counts)]
        self.triples = np.convolve(self.pairs, self.singles)[: len(counts)]

    def _retire(self, length: int) -> None:
        """Remove all combinations that use `length` from the index."""

        def shift_by_length(sum_counts: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(length, np.int64), sum_counts[:-length]])

        old_singles = self.singles.copy()
        old_pairs = self.pairs.copy()
        self.singles[length] = 0
        self.pairs -= shift_by_length(old_singles + self.singles)
        self.triples -= shift_by_length(
            2 * old_pairs - shift_by_length(old_singles) + self.pairs
        )

    def left_after(self, selected: list[int]) -> np.ndarray:
        """Return the remaining count of each length, excluding the `selected` pieces."""
        return self.counts - np.bincount(selected, minlength=len(self.counts))

    def _pair(self, gap: int, selected: list[int]) -> list[int]:
        remaining = self.left_after(selected)
        shorter = np.arange(gap // 2, 0, -1)
        pair_counts = np.minimum(remaining[shorter], remaining[gap - shorter]) // (
            1 + (2 * shorter == gap)
        )
        if not pair_counts.any():
            return []
        # Choose the most frequent pair to leave the most options for later gaps.
        length = int(shorter[pair_counts.argmax()])
        return [gap - length, length]

    def complement(self, gap: int, selected: list[int]) -> list[int]:
        """Return up to three available lengths that sum to `gap`, or an empty list."""
        remaining = self.left_after(selected)
        if remaining[gap]:
            return [gap]
        if self.pairs[gap] and (pair := self._pair(gap, selected)):
            return pair
        if self.triples[gap]:
            longest = np.arange(-(-gap // 3), gap)
            for length in longest[
                (remaining[longest] > 0) & (self.pairs[gap - longest] > 0)
            ].tolist():
                if pair := self._pair(gap - length, [*selected, length]):
                    return [length, *pair]
        return []

    def best_fit(self, gap: int, selected: list[int]) -> list[int]:
        """Return a list with the largest available length that fits `gap`, or an empty list."""
        return np.flatnonzero(self.left_after(selected)[: gap + 1])[-1:].tolist()

    def consume(self, lengths: list[int]) -> Pattern:
        """Consume as many copies of `lengths` as the counts allow and return the pattern."""
        required = Counter(lengths)
        copies = int(
            min(self.counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.counts[length] -= copies * count
            if copies and not self.counts[length]:
                self._retire(length)
        return Pattern(tuple(lengths), copies)


def _plan_patterns(counts: np.ndarray, reserve_short: bool) -> list[Pattern]:
    inventory = _PieceInventory(counts)
    capacity = len(counts) - 1
    patterns = [
        inventory.consume([capacity - n, n]) for n in range(1, capacity // 2 + 1)
    ]
    while selected := inventory.best_fit(capacity, []):
        while best_fit := inventory.best_fit(gap := capacity - sum(selected), selected):
            exact_fit = inventory.complement(gap, selected)
            prefer_best_fit = (
                reserve_short and 2 * gap < capacity and exact_fit[:1] != best_fit
            )
            selected += best_fit if prefer_best_fit or not exact_fit else exact_fit
        patterns.append(inventory.consume(selected))
    return [pattern for pattern in patterns if pattern.copies]


def plan_sequences(counts: np.ndarray) -> list[Pattern]:
    """Return patterns that pack `counts[n]` pieces of each length n. The last index is the capacity.

    Pairs that fill a sequence exactly are always optimal, so they are packed first. Each further
    sequence starts with the longest remaining piece and is completed with an exact fit. If there is
    none, the best-fit piece is added and the search repeats for the remaining gap.

    Exact fits can exhaust the short pieces too early. A second plan therefore accepts an exact fit
    for a gap under half the capacity only if it starts with the best-fit piece. The plan with fewer
    sequences is returned.
    """
    plans = (_plan_patterns(counts, reserve_short) for reserve_short in (False, True))
    return min(plans, key=lambda plan: sum(pattern.copies for pattern in plan))


def tokenize_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split from the end into `capacity`-token pieces.

    Returns doc_id, piece, start, length and `ids` (little-endian uint32). A null or empty text
    yields one piece containing only `end_id`. Null and duplicate doc_ids get no special handling.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_doc_ids = deque()

        def iter_texts() -> Iterator[pa.Array]:
            for batch, _ in iter_batch_slices(batches):
                # Copy the ids, since a queued view would keep the batch's texts in memory.
                pending_doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
                yield batch["text"]

        for token_lists in encode_runs(iter_texts(), vocabulary):
            ids, offsets = from_lists(token_lists)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-sizes // capacity))
            row_idx = row_numbers(piece_offsets)
            piece_idx = np.arange(len(row_idx)) - piece_offsets[row_idx]
            ends = (sizes[row_idx] - 1) % capacity + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": pending_doc_ids.popleft().take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": as_binaries(
                        ids.view(np.uint8), ids.itemsize * lengths_to_offsets(lengths)
                    ),
                }
            )

    texts_df = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a `sequence_id` and an `offset` in that sequence.

    Both are zero-based and leave no gaps. Pieces of equal length are assigned in (doc_id, piece)
    order, and duplicate rows each get their own slot. Other columns are preserved, but existing
    `sequence_id` and `offset` columns are overwritten. Raises ValueError if a length is null or not
    between 1 and `capacity`. Empty input produces empty output.
    """
    keyed_df = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("key")
    )
    # Token ids rarely repeat in long runs, so they need a codec with entropy coding.
    materialized_df = materialize(keyed_df, "pieces", compression="zstd")
    length_or_zero = when(
        col("row.length").between(1, capacity), col("row.length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in materialized_df.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    patterns = plan_sequences(counts)
    first_sequence_ids = accumulate((pattern.copies for pattern in patterns), initial=0)
    slots = sorted(
        (length, first_sequence_id, offset, pattern.copies)
        for pattern, first_sequence_id in zip(patterns, first_sequence_ids)
        for length, offset in zip(
            pattern.lengths, accumulate(pattern.lengths, initial=0)
        )
    )
    _, base_sequence_ids, offsets, copies = np.array(slots, np.int64).reshape(-1, 4).T
    first_positions = lengths_to_offsets(copies) + 1

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(positions: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_positions, positions, "right") - 1
        sequence_ids = (
            base_sequence_ids[slot] + positions.to_numpy() - first_positions[slot]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[slot]], ["sequence_id", "offset"]
        )

    sort_keys_df = materialized_df.select(
        "row.length", "row.doc_id", "row.piece", "key"
    )
    slots_df = with_position(sort_keys_df, *sort_keys_df.columns).select(
        "key", assign_slots("position").alias("place")
    )
    payload = col("row").dropFields("sequence_id", "offset").alias("row")
    return (
        materialized_df.join(slots_df, "key")
        .select(payload, "place")
        .select("row.*", "place.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `ids` per sequence_id and collect the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
