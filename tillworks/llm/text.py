"""Vectorized word splitting, line splitting and hashing for Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillworks.llm.arrays import GOLDEN_RATIO_64, chunk_ranges, mix64

# Bytes of text a task processes at a time. Bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 2 * 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Longer spans are hashed individually, which is faster than vectorized eight-byte steps.
_LONG_SPAN_BYTES = 64


class ByteSpans(NamedTuple):
    """Byte ranges in a batch of texts. The spans of text `i` start at index `offsets[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        if not len(strings):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def within(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the inclusive ASCII range `first` to `last`."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def lowered(self) -> TextBuffer:
        """Return a copy with A-Z converted to lowercase."""
        return TextBuffer(
            self.data | self.within("A", "Z").view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.within("\t", "\r")

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by `mask` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return ByteSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> ByteSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.is_space())

    def lines(self, words: ByteSpans) -> tuple[ByteSpans, np.ndarray]:
        """Return the spans of non-blank lines and their offsets into `words`."""
        starts, ends, _ = self.runs(self.data != ord("\n"))
        word_offsets = np.searchsorted(words.starts, np.append(starts, len(self.data)))
        has_words = np.diff(word_offsets) > 0
        lines = ByteSpans(
            starts[has_words],
            ends[has_words],
            np.searchsorted(starts[has_words], self.offsets),
        )
        return lines, word_offsets[np.append(has_words, True)]

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Return an unsigned 64-bit hash of each span's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        starts = spans.starts
        lengths = spans.ends - spans.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
        hashes = mix64(
            hashes ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            remaining = lengths[pending] - offset
            blocks = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining > 8]
        long_indices = np.flatnonzero(lengths > _LONG_SPAN_BYTES)
        view = memoryview(padded)
        bounds = zip(starts[long_indices].tolist(), spans.ends[long_indices].tolist())
        digests = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds)
        hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
        return hashes


def iter_text_slices(
    strings: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[TextBuffer]:
    """Yield an Arrow array's texts in slices of about `limit` bytes, without splitting any text."""
    for start, end in chunk_ranges(TextBuffer.of(strings).offsets, limit):
        yield TextBuffer.of(strings[start:end])
    # Spark keeps idle workers alive, and Arrow's pool would otherwise retain all their allocations.
    pa.default_memory_pool().release_unused()


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Apply `iter_text_slices` to each batch's `text` column, yielding (rows, texts) pairs."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], limit):
            rows = batch.slice(row_offset, len(texts.offsets) - 1)
            yield rows, texts
            row_offset += len(rows)
