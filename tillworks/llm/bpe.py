"""Byte-level BPE encoding and decoding using a pair occurrence index.

Instead of encoding word by word, each task concatenates the distinct pre-tokens of its texts,
indexes the positions of every mergeable pair, and applies each merge to all its positions at once,
lowest rank first. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillworks.llm.arrays import (
    as_binaries,
    as_lists,
    chunk_ranges,
    lookup_sorted,
    from_lists,
    lengths_to_offsets,
    run_offsets,
)
from tillworks.llm.pretokens import pretoken_offsets
from tillworks.llm.text import TextBuffer, iter_text_slices

# Bytes of text per pair index. Larger values mean fewer words are merged again in the next index.
INDEX_BYTES = 8 * 2**20

# Maximum number of pre-tokens buffered, as 32-bit indices, for one shared pair index.
_WAITING_PRETOKENS = 2**23
_DECODED_IDS = 2**19
# Sentinel for a word boundary or a symbol that was merged into its predecessor.
_NO_SYMBOL = -1


def _byte_characters() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Space and unprintable bytes use U+0100 and up."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    remapped = {byte: 256 + i for i, byte in enumerate(unprintable)}
    return {chr(remapped.get(byte, byte)): byte for byte in range(256)}


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(name) for name in unsupported_model_options)
        and not any(
            token.get(name)
            for token in spec["added_tokens"]
            for name in unsupported_token_options
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. Their size depends on the tokenizer file, not on the corpus."""

    token_bytes: pa.BinaryArray
    byte_ids: np.ndarray
    added_ids: dict[bytes, int]
    merges: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a byte-level BPE file in `tokenizers` format. Only the driver needs the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_characters()
        added_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in added_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        order = np.argsort(keys)
        return cls(
            token_bytes=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
            ),
            byte_ids=np.array([vocab[char] for char in char_to_byte], np.int32),
            added_ids=added_ids,
            merges=merges,
            pair_keys=keys[order],
            pair_ranks=order.astype(np.min_scalar_type(len(order))),
        )


class _PairIndex:
    """Words stored as linked lists of symbols, with mergeable pair positions indexed by rank."""

    def __init__(self, words: TextBuffer, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.symbols = np.insert(
            vocabulary.byte_ids[words.data], words.offsets, _NO_SYMBOL
        )
        self.borders = words.offsets + np.arange(len(words.offsets))
        self.before = np.arange(-1, len(self.symbols) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []

    def _register(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by merge rank."""
        keys = _pair_keys(self.symbols[positions], self.symbols[self.after[positions]])
        pair_indices = lookup_sorted(self.vocabulary.pair_keys, keys)
        is_mergeable = pair_indices >= 0
        ranks = self.vocabulary.pair_ranks[pair_indices[is_mergeable]]
        order = np.argsort(ranks, kind="stable")
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        offsets = run_offsets(ranks)
        for rank, start, end in zip(
            ranks[offsets[:-1]].tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left, right, merged = self.vocabulary.merges[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank))
        # Lazily drop pairs invalidated by earlier merges, which avoids a search on every merge.
        positions = positions[self.symbols[positions] == left]
        positions = positions[self.symbols[self.after[positions]] == right]
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        if not len(positions):
            return
        right_positions = self.after[positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _NO_SYMBOL
        self.after[positions] = next_positions = self.after[right_positions]
        # A left neighbour removed by this merge is already covered by a pair in `positions`.
        prev_positions = self.before[positions]
        self.before[next_positions] = positions
        self._register(
            np.concatenate(
                [prev_positions[self.symbols[prev_positions] != _NO_SYMBOL], positions]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of a repeated symbol by keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_prev = self.before[positions] == np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * ~overlaps_prev)) % 2 == 0
        ]

    def replace_word(self, word: int, symbol: int) -> None:
        """Replace a word with a single symbol. Must be called before any merge is applied."""
        self.symbols[self.borders[word] + 1 : self.borders[word + 1]] = _NO_SYMBOL
        self.symbols[self.borders[word] + 1] = symbol

    def merge_all(self) -> pa.ListArray:
        """Apply merges in ascending rank order and return the token ids of each word."""
        for positions in np.array_split(
            self.before[1:], 1 + len(self.symbols) // 2**19
        ):
            self._register(positions)
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        token_positions = np.flatnonzero(self.symbols != _NO_SYMBOL)
        return as_lists(
            self.symbols[token_positions],
            np.searchsorted(token_positions, self.borders),
        )


class _Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: distinct `words` and each string's sequence of indices."""

    words: pa.BinaryArray
    occurrences: pa.Int32Array
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, vocabulary: Vocabulary) -> _Pretokens:
        pretokens, counts = [], []
        for texts in iter_text_slices(strings):
            boundaries = pretoken_offsets(texts, list(vocabulary.added_ids))
            pretokens.append(as_binaries(texts.data, boundaries))
            counts.append(np.diff(np.searchsorted(boundaries, texts.offsets)))
        encoded = pa.concat_arrays(pretokens).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices,
            lengths_to_offsets(np.concatenate(counts)),
        )


def _encode_with_shared_index(
    batches: list[_Pretokens], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    words = pa.concat_arrays([batch.words for batch in batches]).dictionary_encode()
    index = _PairIndex(TextBuffer.of(words.dictionary), vocabulary)
    for content, token_id in vocabulary.added_ids.items():
        if (word := pc.index(words.dictionary, content).as_py()) >= 0:
            index.replace_word(word, token_id)
    ids_by_word = index.merge_all()
    for batch, start in zip(
        batches, lengths_to_offsets([len(batch.words) for batch in batches])
    ):
        ids = ids_by_word.take(words.indices.slice(start, len(batch.words))).take(
            batch.occurrences
        )
        yield as_lists(ids.values, ids.offsets.to_numpy()[batch.offsets])


def encode_strings(strings: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a non-empty array of strings as token ids, using one index over their pre-tokens."""
    return next(encode_runs([strings], vocabulary))


def encode_runs(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Encode each batch like `encode_strings`, sharing one index across as many batches as fit.

    An index takes one step per applicable merge, however few words it affects. Its memory scales
    with the distinct words, so only those count towards `INDEX_BYTES`, not the full text.
    """
    pending, num_bytes, num_entries = [], 0, 0
    for strings in batches:
        batch = _Pretokens.of(strings, vocabulary)
        num_bytes = num_bytes + batch.words.nbytes
        num_entries = num_entries + len(batch.occurrences) + len(strings)
        if pending and (num_bytes > INDEX_BYTES or num_entries > _WAITING_PRETOKENS):
            yield from _encode_with_shared_index(pending, vocabulary)
            pending = []
            num_bytes = batch.words.nbytes
            num_entries = len(batch.occurrences) + len(strings)
        pending.append(batch)
    if pending:
        yield from _encode_with_shared_index(pending, vocabulary)


def _decode_lists(
    id_lists: pa.ListArray, token_bytes: pa.BinaryArray
) -> pa.StringArray:
    ids, offsets = from_lists(id_lists)
    in_vocab = (ids >= 0) & (ids < len(token_bytes))
    tokens = TextBuffer.of(token_bytes.take(ids[in_vocab].astype(np.int32)))
    text_bytes = as_binaries(
        tokens.data, tokens.offsets[lengths_to_offsets(in_vocab)[offsets]]
    )
    try:
        return text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [content.decode(errors="replace") for content in text_bytes.to_pylist()]
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Tokenize the `text` column, without truncation, into an `output` array of int token ids.

    Null or empty text yields an empty array. Added tokens such as `<|endoftext|>` map to their own
    ids, and invalid UTF-8 is treated as U+FFFD. Rows are not deduplicated, and empty input yields
    empty output. Other columns are preserved, but an existing `output` column is overwritten.
    """

    @arrow_udf("array<int>")
    def encode_udf(strings: pa.Array) -> pa.Array:
        batches = (
            as_binaries(*texts) for texts in iter_text_slices(strings, INDEX_BYTES)
        )
        return pa.concat_arrays(
            [encode_strings(batch, vocabulary) for batch in batches]
        )

    return documents.withColumn(output, encode_udf(make_valid_utf8(text)))


def decode(
    documents: DataFrame, vocabulary: Vocabulary, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode each array of token ids, including added tokens, into an `output` text column.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. Other columns are preserved, but an existing `output` column is overwritten.
    """
    token_bytes = vocabulary.token_bytes

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        row_ranges = chunk_ranges(id_lists.offsets.to_numpy(), _DECODED_IDS)
        return pa.concat_arrays(
            [
                _decode_lists(id_lists[start:end], token_bytes)
                for start, end in row_ranges
            ]
        )

    return documents.withColumn(output, decode_udf(ids))
