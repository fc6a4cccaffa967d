r"""Pre-tokenize texts the way a byte-level BPE tokenizer does before applying merges.

Pre-token boundaries match the regex
`'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`,
and are computed with vectorized operations over all bytes in a batch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.arrays import concat_ranges
from tillworks.llm.text import TextBuffer

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class _CharacterKinds(dict):
    """Character class cache by code point. Probes `tokenizers` to match its Unicode version."""

    def __missing__(self, code_point: int) -> int:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        matches = (
            kind
            for kind, char in samples.items()
            if len(split(char + chr(code_point))) == 1
        )
        return self.setdefault(code_point, next(matches, _SPACE))


_KINDS = _CharacterKinds()
_ASCII_KINDS = bytes(_KINDS[code] for code in range(128)).ljust(256, b"\0")


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the character class of its code point."""
    kinds = np.frombuffer(bytearray(data).translate(_ASCII_KINDS), np.uint8)
    lead_byte_idx = np.flatnonzero(data >= 0xC0)
    widths = (
        2 + (data[lead_byte_idx] >= 0xE0) + (data[lead_byte_idx] >= 0xF0).astype(int)
    )
    for width in (2, 3, 4):
        starts = lead_byte_idx[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        unique_codes = np.unique(code_points)
        lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        lookup[unique_codes] = [
            _KINDS[code_point] for code_point in unique_codes.tolist()
        ]
        for offset in range(width):
            kinds[starts + offset] = lookup[code_points]
    return kinds


def _literal_spans(texts: TextBuffer, literals: Sequence[bytes]) -> np.ndarray:
    """Return the (start, end) offsets of leftmost-longest literal matches within each text."""
    content = texts.data.tobytes()
    present = sorted(
        (literal for literal in literals if literal in content), key=len, reverse=True
    )
    search = re.compile(b"|".join(map(re.escape, present))).finditer
    text_bounds = pairwise(texts.offsets.tolist()) if present else ()
    spans = [
        match.span()
        for start, end in text_bounds
        for match in search(content, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def pretoken_offsets(texts: TextBuffer, literals: Sequence[bytes] = ()) -> np.ndarray:
    """Return each pre-token's start offset and the final end offset. `literals` are never split."""
    data = texts.data
    kinds = _byte_kinds(texts.data)
    literal_spans = _literal_spans(texts, literals)
    is_hard_boundary = np.zeros(len(data) + 3, bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[literal_spans] = True

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) & (data[:-1] != ord(" "))
    # Split off the last character of a whitespace run, unless the text ends there.
    is_space = kinds == _SPACE
    is_run_end = (
        is_space[:-2]
        & is_space[1:-1]
        & ~is_space[2:]
        & ~is_hard_boundary[2 : len(data)]
    )
    last_space_idx = np.flatnonzero(is_run_end) + 1
    for _ in range(2):
        last_space_idx -= data[last_space_idx] & 0xC0 == 0x80
    is_boundary[last_space_idx] = True
    is_boundary |= is_hard_boundary[: len(is_boundary)]

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    is_boundary[
        concat_ranges(
            literal_spans[:, 0] + 1, literal_spans[:, 1] - literal_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)
