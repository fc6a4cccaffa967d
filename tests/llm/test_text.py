"""Property-based tests for the vectorized text helpers against a Python reference."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from tillworks.llm.text import TextBuffer, iter_text_slices

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "É", "😀", " ", "\n", "\r", "\x00", "\x1f", "abcdefgh", "z" * 30]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=8
)


def extract_span_texts(texts: TextBuffer, spans) -> list[list[str]]:
    span_texts = [
        texts.data[a:b].tobytes().decode() for a, b in zip(spans.starts, spans.ends)
    ]
    return [span_texts[start:end] for start, end in pairwise(spans.offsets)]


@settings(deadline=None)
@given(TEXTS)
def test_word_and_line_spans_match_python_reference(strings):
    texts = TextBuffer.of(pa.array(["before", *strings], pa.string())[1:])
    words = texts.words()
    assert extract_span_texts(texts.lowered(), words) == [
        words_of(text, lower=True) for text in strings
    ]
    expected = [list(filter(words_of, (text or "").split("\n"))) for text in strings]
    assert extract_span_texts(texts, texts.lines(words)[0]) == expected


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_deterministic_and_collision_free(strings):
    word_hash_pairs = set()
    for texts in iter_text_slices(pa.array(strings * 2, pa.string()), limit=20):
        words = texts.words()
        word_hash_pairs |= set(
            zip(sum(extract_span_texts(texts, words), []), texts.hashes(words).tolist())
        )
    distinct_words = {word for text in strings for word in words_of(text)}
    assert (
        len(word_hash_pairs)
        == len({word_hash for _, word_hash in word_hash_pairs})
        == len(distinct_words)
    )
