"""Test that BPE encoding and decoding match the `tokenizers` library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    library_ids,
    library_tokenizer,
    load_sample_texts,
)
from tests.support import assert_same_rows, collect_rows, sample_dir, sha256
from tillworks.llm import bpe, queries

EDGE_CASE_FRAGMENTS = [
    *"ast''  \n\t1٣!é漢😀\x1c\x85\x00\xa0 ",
    "re",
    "ll",
    "aaaa",
    "==",
    "<|endoftext|>",
]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_encode_matches_library_for_arbitrary_text(vocabulary, texts):
    encoded = bpe.encode_strings(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == [library_ids(text) for text in texts]


def test_encodes_contractions_whitespace_and_added_tokens_at_text_boundaries(
    vocabulary,
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(10)))
        for _ in range(20_000)
    ]
    texts += ["<|endof", "text|>"]
    encoded = bpe.encode_strings(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == [library_ids(text) for text in texts]


@pytest.mark.parametrize("limit", [None, "INDEX_BYTES", "_WAITING_PRETOKENS"])
def test_batches_share_pair_index_within_size_limits(vocabulary, monkeypatch, limit):
    indexes, pair_index_cls = [], bpe._PairIndex

    def build_and_record_index(*args):
        indexes.append(pair_index_cls(*args))
        return indexes[-1]

    monkeypatch.setattr(bpe, "_PairIndex", build_and_record_index)
    if limit:
        monkeypatch.setattr(bpe, limit, 1)
    batches = [EDGE_CASE_TEXTS[:2], EDGE_CASE_TEXTS[2:6], EDGE_CASE_TEXTS[4:]]
    encoded = bpe.encode_runs(
        (pa.array(batch, pa.string()) for batch in batches), vocabulary
    )
    assert [ids.to_pylist() for ids in encoded] == [
        list(map(library_ids, batch)) for batch in batches
    ]
    assert len(indexes) == (3 if limit else 1)


def test_edge_case_rows_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "INDEX_BYTES", 30)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    decoded_df = bpe.decode(
        bpe.encode(create_corpus_df(spark, rows), vocabulary), vocabulary
    )
    assert_same_rows(
        decoded_df.select("doc_id", "ids", "text"),
        [(doc_id, library_ids(text), text or "") for doc_id, text in rows],
    )
    assert_extra_columns_preserved(decoded_df)


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary):
    encoded_df = bpe.encode(
        spark.sql("SELECT CAST(X'61F0' AS string) AS text"), vocabulary
    )
    assert collect_rows(encoded_df.select("ids")) == [(library_ids("a�"),)]


def test_decode_matches_library_for_arbitrary_ids(spark, vocabulary):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50256, 99_999], k=n % 9) for n in range(200)]
    ids_df = create_corpus_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "doc_id int, ids array<int>",
    )
    texts = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    decoded_df = bpe.decode(ids_df, vocabulary).select("doc_id", "text")
    assert_same_rows(decoded_df, enumerate([*texts, "", "a"]))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_round_trip_digests_match_on_sample_data(spark):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text in load_sample_texts("sf0.001")
        for ids in [library_ids(text)]
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir("sf0.001")), expected)
