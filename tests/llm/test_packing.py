"""Tests for sequence packing: token preservation, capacity limits and packing efficiency."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    library_ids,
    load_sample_texts,
)
from tests.support import assert_same_rows, collect_rows, sample_dir
from tillworks.llm import packing, queries


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 2]
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(packed_df, capacity) -> int:
    """Check that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_rows(placements_df)):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_uses_every_piece_exactly_once(lengths):
    planned_counts = Counter()
    for pattern in packing.plan_sequences(np.bincount(lengths, minlength=31)):
        assert sum(pattern.lengths) <= 30
        planned_counts.update(pattern.lengths * pattern.copies)
    assert planned_counts == Counter(lengths)


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([5, 4, 4, 3, 2, 2], 10), ([11, 8, 4, 4, 4, 3, 3, 3], 20)]
)
def test_packing_pairs_and_triples_outperforms_best_fit(lengths, capacity):
    plan = packing.plan_sequences(np.bincount(lengths, minlength=capacity + 1))
    assert (len(plan), best_fit_decreasing(lengths, capacity)) == (2, 3)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 1025)
    counts[0] = 0
    assert len(packing.plan_sequences(counts)) < 3 * 1024


def test_sequences_preserve_all_tokens_of_edge_case_rows(
    spark, vocabulary, as_on_a_cluster
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31]),
        *[(None, "no id")] * 40,
    ]
    pieces_df = packing.tokenize_and_chunk(
        create_corpus_df(spark, rows), vocabulary, capacity=16, end_id=2
    )
    packed_df = packing.pack_pieces(pieces_df, 16)
    expected = list(expected_pieces(rows, 16))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = collect_rows(packing.assemble_sequences(packed_df))
    assert len(sequences) == validate_and_count_sequences(packed_df, 16)
    unpacked = [
        (doc_id, part.tobytes())
        for _, token_ids, doc_ids, lengths in sequences
        for doc_id, part in zip(
            doc_ids, np.split(np.frombuffer(token_ids, "<u4"), np.cumsum(lengths))
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[4]) for piece in expected])


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    pieces_df = create_corpus_df(
        spark, [(1, 0, 4, -1)] * 2, "doc_id int, piece int, length int, offset int"
    )
    packed_df = packing.pack_pieces(pieces_df, 8)
    assert_same_rows(packed_df.select("sequence_id", "offset"), [(0, 0), (0, 4)])
    assert_extra_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(
            create_corpus_df(
                spark, [(1, 0, length)], "doc_id int, piece int, length int"
            ),
            8,
        )


def test_sample_data_needs_no_more_sequences_than_best_fit(spark):
    packed_df = queries.packed_pieces(spark, sample_dir("sf0.01"))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(load_sample_texts(), 1024)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(packed_df, 1024) <= best_fit_decreasing(
        [row[3] for row in expected], 1024
    )


def test_stored_pieces_use_under_two_bytes_per_token(spark):
    packed_df = queries.packed_pieces(spark, sample_dir("sf0.01"))
    stored_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in packed_df.inputFiles()
    )
    assert (
        0
        < stored_bytes
        < 1.7 * sum(length for (length,) in collect_rows(packed_df.select("length")))
    )


def test_pieces_keep_doc_ids_across_arrow_batches(spark, vocabulary, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    pieces_df = packing.tokenize_and_chunk(
        create_corpus_df(spark, rows), vocabulary, capacity=16, end_id=2
    )
    assert_same_rows(pieces_df, expected_pieces(rows, 16))
