"""Tests for winnowing-based line deduplication against a brute-force comparison of all runs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    random_text,
    load_sample_texts,
    words_of,
)
from tests.support import assert_same_rows, sample_dir
from tillworks.llm import queries
from tillworks.llm.line_dedup import remove_repeated_lines


def expected_texts(rows, min_lines=3, min_words=20, min_copies=3):
    seen_runs = set()
    line_counts = Counter(
        line.strip(" \t\r") for _, text in rows for line in (text or "").split("\n")
    )
    for doc_id, text in sorted(rows):
        lines, to_remove = (text or "").split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if words_of(line)]
        for start, first in enumerate(nonblank_indices):
            run, num_words = (), 0
            for last in nonblank_indices[start : start + 2 * min_lines]:
                run = (*run, lines[last].strip(" \t\r"))
                num_words = num_words + len(words_of(lines[last]))
                is_frequent = len(run) == 1 and line_counts[run[0]] >= min_copies
                if run in seen_runs and (
                    len(run) >= min_lines or num_words >= min_words or is_frequent
                ):
                    to_remove.update(range(first, last + 1))
                seen_runs.add(run)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_index, next_index} <= to_remove:
                to_remove.update(range(prev_index, next_index))
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(lines) if n not in to_remove
        )


@pytest.mark.parametrize("min_copies", [3, 10**6])
@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 99), (3, 20), (5, 12)])
def test_matches_brute_force_on_repetitive_random_corpora(
    spark, as_on_a_cluster, min_lines, min_words, min_copies
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        *(random_text(rng, num_words) for num_words in (1, 2, 3, 9, 11, 19, 20)),
    ]

    def generate_line():
        return rng.choice(lines) if rng.random() < 0.9 else random_text(rng, 3)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(14))) for _ in range(400)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]))
    result = remove_repeated_lines(
        create_corpus_df(spark, rows), min_lines, min_words, min_copies=min_copies
    )
    expected = expected_texts(rows, min_lines, min_words, min_copies)
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_frequent_short_line_is_kept_only_in_first_document(spark):
    # The copyright notice is synthetic.
    rows = [
        (doc_id, f"head {doc_id}\nAll rights reserved.\ntail {doc_id}")
        for doc_id in range(50)
    ]
    assert_same_rows(
        remove_repeated_lines(create_corpus_df(spark, rows)).select(
            "doc_id", "text", "removed_runs"
        ),
        [
            (*rows[0], []),
            *(
                (doc_id, f"head {doc_id}\ntail {doc_id}", [(1, 1, 0)])
                for doc_id in range(1, 50)
            ),
        ],
    )


@pytest.mark.parametrize(("min_copies", "rest"), [(2, "own"), (3, "twice\nown")])
def test_min_copies_counts_repeats_within_document_but_not_duplicate_rows(
    spark, min_copies, rest
):
    rows = [(1, "thrice\ntwice"), (2, "twice\nthrice\nown\nthrice")] * 2
    result = remove_repeated_lines(create_corpus_df(spark, rows), min_copies=min_copies)
    assert_same_rows(result.select("doc_id", "text"), [rows[0], (2, rest)] * 2)


def test_match_extends_in_both_directions_and_records_source_document(spark):
    rows = [(1, "a\nb\nc\nd\ne\nf\ng"), (2, "new\nb\nc\n\nd\ne\nf\nend\ng")]
    result = remove_repeated_lines(create_corpus_df(spark, rows))
    assert_same_rows(
        result.select("doc_id", "text", "removed_runs"),
        [(*rows[0], []), (2, "new\nend\ng", [(1, 6, 1)])],
    )
    assert_extra_columns_preserved(result)


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (None, "a\nb\nc")] * 2
    assert_same_rows(
        remove_repeated_lines(create_corpus_df(spark, rows)).select("doc_id", "text"),
        [rows[0], (2, "d"), rows[2]] * 2,
    )


def test_handles_long_document_with_thousands_of_repeated_runs(spark):
    text = "\n".join(f"own {n}\na\nb\nc" for n in range(20_000))
    expected_suffix = "\n".join(f"own {n}" for n in range(1, 20_000))
    result = remove_repeated_lines(create_corpus_df(spark, [(1, text)]))
    assert result.first().text == f"own 0\na\nb\nc\n{expected_suffix}"


def test_matches_brute_force_on_sample_data(spark):
    result = queries.deduplicated_lines(spark, sample_dir("sf0.01"))
    assert_same_rows(
        result.select("doc_id", "text"), expected_texts(load_sample_texts())
    )
