"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, collect_rows
from tillworks.llm import jaccard
from tillworks.llm.arrays import lengths_to_offsets
from tillworks.llm.divide_skip import ShardIndex, merge_skip

SETS = st.sets(st.integers(0, 25), min_size=1)


def shingles(text, width):
    words = words_of(text, lower=True)
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_links(sets, threshold):
    for (a, first), (b, second) in combinations(enumerate(sets), 2):
        if first and len(first & second) >= Fraction(str(threshold)) * len(
            first | second
        ):
            yield a, b


def expected_components(rows, width, threshold):
    sets, labels = [shingles(text, width) for _, text in rows], list(range(len(rows)))
    for a, b in brute_force_links(sets, threshold):
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, sets, labels):
        member_ids = {
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        } - {None}
        yield doc_id, len(doc_shingles), min(member_ids, default=None)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), 30
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate chains of edited copies near the similarity threshold, many sharing a passage."""
    rng = random.Random(seed)
    shared_passage = random_text(rng, 40)
    texts = [
        f"{random_text(rng, rng.choice([2, 8, 60]))} {shared_passage * (n % 2)}"
        for n in range(30)
    ]
    for _ in range(220):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(3)))
    return texts


@given(st.lists(SETS.map(sorted)), st.integers(1, 5), st.integers(1, 9))
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count, stride):
    counts = Counter(value for values in posting_lists for value in values).items()
    assert list(merge_skip(posting_lists, min_count, stride)) == sorted(
        c for c in counts if c[1] >= min_count
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(SETS, min_size=1), SETS, st.integers(1, 10))
def test_shard_search_matches_brute_force(members, query, threshold_tenths):
    members.sort(key=len)
    values = np.array([n for m in members for n in m])
    offsets = lengths_to_offsets(list(map(len, members)))
    matches = ShardIndex(values, offsets, Fraction(threshold_tenths, 10)).search(
        np.array(list(query))
    )
    is_similar = [
        10 * len(query & m) >= threshold_tenths * len(query | m) for m in members
    ]
    assert sorted(matches) == np.flatnonzero(is_similar).tolist()


@pytest.mark.parametrize(
    ("seed", "width", "threshold", "shard_postings"),
    [(1, 4, 0.85, 200), (2, 2, 0.5, 5000)],
)
def test_components_match_brute_force_on_edge_cases(
    spark, as_on_a_cluster, seed, width, threshold, shard_postings
):
    texts = generate_near_duplicates(seed)
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "éé"], -5
        )
    )
    rows += [
        rows[0],
        (None, texts[40]),
        (None, "alone"),
        (None, None),
        (3, texts[2] + " more"),
    ]
    components_df = jaccard.jaccard_components(
        create_corpus_df(spark, rows), width, threshold, shard_postings
    )
    assert_same_rows(
        components_df.drop("version"), expected_components(rows, width, threshold)
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 3)) for prefix, size in sizes
    ]
    components_df = jaccard.jaccard_components(
        create_corpus_df(spark, enumerate(texts)), 4, 0.85
    )
    assert_same_rows(
        components_df.drop("version"), [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)]
    )


def test_jaccard_links_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates(3)
    members, links = jaccard.jaccard_links(
        create_corpus_df(spark, enumerate(texts)), shard_postings=300
    )
    digest_by_id = dict(collect_rows(members))
    pairs = (
        {digest_by_id[a], digest_by_id[b]}
        for a, b in brute_force_links([shingles(t, 5) for t in texts], 0.8)
    )
    assert_same_rows(links, {tuple(sorted(pair)) for pair in pairs if len(pair) == 2})


def test_large_near_duplicate_component_scales_linearly(spark, monkeypatch):
    base_text = random_text(random.Random(4), 100)
    row_counts = []
    original_search = jaccard._ShardedIndex.search

    def search_spy(index, members, queries):
        links = original_search(index, members, queries)
        row_counts.append(queries.count() + links.count())
        return links

    monkeypatch.setattr(jaccard._ShardedIndex, "search", search_spy)
    df = create_corpus_df(
        spark, [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(3000)]
    )
    components_df = jaccard.jaccard_components(df, shard_postings=10_000)
    assert set(collect_rows(components_df.select("component_id"))) == {(0,)}
    assert sum(row_counts) < 3100


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(random.Random(5), 80)
    expected = [(1, text), (4, "other"), (5, None), (6, None), (None, "nameless")]
    rows = [*expected, (1, text), (2, text.upper()), (3, f"{text} more"), (None, text)]
    result = jaccard.drop_near_duplicates(create_corpus_df(spark, rows))
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result)
