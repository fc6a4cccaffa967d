"""Tests for Hilbert curve keys and for nearest-neighbour recall against brute force."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import create_corpus_df, run_sample_sql
from tests.support import assert_same_rows, collect_rows, sample_dir
from tillworks.llm import neighbours, queries
from tillworks.llm.hilbert import hilbert_keys
from tillworks.llm.neighbours import nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def measure_recall(result, vectors: np.ndarray, query_stride: int) -> float:
    """Validate every score and rank, then return recall@5 against exact search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(collect_rows(result)), 0
    assert [row[:2] for row in rows] == list(
        product(range(0, len(unit_vectors), query_stride), range(1, 6))
    )
    for start in range(0, len(rows), 5):
        (query_id, *_), _, neighbour_ids, scores = zip(*rows[start : start + 5])
        similarities = unit_vectors @ unit_vectors[query_id]
        assert scores == pytest.approx(
            sorted(similarities[list(neighbour_ids)], reverse=True), abs=1e-12
        )
        hits += len(set(neighbour_ids) & set(np.argsort(-similarities)[1:6]))
    return hits / len(rows)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_data(spark):
    embeddings = run_sample_sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id", "sf0.1"
    )
    result = queries.nearest_embeddings(spark, sample_dir("sf0.1"))
    assert measure_recall(result, np.array(embeddings[0].to_pylist()), 50) >= 0.9


def test_tuned_window_generalizes_to_unsampled_queries(spark):
    vectors = np.random.default_rng(1).standard_normal((4000, 24)) + 3
    df = create_corpus_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = nearest_neighbours(df, col("vec_id") % 4 == 0, sample_size=60)
    assert measure_recall(result, vectors, 4) >= 0.9


def test_small_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.standard_normal((500, 32)), (16, 1))
    vectors += 0.15 * rng.standard_normal(vectors.shape)
    df = create_corpus_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = nearest_neighbours(df, col("vec_id") % 20 == 0, window=16)
    assert measure_recall(result, vectors, 20) >= 0.95


@pytest.mark.parametrize(("shuffle_cost", "curves"), [(10**6, 4), (0, 16)])
def test_curves_are_added_only_while_they_reduce_cost(
    spark, monkeypatch, shuffle_cost, curves
):
    curve_counts = []
    original_search = neighbours._search_windows

    def search_spy(index, window, count):
        curve_counts.append(len(index.first().positions))
        return original_search(index, window, count)

    monkeypatch.setattr(neighbours, "_search_windows", search_spy)
    monkeypatch.setattr(neighbours, "_COMPARISONS_PER_SHUFFLE", shuffle_cost)
    vectors = np.random.default_rng(3).standard_normal((3000, 12))
    df = create_corpus_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert (
        measure_recall(nearest_neighbours(df, col("vec_id") % 5 == 0), vectors, 5)
        >= 0.9
    )
    assert curve_counts == [curves]


def test_handles_ties_duplicates_and_invalid_vectors(spark, as_on_a_cluster):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *((vec_id, [1.0, 0.0]) for vec_id in range(20, 900)),
    ]
    rows += [
        (10, [1e300, 0.0]),
        (10, [1e300, 0.0]),
        (11, [0.0, 1e-300]),
        (12, [3.0, 4.0]),
    ]
    rows += [(13, [1.0, 0.0, 0.0]), (14, [-2.0, 0.0, 0.0]), (15, [7.0])]
    is_query = col("vec_id").isin(*range(6), 10, 11, 13, 15, 899)
    assert_same_rows(
        nearest_neighbours(
            create_corpus_df(spark, rows, VECTORS_SCHEMA), is_query, k=2
        ),
        [
            *[(10, 1, 20, 1.0), (10, 2, 21, 1.0), (11, 1, 12, 0.8), (11, 2, 10, 0.0)],
            *[(13, 1, 14, -1.0), (899, 1, 10, 1.0), (899, 2, 20, 1.0)],
        ],
    )
