"""Tests that operators that number or partition rows are deterministic after shuffle output loss."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    collect_with_shuffle_loss,
    collect_rows,
    sample_dir,
)
from tillworks.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.document_shards,
        queries.deduplicated_lines,
        queries.near_duplicate_components,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, as_on_a_cluster, query):
    result = query(spark, sample_dir("sf0.001"))
    baseline_rows = collect_rows(result)
    assert baseline_rows
    assert_same_rows(collect_with_shuffle_loss(result), baseline_rows)
