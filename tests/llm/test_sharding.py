"""Tests that shards are balanced, sorted and contiguous regardless of data skew."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    random_text,
)
from tests.support import assert_same_rows, collect_rows, sample_dir
from tillworks.llm import queries, sharding
from tillworks.sources.tables import get_current_version_path

RECORDS_SCHEMA = "name bigint, doc_id bigint, bytes bigint"
CASES = {
    "even": [(n * 7919 % 5003, n, 10) for n in range(5000)],
    "heavy tail": [(-n, n, 1 + 10**6 // (n + 50)) for n in range(5000)],
    "a hot key": [(n if n % 3 else 77, n, 1 + n % 9) for n in range(5000)],
    "identical rows": [(1, 1, 5)] * 2000 + [(None, None, None)] * 2000,
    "extreme keys": [
        (key, n, 3) for key in (-(2**63), 0, 2**63 - 1) for n in range(400)
    ],
    "one giant": [(n, n, 10**9 if n == 5 else 1) for n in range(100)],
    "one row": [(1, 1, 0)],
}


def assert_balanced_and_contiguous(rows, num_shards):
    """Assert that the (shard, slot, size) `rows` form balanced shards with contiguous slots."""
    shard_sizes = [0] * num_shards
    row_counts = Counter()
    for shard, slot, size in sorted(rows):
        assert slot == row_counts[shard] and shard >= 0
        row_counts[shard] += 1
        shard_sizes[shard] += size
    mean = sum(shard_sizes) / num_shards
    assert max(abs(shard_size - mean) for shard_size in shard_sizes) <= max(
        0.02 * mean, *(row[2] for row in rows)
    )


@pytest.mark.parametrize("case", CASES)
def test_shards_are_balanced_key_ranges(spark, as_on_a_cluster, case):
    records_df = create_corpus_df(spark, CASES[case], RECORDS_SCHEMA).withColumn(
        "shard", lit("old")
    )
    sharded_df = sharding.assign_shards(
        records_df, 7, col("name"), col("doc_id"), col("bytes")
    )
    rows = sorted(
        collect_rows(sharded_df.select("shard", "slot", "name", "doc_id", "bytes"))
    )
    expected = sorted(CASES[case], key=lambda record: (record[0] is not None, record))
    assert [row[2:] for row in rows] == expected
    assert_balanced_and_contiguous([(*row[:2], row[4] or 1) for row in rows], 7)
    assert_extra_columns_preserved(sharded_df)


def test_write_shards_preserves_documents_and_colocates_duplicate_texts(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *[random_text(rng, 30) for _ in range(600)] * 3])
    )
    sharding.write_shards(create_corpus_df(spark, rows), str(tmp_path), 4)
    version_path = get_current_version_path(spark, str(tmp_path))
    assert len(list(Path(version_path).glob("shard=*"))) == 4
    written_df = spark.read.parquet(version_path)
    assert_same_rows(written_df.select("doc_id", "text"), rows)
    assert written_df.select("text", "shard").distinct().count() == len(
        {text for _, text in rows}
    )


def test_sample_data_shards_are_balanced_and_contiguous(spark):
    sharded_df = queries.document_shards(spark, sample_dir("sf0.1"))
    assert_balanced_and_contiguous(
        collect_rows(sharded_df.select("shard", "slot", "size")), 16
    )
