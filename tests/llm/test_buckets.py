"""Test that bucket reduction stays correct in bounded memory, regardless of key skew."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from tillworks.llm.arrays import pack_buckets, sum_by_key, make_bucket_reducer
from tillworks.llm.shingles import two_postings_each

NUM_PARTITIONS = 1000


def get_final_buffered_records(compact_fn) -> list[tuple[int, int]]:
    """Reduce a skewed bucket with `compact_fn` and return the records left in the buffer.

    Key 0 appears in every partition, key 1 in the first and last, and key 2 in only one.
    """
    rare_keys = {0: [1], 500: [2], NUM_PARTITIONS - 1: [1]}

    def make_batch(partition_id: int) -> pa.RecordBatch:
        keys = np.array([0, *rare_keys.get(partition_id, [])])
        return pack_buckets(0 * keys, key=keys, value=0 * keys + partition_id)

    reducer = make_bucket_reducer(
        lambda *columns: pa.record_batch(list(columns), ["key", "value"]),
        compact_fn,
        limit=10,
    )
    (records,) = reducer(map(make_batch, range(NUM_PARTITIONS)))
    assert len(records) <= 15
    return list(zip(*records.to_pydict().values()))


def test_compaction_preserves_sums():
    totals = Counter()
    for key, value in get_final_buffered_records(sum_by_key):
        totals[key] += value
    assert totals == {0: sum(range(NUM_PARTITIONS)), 1: NUM_PARTITIONS - 1, 2: 500}


def test_compaction_never_reduces_shared_shingles_to_singletons():
    postings = get_final_buffered_records(two_postings_each)
    counts = Counter(key for key, _ in postings)
    assert [posting for posting in postings if counts[posting[0]] == 1] == [(2, 500)]
