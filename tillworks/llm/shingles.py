"""Word shingle sets, and an exact prefilter that prunes sets that cannot have a near duplicate.

A shingle is identified by a 64-bit hash, and a set by a 64-bit `digest` of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.arrays import (
    as_lists,
    bucket_count,
    pack_buckets,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    row_sums,
    run_offsets,
    sum_by_key,
    make_bucket_reducer,
    window_hashes,
)
from tillworks.llm.text import TextBuffer, iter_batch_slices
from tillworks.operators.skew import join_lookup, split_by_bitmap
from tillworks.sources.tables import materialize

_SINGLETON_COUNTS_SCHEMA = "bucket int, owner array<long>, lone array<int>"


def _compute_shingles(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
    words = texts.words()
    word_counts = np.diff(words.offsets)
    # Pad texts shorter than `width` words so that the whole text forms one shingle.
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(
        texts.lowered().hashes(words), np.repeat(words.offsets[1:], padding), 0
    )
    sizes = np.maximum(word_counts + padding - width + 1, 0)
    shingles = window_hashes(hashes, width)[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], sizes)
    ]
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, row_numbers(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_shingle_sets(
    documents: DataFrame, width: int, with_shingles: bool
) -> DataFrame:
    """Replace the `text` column with its shingle set's `size`, `digest` and optional `shingles`."""
    other_dtypes = documents.drop("text").dtypes

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_batch_slices(batches):
            shingles, offsets = _compute_shingles(texts, width)
            columns = {name: batch[name] for name, _ in other_dtypes}
            columns |= {
                "size": np.diff(offsets),
                "digest": row_sums(shingles.view("i8"), offsets),
            }
            if with_shingles:
                columns["shingles"] = as_lists(shingles.view("i8"), offsets)
            yield pa.record_batch(columns)

    schema = ", ".join([*map(" ".join, other_dtypes), "size long", "digest long"])
    return documents.mapInArrow(
        shingle_batches, schema + ", shingles array<long>" * with_shingles
    )


def two_postings_each(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two postings per shingle, in input order. Two suffice to show it is shared."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    excess_indices = order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
    return np.delete(shingles, excess_indices), np.delete(owners, excess_indices)


def _count_singleton_shingles(
    texts_df: DataFrame, width: int, fraction: Fraction, n_shingles: int
) -> DataFrame:
    """Count each `owner`'s shingles that occur in no other row, in a `fraction` of the hash space.

    Hashes are truncated for the shuffle. Collisions can undercount singletons but never overcount.
    """
    n_buckets = bucket_count(int(n_shingles * fraction))
    max_hash = np.uint64(int(fraction * (2**64 - 1)))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_batch_slices(batches):
            shingles, offsets = _compute_shingles(texts, width)
            sample_indices = np.flatnonzero(shingles <= max_hash)
            owners = batch["owner"].to_numpy()[row_numbers(offsets)[sample_indices]]
            shingles, owners = two_postings_each(shingles[sample_indices], owners)
            bucket = (shingles >> np.uint64(32)) % np.uint64(n_buckets)
            yield pack_buckets(bucket, shingle=shingles.astype(np.int32), owner=owners)

    def count_singletons(shingles: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(shingles)
        runs = run_offsets(shingles[order])
        owners, counts = np.unique(
            owners[order[runs[:-1][np.diff(runs) == 1]]], return_counts=True
        )
        bucket = window_hashes(owners.view(np.uint64), 1) % np.uint64(n_buckets)
        return pack_buckets(bucket, owner=owners, lone=counts.astype(np.int32))

    def sum_by_owner(owners: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(sum_by_key(owners, counts)), names=["owner", "lone"]
        )

    return (
        texts_df.mapInArrow(
            emit_postings, "bucket int, shingle array<int>, owner array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(
            make_bucket_reducer(count_singletons, two_postings_each),
            _SINGLETON_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            make_bucket_reducer(sum_by_owner, sum_by_key), "owner long, lone long"
        )
    )


def find_candidate_sets(
    documents: DataFrame, profiles: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets (digest, size, shingles) that may match another at `threshold`.

    A set cannot match if more than `1 - threshold` of its shingles occur nowhere else. Sampling twice
    that fraction of the hashes finds enough singletons to prune most texts; the rest are candidates.
    `profiles` holds the `doc_id`, `size`, `digest` and `version` (text hash) of every row.
    """
    owner = coalesce(col("doc_id").cast("long"), lit(0)).alias("owner")
    texts_df = documents.select(owner, "text")
    n_shingles = profiles.agg(F.sum("size")).first()[0] or 0
    singleton_counts = _count_singleton_shingles(
        texts_df, width, min(2 * (1 - threshold), 1), n_shingles
    )
    max_overlap = col("size") - zeroifnull("lone")
    is_candidate = (
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    )
    keyed_profiles = profiles.select(owner, "version", "size", "digest")
    key_cols = ["owner", "version"]
    # Rows with a duplicate id share one singleton count, so it cannot be used to prune them.
    candidates = (
        keyed_profiles.groupBy("owner")
        .agg(F.max("size").alias("size"), count("*").alias("rows"))
        .join(singleton_counts, "owner", "left")
        .filter(is_candidate | (col("rows") > 1))
    )
    representative_keys = materialize(
        join_lookup(
            keyed_profiles,
            materialize(candidates.select("owner"), "screened"),
            ["owner"],
            "semi",
        )
        .filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min(struct(*key_cols)).alias("first"))
        .select("first.*"),
        "representatives",
    )
    prefiltered, _ = split_by_bitmap(texts_df, representative_keys, ["owner"])
    deduplicated = prefiltered.withColumn("version", xxhash64("text")).dropDuplicates(
        key_cols
    )
    representatives = deduplicated.join(representative_keys, key_cols, "semi").select(
        "text"
    )
    return materialize(
        build_shingle_sets(representatives, width, with_shingles=True), "shingle-sets"
    )
