"""Range-partition records into shards of roughly equal size using sampled boundaries.

Keys are sampled in proportion to record size, and the sample's quantiles become the boundaries of
many small ranges. The ranges are then measured exactly, and oversized ones are resampled and split
again. A shard consists of consecutive ranges, so no task ever holds a whole shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import lengths_to_offsets
from tillworks.sources.tables import materialize, stage_next_version

# Sort columns: the key, followed by tie-breakers for records with the same key.
_ORDER = ("key", "member", "copy")
_LOWEST = -(2**63)
_SAMPLES_PER_RANGE = 8

_RangeBoundary = tuple[int, int, int]


def _encode_sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode rows of signed integer columns as byte strings that preserve tuple sort order."""
    unsigned = np.stack(columns, axis=1).view(np.uint64) ^ np.uint64(2**63)
    return unsigned.astype(">u8").view(f"S{8 * len(columns)}").ravel()


def _with_range_id(records: DataFrame, boundaries: set[_RangeBoundary]) -> DataFrame:
    boundary_keys = _encode_sort_keys(
        np.array(sorted(boundaries), np.int64).reshape(-1, len(_ORDER)).T
    )

    @arrow_udf("long")
    def find_range_id(key: pa.Array, member: pa.Array, row_id: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundary_keys, _encode_sort_keys([key, member, row_id]), "right"
            )
        )

    return records.withColumn(
        "range", find_range_id(*_ORDER) if boundaries else lit(0).cast("long")
    )


def _collect_range_stats(ranged_df: DataFrame) -> list[Row]:
    """Collect range statistics in order. `depth` is the first varying sort column (1-based)."""
    depths = (
        when(F.min(name) < F.max(name), depth) for depth, name in enumerate(_ORDER, 1)
    )
    stats = ranged_df.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("records"),
        F.max("size").alias("largest"),
        coalesce(*depths).alias("depth"),
    )
    return sorted(stats.collect())


def _sample_range_boundaries(
    ranged_df: DataFrame, oversized: list[Row], target_size: float, seed: int
) -> set[_RangeBoundary]:
    """Sample boundaries that split the `oversized` ranges into parts of about `target_size`."""
    n_parts = {r.range: math.ceil(r.size / target_size) for r in oversized}
    # Equivalent to sampling each byte independently. Records are weighted by inverse probability.
    probability = -expm1(-col("size") * (_SAMPLES_PER_RANGE / float(target_size)))
    uniform = pmod(xxhash64(lit(seed), *_ORDER), lit(2**52)) / 2**52
    sample = (
        ranged_df.where(col("range").isin(*n_parts) & (uniform < probability))
        .select("range", *_ORDER, (col("size") / probability).alias("weight"))
        .toPandas()
    )
    depths = {r.range: r.depth for r in oversized}
    boundaries = set()
    for range_id, group in sample.sort_values(list(_ORDER)).groupby("range"):
        cum_weights, depth = group["weight"].cumsum().to_numpy(), depths[range_id]
        quantiles = np.searchsorted(
            cum_weights, np.linspace(0, cum_weights[-1], n_parts[range_id] + 1)[1:-1]
        )
        prefixes = [
            tuple(row) for row in group[list(_ORDER[:depth])].to_numpy().tolist()
        ]
        padding = (_LOWEST,) * (len(_ORDER) - depth)
        for prefix in (prefixes[index] for index in quantiles):
            # Also add a boundary after a key that is selected twice or may be first in its range.
            if (prefix + padding in boundaries or prefix == prefixes[0]) and prefix[
                -1
            ] < 2**63 - 1:
                boundaries.add((*prefix[:-1], prefix[-1] + 1, *padding))
            boundaries.add(prefix + padding)
    return boundaries


def _find_oversized_ranges(
    ranges: list[Row], shards: int, tolerance: float
) -> tuple[list[Row], float]:
    """Return the ranges to split next and the target size for their parts.

    Once every range fits in a task, those that cross a shard boundary are split further.
    """
    offsets = lengths_to_offsets([r.size for r in ranges])
    mean_size = offsets[-1] / shards
    max_deviation = max([tolerance * mean_size, *(r.largest for r in ranges)])
    cross_shard = list(
        compress(ranges, offsets[:-1] // mean_size < (offsets[1:] - 1) // mean_size)
    )
    for candidates, limit in (
        (ranges, tolerance * mean_size),
        (cross_shard, tolerance**2 * mean_size),
    ):
        if oversized := [
            r for r in candidates if r.size > (limit if r.depth == 1 else max_deviation)
        ]:
            return oversized, limit / 2
    return [], 0.0


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column,
    tie_breaker: Column,
    size: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add each record's zero-based `shard` and its contiguous, zero-based `slot` in that shard.

    Records are sorted by the integer columns `key` and `tie_breaker`, nulls first. Each shard's
    total `size` deviates from the mean by at most `tolerance` times the mean or the size of the
    largest record, whichever is greater. Records with the same key share a shard unless their total
    size exceeds that bound. When per-key totals are small, shards are within `tolerance` squared.

    A size that is null or below 1 counts as 1. Duplicate rows each get a slot, and small or empty
    inputs leave shards empty. Existing `shard` and `slot` columns are replaced; all others are kept.
    The driver collects a sample of at most about `16 * shards / tolerance` keys.
    """
    if shards < 1 or not 0 < tolerance <= 1:
        raise ValueError("there must be a shard, and a tolerance above 0 and at most 1")
    keyed_df = records.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        coalesce(key.cast("long"), lit(_LOWEST)).alias("key"),
        coalesce(tie_breaker.cast("long"), lit(_LOWEST)).alias("member"),
        monotonically_increasing_id().alias("copy"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    materialized_df = materialize(keyed_df, "shard-records")
    boundaries = set()
    for seed in count():
        ranged_df = _with_range_id(materialized_df, boundaries)
        ranges = _collect_range_stats(ranged_df)
        oversized, target_size = _find_oversized_ranges(ranges, shards, tolerance)
        if not oversized:
            break
        boundaries |= _sample_range_boundaries(ranged_df, oversized, target_size, seed)

    range_ids, sizes, counts = (
        np.array([r[:3] for r in ranges], np.int64).reshape(-1, 3).T
    )
    shard_ids = ((np.cumsum(sizes) - sizes / 2) * shards / sizes.sum()).astype(np.int32)
    row_offsets = lengths_to_offsets(counts)[:-1]
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    layout = pa.table(
        {"range": range_ids, "shard": shard_ids, "first_slot": first_slot}
    )
    index_in_range = row_number().over(Window.partitionBy("range").orderBy(*_ORDER)) - 1
    return ranged_df.join(
        broadcast(records.sparkSession.createDataFrame(layout)), "range"
    ).select("row.*", "shard", (col("first_slot") + index_in_range).alias("slot"))


def text_size(text_col: str = "text") -> Column:
    """Return the text's byte length plus one for its separator. Null text counts as empty."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + 1


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Publish documents as `shard=N` partitions of similar byte size, co-locating identical texts."""
    sharded = assign_shards(
        documents, shards, xxhash64("text"), col("doc_id"), text_size()
    )
    with stage_next_version(documents.sparkSession, path) as staging_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_dir)
