"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tillworks.operators.sizing import fits_broadcast, get_shuffle_partitions
from tillworks.sources.tables import materialize

HOT_KEY_ROWS_SETTING = "spark.tillworks.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A key with less than this fraction of a task's rows cannot cause skew.
_HARMLESS_SHARE = 1 / 64
# Salt buckets are hashed to tasks, and several small buckets balance better than one large one.
_SALTS_PER_TASK = 4
# Maps and variants are not hashable, and floating-point sums may differ when recomputed.
_UNSTABLE_TYPES = r"\b(?:map|variant|float|double)\b"
# Maximum number of 64-bit words in a key bitmap, regardless of the number of keys.
_BITMAP_WORDS = 2**20


def materialize_summary(summary: DataFrame, label: str) -> DataFrame:
    """Materialize a summary, unless already broadcastable, so `join_lookup` sees its real size."""
    return summary if fits_broadcast(summary) else materialize(summary, label)


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows by `request_id`, starting with a map-side pass.

    Unlike `distinct`, this leaves the rows partitioned and sorted for a join on `request_id`.
    """
    return df.dropDuplicates(["request_id"])


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _select_hot_keys(counts: DataFrame, key_hash: Column) -> DataFrame | None:
    threshold = _get_hot_key_threshold(counts)
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    large_keys = counts.filter(col("count") > threshold).select(
        key_hash.alias("_hash"), "count"
    )
    if not (total_rows := large_keys.agg(F.sum("count")).first()[0]):
        return None
    num_salts = _SALTS_PER_TASK * least(
        lit(num_partitions), ceil(F.sum("count") / threshold)
    )
    hot_keys_df = large_keys.filter(
        col("count") > _HARMLESS_SHARE * total_rows / num_partitions
    )
    return materialize(
        hot_keys_df.groupBy("_hash").agg(num_salts.alias("_parts")), "hot-keys"
    )


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's `_hash` and salt bucket count (`_parts`), or None if there are none.

    A hot key has more than 1/64 of a task's rows, so there are at most 64 per task and the result
    is safe to broadcast.
    """
    counts = df.groupBy(xxhash64(*keys).alias("key")).count()
    large_keys = materialize(
        counts.filter(col("count") > _get_hot_key_threshold(df)), "large-keys"
    )
    return _select_hot_keys(large_keys, col("key"))


def _add_round_robin_salt(df: DataFrame) -> DataFrame:
    """Add `_salt` by assigning each partition's rows round-robin to `_parts` buckets.

    Unlike a row hash, this also distributes exact duplicates. Rows are sorted deterministically
    first, so a retried task assigns the same salts regardless of input order.
    """
    stable_cols = [
        name for name, dtype in df.dtypes if not re.search(_UNSTABLE_TYPES, dtype)
    ]
    row_index = monotonically_increasing_id() + spark_partition_id()
    sorted_df = df.sortWithinPartitions("_hash", xxhash64(*stable_cols))
    return sorted_df.withColumn("_salt", row_index % col("_parts"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Join with the hot keys of `df` salted and matching lookup rows replicated for each salt."""
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)

    def join_hot_keys(side_df: DataFrame, join_type: str) -> DataFrame:
        return side_df.withColumn("_hash", xxhash64(*keys)).join(
            broadcast(hot_keys_df), "_hash", join_type
        )

    non_skewed_df = join_hot_keys(df, "anti").withColumn("_salt", lit(0))
    salted_df = (
        _add_round_robin_salt(join_hot_keys(df, "inner"))
        .drop("_parts")
        .unionByName(non_skewed_df)
        .drop("_hash")
    )
    salts = explode(sequence(lit(0), coalesce("_parts", lit(1)) - 1))
    replicated_df = (
        join_hot_keys(lookup_df, "left")
        .withColumn("_salt", salts)
        .drop("_hash", "_parts")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large `df` to a lookup table with one row per key (inner, left, semi or anti).

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled with hot
    keys salted; detecting them takes an extra scan of the key columns of `df`. The join keys must
    have the same types on both sides.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(
        df, lookup_df, keys, how, None if df.isStreaming else hot_keys(df, keys)
    )


def join_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    min_rows: int = 1,
    few: bool = False,
) -> DataFrame:
    """Add each group's `count` and `aggregates` to its rows, dropping groups under `min_rows`.

    A window would put all rows of a key in one task; here the counts identify which keys to salt.
    Set `few` when few rows are expected to remain, to prefilter with a bitmap before the shuffle.
    """
    summary = df.groupBy(*keys).agg(count("*").alias("count"), *aggregates)
    summary = materialize(summary.filter(col("count") >= min_rows), "key-summary")
    if fits_broadcast(summary):
        return df.join(broadcast(summary), list(keys))
    if few:
        df, _ = split_by_bitmap(df, summary, keys)
    return salted_join(
        df, summary, keys, "inner", _select_hot_keys(summary, xxhash64(*keys))
    )


def split_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup_df` and rows whose key definitely is not.

    This helps when rows are wide and few match, as only the first set needs a shuffle. The bitmap
    of key hashes has a fixed size: at tens of millions of keys it saturates and prunes few rows.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    return df.join(bitmap, is_set, "semi"), df.join(bitmap, is_set, "anti")
