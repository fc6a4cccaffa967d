"""Fuzzy matching of free-text products in single orders (queries) to catalog names.

A single edit changes one segment of a name and leaves the rest intact. The remaining text and the
segment's position form a blocking key, so an equi-join finds the only names a query can match.

A hot blocking key would produce too many candidate pairs. However, two strings are one edit apart
if and only if deleting a character from one gives the other, or deleting the same position from
both makes them equal. Rows with hot keys are joined on these deletion variants instead, which takes
one row per character and no pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    regexp_replace,
    sequence,
    substring,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.money import is_bulk
from tillworks.operators.sizing import estimate_num_partitions
from tillworks.operators.skew import join_lookup
from tillworks.sources.tables import materialize

_TEXT = ["text_high", "text_low"]
_VARIANT = ["variant_high", "variant_low"]
_FRAME = ["rest", "start"]
# A name is shuffled once per segment, but shorter segments give more selective blocking keys.
_PIECES = 3
# Up to this block size, pairwise comparison is cheaper than generating and shuffling variants.
_TEXTS_PER_FRAME = 64


def _normalise(column: str) -> Column:
    return regexp_replace(lower(trim(column)), " {2,}", " ").alias("text")


def _digest(text: Column | str, names: list[str]) -> list[Column]:
    """Hash a string to 128 bits, so shuffle size does not grow quadratically with its length."""
    return [xxhash64(lit(seed), text).alias(name) for seed, name in enumerate(names)]


def _lowest_id_aggregates() -> list[Column]:
    return [
        F.min("id").alias("id"),
        min_by("catalog_price", "id").alias("catalog_price"),
    ]


def _split_into_segments(
    df: DataFrame, max_length_diff: int, *keep_cols: str
) -> DataFrame:
    """Return each segment (`piece`) with its `start`, the remaining text (`rest`) and `keep_cols`.

    Each string is split at the boundaries used for names up to `max_length_diff` characters longer
    or shorter, with the segment absorbing the difference in length.
    """
    segment_number = col("number")
    length_diff = col("extra")
    name_length = F.length("text") - length_diff
    start_offset, end_offset = (
        (n * name_length / _PIECES).cast("int")
        for n in (segment_number - 1, segment_number)
    )
    start = start_offset + 1
    width = end_offset - start_offset + length_diff
    return (
        df.withColumn(
            "extra", explode(sequence(lit(-max_length_diff), lit(max_length_diff)))
        )
        .withColumn("number", explode(sequence(lit(1), lit(_PIECES))))
        .filter(width >= 0)
        .select(
            start.alias("start"),
            overlay("text", lit(""), start, width).alias("rest"),
            substring("text", start, width).alias("piece"),
            *keep_cols,
        )
    )


def _reconstruct_text(piece: str) -> Column:
    """Rebuild the original string by inserting the segment back into `rest`."""
    return overlay("rest", piece, "start", 0)


def _generate_deletion_variants(
    segments: DataFrame, num_partitions: int, *keep_cols: str
) -> DataFrame:
    """Hash each original string (`cut` 0) and each single-character deletion its `segments` span.

    Variants are generated in `num_partitions` partitions, then repartitioned by hash into the same
    number. Each row also includes the original string's hash and `keep_cols`.
    """
    end = col("start") + F.length("piece") - 1
    is_original = col("cut") == 0
    deletion_variant = overlay("text", lit(""), col("cut"), 1)
    return (
        segments.select(
            _reconstruct_text("piece").alias("text"),
            "start",
            end.alias("end"),
            *keep_cols,
        )
        .repartition(num_partitions, "text")
        .groupBy("text", *keep_cols)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("*", *_digest("text", _TEXT))
        .withColumn("cut", explode(sequence(lit(0), col("end"))))
        .filter(is_original | (col("cut") >= col("start")))
        .withColumn(
            "variant", when(is_original, col("text")).otherwise(deletion_variant)
        )
        .select(*_digest("variant", _VARIANT), "cut", *_TEXT, *keep_cols)
        .repartition(num_partitions, *_VARIANT)
    )


def _match_deletion_variants(
    query_segments: DataFrame, name_segments: DataFrame, num_partitions: int
) -> DataFrame:
    """Handle the hot blocking keys of `_find_one_edit_matches` by joining on deletion variants."""
    probes = _generate_deletion_variants(query_segments, num_partitions)
    # Spark's size estimates miss the fan-out from strings to variants; the hints prevent a broadcast.
    # A semi join would be pushed below the hashing and shuffle the full name with every variant.
    probe_keys = probes.select(*_VARIANT).distinct().hint("shuffle_hash")
    # Only the lowest id per variant can be selected, so a probe joins to one row per position,
    # regardless of how many names are similar.
    variant_index = (
        _generate_deletion_variants(
            name_segments, num_partitions, "id", "catalog_price"
        )
        .join(probe_keys, _VARIANT)
        .groupBy(*_VARIANT, col("cut").alias("name_cut"))
        .agg(*_lowest_id_aggregates())
        .hint("shuffle_hash")
    )
    is_one_edit = (col("cut") == col("name_cut")) | (least("cut", "name_cut") == 0)
    return (
        probes.join(variant_index, _VARIANT)
        .filter(is_one_edit)
        .select(*_TEXT, "id", "catalog_price")
    )


def _find_one_edit_matches(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Return query hash, id and catalog_price of one-edit matches, including the lowest id."""
    length = F.length("text")
    length_aggs = zeroifnull(F.sum(length + 1)), zeroifnull(F.max(length))
    variant_counts, max_lengths = zip(
        *(df.agg(*length_aggs).first() for df in (queries, names))
    )
    num_partitions = estimate_num_partitions(names.sparkSession, sum(variant_counts))
    within_length_limit = length <= min(max_lengths) + 1
    query_segments = _split_into_segments(
        queries.filter(within_length_limit).repartition(num_partitions, "text"), 1
    )
    name_segments = _split_into_segments(
        names.filter(within_length_limit), 0, "id", "catalog_price"
    )

    hot_key_counts = (
        query_segments.groupBy(*_FRAME).count().filter(col("count") > _TEXTS_PER_FRAME)
    )
    hot_keys = materialize(hot_key_counts.select(*_FRAME), "crowded-frames")
    non_hot_segments = join_lookup(
        query_segments, hot_keys, _FRAME, "anti"
    ).withColumnRenamed("piece", "typed")
    # Each hot key looks up its candidate names with a single probe row, in which `typed` is null.
    probes = non_hot_segments.unionByName(hot_keys, allowMissingColumns=True)
    is_hot_key = col("typed").isNull()
    is_one_edit = levenshtein("piece", "typed", threshold=1) == 1
    # A sort-merge join lets Spark split partitions skewed by many names, and broadcasts neither side.
    candidates = name_segments.join(probes.hint("merge"), _FRAME)
    filtered_candidates = materialize(
        candidates.filter(is_hot_key | is_one_edit), "shared-frames"
    )

    pairwise_matches = filtered_candidates.filter(~is_hot_key).select(
        *_digest(_reconstruct_text("typed"), _TEXT), "id", "catalog_price"
    )
    hot_segments = join_lookup(query_segments, hot_keys, _FRAME, "semi")
    return pairwise_matches.union(
        _match_deletion_variants(
            hot_segments, filtered_candidates.filter(is_hot_key), num_partitions
        )
    )


def _find_closest_products(ordered_products: DataFrame, names: DataFrame) -> DataFrame:
    """Return id, catalog_price and edits of each query's best match within edit distance 1.

    `names` must be unique on `text`. Matches are ranked by edit distance, then by lowest id.
    """
    exact_matches = names.select(*_digest("text", _TEXT), "id", "catalog_price")
    queries = ordered_products.select("text").distinct()
    # The join key is also the deduplication key, so both operations share one shuffle.
    unmatched_queries = materialize(
        queries.join(names, "text", "anti"), "inexact-texts"
    )
    fuzzy_matches = (
        _find_one_edit_matches(unmatched_queries, names)
        .groupBy(*_TEXT)
        .agg(*_lowest_id_aggregates())
    )
    return exact_matches.withColumn("edits", lit(0)).union(
        fuzzy_matches.withColumn("edits", lit(1))
    )


def match_single_orders(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Match each product string in single orders to the catalog and count its underpaid orders."""
    order_counts = materialize(
        ledger.filter(~is_bulk() & col("product").isNotNull())
        .groupBy("product", "price")
        .agg(count("*").alias("orders"))
        .select("*", _normalise("product")),
        "ordered-texts",
    ).select("*", *_digest("text", _TEXT))
    catalog_names = materialize(
        products.withColumnRenamed("price", "catalog_price")
        .groupBy(_normalise("name"))
        .agg(*_lowest_id_aggregates()),
        "catalog-names",
    )
    has_text = col("text") != ""
    matches = _find_closest_products(
        order_counts.filter(has_text), catalog_names.filter(has_text)
    )
    underpaid_count = when(
        col("price") < col("catalog_price"), col("orders")
    ).otherwise(0)
    return (
        join_lookup(order_counts.drop("text"), matches, _TEXT)
        .groupBy("product")
        .agg(
            F.sum("orders").alias("order_count"),
            F.max("id").alias("product_id"),
            F.max("edits").alias("edits"),
            F.max("catalog_price").alias("catalog_price"),
            F.sum(underpaid_count).alias("underpaid_count"),
        )
    )
