"""Exact Jaccard self-join on word shingles, using T-occurrence search in a sharded inverted index.

1. Identical sets are deduplicated, and sets with too many unshared shingles are pruned.
2. A match requires an overlap of T, so it must share one of the set's *short lists*: all of its
   posting lists except the T - 1 longest. These determine which shard indexes the set and which
   shards it is routed to as a query.
3. Each shard is a bounded-size inverted index, searched with DivideSkip.

Connected components need only enough edges to connect them. Each shard is therefore first queried
with the *pivots* of its members, the most central sets on their short lists. This merges a large
cluster of near-duplicates in linear time. A second pass searches only the sets that share a short
list with another component, so no edge between two components is missed.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import from_lists
from tillworks.llm.divide_skip import ShardIndex
from tillworks.llm.shingles import find_candidate_sets, build_shingle_sets
from tillworks.operators.graphs import connected_components
from tillworks.operators.skew import (
    hot_keys,
    join_lookup,
    join_group_aggregates,
    salted_join,
    split_by_bitmap,
)
from tillworks.sources.tables import materialize

SHARD_POSTINGS = 100_000


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


class _ShardedIndex:
    """Sharded shingle sets and their short lists. Sets with the same `label` are connected."""

    def __init__(self, sets: DataFrame, threshold: Fraction, shard_postings: int):
        self.sets = sets
        self.threshold = threshold
        self.shard_postings = shard_postings
        self.short_lists = self._short_lists()
        self.members = self._deal_members()

    def _short_lists(self) -> DataFrame:
        """Return the postings of short lists with at least two sets, each with its list's `pivot`.

        `reach` is the maximum size of a matching set whose first shared shingle is this one.
        """
        numer, denom = self.threshold.as_integer_ratio()
        postings = self.sets.select(
            "digest", "size", explode("shingles").alias("shingle")
        )
        longest_first = Window.partitionBy("digest").orderBy(desc("count"), "shingle")
        max_match_size = floor(
            (col("rest") * (numer + denom) - col("size") * numer) / numer
        )
        short_postings = materialize(
            join_group_aggregates(postings, ["shingle"], min_rows=2)
            .withColumn("rest", row_number().over(longest_first).cast("long"))
            .filter(col("rest") * denom >= col("size") * numer)
            .select("shingle", "digest", "size", max_match_size.alias("reach")),
            "short-postings",
        )
        pivot = max_by("digest", struct(col("reach") / col("size"), "digest"))
        with_pivot = join_group_aggregates(
            short_postings, ["shingle"], pivot.alias("pivot"), min_rows=2
        )
        return materialize(with_pivot.drop("count"), "short-lists")

    def _deal_members(self) -> DataFrame:
        """Assign each set a `pivot` and `shard`, co-locating sets by pivot where they fit."""
        most_common_pivot = mode("pivot", deterministic=True).alias("pivot")
        members = self.short_lists.groupBy("digest", "size").agg(most_common_pivot)
        members = materialize(members, "followers")
        n_splits = ceil(F.sum("size") / self.shard_postings).alias("parts")
        n_shards = members.agg(n_splits).first()[0] or 1
        shard = pmod(xxhash64("pivot", pmod("digest", "parts")), lit(n_shards))
        with_splits = join_group_aggregates(members, ["pivot"], n_splits)
        columns = [
            "digest",
            "size",
            "pivot",
            shard.alias("shard"),
            col("digest").alias("label"),
        ]
        return materialize(with_splits.select(*columns), "shard-members")

    def pivot_links(self) -> DataFrame:
        """Find edges by querying each pivot against the shards of the sets assigned to it."""
        grouped = self.members.groupBy(col("pivot").alias("digest"), "shard")
        queries = grouped.agg(F.max("size").alias("size")).withColumn(
            "label", col("digest")
        )
        return self.search(self.members, queries)

    def open_links(self, members: DataFrame) -> DataFrame:
        """Find all edges between different labels. Only sets that share a short list can match.

        Edges are undirected, so the sets with a list's most common label need not issue queries.
        """
        postings = self.short_lists.join(
            members.select("digest", "shard", "label"), "digest"
        )
        mixed_lists = (
            postings.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "label")).alias("largest"),
                count("*").alias("labels"),
            )
            .filter(col("labels") > 1)
        )
        postings = materialize(
            join_lookup(postings, mixed_lists, ["shingle"], "inner"), "contested"
        )
        routes = postings.groupBy("shingle", "shard").agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
        )
        probes = postings.filter(col("label") != col("largest.label")).select(
            "shingle", "digest", "size", "reach", "label"
        )
        queries = (
            salted_join(
                probes, routes, ["shingle"], "inner", hot_keys(probes, ["shingle"])
            )
            .filter(
                (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))
            )
            .filter(~col("label").eqNullSafe(col("only_label")))
            .select("digest", "shard", "size", "label")
            .distinct()
        )
        return self.search(members.join(postings, "digest", "semi"), queries)

    def search(self, members: DataFrame, queries: DataFrame) -> DataFrame:
        """Run the queries and return the edges (`src`, `dst`) between different labels.

        Shards with many queries are replicated to bound both the index and query side of each task.
        """
        threshold = self.threshold
        queries = materialize(queries, "shard-queries")

        def search_shard(tile: pa.Table) -> pa.Table:
            is_query = tile["is_query"].to_numpy()
            build = tile.filter(~is_query).sort_by("size")
            probe = tile.filter(is_query)
            index = ShardIndex(*from_lists(build["shingles"]), threshold)
            labels, (shingles, offsets) = build["label"].to_numpy(), from_lists(
                probe["shingles"]
            )
            matches = [
                np.unique(labels[index.search(shingles[a:b])])
                for a, b in pairwise(offsets)
            ]
            src = np.repeat(
                probe["label"].to_numpy(), [len(neighbours) for neighbours in matches]
            )
            dst = np.concatenate([labels[:0], *matches])
            return pa.table({"src": src[src != dst], "dst": dst[src != dst]})

        def replicate(df: DataFrame, replica: Column, is_query: bool) -> DataFrame:
            return join_lookup(df, replica_counts, ["shard"], "inner").select(
                "digest",
                "label",
                "shard",
                replica.alias("copy"),
                lit(is_query).alias("is_query"),
            )

        n_replicas = ceil(F.sum("size") / self.shard_postings)
        replica_counts = queries.groupBy("shard").agg(n_replicas.alias("n"))
        index_rows = replicate(
            members, explode(sequence(lit(0), col("n") - 1)), is_query=False
        )
        query_rows = replicate(queries, pmod(xxhash64("digest"), "n"), is_query=True)
        tiles = materialize(index_rows.union(query_rows), "shard-tiles")
        sets, _ = split_by_bitmap(self.sets, tiles, ["digest"])
        shards = tiles.join(sets, "digest").groupBy("shard", "copy")
        return materialize(
            shards.applyInArrow(search_shard, "src long, dst long"), "links"
        )


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel `members` so that labels connected by `edges` are merged into one."""
    if edges.isEmpty():
        return members
    label_mapping = connected_components(edges).selectExpr(
        "node AS label", "label AS merged"
    )
    joined = join_lookup(members, label_mapping, ["label"])
    merged = joined.withColumn("label", coalesce("merged", "label")).drop("merged")
    return materialize(merged, "shard-members")


def _profile_and_index(
    documents: DataFrame, width: int, threshold: float, shard_postings: int
) -> tuple[DataFrame, _ShardedIndex]:
    exact_threshold = _to_fraction(threshold)
    texts = documents.select("doc_id", xxhash64("text").alias("version"), "text")
    profiles = materialize(
        build_shingle_sets(texts, width, with_shingles=False), "set-profiles"
    )
    sets = find_candidate_sets(documents, profiles, width, exact_threshold)
    return profiles, _ShardedIndex(sets, exact_threshold, shard_postings)


def jaccard_links(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_postings: int = SHARD_POSTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set (doc_id, digest) and all edges between sets, as digests `src` < `dst`.

    A cluster of n near-duplicates has about n * n / 2 edges; `jaccard_components` avoids
    enumerating them.
    """
    profiles, index = _profile_and_index(documents, width, threshold, shard_postings)
    edges = index.open_links(index.members)
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    membership = profiles.filter(col("size") > 0).select("doc_id", "digest")
    return membership, edges.select(*endpoints).distinct()


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `version` (the text hash) for each row.

    A document's shingles are the distinct `width`-word n-grams of its full, ASCII-lowercased text;
    a shorter text forms a single shingle. Two documents are connected when their Jaccard similarity
    is at least `threshold`, and each component's id is its smallest doc_id.

    Text that is null or has no words matches nothing. Every row gets a result, including
    duplicates. Rows with a null id are matched as usual but never supply a component id. Other
    columns are ignored, and empty input returns no rows.
    """
    profiles, index = _profile_and_index(documents, width, threshold, shard_postings)
    pivot_components = _merge_components(index.members, index.pivot_links())
    members = _merge_components(pivot_components, index.open_links(pivot_components))

    joined = join_lookup(profiles, members.select("digest", "label"), ["digest"])
    labelled = materialize(
        joined.withColumn("label", coalesce("label", "digest")), "set-labels"
    )
    component_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    return join_group_aggregates(
        labelled, ["label"], F.min("doc_id").alias("first_id")
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        "version",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each of the `jaccard_components`, with all its columns.

    Rows with the same doc_id and text are deduplicated. Rows with a null id are dropped if their
    component contains a non-null id, and kept otherwise.
    """
    keys = ["id_hash", "version"]
    id_hash = xxhash64("doc_id").alias("id_hash")
    duplicate_keys = materialize(
        jaccard_components(documents, width, threshold)
        .groupBy(id_hash, "version", expr("doc_id <=> component_id").alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays"),
        "near-copies",
    )
    keyed_rows = documents.select(id_hash, struct("*").alias("row"))
    candidates, unaffected = split_by_bitmap(keyed_rows, duplicate_keys, ["id_hash"])
    deduplicated = candidates.withColumn(
        "version", xxhash64("row.text")
    ).dropDuplicates(keys)
    retained = deduplicated.join(duplicate_keys.filter("NOT stays"), keys, "anti")
    return unaffected.select("row.*").union(retained.select("row.*"))
