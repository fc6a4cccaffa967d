"""Connected components and shortest distances, computed with iterative joins and aggregations.

Adjacency lists are never collected and joins on hub nodes are salted. Each step's result is written
to the shared checkpoint directory, so losing an executor recomputes at most one step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillworks.operators.sizing import fits_broadcast
from tillworks.operators.skew import hot_keys, join_lookup, salted_join
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import materialize

# With Spark's default of 10,000 rows per Arrow batch, a task holds half a million edges at a time.
_BATCHES_PER_RUN = 50
# BFS has visited most of a graph after this many levels, leaving a long tail of small frontiers.
_LEVELS_PER_PRUNING = 8


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    joined = join_lookup(df, lookup, [column])
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each `node` with the lowest-hash node reachable within a bounded chunk of edges."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_RUN)):
            endpoints, hashes = (
                pa.concat_arrays([batch[i].flatten() for batch in chunk])
                for i in (0, 1)
            )
            # Index the nodes in hash order, so the lowest index in a component is its root.
            nodes = pc.unique(endpoints.take(pc.sort_indices(hashes)))
            pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(-1, 2)
            parent = np.arange(len(nodes))
            while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
                np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                pairs = parent[pairs]
            yield pa.record_batch({"node": nodes, "label": nodes.take(parent)})

    node_type = edges.schema["src"].dataType.simpleString()
    hashes = (xxhash64(lit(seed), column) for column in ("src", "dst"))
    return edges.select(array("src", "dst"), array(*hashes)).mapInArrow(
        label_partition, f"node {node_type}, label {node_type}"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the `src`-`dst` edge list with its component `label`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the nearby
    node with the lowest hash. Each iteration removes a constant fraction of the nodes, so even a
    long chain converges in a logarithmic number of iterations on progressively less data. Tasks
    compute local components before the shuffle, which eliminates most of those iterations.
    """
    label_history = []
    for seed in count():
        labels = materialize(
            _label_local_components(edges, seed)
            .groupBy("node")
            .agg(min_by("label", xxhash64(lit(seed), "label")).alias("label")),
            "merges",
        )
        label_history.append(labels)
        edges = materialize(
            _relabel(_relabel(edges, "src", labels), "dst", labels)
            .filter(col("src") != col("dst"))
            .select(
                least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
            )
            .distinct(),
            "contracted-edges",
        )
        if edges.isEmpty():
            break
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = materialize(_relabel(previous_labels, "label", labels), "components")
    return labels


def _find_hub_nodes(edges: DataFrame) -> dict[str, DataFrame | None]:
    """Map each endpoint column to its `hot_keys`, or to None if the edges can be broadcast."""
    can_broadcast = fits_broadcast(edges)
    return {
        column: None if can_broadcast else hot_keys(edges, [column])
        for column in ("member", "place")
    }


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search with no depth limit over distinct `member`-`place` edges.

    `sources` lists the starting places. Returns each reachable `member` with its distance in `hops`
    (1 if adjacent to a source) and its nearest `source`, choosing the lowest on ties. Visited edges
    are pruned periodically, so deep levels scan only the unexplored part of the graph.
    """
    spark = edges.sparkSession
    levels_path, hubs = new_scratch_path(spark, "levels"), _find_hub_nodes(edges)

    def expand_frontier(frontier: DataFrame, from_col: str, to_col: str) -> DataFrame:
        joined = salted_join(edges, frontier, [from_col], "inner", hubs[from_col])
        return joined.groupBy(to_col).agg(F.min("source").alias("source"))

    new_members = expand_frontier(
        sources.select("place", col("place").alias("source")), "place", "member"
    )
    reader = spark.read.schema(new_members.withColumn("hops", lit(0)).schema)
    recent_levels: list[DataFrame] = []
    for hops in count(1):
        new_members.write.parquet(f"{levels_path}/hops={hops}")
        level = reader.parquet(f"{levels_path}/hops={hops}")
        if level.isEmpty():
            return reader.parquet(levels_path)
        if hops % _LEVELS_PER_PRUNING == 0 and not fits_broadcast(edges):
            visited = (
                reader.parquet(levels_path).filter(col("hops") < hops).select("member")
            )
            unexplored_edges = salted_join(
                edges, visited, ["member"], "anti", hubs["member"]
            )
            edges = materialize(unexplored_edges, "unexplored-links")
            hubs = _find_hub_nodes(edges)
        places = expand_frontier(level, "member", "place")
        if not fits_broadcast(edges):
            # Materializing lets Spark detect a small frontier and avoid shuffling the edges.
            places = materialize(places, "frontier")
        # Edges are undirected, so an expansion can only revisit the current or previous level.
        recent_levels = [*recent_levels[-1:], level]
        recently_visited = reduce(DataFrame.union, recent_levels)
        new_members = expand_frontier(places, "place", "member").join(
            recently_visited, "member", "anti"
        )
