"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Spark range-partitions the vectors by their key on each curve and assigns sequential positions. A
query is compared with the vectors in a window around its position on every curve. The top matches
are merged and ranked by exact cosine similarity (Liao, Lopez and Leutenegger, 2001).

The required window size depends on the data, so it is estimated by running a brute-force search for
a bounded sample and choosing the smallest window that reaches the target recall. More curves allow
smaller windows, but each curve shuffles all vectors once. The search therefore starts with a few
curves and doubles the count only while the comparisons saved outweigh the extra shuffle cost.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    lit,
    percentile,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.arrays import from_lists, concat_ranges, run_offsets
from tillworks.llm.hilbert import Curves
from tillworks.operators.ordered import with_position
from tillworks.operators.skew import join_lookup
from tillworks.sources.tables import materialize

_MATCHES = "query long, point long, first_id long, score double"
_MIN_WINDOW = 16
_MIN_BLOCK, _MAX_BLOCK = 64, 4096
_SCORES_AT_ONCE = 2**21
# Approximate cost of shuffling one vector, measured in matrix-product comparisons.
_COMPARISONS_PER_SHUFFLE = 256
# Floating-point tolerance, well above the error between a matrix product and the exact cosine.
_ROUNDING = 1e-12

_log = logging.getLogger(__name__)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _group_by_dimension(
    points: pa.Table | pa.RecordBatch,
) -> dict[int, pa.Table | pa.RecordBatch]:
    dims = points["length"].to_numpy()
    return {dim: points.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _normalize_vectors(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize embeddings of the same dimension, avoiding overflow."""
    vectors = (
        from_lists(points["embedding"])[0].astype(np.float64).reshape(len(points), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _best_matches(
    queries: pa.Table, points: pa.Table | pa.RecordBatch, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `count` nearest `points` per query, with scores that are stable across blocks."""
    query_vecs = _normalize_vectors(queries)
    point_vecs = _normalize_vectors(points)
    point_keys = points["point"].to_numpy()
    first_ids = points["first_id"].to_numpy()
    batch_size = 1 + _SCORES_AT_ONCE // len(points)
    count = min(count, len(points))
    for offset in range(0, len(queries), batch_size):
        approx_scores = query_vecs[offset : offset + batch_size] @ point_vecs.T
        cutoff = np.partition(approx_scores, -count, axis=1)[:, [-count]] - _ROUNDING
        query_idx, point_idx = np.nonzero(approx_scores >= cutoff)
        chunks = np.array_split(
            np.arange(len(query_idx)), 1 + len(query_idx) // _MAX_BLOCK
        )
        products = (
            query_vecs[offset + query_idx[chunk]] * point_vecs[point_idx[chunk]]
            for chunk in chunks
        )
        scores = np.concatenate([product.sum(axis=1) for product in products])
        order = np.lexsort((first_ids[point_idx], -scores, query_idx))
        starts = run_offsets(query_idx)[:-1]
        top_k = order[concat_ranges(starts, np.full(len(starts), count))]
        yield pa.record_batch(
            {
                "query": queries["point"].to_numpy()[offset + query_idx[top_k]],
                "point": point_keys[point_idx[top_k]],
                "first_id": first_ids[point_idx[top_k]],
                "score": scores[top_k],
            }
        )


def _top_k_matches(matches_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` distinct matches per query, pruning within tasks before the shuffle."""
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), "first_id", "point"
    )
    ranked_df = matches_df.withColumn("place", dense_rank().over(rank_window))
    return ranked_df.filter(col("place") <= count).drop("place").distinct()


def _compute_curve_positions(points_df: DataFrame, curves: Curves) -> DataFrame:
    """Return each `point` with its `positions`, one per curve."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in (
            group for batch in batches for group in _group_by_dimension(batch).values()
        ):
            for curve_idx, keys in enumerate(curves.keys(_normalize_vectors(group))):
                columns = {
                    "curve": np.full(len(group), curve_idx, np.int32),
                    "key": keys,
                }
                yield pa.record_batch(
                    {"length": group["length"], **columns, "point": group["point"]}
                )

    keyed_df = points_df.mapInArrow(
        compute_curve_keys, "length int, curve int, key long, point long"
    )
    numbered_df = with_position(materialize(keyed_df, "curve-keys"), *keyed_df.columns)
    positions = sort_array(collect_list("position")).alias("positions")
    return materialize(numbered_df.groupBy("point").agg(positions), "curve-positions")


def _find_exact_neighbours(
    points_df: DataFrame, sample: pa.Table, count: int
) -> DataFrame:
    """Find the `count` nearest points per sampled query by brute force, then drop self-matches."""
    queries_by_dim = _group_by_dimension(sample)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, group in _group_by_dimension(batch).items():
                if dim in queries_by_dim:
                    yield from _best_matches(queries_by_dim[dim], group, count)

    ground_truth_df = _top_k_matches(
        points_df.mapInArrow(search_batches, _MATCHES), count
    )
    pairs_df = ground_truth_df.filter(col("query") != col("point")).select(
        "query", "point"
    )
    return materialize(pairs_df, "true-neighbours")


def _estimate_window(
    positions_df: DataFrame, pairs_df: DataFrame, recall: float
) -> int:
    """Return the window radius that covers a `recall` fraction of pairs on at least one curve."""
    neighbours_df = positions_df.join(broadcast(pairs_df), "point")
    queries_df = positions_df.select(
        col("point").alias("query"), col("positions").alias("own")
    )
    distance = array_min(zip_with("own", "positions", lambda a, b: F.abs(a - b)))
    radius_df = queries_df.join(broadcast(neighbours_df), "query").agg(
        ceil(percentile(distance, recall))
    )
    return radius_df.first()[0] or 0


class _CurveOrderings(NamedTuple):
    """The `positions`, required `window` and per-vector `cost` for a given number of `curves`."""

    curves: int
    positions: DataFrame
    window: int
    cost: float


def _tune_curve_orderings(
    points_df: DataFrame,
    pairs_df: DataFrame,
    curves: Curves,
    min_curves: int,
    recall: float,
) -> _CurveOrderings:
    """Double the number of curves while the combined shuffle and comparison cost decreases."""
    query_fraction = points_df.agg(avg(col("is_asked").cast("int"))).first()[0] or 0

    def evaluate_curves(count: int) -> _CurveOrderings:
        positions_df = _compute_curve_positions(points_df, replace(curves, count=count))
        window = _estimate_window(positions_df, pairs_df, recall)
        _log.info(
            "%d curves reach a recall of %g with a window of %d", count, recall, window
        )
        cost = count * (_COMPARISONS_PER_SHUFFLE + 2 * window * query_fraction)
        return _CurveOrderings(count, positions_df, window, cost)

    best = evaluate_curves(min(min_curves, curves.count))
    while best.curves < (next_count := min(2 * best.curves, curves.count)):
        can_improve = next_count * _COMPARISONS_PER_SHUFFLE < best.cost
        if (
            not can_improve
            or (candidate := evaluate_curves(next_count)).cost >= best.cost
        ):
            break
        best = candidate
    return best


def _search_windows(index: DataFrame, window: int, count: int) -> DataFrame:
    """Search the curves by block, replicating each query to every block its windows overlap."""
    block_size = min(max(window // 2, _MIN_BLOCK), _MAX_BLOCK)

    def get_block_id(offset: int) -> Column:
        return floor((col("position") + offset) / block_size)

    def search_block(block: pa.Table) -> pa.Table:
        queries = block.filter(block["is_asked"])
        points = block.filter(block["is_home"])
        matches = (
            _best_matches(queries, points, count)
            if len(queries) and len(points)
            else ()
        )
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        schema = pa.schema(zip(["query", "point", "first_id", "score"], types))
        return pa.Table.from_batches(matches, schema)

    query_blocks = when(
        col("is_asked"), sequence(get_block_id(-window), get_block_id(window))
    )
    return (
        index.select("*", posexplode("positions").alias("curve", "position"))
        .withColumn("block", explode(coalesce(query_blocks, array(get_block_id(0)))))
        .withColumn("is_home", col("block") == get_block_id(0))
        .drop("positions", "position")
        .groupBy("length", "curve", "block")
        .applyInArrow(search_block, _MATCHES)
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    curves: Curves = Curves(),
    recall: float = 0.97,
    sample_size: int = 400,
    window: int | None = None,
    min_curves: int = 4,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each row that satisfies `is_query`.

    `vectors` must have vec_id and embedding columns. Returns query_id, a one-based rank, vec_id and
    the cosine similarity as `score`. Ties go to the smaller vec_id, and self-matches are excluded.
    If `window` is given, it is used on all `curves`. Otherwise it is tuned to reach `recall` on
    `sample_size` vectors, starting with `min_curves` curves and adding more while the cost drops.
    Only the sample is collected to the driver; all rows are indexed.

    Identical vectors are deduplicated before indexing and searching. Rows are skipped if the id is
    null, or if the vector is null, all zeros or has a null or non-finite component. Only vectors of
    the same dimension are compared. Rows with the same id count as one, using their highest score.
    Other columns are ignored. Empty input produces empty output.
    """
    if min(k, curves.count, min_curves) < 1:
        raise ValueError("there must be a neighbour to find and a curve to search")
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & _is_valid_vector(col("embedding"))
    ).select(
        col("vec_id").cast("long"),
        "embedding",
        xxhash64("embedding").alias("point"),
        coalesce(is_query, lit(False)).alias("is_asked"),
    )
    points_df = valid_df.groupBy("point", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.max("is_asked").alias("is_asked")
    )
    points_df = materialize(points_df.withColumn("length", size("embedding")), "points")
    sample = points_df.orderBy(desc("is_asked"), "point").limit(sample_size).toArrow()
    centroids = {
        dim: _normalize_vectors(group).mean(axis=0)
        for dim, group in _group_by_dimension(sample).items()
    }
    curves = replace(curves, centres=centroids)

    # Each query also matches its own vector, so keep k + 1 matches throughout.
    if window is None:
        pairs_df = _find_exact_neighbours(points_df, sample, k + 1)
        _, positions_df, window, _ = _tune_curve_orderings(
            points_df, pairs_df, curves, min_curves, recall
        )
    else:
        positions_df = _compute_curve_positions(points_df, curves)
    index_df = points_df.join(positions_df, "point")
    matches_df = _top_k_matches(
        _search_windows(index_df, max(window, k, _MIN_WINDOW), k + 1), k + 1
    )

    members_df = materialize(valid_df.drop("embedding").distinct(), "point-members")
    id_rank = dense_rank().over(Window.partitionBy("point").orderBy("vec_id"))
    lowest_ids_df = (
        members_df.withColumn("place", id_rank)
        .filter(col("place") <= k + 1)
        .groupBy("point")
        .agg(collect_set("vec_id").alias("ids"))
    )
    neighbours_df = (
        join_lookup(
            materialize(matches_df, "point-matches"), lowest_ids_df, ["point"], "inner"
        )
        .select(col("query").alias("point"), explode("ids").alias("vec_id"), "score")
        .groupBy("point")
        .agg(collect_list(struct("vec_id", "score")).alias("found"))
    )
    queries_df = members_df.filter("is_asked").select(
        "point", col("vec_id").alias("query_id")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        join_lookup(queries_df, neighbours_df, ["point"], "inner")
        .select("query_id", inline("found"))
        .filter(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
