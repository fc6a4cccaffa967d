"""Weighted PageRank implemented with iterative joins and aggregations.

Scores are written to the shared checkpoint directory every 12 iterations, which limits
recomputation after an executor failure. Edges of high-degree nodes are salted to mitigate skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, try_divide, when

from tillworks.operators.sizing import fits_broadcast
from tillworks.operators.skew import hot_keys, join_lookup, salted_join
from tillworks.session import derive_session
from tillworks.sources.tables import materialize

_MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 2_000_000
# A longer lineage takes longer to plan, and to recompute after an executor failure.
_STEPS_PER_CHECKPOINT = 12
# Extrapolation often saves a third of the iterations, but only plain power iteration is
# guaranteed to converge.
_MAX_EXTRAPOLATIONS = 6


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped `share` of each node's score that goes to `dst`.

    Every node also gets a self-loop with a share of 0, so nodes without incoming edges are kept.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = join_lookup(edges, out_weights, ["src"], "inner").select(
        col("src").alias("id"),
        "dst",
        (damping * col("weight") / col("total")).alias("share"),
    )
    nodes = edges.select(explode(array("src", "dst")).alias("id")).distinct()
    return transitions.union(nodes.select("id", col("id").alias("dst"), lit(0.0)))


def _create_iteration_session(spark: SparkSession, edge_count: int) -> SparkSession:
    """Create a session for a static, pre-sized plan, as all iterations shuffle the same volume."""
    cores = spark.sparkContext.defaultParallelism
    useful_parallelism = min(cores, edge_count // _MIN_EDGES_PER_TASK)
    num_partitions = max(useful_parallelism, 1 + edge_count // _MAX_EDGES_PER_TASK)
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
        # Inferred null filters would differ between iterations and prevent scan reuse.
        "spark.sql.constraintPropagation.enabled": False,
        # Omit stage ids from class names so generated code compiles once, not once per iteration.
        "spark.sql.codegen.useIdInClassName": False,
    }
    return derive_session(spark, settings)


def _relative_change(change_col: str) -> Column:
    """Return the change relative to the node's score, which converges to at least 1."""
    return col(change_col) / greatest("score", lit(1.0))


def _extrapolate(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Extrapolate scores from two iterates to minimize the residual (Anderson acceleration, 1965)."""
    joined = current.join(previous.toDF("id", "earlier_score", "earlier_change"), "id")
    residual = _relative_change("change")
    delta = _relative_change("earlier_change") - residual
    step_size = joined.agg(
        try_divide(F.sum(residual * delta), F.sum(delta * delta))
    ).first()[0]
    correction = (col("score") - col("earlier_score")) * (step_size or 0.0)
    return joined.select("id", (col("score") + correction).alias("score"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the `score` of each `id` from distinct (`src`, `dst`) edges with positive `weight`.

    Each iteration sets a node's score to 1 plus its incoming contributions. Dangling nodes need no
    special handling, as teleporting from them only rescales the result. Changes shrink by a factor
    of `damping` per iteration, and iteration stops once the remaining relative error of every
    score is within `tolerance`.
    """
    edge_count = edges.count()
    session = _create_iteration_session(edges.sparkSession, edge_count)
    transitions = materialize(
        _build_transitions(edges, damping), "transitions", session
    )
    can_broadcast = fits_broadcast(transitions)
    skewed_keys = None if can_broadcast else hot_keys(transitions, ["id"])

    is_placeholder = col("share") == 0
    new_score = 1 + F.sum(col("share") * col("score"))
    change = new_score - F.max(when(is_placeholder, col("score")))

    def run_iteration(scores: DataFrame, *extra_aggs: Column) -> DataFrame:
        lookup = scores if can_broadcast else scores.hint("shuffle_hash")
        joined = salted_join(transitions, lookup, ["id"], "inner", skewed_keys)
        return joined.groupBy(col("dst").alias("id")).agg(
            new_score.alias("score"), *extra_aggs
        )

    scores = transitions.filter(is_placeholder).select("id", lit(1.0).alias("score"))
    previous = None
    threshold = tolerance / 2
    error = 1.0 if edge_count else 0.0
    extrapolations_left = _MAX_EXTRAPOLATIONS
    while error > threshold:
        for _ in range(
            min(math.ceil(math.log(threshold / error, damping)), _STEPS_PER_CHECKPOINT)
            - 1
        ):
            scores = run_iteration(scores)
        scores = current = materialize(
            run_iteration(scores, change.alias("change")), "scores"
        )
        error = (
            current.agg(F.max(F.abs(_relative_change("change")))).first()[0]
            * damping
            / (1 - damping)
        )
        if previous is not None and error > threshold and extrapolations_left:
            scores, extrapolations_left = (
                _extrapolate(previous, current),
                extrapolations_left - 1,
            )
        previous = current
    total = scores.agg(F.sum("score")).scalar()
    ranks = scores.select("id", (col("score") / total).alias("score"))
    return materialize(ranks, "ranks", edges.sparkSession)
