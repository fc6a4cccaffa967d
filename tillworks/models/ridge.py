"""Ridge regression on binary features, solved with the preconditioned conjugate gradient method.

Each iteration is one pass over the examples. Tasks sum integers, so the weights are bitwise
identical regardless of partitioning, which Spark's built-in iterative solver does not guarantee.
Per iteration, the driver collects one packed sum per active feature, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor

# Scale factor for converting values to fixed-point integers before summing.
_FIXED_POINT_SCALE = 2**20
# Number of features aggregated and compressed together.
_FEATURES_PER_BLOCK = 2**16


def _pack_integers(values: np.ndarray) -> bytes:
    """Losslessly compress integers to little more than their significant bits.

    Zigzag encoding moves the sign to the lowest bit, and byte shuffling groups bytes of equal
    significance, which turns the high-order bytes into long runs of zeros.
    """
    zigzag = (values << 1 ^ values >> 63).astype("<i8")
    return pa.compress(
        zigzag.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _unpack_integers(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * count, "zstd"), np.uint8
    ).reshape(8, count)
    zigzag = np.frombuffer(byte_planes.T.tobytes(), "<u8")
    return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)


def _sum_by_feature(df: DataFrame, num_features: int) -> np.ndarray:
    """Sum each value column by `feature`, returning an array with one row per value column."""
    value_cols = df.columns[1:]

    def sum_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(value_cols), _FEATURES_PER_BLOCK), np.int64)
        for batch in batches:
            offsets = batch["feature"].to_numpy() % _FEATURES_PER_BLOCK
            for row, name in zip(sums, value_cols):
                np.add.at(row, offsets, batch[name].to_numpy())
        yield pa.record_batch(
            {"block": [key[0].as_py()], "sums": [_pack_integers(sums.ravel())]}
        )

    blocks = df.withColumn("block", floor(col("feature") / _FEATURES_PER_BLOCK))
    packed = blocks.groupBy("block").applyInArrow(sum_block, "block long, sums binary")
    totals = np.zeros(
        (len(value_cols), -(-num_features // _FEATURES_PER_BLOCK), _FEATURES_PER_BLOCK)
    )
    for block, sums in packed.collect():
        totals[:, block] = _unpack_integers(
            sums, len(value_cols) * _FEATURES_PER_BLOCK
        ).reshape(len(value_cols), -1)
    return totals.reshape(len(value_cols), -1)[:, :num_features]


def _gram_product(
    examples: DataFrame, vector: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Compute `X.T @ X @ vector` for the feature matrix X and an integer-valued `vector`.

    Only values for the features in `active_mask` are transferred. They stay in feature order, so
    their original indices do not need to be sent.
    """
    packed_mask = np.packbits(active_mask)
    active_values = vector[active_mask].astype(np.int32)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index_map = np.cumsum(np.unpackbits(packed_mask), dtype=np.int32) - 1
        sums = np.zeros(len(active_values), np.int64)
        for (feature_lists,) in (batch.columns for batch in batches):
            feature_indices = index_map[feature_lists.flatten().to_numpy()]
            row_indices = feature_lists.value_parent_indices().to_numpy()
            dot_products = np.zeros(len(feature_lists), np.int64)
            np.add.at(
                dot_products,
                row_indices,
                active_values[feature_indices].astype(np.int64),
            )
            np.add.at(sums, feature_indices, dot_products[row_indices])
        yield pa.record_batch(
            {"feature": np.flatnonzero(sums), "amount": sums[sums != 0]}
        )

    partial_sums = examples.select("features").mapInArrow(
        multiply_partition, "feature long, amount long"
    )
    result = np.zeros(len(vector))
    result[active_mask] = _sum_by_feature(partial_sums, len(active_values))[0]
    return result


def fit_ridge(
    examples: DataFrame,
    num_features: int,
    l2_penalty: float,
    max_iter: int = 30,
    tolerance: float = 1e-3,
) -> tuple[float, np.ndarray]:
    """Fit a ridge regression and return the intercept (the mean `label`) and the feature weights.

    `features` holds indices below `num_features`. The solver stops after `max_iter` iterations, or
    once the gradient norm falls to `tolerance` times its initial value.
    """
    scaled_label = F.round(col("label") * _FIXED_POINT_SCALE).cast("bigint")
    total, count = examples.agg(F.sum(scaled_label), F.count("*")).first()
    mean = total / count / _FIXED_POINT_SCALE
    entries = examples.select(
        explode("features").alias("feature"), scaled_label.alias("label")
    )
    feature_stats = entries.groupBy("feature").agg(F.count("*"), F.sum("label"))
    counts, label_sums = _sum_by_feature(
        feature_stats.toDF("feature", "examples", "label"), num_features
    )

    weights = np.zeros(num_features)
    residual = label_sums / _FIXED_POINT_SCALE - mean * counts
    direction = residual / (counts + l2_penalty)
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(max_iter):
        if sq_norm <= tolerance**2 * initial_sq_norm:
            break
        scale = np.abs(direction).max() / _FIXED_POINT_SCALE
        quantized_direction = np.rint(direction / scale)
        hessian_product = (
            _gram_product(examples, quantized_direction, counts > 0)
            + l2_penalty * quantized_direction
        )
        step_size = (
            residual @ quantized_direction / (quantized_direction @ hessian_product)
        )
        weights += step_size * quantized_direction
        residual -= step_size * hessian_product
        preconditioned_residual = residual / (counts + l2_penalty)
        prev_sq_norm = sq_norm
        sq_norm = residual @ preconditioned_residual
        direction = (
            preconditioned_residual
            + sq_norm / prev_sq_norm * scale * quantized_direction
        )
    return mean, weights
