"""Ridge regression matches the closed-form solution and collects little data to the driver."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from tests.support import create_df
from tillworks.models import ridge

EXAMPLES_SCHEMA = "features array<int>, label double"


def test_integer_packing_is_lossless():
    numbers = np.array([0, 1, -1, 255, -256, 2**53 + 1, 2**63 - 1, -(2**63)])
    assert (
        ridge._unpack_integers(ridge._pack_integers(numbers), len(numbers)).tolist()
        == numbers.tolist()
    )


def test_weights_solve_the_normal_equations(spark):
    rng = np.random.default_rng(0)
    feature_indices = np.array([0, 7, 65_535, 65_536, 199_999])
    feature_masks = rng.random((40, 5)) < 0.4
    labels = rng.normal(size=40)
    rows = [
        (feature_indices[mask].tolist(), label)
        for mask, label in zip(feature_masks, labels.tolist())
    ]
    mean, weights = ridge.fit_ridge(
        create_df(spark, rows, EXAMPLES_SCHEMA).coalesce(2), 200_000, 1.0
    )
    design = feature_masks.astype(float)
    expected = np.linalg.solve(
        design.T @ design + np.eye(5), design.T @ (labels - labels.mean())
    )
    assert mean == pytest.approx(labels.mean(), abs=1e-6)
    assert weights[feature_indices] == pytest.approx(expected, abs=1e-3)
    assert not np.delete(weights, feature_indices).any()


def test_each_iteration_collects_few_bytes_per_active_feature(spark, monkeypatch):
    row_count = 70_000
    iterations = 3
    result_sizes = []
    examples_df = spark.range(row_count, numPartitions=2).selectExpr(
        "array(int(id % 7), int(8 * id + 8)) AS features", "sin(id) + id % 7 AS label"
    )

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            result_sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            type(examples_df), name, track_result_size(getattr(type(examples_df), name))
        )
    _, weights = ridge.fit_ridge(
        examples_df, 8 * row_count + 8, 1.0, iterations, tolerance=0
    )
    assert np.count_nonzero(weights) == row_count + 7
    assert sum(result_sizes) < 5 * row_count * (iterations + 1)
