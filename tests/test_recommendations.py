"""Recommendations match brute-force scoring without materializing the candidate set."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.support import create_df, collect_rows
from tillworks.models import recommendations
from tillworks.operators.skew import HOT_KEY_ROWS_SETTING
from tillworks.sources.tables import materialize


def brute_force_recommendations(histories, product_groups):
    """Yield each client's top ten unseen products with their scores."""
    viewer_counts = Counter(id for ids in histories.values() for id in ids)
    group_totals = Counter()
    for id, viewer_count in viewer_counts.items():
        group_totals[product_groups[id]] += viewer_count
    for client, ids in histories.items():
        group_counts = Counter(product_groups[id] for id in ids)
        group_shares = Counter(
            {group: (count - 0.75) / len(ids) for group, count in group_counts.items()}
        )
        backoff_weight = (1 - group_shares.total()) / viewer_counts.total()
        scores = {
            id: round(
                viewer_counts[id]
                * (group_shares[group] / (group_totals[group] + 20) + backoff_weight),
                12,
            )
            for id, group in product_groups.items()
            if id not in ids
        }
        for rank, id in enumerate(
            sorted(scores, key=lambda id: (-scores[id], id))[:10], 1
        ):
            yield (client, rank, id), scores[id]


def test_recommendations_match_brute_force_with_bounded_intermediate_tables(
    spark, monkeypatch, as_on_a_cluster, configure
):
    configure({HOT_KEY_ROWS_SETTING: 50})
    rng, materialized = random.Random(3), []
    histories = {f"client {n}": {0, *rng.sample(range(150), 4)} for n in range(100)}
    histories |= {
        "crawler": set(range(145)),
        "proxy": {id for id in range(160) if id % 9},
    }

    def materialize_and_record(df, label):
        materialized.append((label, materialize(df, label)))
        return materialized[-1][1]

    monkeypatch.setattr(recommendations, "materialize", materialize_and_record)
    views = [(client, id) for client, ids in histories.items() for id in ids]
    ranked_df = recommendations.recommend(
        create_df(spark, views, "client_addr string, product_id bigint")
    )
    product_groups = dict(
        collect_rows(dict(materialized)["product-groups"].select("product_id", "group"))
    )
    expected = pytest.approx(
        dict(brute_force_recommendations(histories, product_groups)), abs=1e-11
    )
    assert {row[:3]: row[3] for row in collect_rows(ranked_df)} == expected
    assert max(df.count() for _, df in materialized) <= 2 * len(views)
