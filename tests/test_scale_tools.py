"""Check blockwise windows, salted joins and graph algorithms against naive implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
)

from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    collect_with_shuffle_loss,
    collect_rows,
)
from tillworks.functions.counting import distinct_ids, id_range
from tillworks.operators import graphs, ordered, skew
from tillworks.operators.page_rank import page_rank
from tillworks.operators.sizing import fits_broadcast
from tillworks.sources.tables import materialize


def per_key_window():
    return Window.partitionBy("key").orderBy("step")


def count_rows_per_task(df):
    """Count rows per task, collecting all columns so the optimizer cannot prune any step."""
    return Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    ).values()


@pytest.fixture
def sequences(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "cold", None]),
            step,
            rng.choice([None, 1, 2, -3]),
        )
        for step in rng.sample(range(-300, 700), 500)
    ]
    return create_df(
        spark, [*rows, ("hot", None, 9)], "key string, step int, value bigint"
    )


@pytest.fixture(params=[1, 9, 60, 5000])
def any_block_size(request, monkeypatch):
    monkeypatch.setattr(ordered, "_block_size", lambda df: request.param)


def test_lags_cross_block_boundaries(sequences, any_block_size):
    lags = {"back": 1, "far_back": 3, "ahead": -2}
    assert_same_rows(
        ordered.with_lags(sequences, ["key"], ["step"], "value", **lags).drop(
            "position"
        ),
        sequences.select(
            "*", *(F.lag("value", lag).over(per_key_window()) for lag in lags.values())
        ),
    )


def test_running_aggregates_cross_block_boundaries(sequences, any_block_size):
    df = sequences.withColumn("latest", when(col("value") < 0, col("step")))
    preceding_window = per_key_window().rowsBetween(Window.unboundedPreceding, -1)
    position = coalesce("step", lit(-301))
    assert_same_rows(
        ordered.aggregate_preceding(df, ["key"], position, value=F.sum, latest=F.max),
        df.select(
            "key",
            "step",
            F.sum("value").over(preceding_window),
            F.max("latest").over(preceding_window),
        ),
    )


def test_positions_are_consecutive_across_partitions(spark, as_on_a_cluster):
    numbered_df = ordered.with_position(spark.range(1000), desc("id"))
    assert_same_rows(numbered_df, [(id, 1000 - id) for id in range(1000)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookups_equal_plain_joins(spark, sequences, how, as_on_a_cluster):
    lookup_df = create_df(
        spark, [("hot", 1), ("unused", 2), (None, 3)], "key string, found int"
    )
    assert_same_rows(
        skew.join_lookup(sequences, lookup_df, ["key"], how),
        sequences.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("few", [False, True])
def test_joined_group_aggregates_match_window_aggregates(
    sequences, as_on_a_cluster, few
):
    key_window = Window.partitionBy("key")
    expected_df = sequences.select(
        "*", count("*").over(key_window).alias("n"), F.max("step").over(key_window)
    )
    joined_df = skew.join_group_aggregates(
        sequences, ["key"], F.max("step").alias("m"), min_rows=200, few=few
    )
    assert_same_rows(joined_df, expected_df.filter("n >= 200"))


@pytest.mark.parametrize(
    ("words", "spared"), [(1, 0), (2**20, 888)], ids=["full", "sparse"]
)
def test_bitmap_filter_excludes_only_unmatched_rows(spark, monkeypatch, words, spared):
    monkeypatch.setattr(skew, "_BITMAP_WORDS", words)
    df = spark.range(-500, 500)
    candidates_df, unmatched_df = skew.split_by_bitmap(
        df, spark.range(-9000, 9000, 9), ["id"]
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        unmatched_df.count() >= spared and unmatched_df.filter("id % 9 = 0").isEmpty()
    )


def test_hot_key_is_distributed_across_partitions(spark, as_on_a_cluster, configure):
    configure({"spark.sql.shuffle.partitions": 32})
    df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    joined_df = skew.join_lookup(df, spark.range(32_000), ["id"], "inner")
    partition_sizes = count_rows_per_task(joined_df)
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 8


def test_duplicate_rows_from_one_input_partition_are_distributed(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    df = spark.range(0, 32_000, numPartitions=2).selectExpr(
        "if(id < 16000, 0, id) AS id"
    )
    partition_sizes = count_rows_per_task(
        skew.join_lookup(df, spark.range(32_000), ["id"], "inner")
    )
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 8


def test_partition_assignment_is_independent_of_input_order(spark, as_on_a_cluster):
    def get_partition_assignments(number_expr: str):
        numbers_df = spark.range(0, 1_000, numPartitions=1).selectExpr(
            f"{number_expr} AS n"
        )
        df = numbers_df.selectExpr(
            "n % 2 AS id", "n DIV 4 AS value", "map(n, n) AS extra"
        )
        joined_df = skew.join_lookup(df, spark.range(2), ["id"], "inner")
        return joined_df.select("id", "value", spark_partition_id())

    assert len(count_rows_per_task(get_partition_assignments("id"))) > 1
    assert_same_rows(
        get_partition_assignments("id"), get_partition_assignments("id * 7 % 1000")
    )


def test_windows_distribute_hot_key_with_identical_timestamps(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    df = spark.range(32_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "0 AS ts", "id")
    lagged_df = ordered.with_lags(df, ["key"], ["ts", "id"], "id", back=1)
    assert max(count_rows_per_task(lagged_df)) < 32_000 / 8
    assert (
        max(
            count_rows_per_task(
                ordered.aggregate_preceding(lagged_df, ["key"], "position", id=F.sum)
            )
        )
        < 32_000 / 8
    )


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sequences, as_on_a_cluster
):
    lookup_df = create_df(spark, [("hot", 1)], "key string, found int")
    joined_df = skew.join_lookup(sequences.repartition(3), lookup_df, ["key"])
    assert_same_rows(
        collect_with_shuffle_loss(joined_df), sequences.join(lookup_df, "key", "left")
    )
    lagged_df = ordered.with_lags(sequences, ["key"], ["step"], "value", back=1).drop(
        "position"
    )
    assert_same_rows(
        collect_with_shuffle_loss(lagged_df),
        sequences.select("*", F.lag("value").over(per_key_window())),
    )


def test_salt_count_is_proportional_to_key_row_count(spark, configure):
    configure({skew.HOT_KEY_ROWS_SETTING: 100, "spark.sql.shuffle.partitions": 50})
    df = spark.range(3_000).selectExpr("if(id < 2000, 0, if(id < 2200, 1, id)) AS id")
    min_salts, max_salts = sorted(
        num_salts for _, num_salts in collect_rows(skew.hot_keys(df, ["id"]))
    )
    assert max_salts == 10 * min_salts


def test_all_hot_keys_are_salted_regardless_of_key_count(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    df = spark.range(1_500 * 40).selectExpr("id DIV 40 AS id")
    joined_df = skew.join_lookup(df, spark.range(1_500), ["id"], "inner")
    partition_assignments = set(
        collect_rows(joined_df.select("id", spark_partition_id()))
    )
    tasks_per_key = Counter(id for id, _ in partition_assignments)
    assert len(tasks_per_key) == 1_500 and min(tasks_per_key.values()) > 8


def test_broadcast_check_uses_decoded_size_of_repeated_arrays(spark, configure):
    arrays_df = spark.range(300).selectExpr(
        "id", "array_repeat(repeat('x', 100), 100) AS items"
    )
    materialized_df = materialize(arrays_df, "lists")
    configure({"spark.sql.autoBroadcastJoinThreshold": 2**20})
    assert fits_broadcast(materialized_df.select("id")) and not fits_broadcast(
        materialized_df
    )


def test_forward_fill_deduplicates_and_propagates_latest_value(spark, any_block_size):
    rows = [
        ("a", 1, 1),
        ("a", 2, None),
        ("a", 70, 70),
        ("a", 71, None),
        ("b", 71, None),
    ]
    df = create_df(spark, rows * 3, "key string, step int, seen int")
    assert_same_rows(
        ordered.forward_fill(df, ["key"], "step", "seen"),
        [("a", 1, None), ("a", 2, 1), ("a", 70, 1), ("a", 71, 70), ("b", 71, None)],
    )


def test_computes_min_active_value_across_overlapping_intervals(spark, as_on_a_cluster):
    rng = random.Random(3)
    intervals = [
        (
            rng.choice("aaab"),
            rng.randrange(99),
            start,
            start + rng.choice([1, 2, 9, 70]),
        )
        for start in rng.choices(range(600), k=150)
    ]
    expected = {
        (
            key,
            ts,
            min(
                (v for k, v, start, end in intervals if k == key and start <= ts < end),
                default=None,
            ),
        )
        for key, _, *boundaries in intervals
        for ts in boundaries
    }
    df = create_df(spark, intervals, "key string, value int, since int, until int")
    assert_same_rows(ordered.compute_min_active_value(df, ["key"]), expected)


def test_distinct_id_count_is_exact_across_ranges_and_signs(spark):
    ids = [*range(-130, 130), 2**63 - 1, -(2**63), 2**40, 2**40 + 64]
    df = create_df(spark, zip(ids + ids[::3]), "id bigint")
    range_counts_df = df.groupBy(id_range("id")).agg(distinct_ids("id").alias("ids"))
    assert collect_rows(range_counts_df.agg(F.sum("ids"), count("*"))) == [
        (len(ids), 10)
    ]


def test_connected_components_of_long_chains_stars_and_isolated_nodes(spark):
    node_ids = random.Random(2).sample(range(10_000), 700)
    chain = node_ids[:400]
    star = node_ids[400:699]
    isolated = node_ids[699]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        (isolated, isolated),
    ]
    labels_df = graphs.connected_components(
        create_df(spark, edges, "src bigint, dst bigint")
    )
    components = defaultdict(list)
    for node, label in sorted(collect_rows(labels_df)):
        components[label].append(node)
    assert sorted(components.values()) == sorted(
        [sorted(chain), sorted(star), [isolated]]
    )


def test_bfs_traverses_chain_and_breaks_ties_by_source(spark):
    edges = [
        (f"user {n}", f"place {n + offset:02d}") for n in range(13) for offset in (0, 1)
    ]
    nearest_df = graphs.find_nearest_sources(
        create_df(
            spark, [*edges, ("apart", "elsewhere")], "member string, place string"
        ),
        create_df(spark, [("place 13",), ("place 00",), ("unused",)], "place string"),
    )
    assert_same_rows(
        nearest_df.select("member", "hops", "source"),
        [
            (f"user {n}", *min((n + 1, "place 00"), (13 - n, "place 13")))
            for n in range(13)
        ],
    )


def test_bfs_preserves_distances_when_pruning_visited_edges(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(graphs, "_LEVELS_PER_PRUNING", 2)
    ring_edges = [(n, (n + offset) % 9) for n in range(9) for offset in (0, 1)]
    hub_edges = [(n, 2) for n in range(100, 120)]
    nearest_df = graphs.find_nearest_sources(
        create_df(spark, ring_edges + hub_edges, "member bigint, place bigint"),
        create_df(spark, [(0,)], "place bigint"),
    )
    assert_same_rows(
        nearest_df.select("member", "hops"),
        [(n, min(n + 1, 9 - n)) for n in range(9)] + [(n, 3) for n, _ in hub_edges],
    )


@pytest.mark.parametrize(
    "weights",
    [
        {(1, 2): 1},
        {(1, 2): 1, (2, 1): 5},
        {
            **{(n, (n + 1) % 30): 1 for n in range(30)},
            **{(n, 0): n for n in range(30, 90)},
        },
        {**{(0, n): n for n in range(1, 50)}, **{(n, 0): 1 for n in range(1, 25)}},
    ],
    ids=["dead end", "pair", "long cycle with a funnel", "hub"],
)
def test_page_rank_converges_to_power_iteration_result(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        create_df(spark, rows, "src bigint, dst bigint, weight bigint")
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        brute_force.page_rank(weights), rel=1e-6
    )
