"""Product recommendations based on groups of co-viewed products.

Groups are computed from all views. A client's score for a product is the product's audience
(distinct viewers) times the client's affinity for its group and for the overall catalog. Products
within a group rank the same for every client, so the exact top unseen products can be found without
a client-product cross join or a self-join of each client's views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    inline,
    lit,
    log1p,
    nullifzero,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.times import day_of
from tillworks.operators.ordered import with_position
from tillworks.operators.skew import hot_keys, join_group_aggregates, salted_join
from tillworks.sources.tables import materialize

_SIDES = ("client_addr", "product_id")
# Round sums before comparing them, so floating-point summation order cannot affect tie-breaking.
_DIGITS = 12
# A single viewed product may be in a group by chance, so most of its weight goes to the catalog.
_CHANCE_DISCOUNT = 0.75
# Extra entries per ranking page beyond the requested count, so most clients need only one page.
_SPARE_PLACES = 30
# A ranking's id (`chart`) is its first position. The catalog ranking sorts before all group rankings.
_CATALOG_CHART = 1

_HotKeys = dict[str, DataFrame | None]


def _find_hot_keys_by_side(interactions: DataFrame) -> _HotKeys:
    return {side: hot_keys(interactions, [side]) for side in _SIDES}


def _join_side_table(
    df: DataFrame, side_table: DataFrame, side: str, skewed_keys: _HotKeys
) -> DataFrame:
    """Join a client or product table. Both grow with view volume, so neither is broadcast."""
    return salted_join(df, side_table.hint("merge"), [side], "inner", skewed_keys[side])


def _sum_group_weights(
    edges: DataFrame, labels: DataFrame, node_col: str, skewed_keys: _HotKeys
) -> DataFrame:
    """Sum edge `weight` per node and group, keeping the node's total weight as `own`."""
    group_weights = (
        _join_side_table(edges, labels, labels.columns[0], skewed_keys)
        .groupBy(node_col, "group")
        .agg(F.sum("weight").alias("weight"), F.max(f"{node_col}_weight").alias("own"))
    )
    return materialize(group_weights, "group-votes")


def _assign_best_group(
    group_weights: DataFrame, node_col: str, null_model_scale: float
) -> DataFrame:
    """Assign each node to the group with the highest modularity gain (actual minus expected weight)."""
    modularity_gain = F.round(
        col("weight") - null_model_scale * col("own") * col("volume"), _DIGITS
    )
    return (
        join_group_aggregates(group_weights, ["group"], F.sum("weight").alias("volume"))
        .groupBy(node_col)
        .agg(F.max(struct(modularity_gain, "group"))["group"].alias("group"))
    )


def _with_side_totals(df: DataFrame, value: str, skewed_keys: _HotKeys) -> DataFrame:
    """Add the per-client and per-product sums of column `value` as `<side>_<value>`."""
    joined = df
    for side in _SIDES:
        totals = df.groupBy(side).agg(F.sum(value).alias(f"{side}_{value}"))
        joined = _join_side_table(joined, totals, side, skewed_keys)
    return materialize(joined, f"view-{value}")


def product_groups(
    interactions: DataFrame,
    iterations: int,
    resolution: float,
    shrinkage: float,
    skewed_keys: _HotKeys | None = None,
) -> DataFrame:
    """Assign each `product_id` a `group` using label propagation (Barber and Clark, 2009).

    Client and product labels are updated alternately from their neighbours. Edges of high-degree
    nodes are down-weighted, so proxies and bestsellers do not merge everything into one group.
    Hot keys are detected for both columns unless `skewed_keys` is provided.
    """
    skewed_keys = skewed_keys or _find_hot_keys_by_side(interactions)
    with_degrees = _with_side_totals(
        interactions.withColumn("links", lit(1)), "links", skewed_keys
    )
    client_degree, product_degree = (
        col(f"{side}_links") + shrinkage for side in _SIDES
    )
    weight = col("views") / log1p(client_degree) / sqrt(product_degree)
    weighted = with_degrees.select(*_SIDES, weight.alias("weight"))
    edges = _with_side_totals(weighted, "weight", skewed_keys)
    null_model_scale = resolution / (edges.agg(F.sum("weight")).first()[0] or 1.0)
    # Each product starts in its own group, so the edges are the initial client-to-group weights.
    initial_weights = edges.withColumns(
        {"group": col("product_id"), "own": col("client_addr_weight")}
    )
    groups = initial_weights.select("product_id", "group").distinct()
    for iteration in range(iterations):
        group_weights = (
            _sum_group_weights(edges, groups, "client_addr", skewed_keys)
            if iteration
            else initial_weights
        )
        client_groups = _assign_best_group(
            group_weights, "client_addr", null_model_scale
        )
        groups = _assign_best_group(
            _sum_group_weights(edges, client_groups, "product_id", skewed_keys),
            "product_id",
            null_model_scale,
        )
    return groups


def _build_popularity_rankings(products: DataFrame, shrinkage: float) -> DataFrame:
    """Rank products by audience, both within their group and across the catalog.

    `chart` identifies the ranking and `rank` is zero-based. Group rankings also include `size`,
    the group's total audience plus `shrinkage`.
    """
    exploded = products.withColumn("group", explode(array("group", lit(None))))
    ranked = with_position(exploded, "group", desc("audience"), "product_id")
    in_group = col("group").isNotNull()
    group_size = (F.sum("audience") + shrinkage).alias("size")
    group_rankings = join_group_aggregates(
        ranked.filter(in_group), ["group"], F.min("position").alias("chart"), group_size
    )
    catalog_ranking = ranked.filter(~in_group).withColumn("chart", lit(_CATALOG_CHART))
    rank = (col("position") - col("chart")).alias("rank")
    rankings = group_rankings.unionByName(catalog_ranking, allowMissingColumns=True)
    return materialize(
        rankings.select("chart", rank, "product_id", "audience", "size"), "charts"
    )


def _page_number(count: int) -> Column:
    return floor(col("rank") / (count + _SPARE_PLACES))


def _find_candidate_pages(
    ranked_views: DataFrame, count: int, skewed_keys: _HotKeys
) -> DataFrame:
    """Find the pages of each ranking that contain a client's top `count` unseen products.

    A page is a candidate if it is the first or follows one with fewer than `count` unseen products.
    Each row holds the ranks viewed on that page (`seen`) and the client's weights for the group
    (`share`) and for the overall catalog (`rest`).
    """
    page = col("page")
    product_page = _page_number(count)
    # Pages beyond this bound are preceded by at least `count` unseen products.
    is_near_top = page * (count + _SPARE_PLACES) < col("client_products") + count
    pages = materialize(
        ranked_views.withColumn(
            "page", explode(array(lit(0), nullifzero(product_page), product_page + 1))
        )
        .filter(is_near_top)
        .groupBy("client_addr", "chart", "page")
        .agg(
            collect_list(when(product_page == page, col("rank"))).alias("seen"),
            count_if(product_page == page - 1).alias("seen_before"),
            ((F.count("*") - _CHANCE_DISCOUNT) / F.max("client_products")).alias(
                "share"
            ),
        )
        .filter((page == 0) | (col("seen_before") > _SPARE_PLACES))
        .drop("seen_before"),
        "seen-pages",
    )
    # Only the first page's count includes all of the client's viewed products in a ranking.
    group_shares = pages.filter((page == 0) & (col("chart") != _CATALOG_CHART)).drop(
        "page", "seen"
    )
    catalog_shares = group_shares.groupBy("client_addr").agg(
        (1 - F.sum("share")).alias("rest")
    )
    candidates = _join_side_table(
        pages.drop("share"), catalog_shares, "client_addr", skewed_keys
    )
    return materialize(
        candidates.join(group_shares.hint("merge"), ["client_addr", "chart"], "left"),
        "pages",
    )


def _select_top_unseen(pages: DataFrame, rankings: DataFrame, count: int) -> DataFrame:
    """Explode each candidate page into the top `count` products that its client has not viewed."""
    join_keys = ["chart", "page"]
    entry = struct("rank", "product_id", "audience")
    page_entries = rankings.groupBy("chart", _page_number(count).alias("page")).agg(
        F.max("size").alias("size"), sort_array(collect_list(entry)).alias("entries")
    )
    unseen = F.filter(
        "entries", lambda product: ~array_contains("seen", product["rank"])
    )
    joined = salted_join(
        pages,
        page_entries.hint("merge"),
        join_keys,
        "inner",
        hot_keys(pages, join_keys),
    )
    return joined.select("*", inline(F.slice(unseen, 1, count))).drop("entries", "seen")


def recommend(
    views: DataFrame,
    count: int = 10,
    iterations: int = 2,
    resolution: float = 1.0,
    shrinkage: float = 20.0,
) -> DataFrame:
    """Return each client's top `count` unseen products among those viewed by other clients.

    A higher `resolution` produces smaller groups. `shrinkage` is added to the view counts used as
    denominators, which limits the influence of small samples.
    """
    interactions = materialize(
        views.groupBy(*_SIDES).agg(F.count("*").alias("views")), "viewed"
    )
    skewed_keys = _find_hot_keys_by_side(interactions)
    audiences = interactions.groupBy("product_id").agg(F.count("*").alias("audience"))
    groups = product_groups(
        interactions, iterations, resolution, shrinkage, skewed_keys
    )
    products = materialize(
        audiences.join(groups.hint("merge"), "product_id"), "product-groups"
    )
    rankings = _build_popularity_rankings(products, shrinkage)

    clients = interactions.groupBy("client_addr").agg(
        F.count("*").alias("client_products")
    )
    ranked_views = _join_side_table(
        _join_side_table(interactions, clients, "client_addr", skewed_keys),
        rankings,
        "product_id",
        skewed_keys,
    )
    interaction_count = max(interactions.dropna(subset="client_addr").count(), 1)
    affinity = zeroifnull(col("share") / col("size")) + col("rest") / interaction_count
    rank_window = Window.partitionBy("client_addr").orderBy(desc("score"), "product_id")
    return (
        _select_top_unseen(
            _find_candidate_pages(ranked_views, count, skewed_keys), rankings, count
        )
        .select(*_SIDES, F.round(col("audience") * affinity, _DIGITS).alias("score"))
        # A product can appear in both its group ranking and the catalog ranking. The row from the
        # group ranking has the full score.
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2 * count)
        .groupBy(*_SIDES)
        .agg(F.max("score").alias("score"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("client_addr", "place", "product_id", "score")
    )


def exclude_last_days(requests: DataFrame, days: int) -> DataFrame:
    """Drop requests from the last `days` calendar days of the data."""
    if not days:
        return requests
    last_day = requests.agg(day_of(F.max("ts"))).first()[0]
    return requests.filter(datediff(lit(last_day).cast("date"), day_of("ts")) >= days)
