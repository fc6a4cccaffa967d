"""Product browsing analytics: popularity, order attribution and navigation PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillworks.functions.times import HOUR, seconds
from tillworks.functions.urls import SINGLE_ENDPOINT
from tillworks.operators import orders
from tillworks.operators.ordered import join_as_of, with_lags
from tillworks.operators.page_rank import page_rank
from tillworks.operators.security import get_client_addresses
from tillworks.operators.sessions import SESSION_GAP, filter_known_clients
from tillworks.operators.sizing import fits_broadcast
from tillworks.operators.skew import join_lookup, deduplicate_requests
from tillworks.sources.tables import materialize


def filter_product_lookups(requests: DataFrame) -> DataFrame:
    """Return requests for a single product id, whether or not the product exists."""
    return requests.filter(col("product_id").isNotNull()).drop("category")


def get_client_views(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated lookups of existing products by known clients."""
    product_ids = products.select(col("id").alias("product_id"))
    return join_lookup(
        filter_known_clients(filter_product_lookups(requests)),
        product_ids,
        ["product_id"],
        "semi",
    ).distinct()


def get_top_viewed_products(
    requests: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products in each category by distinct client count.

    Each task keeps only its local `top_n` rows per category before the ranking shuffle.
    """
    view_stats = (
        filter_product_lookups(requests)
        .select("request_id", col("product_id").alias("id"), "client_addr")
        .distinct()
        .groupBy("id")
        .agg(
            count_distinct("client_addr").alias("client_count"),
            count("*").alias("view_count"),
        )
    )
    rank_window = Window.partitionBy("category").orderBy(
        desc("client_count"), desc("view_count"), "id"
    )
    return (
        view_stats.join(products.filter(col("category").isNotNull()), "id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("category", "place", "id", "name", "client_count", "view_count")
    )


def find_hot_products(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the product ids that account for at least `min_share` of all lookups.

    A frequent-items sketch yields at most `2 / min_share` candidates, with no false negatives. A
    second scan counts only those candidates, so the long tail of ids is never shuffled.
    """
    product_ids = filter_product_lookups(requests).select("product_id")
    candidates = (
        product_ids.freqItems(["product_id"], min_share / 2)
        .toDF("ids")
        .select(explode("ids"))
    )
    candidate_lookup = candidates.select(
        col("col").alias("product_id"), col("col").alias("candidate")
    )
    counts = (
        product_ids.join(broadcast(candidate_lookup), "product_id", "left")
        .groupBy(col("candidate").alias("product_id"))
        .agg(count("*").alias("lookup_estimate"))
    )
    return counts.withColumn(
        "total_lookups", F.sum("lookup_estimate").over(Window.partitionBy())
    ).filter(
        col("product_id").isNotNull()
        & (col("lookup_estimate") / col("total_lookups") >= min_share)
    )


def attribute_orders(
    order_requests: DataFrame,
    gateway_requests: DataFrame,
    product_requests: DataFrame,
    products: DataFrame,
    lookback_seconds: int = HOUR,
) -> DataFrame:
    """Attribute each single order to its client's latest lookup in the preceding `lookback_seconds`."""
    single_orders = orders.filter_accepted(order_requests, SINGLE_ENDPOINT).select(
        "request_id", "ts", "product"
    )
    client_orders = deduplicate_requests(single_orders).join(
        get_client_addresses(gateway_requests), "request_id", "left"
    )
    views = (
        filter_known_clients(filter_product_lookups(product_requests))
        .groupBy("client_addr", "ts")
        .agg(
            F.max("request_id").alias("request_id"),
            max_by("product_id", "request_id").alias("product_id"),
        )
        .select(
            "client_addr", "ts", struct("ts", "request_id", "product_id").alias("view")
        )
    )
    is_recent = col("view.ts") >= col("ts") - seconds(lookback_seconds)
    attributed = (
        join_as_of(client_orders, views, ["client_addr"], view=F.max)
        .withColumn("view", when(is_recent, col("view")))
        .withColumn("id", col("view.product_id"))
    )
    product_names = products.select("id", "name")
    if not fits_broadcast(product_names):
        attributed = materialize(attributed, "attributed-orders")
    return join_lookup(attributed, product_names, ["id"]).select(
        "request_id",
        "client_addr",
        col("view.request_id").alias("view_request_id"),
        col("id").alias("viewed_product_id"),
        col("view.ts").alias("viewed_at"),
        coalesce(col("name") == col("product"), lit(False)).alias("bought_viewed"),
    )


def compute_browse_rank(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Compute PageRank over product-to-product transitions within client sessions."""
    views = get_client_views(requests, products)
    view = struct("ts", "product_id")
    transitions = with_lags(
        views, ["client_addr"], ["ts", "request_id"], view, previous=1
    ).filter(
        (col("product_id") != col("previous.product_id"))
        & (col("ts") <= col("previous.ts") + seconds(SESSION_GAP))
    )
    edges = transitions.groupBy(
        col("previous.product_id").alias("src"), col("product_id").alias("dst")
    ).agg(count("*").alias("weight"))
    return page_rank(materialize(edges, "browse-edges"))
