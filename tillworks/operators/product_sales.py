"""Product sales: order lines matched to products, monthly totals and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    stack,
    when,
    zeroifnull,
)

from tillworks.functions.money import is_bulk, money_sum
from tillworks.functions.times import month_of
from tillworks.operators.matching import match_single_orders
from tillworks.operators.sizing import get_shuffle_partitions, estimate_num_partitions
from tillworks.operators.skew import join_lookup, materialize_summary
from tillworks.schemas import REVENUE_TYPE
from tillworks.sources.tables import materialize

_PAIR = ["product_id", "other_id"]
_PAIRS_PER_PART = 1_000_000


def _build_single_order_lines(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Return single orders with the `product_id` matching their free text, or null if unmatched."""
    matches = (
        match_single_orders(ledger, products).select("product", "product_id").dropna()
    )
    orders = ledger.filter(~is_bulk()).select(
        "user_name", "ordered_at", "product", "price"
    )
    return join_lookup(orders, materialize(matches, "matched-texts"), ["product"]).drop(
        "product"
    )


def build_order_lines(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Build one line per single order and per bulk order item, at the price recorded on the order."""
    bulk = (
        ledger.select("user_name", "ordered_at", explode("products").alias("item"))
        .filter(col("item").isNotNull())
        .selectExpr(
            "user_name", "ordered_at", "'bulk' kind", "item.id product_id", "item.price"
        )
    )
    return bulk.unionByName(
        _build_single_order_lines(ledger, products).withColumn("kind", lit("single"))
    )


def monthly_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, buyers and revenue per month and product, including null keys.

    `lines` is the output of `build_order_lines`. Bulk lines take only a few bytes each on disk, so
    one input split can hold more buyer-product pairs than a task can deduplicate in memory. The
    lines are therefore counted and repartitioned first; materialize them if they are expensive to
    read twice.
    """
    keys = ["order_month", "product_id"]
    num_partitions = estimate_num_partitions(lines.sparkSession, lines.count())
    lines_with_month = lines.withColumn("order_month", month_of("ordered_at"))
    repartitioned = lines_with_month.repartition(num_partitions, *keys, "user_name")
    totals = repartitioned.groupBy(*keys).agg(
        count_if(col("kind") == "single").alias("single_units"),
        count_if(col("kind") == "bulk").alias("bulk_units"),
        count_distinct("user_name").alias("buyer_count"),
        money_sum("price", REVENUE_TYPE).alias("revenue"),
    )
    categories = products.select(col("id").alias("product_id"), "category")
    enriched = join_lookup(
        materialize_summary(totals, "monthly-sales"), categories, ["product_id"]
    )
    return enriched.select("order_month", "product_id", "category", *totals.columns[2:])


def _shared_baskets(entries: DataFrame) -> DataFrame:
    """Count the `baskets` in `entries` that contain each product pair, lower id first.

    Large baskets are salted so that no task generates much more than a million pairs per basket.
    """
    num_salts = ceil(count("*") * count("*") / _PAIRS_PER_PART).alias("parts")
    entries = join_lookup(
        entries, entries.groupBy("user_name").agg(num_salts), ["user_name"], "inner"
    )
    join_keys = ["user_name", "part"]
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    salted = entries.selectExpr(
        "user_name", "pmod(xxhash64(product_id), parts) part", "product_id"
    )
    replicated = entries.selectExpr(
        "user_name", "explode(sequence(0L, parts - 1)) part", "product_id other_id"
    )
    return (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated, join_keys)
        .filter(col("product_id") < col("other_id"))
        .groupBy(*_PAIR)
        .agg(count("*").alias("baskets"))
    )


def find_frequent_product_pairs(
    ledger: DataFrame, products: DataFrame, min_buyers: int = 3
) -> DataFrame:
    """Return ordered product pairs in at least `min_buyers` baskets, with confidence and lift.

    A basket is the set of matched products in one non-null buyer's single orders. A frequent pair
    must co-occur at least once outside the `min_buyers - 1` largest baskets of either product.
    Those baskets are therefore excluded from candidate generation and used only to count support,
    which avoids a quadratic blowup when a buyer, such as an automated feed, orders every product.
    """
    baskets = (
        _build_single_order_lines(ledger, products)
        .select("user_name", "product_id")
        .dropna()
        .distinct()
    )
    baskets = materialize(baskets, "baskets")
    basket_sizes = materialize(baskets.groupBy("user_name").count(), "basket-sizes")
    size_window = Window.partitionBy("product_id").orderBy(desc("count"), "user_name")
    excluded_buyers = (
        join_lookup(baskets, basket_sizes, ["user_name"], "inner")
        .withColumn("place", row_number().over(size_window))
        .filter(col("place") < min_buyers)
        .groupBy("product_id")
        .agg(collect_list("user_name").alias("spared"))
    )
    frequent_items = materialize(
        baskets.groupBy("product_id")
        .agg(count("*").alias("product_buyers"))
        .filter(col("product_buyers") >= min_buyers)
        .join(excluded_buyers, "product_id", "left")
        .withColumn("spared", coalesce("spared", array())),
        "frequent-products",
    )
    is_excluded = array_contains("spared", col("user_name"))
    entries = join_lookup(baskets, frequent_items, ["product_id"], "inner")
    entries = entries.filter(~is_excluded).select(*baskets.columns)

    pairs = materialize(
        _shared_baskets(materialize(entries, "basket-entries")), "product-pairs"
    )
    other_items = frequent_items.toDF("other_id", "other_buyers", "other_spared")
    pairs = join_lookup(
        join_lookup(pairs, frequent_items, ["product_id"]), other_items, ["other_id"]
    )
    # A basket always contains the product it was excluded for, so only look up the other one.
    lookup_id = when(is_excluded, col("other_id")).otherwise(col("product_id"))
    excluded_support = (
        pairs.withColumn("user_name", explode(array_union("spared", "other_spared")))
        .select(*_PAIR, "user_name", lookup_id.alias("wanted_id"))
        .join(baskets.toDF("user_name", "wanted_id"), ["user_name", "wanted_id"])
        .groupBy(*_PAIR)
        .agg(count("*").alias("more"))
    )

    pair_cols = [
        "product_id",
        "other_id",
        "pair_buyers",
        "product_buyers",
        "other_buyers",
    ]
    swapped_cols = [
        "other_id",
        "product_id",
        "pair_buyers",
        "other_buyers",
        "product_buyers",
    ]
    lift_denominator = col("product_buyers").cast("double") * col("other_buyers")
    return (
        pairs.join(excluded_support, _PAIR, "left")
        .withColumn("pair_buyers", col("baskets") + zeroifnull("more"))
        .filter(col("pair_buyers") >= min_buyers)
        .select(stack(lit(2), *pair_cols, *swapped_cols).alias(*pair_cols))
        .withColumn("confidence", col("pair_buyers") / col("product_buyers"))
        .withColumn(
            "lift", col("pair_buyers") * float(basket_sizes.count()) / lift_denominator
        )
    )
