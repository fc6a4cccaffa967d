"""Queries on revenue, buyers and prices in the order ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import matching, product_sales, sales
from tillworks.sources.tables import load, read_table, get_table_path


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, buyers, revenue and rolling 7-day revenue by order type."""
    return sales.daily_revenue(load(spark, data_dir, "order_ledger"))


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each buyer's order history and rank buyers by total spend."""
    return sales.summarise_buyers(load(spark, data_dir, "order_ledger"))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by the week of the first order."""
    return sales.compute_cohort_retention(load(spark, data_dir, "order_ledger"))


def bulk_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bulk revenue by month, category and brand of the embedded products."""
    ledger = read_table(
        spark, get_table_path(data_dir, "order_ledger"), sales.ROLLUP_INPUT_SCHEMA
    )
    return sales.bulk_revenue_rollup(ledger)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and order type."""
    return sales.order_value_quantiles(load(spark, data_dir, "order_ledger"))


def embedded_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices embedded in bulk orders with current catalog prices."""
    return sales.compute_price_drift(
        load(spark, data_dir, "order_ledger"), load(spark, data_dir, "products")
    )


def embedded_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect products added, retired or repriced between the catalog snapshots in bulk orders."""
    return sales.detect_price_list_changes(load(spark, data_dir, "order_ledger"))


def single_order_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match free-text product names to the catalog and report orders below the catalog price."""
    return matching.match_single_orders(
        load(spark, data_dir, "order_ledger"), load(spark, data_dir, "products")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs ordered by at least three buyers, with confidence and lift."""
    return product_sales.find_frequent_product_pairs(
        load(spark, data_dir, "order_ledger"), load(spark, data_dir, "products")
    )
