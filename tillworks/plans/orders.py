"""Queries that process raw order requests into receipts and ledger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_element_at

from tillworks.functions.money import item_count, items_total
from tillworks.functions.urls import BULK_ENDPOINT, LOGIN_ENDPOINT, SINGLE_ENDPOINT
from tillworks.jobs import orders as jobs
from tillworks.operators import browsing, catalog_changes, orders
from tillworks.operators.ledger import summarise_versioned_orders
from tillworks.operators.request_profile import profile_body_keys
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import append, load, get_table_path


def request_body_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order request body into typed columns and list its keys."""
    return orders.parse_bodies(load(spark, data_dir, "order_requests")).select(
        "request_id", "is_object", "body_keys", "user_name", "product", "price"
    )


def order_request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return the order service's status code and message."""
    return orders.validate_requests(load(spark, data_dir, "order_requests")).select(
        "request_id", "endpoint", "user_name", "status", "detail"
    )


def request_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in order and login bodies by type, with first- and last-seen times."""
    logins = load(spark, data_dir, "login_requests").withColumn(
        "endpoint", lit(LOGIN_ENDPOINT)
    )
    return profile_body_keys(
        load(spark, data_dir, "order_requests").unionByName(logins)
    )


def bulk_order_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a receipt covering the full catalog for each accepted bulk order request."""
    return orders.build_bulk_receipts(
        load(spark, data_dir, "order_requests"), load(spark, data_dir, "products")
    )


def bulk_receipts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each bulk order against the catalog as of the order time."""
    accepted = orders.filter_accepted(
        load(spark, data_dir, "order_requests"), BULK_ENDPOINT
    )
    return catalog_changes.totals_as_of(
        accepted.select("request_id", "ts").distinct(),
        load(spark, data_dir, "products"),
        load(spark, data_dir, "product_updates"),
    )


def single_order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each single order's submitted price with the catalog price as of the order time.

    The order service accepts the submitted price without validating it.
    """
    accepted = orders.filter_accepted(
        load(spark, data_dir, "order_requests"), SINGLE_ENDPOINT
    )
    return catalog_changes.check_prices(
        accepted.select("request_id", "ts", "product", "price").distinct(),
        load(spark, data_dir, "products"),
        load(spark, data_dir, "product_updates"),
    )


def bulk_order_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bulk order's ledger record as a dry run, summarising its products array."""
    records = orders.build_bulk_orders(
        load(spark, data_dir, "order_requests"), load(spark, data_dir, "bulk_catalog")
    )
    return records.select(
        "request_id",
        "user_name",
        item_count().alias("item_count"),
        items_total().alias("items_total"),
        "total_price",
        "ordered_at",
    )


def single_order_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each single order's ledger record as a dry run."""
    records = orders.build_single_orders(load(spark, data_dir, "order_requests"))
    return records.drop("products", "total_price")


def orders_attach_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand accepted bulk requests into order lines, one per product in the bulk catalog."""
    return orders.build_bulk_order_lines(
        load(spark, data_dir, "order_requests"), load(spark, data_dir, "bulk_catalog")
    )


def bulk_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all bulk order requests into a copy of the ledger and return its records."""
    scratch_dir = new_scratch_path(spark, "bulk-orders")
    append(load(spark, data_dir, "order_ledger"), f"{scratch_dir}/ledger")
    ledger = jobs.take_bulk_orders(
        spark,
        get_table_path(data_dir, "order_requests"),
        get_table_path(data_dir, "bulk_catalog"),
        f"{scratch_dir}/ledger",
        f"{scratch_dir}/quarantine",
    )
    return ledger.select(
        "request_id",
        "user_name",
        "product",
        "price",
        item_count().alias("item_count"),
        try_element_at("products.id", lit(1)).alias("first_item_id"),
        try_element_at("products.id", lit(-1)).alias("last_item_id"),
        "total_price",
        "ordered_at",
    )


def bulk_order_versioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bulk orders into a new ledger, embedding the catalog version as of each order time."""
    table_names = (
        "order_requests",
        "bulk_catalog",
        "bulk_catalog_versions",
        "bulk_catalog_items",
    )
    input_paths = [get_table_path(data_dir, name) for name in table_names]
    ledger_path = new_scratch_path(spark, "ledger")
    return summarise_versioned_orders(
        jobs.take_versioned_orders(spark, *input_paths, ledger_path)
    )


def single_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all single order requests into a new ledger and return its records."""
    scratch_dir = new_scratch_path(spark, "single-orders")
    ledger = jobs.take_single_orders(
        spark,
        get_table_path(data_dir, "order_requests"),
        f"{scratch_dir}/ledger",
        f"{scratch_dir}/quarantine",
    )
    return ledger.drop("products", "total_price")


def stock_oversell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products oversold by bulk orders, each with the first order that exceeded its stock."""
    return orders.find_oversold_products(
        load(spark, data_dir, "order_requests"), load(spark, data_dir, "products")
    )


def duplicate_order_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were probably duplicated by a retry and charged again."""
    return orders.find_retried_orders(load(spark, data_dir, "order_requests"))


def view_to_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each single order to its client's last product view in the preceding hour."""
    return browsing.attribute_orders(
        load(spark, data_dir, "order_requests"),
        load(spark, data_dir, "gateway_requests"),
        load(spark, data_dir, "product_requests"),
        load(spark, data_dir, "products"),
    )
