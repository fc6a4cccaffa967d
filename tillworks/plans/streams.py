"""Queries that run a stream over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.ledger import summarise_versioned_orders
from tillworks.operators.sales import compute_imported_revenue
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.schemas import (
    LEDGER_SCHEMA,
    LEDGER_FILES_SCHEMA,
    LEDGER_WITH_LINEAGE_SCHEMA,
)
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import read_or_empty, stream_table, get_table_path
from tillworks.streaming import catalog, gateway, orders


def _run_bulk_order_stream(
    spark: SparkSession, data_dir: str, follow_catalog: bool
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "bulk-order-stream")
    orders.stream_bulk_orders(
        spark,
        get_table_path(data_dir, "order_requests"),
        get_table_path(data_dir, "bulk_catalog"),
        f"{scratch_dir}/ledger",
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/progress",
        follow_catalog,
    ).awaitTermination()
    return summarise_versioned_orders(
        read_or_empty(spark, f"{scratch_dir}/ledger", LEDGER_WITH_LINEAGE_SCHEMA)
    )


def bulk_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, price and append streamed bulk orders, and return the resulting ledger."""
    return _run_bulk_order_stream(spark, data_dir, follow_catalog=False).drop(
        "catalog_version"
    )


def bulk_order_live_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bulk orders, tagging each with the catalog version current at processing time."""
    return _run_bulk_order_stream(spark, data_dir, follow_catalog=True)


def single_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and append streamed single orders, and return the resulting ledger."""
    scratch_dir = new_scratch_path(spark, "single-order-stream")
    orders.stream_single_orders(
        spark,
        get_table_path(data_dir, "order_requests"),
        f"{scratch_dir}/ledger",
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    return read_or_empty(spark, f"{scratch_dir}/ledger", LEDGER_SCHEMA).drop(
        "products", "total_price"
    )


def order_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each buyer's order count and spend from streamed requests."""
    scratch_dir = new_scratch_path(spark, "spend-stream")
    orders.stream_buyer_spend(
        spark,
        get_table_path(data_dir, "order_requests"),
        get_table_path(data_dir, "bulk_catalog"),
        f"{scratch_dir}/buyers",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    return orders.get_buyer_spend_table(f"{scratch_dir}/buyers").read(spark)


def ledger_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON files into a ledger and return daily file counts, order counts and revenue."""
    scratch_dir = new_scratch_path(spark, "file-stream")
    files = stream_table(
        spark, get_table_path(data_dir, "ledger_files"), LEDGER_FILES_SCHEMA
    )
    orders.ingest_files(
        files,
        f"{scratch_dir}/ledger",
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    return compute_imported_revenue(
        read_or_empty(spark, f"{scratch_dir}/ledger", LEDGER_WITH_LINEAGE_SCHEMA)
    )


def request_audit_stream(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Stream every gateway request into an audit table with its token validation outcome."""
    scratch_dir = new_scratch_path(spark, "audit-stream")
    gateway.stream_request_audit(
        spark,
        get_table_path(data_dir, "gateway_requests"),
        f"{scratch_dir}/audit",
        f"{scratch_dir}/progress",
        signing_key,
    ).awaitTermination()
    return read_or_empty(spark, f"{scratch_dir}/audit", gateway.AUDIT_SCHEMA)


def authorized_orders_stream(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Join the gateway and order service streams to find the orders the gateway authorized."""
    scratch_dir = new_scratch_path(spark, "authorized-stream")
    gateway.stream_authorized_orders(
        spark,
        get_table_path(data_dir, "gateway_requests"),
        get_table_path(data_dir, "order_requests"),
        f"{scratch_dir}/orders",
        f"{scratch_dir}/progress",
        signing_key,
    ).awaitTermination()
    return read_or_empty(
        spark, f"{scratch_dir}/orders", gateway.AUTHORIZED_ORDERS_SCHEMA
    )


def auth_failure_alerts_stream(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Flag client addresses with at least ten auth failures in a ten-minute sliding window."""
    scratch_dir = new_scratch_path(spark, "alert-stream")
    gateway.stream_auth_alerts(
        spark,
        get_table_path(data_dir, "gateway_requests"),
        f"{scratch_dir}/alerts",
        f"{scratch_dir}/progress",
        signing_key,
    ).awaitTermination()
    return gateway.get_alert_table(f"{scratch_dir}/alerts").read(spark)


def browse_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize product service requests, updating sessions as late data arrives."""
    scratch_dir = new_scratch_path(spark, "session-stream")
    catalog.stream_browse_sessions(
        spark,
        get_table_path(data_dir, "product_requests"),
        f"{scratch_dir}/sessions",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    return catalog.get_session_table(f"{scratch_dir}/sessions").read(spark)


def catalog_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each category's product count and total price from streamed changes."""
    scratch_dir = new_scratch_path(spark, "totals-stream")
    catalog.stream_category_totals(
        spark,
        get_table_path(data_dir, "products"),
        get_table_path(data_dir, "product_updates"),
        f"{scratch_dir}/totals",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    return catalog.get_category_totals_table(f"{scratch_dir}/totals").read(spark)
