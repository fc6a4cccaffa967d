"""Queries that import, export, merge and validate the order ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillworks.functions.money import item_count, items_total
from tillworks.jobs import ledger as jobs
from tillworks.jobs.orders import replay_orders
from tillworks.operators import ledger, ledger_files
from tillworks.schemas import LEDGER_FILES_SCHEMA
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import (
    append,
    load,
    publish_table,
    read_or_empty,
    get_table_path,
)


def _order_summary_columns() -> list[Column | str]:
    """Return the order columns, with an item count in place of the products array."""
    item_count_col = item_count().alias("item_count")
    return [
        "user_name",
        "product",
        "price",
        item_count_col,
        "total_price",
        "ordered_at",
    ]


def _read_ledger_files_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `ledger_files` table, treating a missing table as an empty archive."""
    return read_or_empty(
        spark, get_table_path(data_dir, "ledger_files"), LEDGER_FILES_SCHEMA
    )


def _read_inspected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_files.inspect_files(_read_ledger_files_or_empty(spark, data_dir))


def orders_read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all single and bulk orders from the valid JSON files, without writing anything."""
    inspected = _read_inspected_files(spark, data_dir)
    return ledger_files.summarise_orders(ledger_files.extract_valid_orders(inspected))


def orders_read_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger file's order counts and state: missing, empty, valid or rejected."""
    return ledger_files.build_file_report(_read_inspected_files(spark, data_dir))


def ledger_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete orders from files corrupted by a crash or concurrent writes."""
    recovered = ledger_files.recover_orders(load(spark, data_dir, "ledger_files"))
    published = publish_table(recovered, new_scratch_path(spark, "rescued-orders"))
    return published.select("file_name", "order_no", *_order_summary_columns())


def ledger_files_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ledger file copies the order service can load, and report the repairs and contents."""
    return jobs.repair_files(
        _read_ledger_files_or_empty(spark, data_dir),
        new_scratch_path(spark, "repaired-files"),
    )


def product_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write line items for all archived and current orders and return monthly sales per product."""
    scratch_dir = new_scratch_path(spark, "product-sales")
    return jobs.publish_sales(
        load(spark, data_dir, "order_ledger"),
        _read_ledger_files_or_empty(spark, data_dir),
        load(spark, data_dir, "products"),
        f"{scratch_dir}/lines",
        f"{scratch_dir}/sales",
    )


def orders_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived JSON orders to a copy of the ledger, without deduplicating."""
    scratch_dir = new_scratch_path(spark, "combined-ledger")
    append(load(spark, data_dir, "order_ledger"), f"{scratch_dir}/ledger")
    combined = jobs.import_files(
        load(spark, data_dir, "ledger_files"),
        f"{scratch_dir}/ledger",
        f"{scratch_dir}/quarantine",
    )
    origin = when(col("file_name").isNull(), "ledger").otherwise("file")
    return combined.select(
        origin.alias("origin"), "request_id", *_order_summary_columns()
    )


def orders_write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as JSON records in the order service's format and read them back."""
    records = jobs.export_ledger(
        spark,
        get_table_path(data_dir, "order_ledger"),
        new_scratch_path(spark, "ledger-export"),
    )
    return records.select(
        "request_id",
        "user_name",
        "product",
        "price",
        item_count().alias("item_count"),
        items_total().alias("items_total"),
        "total_price",
        "timestamp_text",
        "record_keys",
    )


def orders_write_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as the order service's JSON array files and read them with the importer."""
    orders = jobs.export_ledger_files(
        spark,
        get_table_path(data_dir, "order_ledger"),
        new_scratch_path(spark, "ledger-files"),
    )
    return ledger_files.summarise_orders(orders).drop("file_name", "order_no")


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the ledger with the accepted requests that are missing from it."""
    ledger_path = new_scratch_path(spark, "merged-ledger")
    append(load(spark, data_dir, "order_ledger"), ledger_path)
    merged = replay_orders(
        spark,
        get_table_path(data_dir, "order_requests"),
        get_table_path(data_dir, "bulk_catalog"),
        ledger_path,
    )
    is_new = col("replayed").isNotNull()
    return merged.select(
        "request_id", is_new.alias("is_new"), *_order_summary_columns()
    )


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile recent orders, flagging missing, duplicate, mismatched and orphaned ledger rows."""
    return ledger.reconcile(
        load(spark, data_dir, "order_requests"), load(spark, data_dir, "order_ledger")
    )


def ledger_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bulk orders in the ledger whose total differs from the sum of their item prices."""
    return ledger.find_total_mismatches(load(spark, data_dir, "order_ledger"))


def ledger_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a normalized ledger and return its deduplicated catalog snapshots."""
    scratch_dir = new_scratch_path(spark, "normalized-ledger")
    snapshots = jobs.normalize_ledger(
        spark,
        get_table_path(data_dir, "order_ledger"),
        f"{scratch_dir}/orders",
        f"{scratch_dir}/snapshots",
    )
    return snapshots.drop("products")
