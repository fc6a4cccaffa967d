"""Streaming jobs for order processing, per-buyer aggregation and file ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import money_sum
from tillworks.functions.urls import BULK_ENDPOINT, SINGLE_ENDPOINT
from tillworks.operators import ledger_files, orders
from tillworks.operators.catalog import compute_catalog_totals
from tillworks.schemas import (
    ORDER_REQUESTS_SCHEMA,
    PRODUCTS_SCHEMA,
    REVENUE_TYPE,
    TOTAL_TYPE,
)
from tillworks.sources.ledger_json import stream_ledger_files, exclude_ingested_files
from tillworks.sources.tables import (
    cached,
    get_latest_version,
    read_table,
    stream_table,
    get_version_path,
)
from tillworks.streaming.common import append_batch, start_foreach_batch
from tillworks.streaming.keyed_table import (
    KeyedTable,
    day_partition_expr,
    hash_partition_expr,
)

_ORDER_AMOUNTS_SCHEMA = (
    f"request_id bigint, ts timestamp_ntz, user_name string, amount {TOTAL_TYPE}"
)


def stream_bulk_orders(
    spark: SparkSession,
    order_requests: str,
    catalog: str,
    ledger: str,
    quarantine: str,
    checkpoint: str,
    follow_catalog: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Validate, price and append bulk orders as their requests arrive.

    Orders embed the catalog version that was current when the stream started or, with
    `follow_catalog`, when their micro-batch ran. Each order records it as `catalog_version`.
    """
    version_at_start = get_latest_version(spark, catalog)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        version = (
            get_latest_version(session, catalog) if follow_catalog else version_at_start
        )
        products_df = session.read.schema(PRODUCTS_SCHEMA).parquet(
            get_version_path(catalog, version)
        )
        new_orders_df = orders.build_bulk_orders(batch_df, products_df).withColumn(
            "catalog_version", lit(version).cast("bigint")
        )
        append_batch(
            orders.filter_rejected(batch_df, BULK_ENDPOINT), quarantine, batch_id
        )
        append_batch(new_orders_df, ledger, batch_id)

    requests_df = stream_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    return start_foreach_batch(
        requests_df.filter(col("endpoint") == BULK_ENDPOINT),
        process_batch,
        checkpoint,
        every,
    )


def stream_single_orders(
    spark: SparkSession,
    order_requests: str,
    ledger: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and append single orders as their requests arrive.

    Can run concurrently with `stream_bulk_orders` on the same requests, ledger and quarantine.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            orders.filter_rejected(batch_df, SINGLE_ENDPOINT), quarantine, batch_id
        )
        append_batch(orders.build_single_orders(batch_df), ledger, batch_id)

    requests_df = stream_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    return start_foreach_batch(requests_df, process_batch, checkpoint, every)


def get_buyer_spend_table(path: str) -> KeyedTable:
    """Return the per-buyer aggregate table maintained by `stream_buyer_spend`."""
    schema = f"user_name string, order_count bigint, spend {REVENUE_TYPE}, last_order_at timestamp_ntz"
    return KeyedTable(path, schema, ("user_name",), hash_partition_expr("user_name"))


def stream_buyer_spend(
    spark: SparkSession,
    order_requests: str,
    catalog: str,
    buyers: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update order count and spend per buyer, deduplicating redelivered requests."""
    bulk_total = (
        compute_catalog_totals(read_table(spark, catalog, PRODUCTS_SCHEMA))
        .first()
        .total_price
    )
    amount = when(col("endpoint") == BULK_ENDPOINT, bulk_total).otherwise(col("price"))
    requests_df = stream_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    order_amounts_df = (
        orders.filter_accepted(requests_df, SINGLE_ENDPOINT, BULK_ENDPOINT)
        .filter(col("user_name").isNotNull())
        .select(
            "request_id", "ts", "user_name", amount.cast(TOTAL_TYPE).alias("amount")
        )
    )
    dedup_table = KeyedTable(
        f"{checkpoint}/seen",
        _ORDER_AMOUNTS_SCHEMA,
        ("request_id",),
        day_partition_expr("ts"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = dedup_table.first_arrivals(batch_df, batch_id)
        get_buyer_spend_table(buyers).merge(
            deduplicated_df.selectExpr(
                "user_name", "1 order_count", "amount spend", "ts last_order_at"
            ),
            batch_id,
            F.sum("order_count").alias("order_count"),
            money_sum("spend", REVENUE_TYPE).alias("spend"),
            F.max("last_order_at").alias("last_order_at"),
        )

    return start_foreach_batch(order_amounts_df, merge_batch, checkpoint, every)


def ingest_files(
    files_df: DataFrame,
    ledger: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid orders from incoming files to the ledger and quarantine rejected files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(ledger_files.inspect_files(batch_df)) as inspected_df:
            append_batch(
                ledger_files.get_rejected_files(inspected_df), quarantine, batch_id
            )
            append_batch(
                ledger_files.extract_valid_orders(inspected_df), ledger, batch_id
            )

    return start_foreach_batch(files_df, process_batch, checkpoint, every)


def stream_ledger_import(
    spark: SparkSession,
    folder: str,
    ledger: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each of the order service's JSON files once, as it lands in `folder`.

    Files imported before the stream started (e.g. by a backfill) are skipped.
    """
    files_df = exclude_ingested_files(
        stream_ledger_files(spark, folder), ledger, quarantine
    )
    return ingest_files(files_df, ledger, quarantine, checkpoint, every)
