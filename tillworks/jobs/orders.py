"""Jobs that turn order requests into ledger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.functions.urls import BULK_ENDPOINT, SINGLE_ENDPOINT
from tillworks.operators import orders
from tillworks.operators.ledger import find_missing_orders
from tillworks.schemas import (
    CATALOG_ITEMS_SCHEMA,
    CATALOG_VERSIONS_SCHEMA,
    LEDGER_SCHEMA,
    ORDER_REQUESTS_SCHEMA,
    PRODUCTS_SCHEMA,
    LEDGER_WITH_LINEAGE_SCHEMA,
)
from tillworks.sources.tables import (
    append,
    materialize,
    publish_table,
    read_or_empty,
    read_table,
)


def take_bulk_orders(
    spark: SparkSession,
    order_requests: str,
    catalog: str,
    ledger: str,
    quarantine: str,
    batch: str | None = None,
) -> DataFrame:
    """Append an order that embeds the catalog for each accepted bulk request.

    Like the service, this does not deduplicate, so repeated requests are charged again. Pass a
    `batch` name to make the run idempotent. For requests that may already be in the ledger, use
    `replay_orders`.
    """
    requests_df = read_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    new_orders_df = orders.build_bulk_orders(
        requests_df, read_table(spark, catalog, PRODUCTS_SCHEMA)
    )
    append(orders.filter_rejected(requests_df, BULK_ENDPOINT), quarantine, batch)
    append(new_orders_df, ledger, batch)
    return read_table(spark, ledger, LEDGER_SCHEMA)


def take_versioned_orders(
    spark: SparkSession,
    order_requests: str,
    catalog: str,
    versions: str,
    items: str,
    ledger: str,
) -> DataFrame:
    """Append accepted bulk requests missing from the ledger, each with its point-in-time catalog.

    Orders are priced as of their request time, no matter how late a backlog is processed.
    """
    requests_df = read_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    bulk_df = requests_df.filter(col("endpoint") == BULK_ENDPOINT)
    new_orders_df = orders.embed_catalog_versions(
        find_missing_orders(read_or_empty(spark, ledger, LEDGER_SCHEMA), bulk_df),
        read_table(spark, catalog, PRODUCTS_SCHEMA),
        read_table(spark, versions, CATALOG_VERSIONS_SCHEMA),
        read_table(spark, items, CATALOG_ITEMS_SCHEMA),
    )
    append(new_orders_df, ledger)
    return read_table(spark, ledger, LEDGER_WITH_LINEAGE_SCHEMA)


def take_single_orders(
    spark: SparkSession,
    order_requests: str,
    ledger: str,
    quarantine: str,
    batch: str | None = None,
) -> DataFrame:
    """Append an order for each accepted single request, without deduplicating.

    Pass a `batch` name to make the run idempotent.
    """
    requests_df = read_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    append(orders.filter_rejected(requests_df, SINGLE_ENDPOINT), quarantine, batch)
    append(orders.build_single_orders(requests_df), ledger, batch)
    return read_table(spark, ledger, LEDGER_SCHEMA)


def publish_order_lines(
    spark: SparkSession, order_requests: str, catalog: str, output: str
) -> DataFrame:
    """Publish accepted bulk requests as one line per product, which scales to any catalog size."""
    requests_df = read_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    return publish_table(
        orders.build_bulk_order_lines(
            requests_df, read_table(spark, catalog, PRODUCTS_SCHEMA)
        ),
        output,
    )


def replay_orders(
    spark: SparkSession, order_requests: str, catalog: str, ledger: str
) -> DataFrame:
    """Backfill accepted requests missing from the ledger, flagging them as `replayed`.

    Existing files are never rewritten. After a partial failure, a rerun adds the remaining orders.
    Single orders are written first, so a catalog too large to embed blocks only bulk orders.
    """
    requests_df = read_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    missing_df = materialize(
        find_missing_orders(read_or_empty(spark, ledger, LEDGER_SCHEMA), requests_df),
        "missing",
    )
    single_df = missing_df.filter(col("endpoint") == SINGLE_ENDPOINT)
    append(
        orders.build_single_order_records(single_df).withColumn("replayed", lit(True)),
        ledger,
    )
    bulk_df = missing_df.filter(col("endpoint") == BULK_ENDPOINT)
    if not bulk_df.isEmpty():
        bulk_orders_df = orders.embed_catalog(
            bulk_df, read_table(spark, catalog, PRODUCTS_SCHEMA)
        )
        append(bulk_orders_df.withColumn("replayed", lit(True)), ledger)
    return read_table(spark, ledger, LEDGER_WITH_LINEAGE_SCHEMA)
