"""Order ledger maintenance: appends, reconciliation and compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    sha2,
    to_json,
    when,
    zeroifnull,
)

from tillworks.functions.money import is_bulk, item_count, items_total
from tillworks.operators import orders
from tillworks.operators.skew import join_lookup, deduplicate_requests
from tillworks.schemas import LEDGER_COLUMNS
from tillworks.sources.tables import materialize


def append_orders(ledger: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Union the ledger with new orders, keeping duplicates and null-filling missing columns."""
    return ledger.unionByName(new_orders, allowMissingColumns=True)


def filter_not_in_ledger(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the deduplicated requests whose request_id is not in the ledger.

    The id range is pushed down to the scan, so a daily batch skips most of a multi-year ledger.
    """
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    existing_ids = ledger.select("request_id").filter(
        col("request_id").between(min_id, max_id)
    )
    return deduplicate_requests(requests).join(
        existing_ids.distinct(), "request_id", "anti"
    )


def find_missing_orders(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row of order fields for each accepted request missing from the ledger."""
    columns = ("request_id", "ts", "endpoint", "user_name", "product", "price")
    return filter_not_in_ledger(
        materialize(orders.filter_accepted(requests).select(*columns), "accepted"),
        ledger,
    )


def summarise_versioned_orders(ledger: DataFrame) -> DataFrame:
    """Return a flat summary of each bulk order, including its item count and catalog version."""
    return ledger.select(
        "request_id",
        "user_name",
        item_count().alias("item_count"),
        "total_price",
        "ordered_at",
        "catalog_version",
    )


def reconcile(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile accepted requests with the ledger over their overlapping time range.

    Classifies each request_id as lost (missing from the ledger), stray (no accepted request),
    doubled (duplicate ledger rows), garbled (user mismatch) or ok.
    """
    start_ts = requests.agg(F.min("ts")).scalar()
    end_ts = ledger.agg(F.max("ordered_at")).scalar()
    accepted = orders.filter_accepted(requests.filter(col("ts") <= end_ts)).select(
        "request_id", "user_name"
    )
    expected = deduplicate_requests(accepted).withColumn("requested", lit(True))
    actual = (
        ledger.filter(col("request_id").isNotNull() & (col("ordered_at") >= start_ts))
        .groupBy("request_id")
        .agg(count("*").alias("ledger_rows"), F.min("user_name").alias("stored_user"))
    )
    finding = (
        when(col("ledger_rows").isNull(), "lost")
        .when(col("requested").isNull(), "stray")
        .when(col("ledger_rows") > 1, "doubled")
        .when(col("user_name").eqNullSafe(col("stored_user")), "ok")
        .otherwise("garbled")
    )
    return expected.join(actual, "request_id", "full").select(
        "request_id",
        zeroifnull("ledger_rows").alias("ledger_rows"),
        finding.alias("finding"),
    )


def find_total_mismatches(ledger: DataFrame) -> DataFrame:
    """Return bulk orders whose stored total is missing or differs from the sum of item prices."""
    return (
        ledger.filter(is_bulk())
        .select(
            "request_id",
            "user_name",
            "ordered_at",
            item_count().alias("item_count"),
            "total_price",
            items_total().alias("items_total"),
        )
        .filter(~col("total_price").eqNullSafe(col("items_total")))
        .withColumn("difference", col("total_price") - col("items_total"))
    )


def _snapshot_key() -> Column:
    """Return the SHA-256 hash of an order's product list, or null if the list is null.

    Grouping treats the ratings -0.0 and 0.0 as equal, so they must produce the same hash.
    """
    products_json = to_json("products", {"ignoreNullFields": "false"})
    return sha2(
        replace(products_json, lit('"rating":-0.0,'), lit('"rating":0.0,')), 256
    )


def extract_catalog_snapshots(ledger: DataFrame) -> DataFrame:
    """Return each distinct embedded product list with its key, totals and usage statistics.

    Map-side aggregation deduplicates the lists, so the shuffle is tiny relative to the ledger.
    """
    snapshots = (
        ledger.filter(col("products").isNotNull())
        .groupBy("products")
        .agg(
            count("*").alias("order_count"),
            F.min("ordered_at").alias("first_seen"),
            F.max("ordered_at").alias("last_seen"),
        )
    )
    return snapshots.select(
        _snapshot_key().alias("snapshot_key"),
        item_count().alias("item_count"),
        items_total().alias("items_total"),
        "order_count",
        "first_seen",
        "last_seen",
        "products",
    )


def with_snapshot_keys(ledger: DataFrame) -> DataFrame:
    """Replace each order's product list with its `snapshot_key`."""
    return ledger.withColumn("products", _snapshot_key()).withColumnRenamed(
        "products", "snapshot_key"
    )


def with_product_lists(keyed_orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rebuild the ledger from `with_snapshot_keys` and `extract_catalog_snapshots` output."""
    product_lists = snapshots.select("snapshot_key", "products")
    return join_lookup(keyed_orders, product_lists, ["snapshot_key"]).select(
        *LEDGER_COLUMNS
    )
