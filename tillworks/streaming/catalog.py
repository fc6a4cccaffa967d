"""Product service streams: browsing sessions and incrementally updated category totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.money import money_sum
from tillworks.functions.times import DAY, seconds
from tillworks.operators.sessions import (
    SESSION_GAP,
    merge_spans,
    aggregate_slot_spans,
    filter_known_clients,
)
from tillworks.schemas import (
    PRICE_TYPE,
    PRODUCT_REQUESTS_SCHEMA,
    PRODUCT_UPDATES_SCHEMA,
    PRODUCTS_SCHEMA,
    TOTAL_TYPE,
)
from tillworks.sources.tables import cached, read_table, stream_table
from tillworks.streaming.common import start_foreach_batch
from tillworks.streaming.keyed_table import (
    KeyedTable,
    day_partition_expr,
    hash_partition_expr,
    explode_day_partitions,
)

_PRODUCT_CALLS_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, client_addr string, product_id bigint"
)
# Sessions are partitioned by start date, except those longer than a day, which go here.
_LONG_SESSIONS_PARTITION = -(10**9)


def get_session_table(path: str) -> KeyedTable:
    """Return the table maintained by `stream_browse_sessions`."""
    schema = (
        "client_addr string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "request_count bigint, lookup_count bigint"
    )
    partition_expr = f"if(ended_at - started_at > INTERVAL 1 DAY, {_LONG_SESSIONS_PARTITION}, {day_partition_expr('started_at')})"
    return KeyedTable(path, schema, ("client_addr", "started_at"), partition_expr)


def _get_candidate_partitions(spans: DataFrame) -> DataFrame:
    """Return the partitions per `client_addr` that may hold sessions to merge with its spans."""
    gap = seconds(SESSION_GAP)
    days = explode_day_partitions(
        col("started_at") - gap - seconds(DAY), col("ended_at") + gap
    )
    long_session_keys = spans.select("client_addr", lit(_LONG_SESSIONS_PARTITION))
    return spans.select("client_addr", days).union(long_session_keys)


def stream_browse_sessions(
    spark: SparkSession,
    product_requests: str,
    sessions: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of browsing sessions, including open ones.

    Late requests may extend or merge sessions. Spark's built-in session windows would withhold
    open sessions and process all of a high-volume client's requests in a single task.
    """
    table = get_session_table(sessions)
    seen = KeyedTable(
        f"{checkpoint}/seen",
        _PRODUCT_CALLS_SCHEMA,
        ("request_id",),
        day_partition_expr("ts"),
    )

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        counts = count("*").alias("request_count"), count("product_id").alias(
            "lookup_count"
        )
        sums = (F.sum(name).alias(name) for name in ("request_count", "lookup_count"))
        new_requests = seen.first_arrivals(batch, batch_id)
        with cached(aggregate_slot_spans(new_requests, *counts).drop("slot")) as spans:
            existing = table.lookup(_get_candidate_partitions(spans), batch_id)
            merged = merge_spans(existing.unionByName(spans), *sums).withColumn(
                "removed", lit(False)
            )
            table.upsert(
                merged.unionByName(existing.withColumn("removed", lit(True))), batch_id
            )

    request_stream = stream_table(
        spark, product_requests, PRODUCT_REQUESTS_SCHEMA
    ).drop("category")
    return start_foreach_batch(
        filter_known_clients(request_stream), upsert_sessions, checkpoint, every
    )


def get_category_totals_table(path: str) -> KeyedTable:
    """Return the table maintained by `stream_category_totals`."""
    schema = f"category string, total_products bigint, total_price {TOTAL_TYPE}"
    return KeyedTable(path, schema, ("category",))


_VERSION_FIELDS = ("changed_at", "update_id", "is_delete", "category", "price")
_LATEST_VERSIONS_SCHEMA = (
    "id bigint, changed_at timestamp_ntz, update_id bigint, is_delete boolean, category string, "
    f"price {PRICE_TYPE}"
)


def _get_product_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `old` and `new` versions of each product that is new or newer in `updates`."""
    new = updates.groupBy("id").agg(F.max(struct(*_VERSION_FIELDS)).alias("new"))
    old = current.select("id", struct(*_VERSION_FIELDS).alias("old"))
    return new.join(old, "id", "left").filter(
        col("old").isNull() | (col("new") > col("old"))
    )


def _compute_category_deltas(changes: DataFrame) -> DataFrame:
    """Return category count and price deltas that retract old versions and add new ones."""

    def build_delta(version: str, sign: int) -> Column:
        delta = struct(
            col(f"{version}.category").alias("category"),
            lit(sign).alias("total_products"),
            (col(f"{version}.price") * sign).alias("total_price"),
        )
        return when(~col(f"{version}.is_delete"), delta)

    deltas = array_compact(array(build_delta("old", -1), build_delta("new", 1)))
    return changes.select(inline(deltas))


def _category_aggregates() -> list[Column]:
    """Return the per-category aggregates. A category with no products left is marked `removed`."""
    return [
        F.sum("total_products").alias("total_products"),
        money_sum("total_price").alias("total_price"),
        (F.sum("total_products") == 0).alias("removed"),
    ]


def stream_category_totals(
    spark: SparkSession,
    products: str,
    updates: str,
    totals: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each category's product count and total price as updates arrive in any order.

    The `products` catalog is read once, when the checkpoint is new. After that, the latest version
    of each product is stored alongside the checkpoint, and a micro-batch adjusts the totals only
    for products of which it contains a newer version.
    """
    table = get_category_totals_table(totals)
    latest_versions = KeyedTable(
        f"{checkpoint}/winning-versions",
        _LATEST_VERSIONS_SCHEMA,
        ("id",),
        hash_partition_expr("id"),
    )

    def apply_updates(batch: DataFrame, batch_id: int) -> None:
        with cached(
            _get_product_changes(latest_versions.lookup(batch, batch_id), batch)
        ) as changes:
            latest_versions.upsert(changes.select("id", "new.*"), batch_id)
            table.merge(
                _compute_category_deltas(changes), batch_id, *_category_aggregates()
            )

    catalog = read_table(spark, products, PRODUCTS_SCHEMA)
    version_defaults = (
        "NULL::timestamp_ntz changed_at",
        "NULL::bigint update_id",
        "false is_delete",
    )
    latest_versions.seed(
        catalog.selectExpr("id", *version_defaults, "category", "price")
    )
    initial_deltas = catalog.selectExpr(
        "category", "1 total_products", "price total_price"
    )
    table.seed(initial_deltas.groupBy("category").agg(*_category_aggregates()))
    update_stream = stream_table(spark, updates, PRODUCT_UPDATES_SCHEMA).select(
        "id", *_VERSION_FIELDS
    )
    return start_foreach_batch(update_stream, apply_updates, checkpoint, every)
