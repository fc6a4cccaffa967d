"""Parse and validate order requests, and build orders from the accepted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    json_object_keys,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillworks import schemas
from tillworks.functions.columns import evaluate_once
from tillworks.functions.json_text import (
    has_key,
    json_number,
    strict_json,
    get_variant_field,
)
from tillworks.functions.times import MINUTE, seconds
from tillworks.functions.urls import BULK_ENDPOINT, SINGLE_ENDPOINT
from tillworks.operators.catalog import (
    build_snapshot,
    measure_snapshot_bytes,
    get_max_snapshot_bytes,
    explode_products,
    with_catalog_totals,
)
from tillworks.operators.ordered import (
    join_as_of,
    aggregate_preceding,
    with_lags,
    with_position,
)
from tillworks.operators.sizing import spread
from tillworks.operators.skew import join_lookup
from tillworks.sources.tables import materialize

# Status codes and messages returned by the order service.
ACCEPTED = 200
MISSING_USER = 400
INVALID_BODY = 422
REJECTION_MESSAGES = {MISSING_USER: "Missing user", INVALID_BODY: "Invalid body"}
BULK_ORDER_CREATED = "Bulk order created"

_PRODUCTS_PER_PAGE = 1_000


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add is_object, body_keys, user_name, product and price from the raw JSON `body`.

    All except `is_object` are null unless the body is a single strictly valid JSON object. The keys
    and price each need a separate parse, which Spark prunes if the caller does not use them.
    """
    fields = strict_json("body", "struct<user string, product string>")
    is_object = col("_body").isNotNull()
    body = when(is_object, col("body"))
    keys = sort_array(array_distinct(json_object_keys(body)))
    return requests.withColumn("_body", evaluate_once(fields)).select(
        *requests.columns,
        is_object.alias("is_object"),
        array_join(keys, ",").alias("body_keys"),
        col("_body.user").alias("user_name"),
        "_body.product",
        json_number(get_variant_field(body, "price"), schemas.PRICE_TYPE).alias(
            "price"
        ),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply `parse_bodies` and add the service's `status`, with an error `detail` for rejections.

    The key `user` must be present; its value may be anything, including null.
    """
    status = (
        when(~col("is_object"), INVALID_BODY)
        .when(has_key("body", "user", col("user_name")), ACCEPTED)
        .otherwise(MISSING_USER)
    )
    details = (
        when(col("status") == code, detail)
        for code, detail in REJECTION_MESSAGES.items()
    )
    validated = parse_bodies(requests).withColumn("status", status)
    return validated.withColumn("detail", coalesce(*details))


def _filter_by_endpoint(requests: DataFrame, endpoints: tuple[str, ...]) -> DataFrame:
    return requests.filter(col("endpoint").isin(*endpoints)) if endpoints else requests


def filter_accepted(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return accepted requests with parsed bodies, optionally limited to `endpoints`."""
    return validate_requests(_filter_by_endpoint(requests, endpoints)).filter(
        col("status") == ACCEPTED
    )


def filter_rejected(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return rejected requests with their original columns plus `status` and `detail`."""
    rejected = validate_requests(_filter_by_endpoint(requests, endpoints)).filter(
        col("status") != ACCEPTED
    )
    return rejected.select(*requests.columns, "status", "detail")


def _to_ledger_rows(orders: DataFrame, *extra_cols: str, **values: Column) -> DataFrame:
    types = {
        "product": "string",
        "price": schemas.PRICE_TYPE,
        "products": schemas.PRODUCT_LIST_TYPE,
        "total_price": schemas.TOTAL_TYPE,
    }
    cols = (
        values.get(name, lit(None).cast(dtype)).alias(name)
        for name, dtype in types.items()
    )
    return orders.select(
        "request_id", "user_name", *cols, col("ts").alias("ordered_at"), *extra_cols
    )


def build_single_order_records(orders: DataFrame) -> DataFrame:
    """Build ledger rows from orders with request_id, user_name, product, price and ts columns."""
    return _to_ledger_rows(orders, product=col("product"), price=col("price"))


def build_single_orders(requests: DataFrame) -> DataFrame:
    """Build a ledger row for each accepted single order. The product is unvalidated free text."""
    return build_single_order_records(filter_accepted(requests, SINGLE_ENDPOINT))


def embed_catalog(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a ledger row with the full catalog and its total per request_id, user_name and ts."""
    snapshot_bytes = measure_snapshot_bytes(catalog)
    snapshot = (
        build_snapshot(catalog, snapshot_bytes)
        .select(struct("products", "total_price"))
        .scalar()
    )
    order_headers = spread(
        orders.select("request_id", "user_name", "ts"), snapshot_bytes
    )
    return _to_ledger_rows(
        order_headers.withColumn("_catalog", snapshot),
        products=col("_catalog.products"),
        total_price=col("_catalog.total_price"),
    )


def build_bulk_orders(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a ledger row for each accepted bulk order, which buys one of every catalog product."""
    return embed_catalog(filter_accepted(requests, BULK_ENDPOINT), catalog)


def embed_catalog_versions(
    orders: DataFrame, catalog: DataFrame, versions: DataFrame, items: DataFrame
) -> DataFrame:
    """Like `embed_catalog`, but use the `catalog_version` as of each `ts`. Orders must be distinct.

    A version replaces the whole catalog from its `published_at` onwards; ties go to the highest
    version number. Orders before the first version use `catalog` and get a null version. A version
    without `items` is an empty catalog. Items are deduplicated.
    """
    order_headers = orders.select("request_id", "user_name", "ts")
    releases = versions.groupBy(col("published_at").alias("ts")).agg(
        F.max(struct("published_at", "catalog_version")).alias("release")
    )
    versioned = join_as_of(
        materialize(order_headers, "bulk-orders"), releases, [], release=F.max
    )

    # Wrap the version in a struct to make the join key null-safe.
    all_items = items.distinct().unionByName(catalog, allowMissingColumns=True)
    all_items = all_items.withColumn("key", struct("catalog_version"))
    snapshot_bytes = measure_snapshot_bytes(all_items, "key")
    snapshots = materialize(
        build_snapshot(all_items, snapshot_bytes, "key"), "catalog-versions"
    )
    keyed = spread(
        versioned.withColumn("key", struct("release.catalog_version")), snapshot_bytes
    )
    return _to_ledger_rows(
        join_lookup(keyed, snapshots, ["key"]),
        "key.catalog_version",
        products=coalesce("products", array()),
        total_price=coalesce("total_price", lit(0)).cast(schemas.TOTAL_TYPE),
    )


def build_bulk_receipts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the response to each accepted bulk order. Uses only totals, so any catalog size works."""
    orders = filter_accepted(requests, BULK_ENDPOINT)
    return with_catalog_totals(
        orders.select("request_id", lit(BULK_ORDER_CREATED).alias("message")), catalog
    )


def _build_paginated_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build order lines by joining each order to the pages of a catalog too large for one array."""
    numbered = with_position(items, "id", name="item_no")
    pages = numbered.groupBy(
        floor(col("item_no") / _PRODUCTS_PER_PAGE).alias("page")
    ).agg(collect_list(struct("item_no", *items.columns)).alias("items"))
    last_page = lit(numbered.count() // _PRODUCTS_PER_PAGE).cast("bigint")
    order_pages = orders.withColumn("page", explode(sequence(lit(0), last_page)))
    return join_lookup(order_pages, pages, ["page"], "inner").select(
        *orders.columns, inline("items")
    )


def build_bulk_order_lines(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode accepted bulk orders into one line per product, numbered by ascending product id."""
    snapshot_bytes = measure_snapshot_bytes(catalog)
    orders = spread(
        filter_accepted(requests, BULK_ENDPOINT).select("request_id", "user_name"),
        snapshot_bytes,
    )
    items = catalog.select("id", "name", "price")
    if snapshot_bytes <= get_max_snapshot_bytes(catalog.sparkSession):
        snapshot = items.agg(sort_array(collect_list(struct(*items.columns)))).scalar()
        lines = explode_products(
            orders.withColumn("products", snapshot), *orders.columns
        )
    else:
        lines = _build_paginated_order_lines(orders, items)
    return lines.withColumnRenamed("id", "product_id")


def find_oversold_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return products with less stock than the bulk order count, and the first unfilled order.

    Each bulk order takes one unit of every product, so that order is number `available + 1`.
    """
    orders = (
        filter_accepted(requests, BULK_ENDPOINT).select("request_id", "ts").distinct()
    )
    numbered = with_position(orders, "ts", "request_id", name="order_no")
    order_count = numbered.count()
    oversold = (
        products.filter(col("stock") < order_count)
        .select("id", greatest("stock", lit(0)).alias("available"))
        .withColumn("order_no", col("available") + 1)
    )
    return join_lookup(oversold, numbered, ["order_no"], "inner").select(
        "id",
        "available",
        (order_count - col("available")).alias("shortfall"),
        col("request_id").alias("first_short_request_id"),
        col("ts").alias("first_short_at"),
    )


def find_retried_orders(requests: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Return orders that repeat an identical order within `max_gap` seconds.

    Each retry is linked to the original request in its retry chain.
    """
    match_keys = ["user_name", "endpoint", "product", "price"]
    user_requests = filter_accepted(requests).filter(col("user_name").isNotNull())
    orders = user_requests.select("request_id", "ts", *match_keys).distinct()
    is_retry = (col("ts") <= col("previous_at") + seconds(max_gap)).eqNullSafe(True)
    is_retried = col("next_at") <= col("ts") + seconds(max_gap)
    retry_chains = (
        with_lags(
            orders, match_keys, ["ts", "request_id"], "ts", previous_at=1, next_at=-1
        )
        .filter(is_retry | is_retried)
        .withColumn("original", when(~is_retry, struct("position", "request_id")))
    )
    return (
        aggregate_preceding(retry_chains, match_keys, "position", original=F.max)
        .filter(is_retry)
        .select(
            "request_id",
            "endpoint",
            "user_name",
            col("original.request_id").alias("original_request_id"),
            (col("position") - col("original.position")).alias("retry_no"),
        )
    )
