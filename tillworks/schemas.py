"""Explicit schemas for the shop's tables.

Schemas are never inferred: a ledger file containing only single orders would otherwise lose the
bulk order columns. All timestamps are timezone-naive and represent UTC.
"""

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
REVENUE_TYPE = "decimal(38,2)"

PRODUCT_COLUMNS = (
    "id",
    "name",
    "price",
    "category",
    "brand",
    "stock",
    "rating",
    "description",
)
PRODUCTS_SCHEMA = (
    f"id bigint, name string, price {PRICE_TYPE}, category string, brand string, stock bigint, "
    "rating double, description string"
)
PRODUCT_LIST_TYPE = f"array<struct<{PRODUCTS_SCHEMA}>>"
PRODUCT_UPDATES_SCHEMA = (
    f"update_id bigint, changed_at timestamp_ntz, is_delete boolean, {PRODUCTS_SCHEMA}"
)
CATALOG_VERSIONS_SCHEMA = "catalog_version bigint, published_at timestamp_ntz"
CATALOG_ITEMS_SCHEMA = f"catalog_version bigint, {PRODUCTS_SCHEMA}"
PRODUCT_REQUESTS_SCHEMA = "request_id bigint, ts timestamp_ntz, client_addr string, product_id bigint, category string"

# A single order sets product and price; a bulk order sets products and total_price.
LEDGER_COLUMNS = (
    "request_id",
    "user_name",
    "product",
    "price",
    "products",
    "total_price",
    "ordered_at",
)
LEDGER_SCHEMA = (
    f"request_id bigint, user_name string, product string, price {PRICE_TYPE}, "
    f"products {PRODUCT_LIST_TYPE}, total_price {TOTAL_TYPE}, ordered_at timestamp_ntz"
)
# Jobs populate lineage columns for the orders they append. These are null for all other orders.
LEDGER_WITH_LINEAGE_SCHEMA = f"{LEDGER_SCHEMA}, file_name string, order_no bigint, replayed boolean, catalog_version bigint"
# A normalized ledger stores each distinct product list once, and its orders refer to it by key.
NORMALIZED_LEDGER_SCHEMA = (
    f"request_id bigint, user_name string, product string, price {PRICE_TYPE}, "
    f"snapshot_key string, total_price {TOTAL_TYPE}, ordered_at timestamp_ntz"
)
SNAPSHOTS_SCHEMA = f"snapshot_key string, products {PRODUCT_LIST_TYPE}"
LEDGER_FILES_SCHEMA = "file_name string, file_text string"

ORDER_REQUESTS_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, endpoint string, body string"
)
REJECTED_REQUESTS_SCHEMA = f"{ORDER_REQUESTS_SCHEMA}, status int, detail string"
LOGIN_REQUESTS_SCHEMA = "request_id bigint, ts timestamp_ntz, body string"

GATEWAY_REQUESTS_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, client_addr string, http_method string, url string, "
    "auth_header string"
)
GATEWAY_ROUTES_SCHEMA = (
    "http_method string, route_path string, service string, upstream_path string"
)
GATEWAY_LOG_SCHEMA = "log_file string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "bulk_catalog": PRODUCTS_SCHEMA,
    "bulk_catalog_items": CATALOG_ITEMS_SCHEMA,
    "bulk_catalog_versions": CATALOG_VERSIONS_SCHEMA,
    "gateway_log": GATEWAY_LOG_SCHEMA,
    "gateway_requests": GATEWAY_REQUESTS_SCHEMA,
    "gateway_routes": GATEWAY_ROUTES_SCHEMA,
    "ledger_files": LEDGER_FILES_SCHEMA,
    "login_requests": LOGIN_REQUESTS_SCHEMA,
    "order_ledger": LEDGER_SCHEMA,
    "order_requests": ORDER_REQUESTS_SCHEMA,
    "product_requests": PRODUCT_REQUESTS_SCHEMA,
    "product_updates": PRODUCT_UPDATES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
}
