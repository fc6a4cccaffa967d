"""DuckDB SQL equivalents of the queries in `tillworks.plans.orders`."""

from tillworks.plans.catalog_sql import PRODUCT_PRICE_HISTORY
from tillworks.plans.common_sql import CORE_RANGE, LOGINS, ORDERS

REQUEST_BODY_PARSE = f"""
WITH {ORDERS}
SELECT request_id, doc IS NOT NULL AS is_object,
    CASE WHEN is_object
        THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), '') END
        AS body_keys,
    user_name, product, price
FROM judged_orders"""

ORDER_REQUEST_VALIDATE = f"""
WITH {ORDERS} SELECT request_id, endpoint, user_name, status, detail FROM judged_orders"""

REQUEST_KEY_PROFILE = f"""
WITH {ORDERS}, {LOGINS},
bodies AS (
    SELECT DISTINCT endpoint, request_id, ts, doc FROM judged_orders
    UNION ALL SELECT DISTINCT '/login', request_id, ts, doc FROM judged_logins
),
members AS (
    SELECT endpoint, request_id, ts, unnest(json_keys(doc)) AS body_key,
        unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS place
    FROM bodies
),
last_members AS (
    SELECT * FROM members
    QUALIFY place = max(place) OVER (PARTITION BY endpoint, request_id, body_key)
)
SELECT endpoint, body_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind) ELSE 'number' END
        AS json_type,
    count(*) AS request_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM last_members GROUP BY ALL"""

BULK_ORDER_RECEIPT = f"""
WITH {ORDERS}
SELECT request_id, 'Bulk order created' AS message,
    (SELECT count(*) FROM products) AS total_products,
    (SELECT coalesce(sum(price), 0)::DECIMAL(28,2) FROM products) AS total_price
FROM bulk_requests"""

BULK_RECEIPTS_AS_OF = f"""
WITH {ORDERS},
versions AS (
    SELECT *, lead(changed_at, 1, TIMESTAMP '9999-12-31')
        OVER (PARTITION BY id ORDER BY changed_at, update_id) AS replaced_at
    FROM (
        SELECT DISTINCT id, changed_at, update_id, is_delete, price FROM product_updates
        UNION ALL SELECT id, TIMESTAMP '0001-01-01', 0, false, price FROM products
    )
)
SELECT request_id, ts, count(id) AS total_products,
    coalesce(sum(price), 0)::DECIMAL(28,2) AS total_price
FROM (SELECT DISTINCT request_id, ts FROM bulk_requests)
LEFT JOIN (SELECT * FROM versions WHERE NOT is_delete) ON changed_at <= ts AND ts < replaced_at
GROUP BY ALL"""

SINGLE_ORDER_PRICE_CHECK = f"""
WITH {ORDERS}, periods AS ({PRODUCT_PRICE_HISTORY}),
names AS (
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY id ORDER BY since) AS until
    FROM (
        SELECT id, changed_at AS since, if(is_delete, NULL, name) AS name FROM product_updates
        QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
        UNION ALL SELECT id, '-infinity'::TIMESTAMP, name FROM products
    )
),
named AS (
    SELECT request_id, ts, price, id, ts < until AS is_listed
    FROM (SELECT DISTINCT * FROM single_requests) LEFT JOIN names ON name = product AND since <= ts
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY if(is_listed, 'infinity', until) DESC, id) = 1
)
SELECT request_id, o.id AS product_id, o.price, if(is_listed, present.price, NULL) AS catalog_price,
    CASE WHEN o.id IS NULL THEN 'unmatched' WHEN NOT is_listed THEN 'withdrawn'
        WHEN o.price IS NULL OR present.price IS NULL THEN 'unpriced'
        WHEN o.price = present.price THEN 'current' WHEN o.price = former.price THEN 'outdated'
        WHEN o.price < present.price THEN 'under' ELSE 'over' END AS verdict
FROM named AS o
LEFT JOIN periods AS present ON present.id = o.id
    AND coalesce(present.valid_from <= ts, true) AND coalesce(ts < present.valid_to, true)
LEFT JOIN periods AS former ON former.id = o.id AND former.valid_to = present.valid_from"""

BULK_ORDER_RECORD = f"""
WITH {ORDERS}, {CORE_RANGE}
SELECT request_id, user_name, item_count, total_price AS items_total, total_price, ts AS ordered_at
FROM bulk_requests, core_range"""

BULK_ORDER_VERSIONED_JOB = f"""
WITH {ORDERS},
dated AS (
    SELECT DISTINCT request_id, user_name, ts, (
        SELECT catalog_version FROM bulk_catalog_versions WHERE published_at <= ts
        ORDER BY published_at DESC, catalog_version DESC LIMIT 1) AS version
    FROM bulk_requests
),
items AS (FROM bulk_catalog_items UNION SELECT NULL, * FROM bulk_catalog)
SELECT request_id, user_name, count(id) AS item_count,
    coalesce(sum(price), 0)::DECIMAL(28,2) AS total_price, ts AS ordered_at,
    version AS catalog_version
FROM dated LEFT JOIN items ON catalog_version IS NOT DISTINCT FROM version GROUP BY ALL"""

SINGLE_ORDER_RECORD = f"""
WITH {ORDERS} SELECT request_id, user_name, product, price, ts AS ordered_at FROM single_requests"""

SINGLE_ORDER_JOB = SINGLE_ORDER_RECORD

ORDERS_ATTACH_CATALOG = f"""
WITH {ORDERS},
items AS (
    SELECT row_number() OVER (ORDER BY id) AS item_no, id AS product_id, name, price
    FROM bulk_catalog
)
SELECT request_id, user_name, items.* FROM bulk_requests, items"""

BULK_ORDER_JOB = f"""
WITH {ORDERS}, {CORE_RANGE}
SELECT request_id, user_name, product, price, len(products) AS item_count,
    products[1].id AS first_item_id, products[-1].id AS last_item_id, total_price, ordered_at
FROM order_ledger
UNION ALL
SELECT request_id, user_name, NULL, NULL, item_count, first_id, last_id, total_price, ts
FROM bulk_requests, core_range"""

STOCK_OVERSELL = f"""
WITH {ORDERS},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, request_id) AS order_no, count(*) OVER () AS demand
    FROM (SELECT DISTINCT request_id, ts FROM bulk_requests)
)
SELECT id, greatest(stock, 0) AS available, demand - available AS shortfall,
    request_id AS first_short_request_id, ts AS first_short_at
FROM products JOIN numbered ON order_no - 1 = greatest(stock, 0)
WHERE stock IS NOT NULL"""

DUPLICATE_ORDER_SUBMISSIONS = f"""
WITH {ORDERS},
flagged AS (
    SELECT *, coalesce(ts > lag(ts) OVER alike + INTERVAL 60 SECOND, true) AS starts_chain
    FROM (SELECT DISTINCT * FROM accepted_orders WHERE user_name IS NOT NULL)
    WINDOW alike AS (PARTITION BY endpoint, user_name, product, price ORDER BY ts, request_id)
),
chained AS (
    SELECT *, sum(starts_chain::INT)
        OVER (PARTITION BY endpoint, user_name, product, price ORDER BY ts, request_id) AS chain_no
    FROM flagged
)
SELECT request_id, endpoint, user_name, first(request_id) OVER links AS original_request_id,
    row_number() OVER links - 1 AS retry_no
FROM chained
WINDOW links AS (PARTITION BY endpoint, user_name, product, price, chain_no ORDER BY ts, request_id)
QUALIFY retry_no > 0"""

VIEW_TO_ORDER_ATTRIBUTION = f"""
WITH {ORDERS}
SELECT o.request_id, g.client_addr, v.request_id AS view_request_id,
    v.product_id AS viewed_product_id, v.ts AS viewed_at,
    coalesce(p.name = o.product, false) AS bought_viewed
FROM (SELECT DISTINCT * FROM single_requests) AS o
LEFT JOIN (SELECT DISTINCT request_id, client_addr FROM gateway_requests) AS g USING (request_id)
LEFT JOIN (SELECT DISTINCT * FROM product_requests WHERE product_id IS NOT NULL) AS v
    ON v.client_addr = g.client_addr AND v.ts BETWEEN o.ts - INTERVAL 60 MINUTE AND o.ts
LEFT JOIN products AS p ON p.id = v.product_id
QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY v.ts DESC, v.request_id DESC) = 1"""
