"""DuckDB reference SQL for the queries in `tillworks.plans.ledger`."""

from tillworks.plans.common_sql import (
    CORE_RANGE,
    ITEMS_TOTAL,
    ORDERS,
    as_number,
    as_text,
    as_time,
    json_member,
    strict_json,
    time_text,
)

FILE_ORDERS = f"""
file_entries AS MATERIALIZED (
    SELECT file_name,
        CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]') WHEN 'OBJECT' THEN [doc] END
            AS entries
    FROM (SELECT file_name, {strict_json("file_text")} AS doc FROM ledger_files)
),
raw_orders AS MATERIALIZED (
    SELECT file_name, order_no, json_type(entry) AS entry_type,
        {as_text(json_member("entry", "user"))} AS user_name,
        {as_text(json_member("entry", "product"))} AS product,
        {json_member("entry", "price")} AS raw_price,
        {json_member("entry", "products")} AS items,
        {json_member("entry", "total_price")} AS raw_total,
        {as_text(json_member("entry", "timestamp"))} AS raw_time
    FROM (
        SELECT file_name, unnest(entries) AS entry, generate_subscripts(entries, 1) AS order_no
        FROM file_entries
    )
),
item_sums AS (
    SELECT file_name, order_no, sum({as_number("raw_price")}) AS price_sum,
        bool_or(json_type(item) NOT IN ('OBJECT', 'NULL')
            OR (raw_price IS NOT NULL AND {as_number("raw_price")} IS NULL)
            OR json_type(item, '$.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR json_type(item, '$.stock') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR json_type(item, '$.rating') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
            AS has_misfit
    FROM (
        SELECT *, {json_member("item", "price")} AS raw_price
        FROM (
            SELECT file_name, order_no, unnest(json_extract(items, '$[*]')) AS item FROM raw_orders
        )
    )
    GROUP BY ALL
),
typed_orders AS (
    SELECT file_name, order_no, user_name, product, {as_number("raw_price")} AS price,
        json_array_length(items)::BIGINT AS item_count,
        CASE WHEN items IS NOT NULL THEN coalesce(price_sum, 0)::DECIMAL(28,2) END AS items_total,
        {as_number("raw_total", "DECIMAL(28,2)")} AS total_price,
        {as_time("raw_time")} AS ordered_at,
        entry_type IS DISTINCT FROM 'OBJECT' OR json_type(items) <> 'ARRAY' OR has_misfit
            OR (raw_price IS NOT NULL AND price IS NULL)
            OR (raw_total IS NOT NULL AND total_price IS NULL)
            OR (raw_time IS NOT NULL AND ordered_at IS NULL) AS is_misfit
    FROM raw_orders LEFT JOIN item_sums USING (file_name, order_no)
),
sound_files AS (
    SELECT file_name FROM file_entries WHERE entries IS NOT NULL
    EXCEPT SELECT file_name FROM typed_orders WHERE is_misfit
),
file_orders AS (SELECT * EXCLUDE (is_misfit) FROM typed_orders JOIN sound_files USING (file_name))
"""

ORDERS_READ_JSON = f"WITH {FILE_ORDERS} SELECT * FROM file_orders"

ORDERS_READ_RECOVER = rf"""
WITH {FILE_ORDERS},
states AS (
    SELECT file_name, CASE WHEN file_text IS NULL THEN 'missing'
        WHEN regexp_full_match(file_text, '[ \t\r\n]*') THEN 'empty'
        WHEN file_name IN (SELECT file_name FROM sound_files) THEN 'sound'
        ELSE 'rejected' END AS file_state
    FROM ledger_files
)
SELECT file_name, file_state, count(order_no) AS order_count, count(item_count) AS bulk_count
FROM states LEFT JOIN file_orders USING (file_name) GROUP BY ALL"""

ORDERS_APPEND = f"""
WITH {FILE_ORDERS}
SELECT 'ledger' AS origin, request_id, user_name, product, price, len(products) AS item_count,
    total_price, ordered_at
FROM order_ledger
UNION ALL
SELECT 'file', NULL, user_name, product, price, item_count, total_price, ordered_at
FROM file_orders"""

ORDERS_WRITE_JSON = f"""
SELECT request_id, user_name, product, price, len(products) AS item_count,
    {ITEMS_TOTAL} AS items_total, total_price, {time_text("ordered_at")} AS timestamp_text,
    concat_ws(',',
        CASE WHEN price IS NOT NULL THEN 'price' END,
        CASE WHEN product IS NOT NULL THEN 'product' END,
        CASE WHEN products IS NOT NULL THEN 'products' END,
        CASE WHEN request_id IS NOT NULL THEN 'request_id' END,
        'timestamp',
        CASE WHEN total_price IS NOT NULL THEN 'total_price' END,
        CASE WHEN user_name IS NOT NULL THEN 'user' END) AS record_keys
FROM order_ledger"""

ORDERS_WRITE_FILES = f"""
SELECT user_name, product, price, len(products) AS item_count, {ITEMS_TOTAL} AS items_total,
    total_price, ordered_at
FROM order_ledger"""

LEDGER_MERGE = f"""
WITH {ORDERS}, {CORE_RANGE}
SELECT request_id, false AS is_new, user_name, product, price, len(products) AS item_count,
    total_price, ordered_at
FROM order_ledger
UNION ALL
SELECT DISTINCT request_id, true, user_name, product, price, NULL, NULL, ts
FROM single_requests ANTI JOIN order_ledger USING (request_id)
UNION ALL
SELECT DISTINCT request_id, true, user_name, NULL, NULL, item_count, total_price, ts
FROM (SELECT * FROM bulk_requests ANTI JOIN order_ledger USING (request_id)), core_range"""

LEDGER_RECONCILE = f"""
WITH {ORDERS},
covered AS (
    SELECT (SELECT min(ts) FROM order_requests) AS first_at,
        (SELECT max(ordered_at) FROM order_ledger) AS last_at
),
wanted AS (
    SELECT DISTINCT request_id, user_name FROM accepted_orders, covered
    WHERE ts BETWEEN first_at AND last_at
),
kept AS (
    SELECT request_id, count(*) AS copies, min(user_name) AS user_name FROM order_ledger, covered
    WHERE ordered_at BETWEEN first_at AND last_at AND request_id IS NOT NULL GROUP BY request_id
)
SELECT request_id, coalesce(copies, 0) AS ledger_rows,
    CASE WHEN copies IS NULL THEN 'lost' WHEN wanted.request_id IS NULL THEN 'stray'
        WHEN copies > 1 THEN 'doubled'
        WHEN wanted.user_name IS DISTINCT FROM kept.user_name THEN 'garbled' ELSE 'ok' END
        AS finding
FROM wanted FULL JOIN kept USING (request_id)"""

LEDGER_TOTAL_CHECK = f"""
SELECT *, (total_price - items_total)::DECIMAL(29,2) AS difference
FROM (
    SELECT request_id, user_name, ordered_at, len(products) AS item_count, total_price,
        {ITEMS_TOTAL} AS items_total
    FROM order_ledger WHERE products IS NOT NULL
)
WHERE total_price IS DISTINCT FROM items_total"""
