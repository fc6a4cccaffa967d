"""DuckDB SQL equivalents of the queries in `tillworks.plans.sales`."""

from tillworks.plans.common_sql import AMOUNT, SHAPE

DAILY_REVENUE = f"""
SELECT *, sum(revenue) OVER (
    PARTITION BY shape ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d
FROM (
    SELECT ordered_at::DATE AS order_date, {SHAPE} AS shape, count(*) AS order_count,
        count(DISTINCT user_name) AS buyer_count, coalesce(sum({AMOUNT}), 0) AS revenue
    FROM order_ledger GROUP BY ALL
)"""

USER_ORDER_SUMMARY = f"""
WITH buyers AS (
    SELECT user_name, count(*) AS order_count, count(products) AS bulk_count,
        coalesce(sum({AMOUNT}), 0) AS spend, min(ordered_at) AS first_order_at,
        max(ordered_at) AS last_order_at
    FROM order_ledger WHERE user_name IS NOT NULL GROUP BY user_name
),
favourites AS (
    SELECT user_name, product AS favourite_product FROM order_ledger
    WHERE products IS NULL AND product IS NOT NULL GROUP BY user_name, product
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY count(*) DESC, product) = 1
)
SELECT *, rank() OVER (ORDER BY spend DESC) AS spend_rank
FROM buyers LEFT JOIN favourites USING (user_name)"""

BUYER_COHORT_RETENTION = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT user_name, date_trunc('week', min(ordered_at))::DATE AS cohort_week
        FROM order_ledger WHERE user_name IS NOT NULL GROUP BY user_name
    )
)
SELECT cohort_week, ((ordered_at::DATE - cohort_week) // 7)::INT AS week_no,
    count(DISTINCT user_name) AS active_buyers, cohort_size,
    active_buyers / cohort_size AS retention
FROM order_ledger JOIN members USING (user_name)
GROUP BY cohort_week, week_no, cohort_size"""

BULK_REVENUE_ROLLUP = """
WITH sold AS (
    SELECT order_month, item.category, item.brand, item.price
    FROM (
        SELECT date_trunc('month', ordered_at)::DATE AS order_month, unnest(products) AS item
        FROM order_ledger
    )
    WHERE item IS NOT NULL
)
SELECT CASE grouping(order_month, category, brand)
        WHEN 0 THEN 'brand' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
    order_month, category, brand, count(*) AS units, coalesce(sum(price), 0) AS revenue
FROM sold GROUP BY ROLLUP (order_month, category, brand) HAVING count(*) > 0"""

EMBEDDED_PRICE_DRIFT = """
SELECT item.id AS id, count(*) AS units, min(item.price) AS min_price, max(item.price) AS max_price,
    coalesce(sum(item.price), 0) AS charged, count(p.id) = 0 AS is_retired,
    min(p.price) AS current_price,
    CASE WHEN NOT is_retired THEN count(*) FILTER (item.price IS DISTINCT FROM p.price) END
        AS units_off_price
FROM (SELECT unnest(products) AS item FROM order_ledger) LEFT JOIN products AS p ON p.id = item.id
WHERE item.id IS NOT NULL GROUP BY item.id"""

EMBEDDED_CATALOG_CHANGES = """
WITH sightings AS (
    SELECT DISTINCT [{id: item.id, price: item.price} FOR item IN products] AS items, ordered_at ts
    FROM order_ledger WHERE len(products) > 0
),
pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY items ORDER BY ts) + INTERVAL 1 DAY AS paused
    FROM sightings
),
spells AS (
    SELECT items, min(ts) AS since, max(ts) AS last_seen
    FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY items ORDER BY ts) n FROM pauses)
    GROUP BY items, n
),
switches AS (
    SELECT ts AS first_seen, max(since) AS since
    FROM (SELECT DISTINCT ts FROM sightings) JOIN spells ON ts BETWEEN since AND last_seen
    GROUP BY ts QUALIFY max(since) IS DISTINCT FROM lag(max(since)) OVER (ORDER BY ts)
),
versions AS (SELECT *, row_number() OVER (ORDER BY first_seen) AS step FROM switches),
entries AS (
    SELECT step, item.id AS id, min(item.price) AS price
    FROM (SELECT step, unnest(items) AS item FROM versions JOIN spells USING (since))
    WHERE item.id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT coalesce(n.step, o.step + 1) AS step, coalesce(n.id, o.id) AS id,
        CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'retired'
            WHEN o.price IS DISTINCT FROM n.price THEN 'repriced' END AS change,
        o.price AS old_price, n.price AS new_price
    FROM entries AS o FULL JOIN entries AS n ON n.step = o.step + 1 AND n.id = o.id
)
SELECT 1 + dense_rank() OVER (ORDER BY step) AS version_no, id, change, old_price, new_price,
    first_seen
FROM compared JOIN versions USING (step) WHERE change IS NOT NULL AND step > 1"""
