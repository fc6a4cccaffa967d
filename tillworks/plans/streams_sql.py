"""DuckDB SQL queries that compute the final results of `tillworks.plans.streams`."""

from tillworks.plans.common_sql import AUDITED, CORE_RANGE, ORDERS, UPDATED_CATALOG
from tillworks.plans.ledger_sql import FILE_ORDERS
from tillworks.plans.orders_sql import SINGLE_ORDER_JOB
from tillworks.plans.traffic_sql import VISITS

BULK_ORDER_STREAM = f"""
WITH {ORDERS}, {CORE_RANGE}
SELECT request_id, user_name, item_count, total_price, ts AS ordered_at
FROM bulk_requests, core_range"""

SINGLE_ORDER_STREAM = SINGLE_ORDER_JOB

ORDER_SPEND_STREAM = f"""
WITH {ORDERS}, {CORE_RANGE},
charges AS (
    SELECT request_id, ts, user_name, total_price AS amount FROM bulk_requests, core_range
    UNION SELECT request_id, ts, user_name, price FROM single_requests
)
SELECT user_name, count(*) AS order_count, coalesce(sum(amount), 0) AS spend,
    max(ts) AS last_order_at
FROM charges WHERE user_name IS NOT NULL GROUP BY user_name"""

LEDGER_FILES_STREAM = f"""
WITH {FILE_ORDERS}
SELECT ordered_at::DATE AS order_date, count(DISTINCT file_name) AS file_count,
    count(*) AS order_count,
    coalesce(sum(CASE WHEN item_count IS NULL THEN price ELSE total_price END), 0) AS revenue
FROM file_orders GROUP BY ALL"""

REQUEST_AUDIT_STREAM = f"""
WITH {AUDITED} SELECT request_id, ts, path, outcome, status, detail FROM audited"""

AUTHORIZED_ORDERS_STREAM = f"""
WITH {AUDITED}, {ORDERS}
SELECT DISTINCT request_id, endpoint, o.user_name, o.ts AS ordered_at,
    epoch_us(o.ts) - epoch_us(g.ts) AS delay_micros
FROM accepted_orders AS o JOIN (SELECT DISTINCT * FROM audited) AS g USING (request_id)
WHERE outcome = 'allowed' AND abs(delay_micros) <= 10000000"""

AUTH_FAILURE_ALERTS_STREAM = f"""
WITH {AUDITED},
failures AS (
    SELECT DISTINCT request_id, client_addr, outcome, time_bucket(INTERVAL 5 MINUTE, ts) AS slot
    FROM audited WHERE status = 401 AND client_addr IS NOT NULL
)
SELECT client_addr, window_start, count(*) AS failure_count,
    count(*) FILTER (outcome = 'invalid') AS invalid_count
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start FROM failures)
GROUP BY ALL HAVING failure_count >= 10"""

BROWSE_SESSIONS_STREAM = f"""
WITH calls AS (SELECT DISTINCT * FROM product_requests), {VISITS}
SELECT client_addr, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS request_count,
    count(product_id) AS lookup_count
FROM visits GROUP BY client_addr, visit_no"""

CATALOG_TOTALS_STREAM = f"""
WITH {UPDATED_CATALOG}
SELECT category, count(*) AS total_products, coalesce(sum(price), 0)::DECIMAL(28,2) AS total_price
FROM updated_catalog GROUP BY category"""
