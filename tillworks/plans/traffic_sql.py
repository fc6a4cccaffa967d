"""DuckDB SQL equivalents of the queries in `tillworks.plans.traffic`."""

from tillworks.plans.common_sql import AUDITED, CALLS, LOGINS

# Assigns session and request sequence numbers per client. Expects a table named `calls`.
VISITS = """
visits AS (
    SELECT *, sum(is_first::INT) OVER in_order AS visit_no, row_number() OVER in_order AS call_no
    FROM (
        SELECT *, coalesce(ts > INTERVAL 30 MINUTE + lag(ts) OVER (
            PARTITION BY client_addr ORDER BY ts, request_id), true) AS is_first
        FROM calls WHERE client_addr IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY client_addr ORDER BY ts, request_id)
)"""

ROUTE_TRAFFIC_HOURLY = f"""
WITH {AUDITED},
routed AS (
    SELECT g.*, coalesce(r.service, 'unrouted') AS target,
        count(*) OVER (PARTITION BY target, date_trunc('minute', ts)) AS in_minute
    FROM (SELECT DISTINCT * FROM audited) AS g
    LEFT JOIN gateway_routes AS r ON r.route_path = g.path AND r.http_method = g.http_method
)
SELECT date_trunc('hour', ts) AS hour_start, target AS service, count(*) AS request_count,
    count(*) FILTER (outcome = 'missing') AS missing_count,
    count(*) FILTER (outcome = 'invalid') AS invalid_count,
    count(DISTINCT client_addr) AS client_count, max(in_minute) AS peak_per_minute
FROM routed GROUP BY ALL"""

CLIENT_SESSIONS = f"""
WITH {CALLS}, {VISITS}
SELECT client_addr, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS request_count,
    arg_min(path, call_no) AS entry_path, arg_max(path, call_no) AS exit_path
FROM visits GROUP BY client_addr, visit_no"""

PURCHASE_FUNNEL = f"""
WITH {CALLS}, {VISITS},
trails AS (
    SELECT min(ts)::DATE AS visit_date, string_agg(CASE
        WHEN http_method = 'POST' AND path = '/api/auth/login' THEN 'L'
        WHEN http_method = 'GET' AND path = '/api/products' THEN 'B'
        WHEN http_method = 'POST' AND path IN ('/api/orders', '/api/orders/bulk-auto') THEN 'O'
        ELSE '' END, '' ORDER BY call_no) AS trail
    FROM visits GROUP BY client_addr, visit_no
)
SELECT visit_date, count(*) AS session_count, count(*) FILTER (trail LIKE '%L%') AS logged_in,
    count(*) FILTER (trail LIKE '%L%B%') AS browsed,
    count(*) FILTER (trail LIKE '%L%B%O%') AS ordered
FROM trails GROUP BY visit_date"""

RATE_LIMIT_BREACHES = f"""
WITH {CALLS},
loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY client_addr ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS recent
    FROM calls WHERE client_addr IS NOT NULL
)
SELECT client_addr, ts::DATE AS request_date, count(*) AS breach_count, max(recent) AS peak_load,
    min(ts) AS first_breach_at
FROM loads WHERE recent > 20 GROUP BY ALL"""

UNKNOWN_PATHS_TOP = f"""
WITH {CALLS},
patterns AS (
    SELECT regexp_replace(path, '[0-9]+', '#', 'g') AS path_pattern, count(*) AS request_count,
        count(DISTINCT client_addr) AS client_count, min(ts) AS first_seen
    FROM calls WHERE path NOT IN (SELECT route_path FROM gateway_routes) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY request_count DESC, path_pattern)::INT AS place, *
FROM patterns QUALIFY place <= 50"""

UNROUTED_PRODUCT_DEMAND = f"""
WITH {CALLS},
demand AS (
    SELECT id_text, count(*) AS request_count,
        CASE WHEN regexp_full_match(id_text, '-?[0-9]+') THEN try_cast(id_text AS BIGINT) END
            AS product_id
    FROM (SELECT *, regexp_extract(path, '^/api/products/([^/]+)$', 1) AS id_text FROM calls)
    WHERE http_method = 'GET' AND id_text <> '' GROUP BY id_text
)
SELECT demand.*,
    CASE WHEN product_id IS NULL THEN 'Invalid id' WHEN id IS NULL THEN 'Not found' ELSE 'Found' END
        AS answer,
    name
FROM demand LEFT JOIN products ON id = product_id"""

DROPPED_CATEGORY_FILTERS = f"""
WITH {AUDITED},
filters AS (
    SELECT DISTINCT request_id, client_addr,
        string_split(regexp_extract(split_part(url, '#', 1), '[?](.*)', 1), '&') AS pairs,
        url_decode(replace([pair[10:] FOR pair IN pairs IF pair LIKE 'category=%'][-1], '+', ' '))
            AS wanted
    FROM gateway_requests
    WHERE request_id IN (
        SELECT request_id FROM audited
        WHERE outcome = 'allowed' AND http_method = 'GET' AND path = '/api/products')
),
demand AS (
    SELECT wanted AS category, count(*) AS request_count,
        count(DISTINCT client_addr) AS client_count,
        (SELECT count(*) FROM products WHERE products.category = wanted) AS products_wanted,
        (SELECT count(*) FROM products) AS products_sent
    FROM filters WHERE wanted <> '' GROUP BY wanted
)
SELECT *, request_count * (products_sent - products_wanted) AS total_surplus FROM demand"""

LIVE_TOKENS_PEAK = f"""
WITH {LOGINS},
moments AS (
    SELECT exp - 3600 AS moment FROM accepted_logins
    UNION SELECT floor(exp / 3600)::BIGINT * 3600 FROM accepted_logins
),
loads AS (
    SELECT make_timestamp(moment * 1000000) AS instant, count(*) AS live,
        count(*) FILTER (exp - 3600 = moment) AS issued
    FROM moments JOIN accepted_logins ON exp - 3600 <= moment AND moment < exp GROUP BY moment
)
SELECT date_trunc('hour', instant) AS hour_start, sum(issued)::BIGINT AS issued_count,
    max(live) AS peak_live, first(instant ORDER BY live DESC, instant) AS peak_at
FROM loads GROUP BY hour_start"""

SERVICE_DELIVERY_DAILY = f"""
WITH {AUDITED},
arrivals AS (
    SELECT request_id, 'auth' AS service, ts FROM login_requests
    UNION SELECT request_id, 'order', ts FROM order_requests
),
routes AS (
    SELECT g.ts::DATE AS request_date, service, upstream_path, count(*) AS forwarded_count,
        count(a.ts) AS n, list_sort(list(epoch_us(a.ts) - epoch_us(g.ts))) AS delays
    FROM (SELECT DISTINCT * FROM audited WHERE status IS NULL) AS g
    JOIN gateway_routes AS r ON r.route_path = g.path AND r.http_method = g.http_method
    LEFT JOIN arrivals AS a USING (request_id, service)
    WHERE service IN ('auth', 'order') GROUP BY ALL
)
SELECT request_date, service, upstream_path, forwarded_count, forwarded_count - n AS lost_count,
    delays[(50 * n + 99) // 100] AS p50_micros, delays[(95 * n + 99) // 100] AS p95_micros,
    delays[(99 * n + 99) // 100] AS p99_micros, delays[n] AS max_micros
FROM routes"""
