"""DuckDB reference SQL for the queries in `tillworks.plans.gateway`."""

from tillworks.plans.common_sql import AUDITED, CORE_RANGE, LOGINS, ORDERS, PATH

PROTECTED_REQUESTS = f"""
SELECT request_id, ts, http_method, {PATH} AS path FROM gateway_requests
WHERE path NOT IN ('/api/auth/login', '/favicon.ico')"""

BEARER_EXTRACT = """
SELECT request_id, coalesce(auth_header LIKE 'Bearer %', false) AS had_prefix,
    length(token)::INT AS token_length, sha256(token) AS token_sha256
FROM (
    SELECT *, regexp_replace(nullif(auth_header, ''), '^Bearer ', '') AS token FROM gateway_requests
)"""

TOKEN_VERIFY = (
    f"WITH {AUDITED} SELECT request_id, token_valid, user_name, exp FROM audited"
)

REQUEST_AUTH_AUDIT = (
    f"WITH {AUDITED} SELECT request_id, path, outcome, status, detail FROM audited"
)

ROUTE_RESOLVE = f"""
SELECT request_id, g.http_method, path,
    CASE WHEN service IS NOT NULL THEN 'matched'
        WHEN path IN (SELECT route_path FROM gateway_routes) THEN 'method_not_allowed'
        ELSE 'not_found' END AS route_status,
    service, upstream_path
FROM (SELECT *, {PATH} AS path FROM gateway_requests) AS g
LEFT JOIN gateway_routes AS r ON r.route_path = g.path AND r.http_method = g.http_method"""

GATEWAY_AUDIT_JOB = f"""
WITH {AUDITED}
SELECT request_id, ts::DATE AS request_date, g.http_method, path, outcome,
    CASE WHEN g.status = 401 THEN 401 WHEN service IS NOT NULL THEN NULL
        WHEN path IN (SELECT route_path FROM gateway_routes) THEN 405 ELSE 404 END AS status,
    service, upstream_path
FROM audited AS g LEFT JOIN gateway_routes AS r
    ON r.route_path = g.path AND r.http_method = g.http_method AND g.status IS NULL"""

GATEWAY_CHECKOUT_JOB = f"""
WITH {AUDITED}, {ORDERS}, {CORE_RANGE},
answers AS (
    SELECT DISTINCT request_id, coalesce(g.status, o.status) AS status,
        CASE WHEN g.status = 401 THEN g.detail WHEN o.status IS NULL THEN 'Not received'
            ELSE coalesce(o.detail, 'Bulk order created') END AS detail,
        CASE WHEN g.status IS NULL THEN o.user_name END AS user_name
    FROM (SELECT DISTINCT * FROM audited) AS g LEFT JOIN judged_orders AS o USING (request_id)
    WHERE http_method = 'POST' AND path = '/api/orders/bulk-auto'
)
SELECT answers.*, item_count AS total_products, total_price
FROM answers LEFT JOIN core_range ON status = 200"""

GATEWAY_SINGLE_CHECKOUT_JOB = f"""
WITH {AUDITED}, {ORDERS},
followed AS (
    SELECT DISTINCT request_id, g.status AS refusal, g.detail AS reason, o.* EXCLUDE (request_id),
        o.ts > g.ts + INTERVAL 10 SECOND AS is_late,
        coalesce(g.status IS NULL AND o.status = 200, false) AS order_created
    FROM (SELECT DISTINCT * FROM audited) AS g LEFT JOIN judged_orders AS o USING (request_id)
    WHERE http_method = 'POST' AND path = '/api/orders'
)
SELECT request_id, coalesce(refusal, if(is_late, 500, status)) AS status,
    CASE WHEN refusal = 401 THEN reason WHEN ts IS NULL THEN 'Not received'
        WHEN is_late THEN 'Timed out' ELSE coalesce(detail, 'Order created') END AS detail,
    if(order_created, user_name, NULL) AS user_name, if(order_created, product, NULL) AS product,
    if(order_created, price, NULL) AS price, order_created
FROM followed"""

ORDERS_AFTER_TIMEOUT = f"""
WITH {AUDITED}, {ORDERS}
SELECT DISTINCT request_id, o.user_name, product, price, g.ts AS called_at,
    epoch_us(o.ts) - epoch_us(g.ts) AS delay_micros
FROM (SELECT DISTINCT * FROM audited) AS g JOIN accepted_orders AS o USING (request_id)
WHERE http_method = 'POST' AND path = '/api/orders' AND outcome = 'allowed'
    AND delay_micros > 10000000"""

MASKED_BULK_REJECTIONS = f"""
WITH {AUDITED}, {ORDERS}
SELECT DISTINCT request_id, g.ts AS called_at, client_addr, g.user_name AS token_user, o.status,
    o.detail
FROM (SELECT DISTINCT * FROM audited) AS g JOIN judged_orders AS o USING (request_id)
WHERE http_method = 'POST' AND path = '/api/orders/bulk-auto' AND outcome = 'allowed'
    AND o.status <> 200"""

LOGIN_CLAIMS = (
    f"WITH {LOGINS} SELECT request_id, status, user_name, exp FROM judged_logins"
)
