"""DuckDB SQL equivalents of the queries in `tillworks.plans.security`."""

from tillworks.plans.common_sql import (
    AUDITED,
    CALLS,
    LOGINS,
    ORDERS,
    as_number,
    as_text,
    json_member,
)

ORDER_IDENTITY_AUDIT = f"""
WITH {AUDITED}, {ORDERS}
SELECT DISTINCT request_id, o.user_name AS order_user, g.user_name AS token_user,
    CASE WHEN g.ts IS NULL THEN 'bypassed' WHEN NOT token_valid THEN 'no_valid_token'
        WHEN order_user IS NULL OR token_user IS NULL THEN 'anonymous'
        WHEN order_user <> token_user THEN 'mismatch' ELSE 'match' END AS verdict
FROM accepted_orders AS o LEFT JOIN (SELECT DISTINCT * FROM audited) AS g USING (request_id)"""

TOKEN_FAILURE_REASONS = f"""
WITH {AUDITED}
SELECT ts::DATE AS request_date, fault AS reason, count(DISTINCT request_id) AS request_count,
    count(DISTINCT client_addr) AS client_count
FROM audited WHERE outcome = 'invalid' GROUP BY ALL"""

TOKEN_LOGIN_TRACE = f"""
WITH {AUDITED}, {LOGINS},
used AS (
    SELECT user_name, exp, count(DISTINCT request_id) AS request_count, min(ts) AS first_used,
        max(ts) AS last_used
    FROM audited WHERE token_valid GROUP BY ALL
)
SELECT *, (SELECT min(request_id) FROM accepted_logins AS l
    WHERE l.exp = used.exp AND l.user_name IS NOT DISTINCT FROM used.user_name) AS login_request_id
FROM used"""

SHARED_TOKENS = f"""
WITH {AUDITED},
uses AS (
    SELECT *, lag(client_addr) OVER (PARTITION BY token ORDER BY ts, request_id) AS earlier_addr
    FROM (SELECT DISTINCT * FROM audited WHERE token_valid AND client_addr IS NOT NULL)
)
SELECT sha256(token) AS token_sha256, user_name, count(DISTINCT client_addr) AS address_count,
    count(*) AS request_count, count(*) FILTER (client_addr <> earlier_addr) AS switch_count
FROM uses GROUP BY ALL HAVING address_count > 1"""

_JUDGED_BY_AGE = f"""{AUDITED},
judged_by_age AS (
    SELECT DISTINCT request_id, ts, client_addr, path, fault,
        http_method = 'POST' AND path IN ('/api/orders', '/api/orders/bulk-auto') AS is_order,
        {as_text(json_member("claims", "user"))} AS user_name,
        now - ({as_number(json_member("claims", "exp"), "DOUBLE")} - 3600) AS age
    FROM token_faults
    WHERE coalesce(fault, 'expired') = 'expired' AND path NOT IN ('/api/auth/login', '/favicon.ico')
)"""

TOKEN_LIFETIME_TRADEOFF = f"""
WITH {_JUDGED_BY_AGE}
SELECT lifetime_minutes, count(age) AS refused_count, count(*) FILTER (is_order) AS refused_orders,
    count(DISTINCT client_addr) AS client_count
FROM (SELECT unnest([5, 15, 30, 60, 120, 480, 1440]) AS lifetime_minutes)
LEFT JOIN judged_by_age ON age >= 60 * lifetime_minutes GROUP BY lifetime_minutes"""

EXPIRED_ORDER_RECOVERY = f"""
WITH {_JUDGED_BY_AGE},
order_calls AS (SELECT * FROM judged_by_age WHERE is_order AND user_name IS NOT NULL)
SELECT e.request_id, e.user_name, e.path, e.ts AS refused_at, r.request_id AS retry_request_id,
    r.ts AS retried_at
FROM order_calls AS e LEFT JOIN (SELECT * FROM order_calls WHERE fault IS NULL) AS r
    ON r.user_name = e.user_name AND (r.ts, r.request_id) > (e.ts, e.request_id)
    AND r.ts <= e.ts + INTERVAL 30 MINUTE
WHERE e.fault = 'expired'
QUALIFY row_number() OVER (PARTITION BY e.request_id ORDER BY r.ts, r.request_id) = 1"""

LOGIN_NAME_SPRAYING = f"""
WITH {LOGINS}, {CALLS}
SELECT client_addr, date_trunc('hour', l.ts) AS hour_start,
    count(DISTINCT user_name) AS name_count, count(*) AS login_count
FROM accepted_logins AS l JOIN calls USING (request_id)
WHERE user_name IS NOT NULL AND client_addr IS NOT NULL
GROUP BY ALL HAVING name_count >= 5"""
