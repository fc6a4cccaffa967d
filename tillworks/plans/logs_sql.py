"""DuckDB reference SQL for the queries in `tillworks.plans.logs`."""

from tillworks.plans.common_sql import PATH, as_time, time_text

_LINES = rf"""
log_lines AS (SELECT DISTINCT * FROM gateway_log),
request_lines AS (
    SELECT log_file, line_no, {as_time("parts.stamp")} AS ts, parts.verb AS http_method,
        parts.address AS url, {PATH} AS path
    FROM (
        SELECT *, regexp_extract(
            line_text, '(?s)^\[([^\]]*)\] ([A-Z]+) (.+)$', ['stamp', 'verb', 'address']) AS parts
        FROM log_lines
    )
    WHERE ts IS NOT NULL
)"""

_RESPONSES = f"""{_LINES},
status_lines AS (
    SELECT log_file, line_no, unnest(regexp_extract(
        line_text, '^INFO: +[^ ]+ - "([^ ]+) ([^ ]+) HTTP/[^ ]+" ([0-9]{{3}})(?: |$)',
        ['verb', 'target', 'code']))
    FROM log_lines
),
responses AS (
    SELECT s.log_file, s.line_no, verb, target, try_cast(code AS INT) AS status, ts
    FROM status_lines AS s
    ASOF JOIN request_lines AS r ON s.log_file = r.log_file AND s.line_no > r.line_no
    WHERE code <> ''
)"""

ACCESS_LOG_WRITE = rf"""
SELECT unnest(regexp_split_to_array(
    '[' || {time_text("ts")} || '] ' || http_method || ' ' || url, '\r\n|\r|\n')) AS line_text
FROM gateway_requests"""

ACCESS_LOG_READ = f"WITH {_LINES} SELECT * FROM request_lines"

RESPONSE_STATUS_HOURLY = f"""
WITH {_RESPONSES}
SELECT date_trunc('hour', ts) AS hour_start, status, count(*) AS response_count,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM responses GROUP BY hour_start, status"""

ORDER_SERVICE_OUTAGES = f"""
WITH {_RESPONSES},
order_calls AS (
    SELECT *, sum((status < 500)::INT) OVER in_file AS run_no, lead(ts) OVER in_file AS next_ts
    FROM responses
    WHERE verb = 'POST' AND status <> 401
        AND split_part(target, '?', 1) IN ('/api/orders', '/api/orders/bulk-auto')
    WINDOW in_file AS (PARTITION BY log_file ORDER BY line_no)
)
SELECT log_file, min(line_no) AS first_line_no, first(ts ORDER BY line_no) AS started_at,
    last(ts ORDER BY line_no) AS last_failed_at, count(*) AS failure_count,
    count(*) FILTER (status = 503) AS unreachable_count,
    last(next_ts ORDER BY line_no) AS recovered_at
FROM order_calls WHERE status >= 500 GROUP BY log_file, run_no"""

GATEWAY_EXCEPTIONS = f"""
WITH {_LINES},
traces AS (
    SELECT log_file, line_no, lead(line_no) OVER in_file AS closing_no,
        split_part(lead(line_text) OVER in_file, ':', 1) AS label
    FROM log_lines WHERE line_text NOT LIKE ' %'
    WINDOW in_file AS (PARTITION BY log_file ORDER BY line_no)
    QUALIFY line_text = 'Traceback (most recent call last):'
)
SELECT t.log_file, t.line_no,
    CASE WHEN regexp_full_match(label, '[A-Za-z0-9_.]+') AND regexp_matches(label, '[a-z]')
        THEN label END AS error_type,
    (SELECT count(*) FROM log_lines AS body
        WHERE body.log_file = t.log_file AND body.line_text LIKE '  File %'
            AND body.line_no > t.line_no AND (closing_no IS NULL OR body.line_no < closing_no))
        AS frame_count,
    ts, path
FROM traces AS t
ASOF LEFT JOIN request_lines AS r ON t.log_file = r.log_file AND t.line_no > r.line_no"""
