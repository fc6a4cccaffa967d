"""Shared DuckDB SQL expressions and CTEs that implement the business rules for the reference queries.

The SQL favours readability over performance and shares no code with the Spark jobs.
"""

from __future__ import annotations

from tillworks.plans import SAMPLE_SIGNING_KEY

PATH = "regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)', 1)"
AMOUNT = "CASE WHEN products IS NOT NULL THEN total_price ELSE price END"
SHAPE = "CASE WHEN products IS NOT NULL THEN 'bulk' ELSE 'single' END"
ITEMS_TOTAL = """CASE WHEN products IS NOT NULL
    THEN coalesce(list_sum([item.price FOR item IN products]), 0)::DECIMAL(28,2) END"""


def strict_json(text: str) -> str:
    """Return SQL that parses `text` as strict JSON, yielding null if it is invalid.

    DuckDB accepts trailing commas, NaN and Infinity, so these are rejected explicitly.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)::JSON"
    )


def strict_object(text: str) -> str:
    """Return SQL that parses `text` as a single strict JSON object, yielding null otherwise."""
    return rf"CASE WHEN regexp_matches({text}, '^\s*\{{') THEN {strict_json(text)} END"


def json_has_key(document: str, key: str) -> str:
    """Return SQL that checks whether a JSON object has the top-level `key`."""
    return f"list_contains(json_keys({document}), '{key}')"


def json_member(document: str, key: str) -> str:
    """Return SQL that extracts the value of the top-level `key` as JSON.

    Duplicate keys resolve to the last value. A missing key or JSON null yields SQL null.
    """
    position_from_end = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"nullif(json_extract({document}, '$.*')[-{position_from_end}]::VARCHAR, 'null')::JSON"


def as_text(value: str) -> str:
    """Return SQL that unescapes a JSON string and serialises any other value as compact JSON."""
    return f"json_extract_string({value}, '$')"


def as_number(value: str, number_type: str = "DECIMAL(18,2)") -> str:
    """Return SQL that casts a JSON number to `number_type`, yielding null for other values."""
    return f"try_cast(regexp_extract({value}::VARCHAR, '^[-0-9].*') AS {number_type})"


def as_time(text: str) -> str:
    """Return SQL that parses a timestamp in the services' format, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS TIMESTAMP) END"""


def time_text(ts: str) -> str:
    """Return SQL that renders a timestamp in the services' format."""
    return f"replace(strftime({ts}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def base64url(blob: str) -> str:
    """Return SQL that encodes a blob as unpadded base64url."""
    return f"rtrim(translate(to_base64({blob}), '+/', '-_'), '=')"


def signature(message: str) -> str:
    """Return SQL that computes a JWT's HS256 signature with the sample signing key."""
    key = SAMPLE_SIGNING_KEY.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key).hex() for pad in (0x36, 0x5C)
    )
    inner_digest = f"unhex(sha256(unhex('{inner_key}') || encode({message})))"
    return base64url(f"unhex(sha256(unhex('{outer_key}') || {inner_digest}))")


def _decode_segment(segment: str) -> str:
    padding = f"repeat('=', (4 - length({segment}) % 4) % 4)"
    return f"try(decode(from_base64(translate({segment}, '-_', '+/') || {padding})))"


def _is_absent_or_integer(key: str) -> str:
    is_integer = f"coalesce(regexp_full_match({json_member('claims', key)}::VARCHAR, '-?[0-9]+'), false)"
    return f"(NOT {json_has_key('claims', key)} OR {is_integer})"


ORDERS = f"""
judged_orders AS (
    SELECT request_id, ts, endpoint, doc,
        {as_text(json_member("doc", "user"))} AS user_name,
        {as_text(json_member("doc", "product"))} AS product,
        {as_number(json_member("doc", "price"))} AS price,
        CASE WHEN doc IS NULL THEN 422 WHEN {json_has_key("doc", "user")} THEN 200 ELSE 400 END
            AS status,
        CASE status WHEN 422 THEN 'Invalid body' WHEN 400 THEN 'Missing user' END AS detail
    FROM (SELECT *, {strict_object("body")} AS doc FROM order_requests)
),
accepted_orders AS (
    SELECT request_id, ts, endpoint, user_name, product, price FROM judged_orders WHERE status = 200
),
bulk_requests AS (SELECT * FROM accepted_orders WHERE endpoint = '/orders/bulk-auto'),
single_requests AS (SELECT * FROM accepted_orders WHERE endpoint = '/orders')"""

CORE_RANGE = """
core_range AS (
    SELECT count(*) AS item_count, min(id) AS first_id, max(id) AS last_id,
        coalesce(sum(price), 0)::DECIMAL(28,2) AS total_price
    FROM bulk_catalog
)"""

UPDATED_CATALOG = """
updated_catalog AS (
    SELECT id, name, price, category, brand, stock, rating, description, changed_at
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
        AND NOT is_delete
    UNION ALL
    SELECT *, NULL FROM products WHERE id NOT IN (SELECT id FROM product_updates)
)"""

LOGINS = f"""
judged_logins AS (
    SELECT request_id, ts, doc,
        CASE WHEN doc IS NULL THEN 422 ELSE 200 END AS status,
        CASE {json_has_key("doc", "username")}
            WHEN true THEN {json_member("doc", "username")} WHEN false THEN '"guest"'::JSON END
            AS user_json,
        {as_text("user_json")} AS user_name,
        CASE WHEN doc IS NOT NULL THEN epoch(date_trunc('second', ts))::BIGINT + 3600 END AS exp
    FROM (SELECT *, {strict_object("body")} AS doc FROM login_requests)
),
accepted_logins AS (
    SELECT DISTINCT request_id, ts, user_json, user_name, exp FROM judged_logins WHERE status = 200
)"""

CALLS = f"calls AS (SELECT DISTINCT *, {PATH} AS path FROM gateway_requests)"

AUDITED = f"""
token_texts AS MATERIALIZED (
    SELECT *, {PATH} AS path, epoch(date_trunc('second', ts)) AS now,
        regexp_replace(nullif(auth_header, ''), '^Bearer ', '') AS token,
        CASE WHEN regexp_full_match(token, '[A-Za-z0-9_-]*([.][A-Za-z0-9_-]*){{2}}')
            THEN string_split(token, '.') END AS parts,
        {_decode_segment("parts[1]")} AS header_text,
        {_decode_segment("parts[2]")} AS claims_text
    FROM gateway_requests
),
token_parts AS MATERIALIZED (
    SELECT *, {strict_object("header_text")} AS head, {strict_object("claims_text")} AS claims
    FROM token_texts
),
token_faults AS MATERIALIZED (
    SELECT *, CASE
        WHEN head IS NULL THEN 'malformed'
        WHEN {as_text(json_member("head", "alg"))} IS DISTINCT FROM 'HS256' THEN 'algorithm'
        WHEN parts[3] <> {signature("parts[1] || '.' || parts[2]")} THEN 'signature'
        WHEN claims IS NULL OR NOT ({_is_absent_or_integer("exp")}
            AND {_is_absent_or_integer("nbf")} AND {_is_absent_or_integer("iat")}) THEN 'claims'
        WHEN {as_number(json_member("claims", "exp"), "DOUBLE")} <= now THEN 'expired'
        WHEN {as_number(json_member("claims", "nbf"), "DOUBLE")} > now
            OR {as_number(json_member("claims", "iat"), "DOUBLE")} > now THEN 'not_yet_valid'
        END AS fault
    FROM token_parts
),
audited AS (
    SELECT request_id, ts, client_addr, http_method, path, token, fault,
        fault IS NULL AS token_valid,
        CASE WHEN token_valid THEN {as_text(json_member("claims", "user"))} END AS user_name,
        CASE WHEN token_valid THEN {as_number(json_member("claims", "exp"), "BIGINT")} END AS exp,
        CASE WHEN path IN ('/api/auth/login', '/favicon.ico') THEN 'public'
            WHEN token IS NULL THEN 'missing' WHEN token_valid THEN 'allowed' ELSE 'invalid' END
            AS outcome,
        CASE WHEN outcome IN ('missing', 'invalid') THEN 401 END AS status,
        CASE outcome WHEN 'missing' THEN 'Missing token' WHEN 'invalid' THEN 'Invalid token' END
            AS detail
    FROM token_faults
)"""
