"""A small shop dataset with boundary cases, nulls, duplicates and one hot key per table.

All data is synthetic, including the tokens and the deliberately malformed JSON and log text. The
timestamps span New York's daylight saving time gap in March 2025.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support import to_epoch_seconds, money, product, encode_jwt_segment, token

BASE_TIME = datetime(2025, 3, 8, 23, 58)
GAP_SECONDS = [
    0,
    0,
    0,
    0.000001,
    0.12,
    1,
    1,
    2,
    5,
    59.999999,
    60,
    60.000001,
    300,
    1800,
    1800.000001,
    3600,
]
EDGE_CASE_USERS = [
    "ann",
    "Ann",
    "ann ",
    "",
    "guest",
    "zoë",
    "￿",
    "😀",
    'q"\\',
    "a\n\x7f\x1f",
]
USERS = ["hot"] * 6 + EDGE_CASE_USERS
ADDRESSES = ["10.0.0.9"] * 5 + ["10.0.0.1", "10.0.0.2", "2001:db8::1", "", None]
CATEGORIES = ["Kitchen"] * 4 + [
    "kitchen",
    "Kitchen ",
    "Café",
    "CAFÉ",
    "",
    "  ",
    "\t",
    None,
]
PRICES = [None, 0, -1.5, 1, 1, 1, 2.25, 19.99, "9999999999999999.99"]
PRODUCT_NAMES = [
    "Tea Pot",
    "tea  pot",
    "Tea Pots",
    "Tea Pit",
    "a",
    "😀 mug",
    " ",
    "",
    None,
    "long " * 30,
]

ROUTES = [
    ("POST", "/api/auth/login", "auth", "/login"),
    ("GET", "/api/products", "product", "/products"),
    ("PUT", "/api/products", "admin", "/upload"),
    ("POST", "/api/orders", "order", "/orders"),
    ("POST", "/api/orders/bulk-auto", "order", "/orders/bulk-auto"),
]

EDGE_CASE_TARGETS = [
    "",
    "?next=/api/products",
    "/",
    "/favicon.ico",
    "/api/auth/login/",
    "/api/auth/login?x=1#y",
    "/api/products#top",
    "/api/products?category=Boats&category=Caf%C3%A9#category=Kitchen",
    "/api/products?subcategory=Boats&category=Kitchen+",
    "/api/products?category=100%",
    "/api/products?category=",
    "/API/Products",
    "//api/products",
    "/api/tea kettle/12/٣",
    "/api/products/",
    "/api/products/007",
    "/api/products/7",
    "/api/products/-1",
    "/api/products/+7",
    "/api/products/7 ",
    "/api/products/7/reviews",
    "/api/products/-9223372036854775808",
    "/api/products/9223372036854775808",
    "/api/orders/bulk-auto/",
    "/other?to=/api/orders/bulk-auto",
]

# KEY is a placeholder for `user` in orders and `username` in logins.
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"KEY":"ann"}]',
    "{}",
    " \t{ }\r\n",
    "KEY=ann",
    "{KEY:ann}",
    "{'KEY':'ann'}",
    '{"KEY":"ann"',
    '{"KEY":"an',
    '{"KEY":"ann",}',
    '{"KEY":"ann"} ok',
    '{"KEY":"ann"}}',
    '{"KEY":"ann"}]',
    '{"KEY":"ann"},"value":{"KEY":"bob"}',
    '{"KEY":"ann"},{"KEY":"bob"}',
    '{"KEY":"ann"}{"KEY":"bob"}',
    '{"KEY":"ann","price":NaN}',
    '{"KEY":"ann","price":01}',
    '{"KEY":"ann","note":"raw\ttab"}',
    '{"KEY":"ann","note":"\\q"}',
    '{"KEY":null}',
    '{"KEY":"ann","KEY":null}',
    '{"KEY":7,"KEY":"last"}',
    '{"KEY":12345}',
    '{"KEY":"12345"}',
    '{"KEY":"null"}',
    '{"KEY":true,"product":false}',
    '{"KEY":{"b": 1, "a": [2, "é"]},"product":[1, {"x": null}]}',
    '{"KEY":"a}b","product":"]}"}',
    '{"x":{"KEY":"ann"}}',
    '{"User":"ann","Username":"ann","":1,"é":2,"a,b":3}',
    '{"\\u0075ser":"escaped","\\u0075sername":"escaped"}',
    '{"KEY":"\\\\u00E9","damage":"x","value":1}',
    '{"KEY":"ann","price":"12"}',
    '{"KEY":"ann","price":1e30}',
    '{"KEY":"ann","price":1.5E2}',
    '{"KEY":"ann","price":1.005}',
    '{"KEY":"ann","price":-2.675}',
    '{"KEY":"ann","price":-0.004}',
    '{"KEY":"ann","price":true}',
    '{"KEY":"ann","price":3,"price":"x"}',
    '{"KEY":"ann","price":{"a":1,"a":2},"device":{"a":1,"a":2}}',
]

EDGE_CASE_LOG_LINES = [
    "",
    " ",
    "Traceback (most recent call last):",
    "Traceback (most recent call last): ",
    '  File "gw.py", line 1, in relay',
    "   File too deep",
    "ERROR:    Handler failed",
    "upstream.ReadTimeout",
    "[2025-02-30 10:00:00] GET http://shop.test/",
    "[2025-03-09 24:00:00] GET http://shop.test/",
    "[2025-03-09 02:30:60] GET http://shop.test/",
    "[2025-03-09 02:30:00.12] GET http://shop.test/",
    "[2025-03-09 02:30:00] get http://shop.test/",
    "[2025-03-09 02:30:00] GET ",
    "[2025-03-09 02:30:00] GET  two spaces",
    "[1969-12-31 23:59:59.500000] GET http://shop.test/a] b?c",
    "gw | [2025-03-09 02:30:00] GET http://shop.test/",
    'INFO: c - "POST /api/orders HTTP/1.1" 5000',
    'INFO:c - "POST /api/orders HTTP/1.1" 500',
    'INFO: c - "GET /tea kettle HTTP/1.1" 404 Not Found',
    'INFO: c - "GET /x HTTP/1.1" 007',
]

_SINGLE_ORDER_JSON = (
    '{"user":"ann","product":"a ] b }","price":1.005,"timestamp":"2024-10-01 10:00:00"}'
)
_BULK_ORDER_JSON = (
    '{"user":7,"products":[{"id":1,"price":2.675},{"id":2},null,{"price":-1,"rating":4}],'
    '"total_price":1,"timestamp":"2024-10-02 10:00:00.120000","extra":[{"a":1,"a":2}]}'
)
FILE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "[]",
    "{}",
    "[{}]",
    "null",
    "12",
    "[null]",
    "[[]]",
    "not json",
    _SINGLE_ORDER_JSON,
    f"[{_SINGLE_ORDER_JSON}]",
    f"[{_SINGLE_ORDER_JSON}]",
    f"\n[ {_SINGLE_ORDER_JSON} ,\n{_SINGLE_ORDER_JSON}, {_BULK_ORDER_JSON} ]\n",
    f"{_SINGLE_ORDER_JSON},{_SINGLE_ORDER_JSON}",
    f"{_SINGLE_ORDER_JSON}]}}",
    f"[{_SINGLE_ORDER_JSON},5]",
    f"[{_SINGLE_ORDER_JSON},5",
    f"[{_SINGLE_ORDER_JSON},]",
    f"[{_SINGLE_ORDER_JSON}",
    f"[{_SINGLE_ORDER_JSON},{_BULK_ORDER_JSON}",
    f"[{_SINGLE_ORDER_JSON},{_BULK_ORDER_JSON[:-20]}",
    f"[{_SINGLE_ORDER_JSON},{_BULK_ORDER_JSON}]{_SINGLE_ORDER_JSON[20:]}]",
    f"[{_SINGLE_ORDER_JSON}],{_SINGLE_ORDER_JSON}]",
    f"[{_SINGLE_ORDER_JSON}]}}",
    f"[{_SINGLE_ORDER_JSON} {_SINGLE_ORDER_JSON}]",
    f'[{_SINGLE_ORDER_JSON},{{"price":NaN}},{_SINGLE_ORDER_JSON}]',
    "[{'user':'ann'}]",
    *(
        f"[{_SINGLE_ORDER_JSON},{{{members}}}{ending}"
        for ending in ("]", ",")
        for members in (
            '"price":"12"',
            '"price":1e30',
            '"total_price":"much"',
            '"products":[]',
            '"products":""',
            '"products":{"id":1}',
            '"products":[5]',
            '"products":[{"price":"5"},{"price":2}]',
            '"products":[{"id":"one"}]',
            '"timestamp":"yesterday"',
            '"timestamp":"2024-02-30 10:00:00"',
            '"timestamp":"2024-10-01T10:00:00"',
            '"timestamp":5',
            '"user":null,"price":null,"products":null,"timestamp":null',
        )
    ),
]


def edge_case_auth_headers(now: int) -> list[str | None]:
    valid_token = token({"user": "ann", "exp": now + 1})
    header, claims, _ = valid_token.split(".")
    return [
        None,
        "",
        " ",
        "Bearer",
        "Bearer ",
        "Bearer ..",
        "Bearer a.b.c",
        "Bearer é😀",
        valid_token,
        f"bearer {valid_token}",
        f"Bearer  {valid_token}",
        f"Bearer Bearer {valid_token}",
        f"Bearer {valid_token}\n",
        f"Bearer {valid_token}=",
        f"Bearer {valid_token}.",
        f"Bearer {valid_token[:-2]}",
        f"{header}.{claims}",
        f"{header}.{claims}.",
        f"{encode_jwt_segment(json.dumps({'alg': 'none'}))}.{claims}.",
        token({"user": "ann"}, key="another-key"),
        token({"user": "ann"}, header='{"alg":"hs256"}'),
        token({"user": "ann"}, header='{"typ":"JWT"}'),
        token({"user": "ann"}, header='{"alg":"none","alg":"HS256"}'),
        token({"user": "ann"}, header='{"alg":"HS256"} x'),
        token({"user": "ann"}, header='["HS256"]'),
        token({"user": "ann", "exp": now}),
        token({"user": "ann", "exp": -1}),
        token({"user": "ann", "exp": 10**19}),
        token({"user": "ann", "exp": None}),
        token({"user": "ann", "exp": True}),
        token({"user": "ann", "exp": str(now + 9)}),
        token({"user": "ann", "exp": float(now + 9)}),
        token({"user": "ann", "nbf": now, "iat": now}),
        token({"user": "ann", "nbf": now + 1}),
        token({"user": "ann", "iat": now + 1, "exp": now}),
        token({"user": "ann", "iat": now + 1}),
        token({"user": {"id": 7}, "scope": "x" * 3000}),
        token({"user": "???>>>~~~"}),
        token({}),
        token(""),
        token('["ann"]'),
        token('{"user":"ann"} x'),
        token(b'{"user":"\xff"}'),
    ]


def _generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate bursts of close or equal timestamps, with gaps at and around the rule thresholds."""
    ts, timestamps = BASE_TIME, []
    for index in range(count):
        in_burst = index % 150 < 110
        ts += timedelta(
            seconds=rng.choice(GAP_SECONDS[:8] if in_burst else GAP_SECONDS)
        )
        timestamps.append(ts)
    return timestamps


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(all_rows)
    return all_rows


def _generate_product(rng: random.Random, id: int) -> tuple:
    return product(
        id,
        rng.choice(PRICES),
        rng.choice(CATEGORIES),
        name=rng.choice(PRODUCT_NAMES),
        brand=rng.choice(["Acme", "Acme", "", None]),
        stock=rng.choice([None, -2, 0, 0, 3, 40, 2**63 - 1]),
        rating=rng.choice([None, 0.0, -0.0, 4.5, 5.0, 87.0, -1.0, float("nan")]),
        description=rng.choice([None, "", 'two\nlines, "quoted" 😀']),
    )


def _generate_requests(rng: random.Random) -> dict[str, list[tuple]]:
    gateway, logins, orders = [], [], []
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000)
    ] * 6 + _generate_timestamps(rng, 1500)
    for request_id, ts in zip(rng.sample(range(-5, 5000), len(timestamps)), timestamps):
        user = rng.choice([*USERS, None])
        method, target, _, endpoint = rng.choice(ROUTES)
        if rng.random() < 0.25:
            method = rng.choice(["GET", "GET", "POST", "HEAD"])
            target = rng.choice(EDGE_CASE_TARGETS)
        header = f"Bearer {token({'user': user, 'exp': to_epoch_seconds(ts) // 5 * 5 + 3600})}"
        if rng.random() < 0.5:
            header = rng.choice(
                [
                    *edge_case_auth_headers(to_epoch_seconds(ts)),
                    *[token({"user": "hot"})] * 20,
                ]
            )
        if rng.random() < 0.95:
            url = f"http://shop.test:80{target}" if rng.random() < 0.98 else target
            gateway.append((request_id, ts, rng.choice(ADDRESSES), method, url, header))

        user_key, rows = (
            ("username", logins) if endpoint == "/login" else ("user", orders)
        )
        order_fields = {
            "product": rng.choice(["Tea Pot", None]),
            "price": rng.choice([1, None]),
        }
        fields = {user_key: user, **order_fields}
        body = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        if len(rows) % 3 == 0:
            body = EDGE_CASE_BODIES[len(rows) // 3 % len(EDGE_CASE_BODIES)]
            body = body and body.replace("KEY", user_key)
        arrival_ts = ts + timedelta(
            seconds=rng.choice([0, 0, 0, 10, -10, 10.000001, -10.000001])
        )
        if rng.random() < 0.95:
            rows.append(
                (request_id, arrival_ts, *([endpoint] if rows is orders else []), body)
            )
    return {
        "gateway_requests": gateway,
        "login_requests": logins,
        "order_requests": orders,
    }


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for file_name, num_requests in (("big.log", 300), ("small.log", 20)):
        lines = ['INFO: c - "POST /api/orders HTTP/1.1" 500', *EDGE_CASE_LOG_LINES]
        for ts in _generate_timestamps(rng, num_requests):
            target = rng.choice(
                ["/api/orders", "/api/orders/bulk-auto?x=1", "/api/products"]
            )
            status = rng.choice([200, 401, 422, 500, 503, 503])
            lines.append(f"[{ts}] POST http://shop.test{target}")
            lines.append(
                f'INFO:     10.0.0.9:1 - "POST {target} HTTP/1.1" {status} Text'
            )
            if rng.random() < 0.3:
                lines += [
                    EDGE_CASE_LOG_LINES[2],
                    *[EDGE_CASE_LOG_LINES[4], "    call()"] * rng.randrange(3),
                ]
                lines.append(
                    rng.choice([*EDGE_CASE_LOG_LINES, "codec.BodyError: cut: at 5"])
                )
        lines += [EDGE_CASE_LOG_LINES[2], EDGE_CASE_LOG_LINES[4]]
        # Use a large stride so that each line-number block contains only a few lines.
        rows += [
            (file_name, number * 30_000, line)
            for number, line in enumerate(lines, start=1)
        ]
    return rows


def _generate_ledger_rows(
    rng: random.Random, catalog: list[tuple], requests: list[tuple]
) -> list[tuple]:
    item_lists = [
        [],
        [None],
        catalog[:4],
        catalog[:4],
        catalog[3::-1],
        [None, *catalog[:9], catalog[0]],
    ]
    item_lists.append(
        [
            (None,) * 8,
            _generate_product(rng, 999),
            _generate_product(rng, catalog[0][0]),
        ]
    )
    typos = [
        "TEA POT ",
        "Tea Po",
        "ea Pot",
        "Tea Ptos",
        "b",
        "ab",
        "😁 mug",
        "long " * 29 + "lung",
    ]
    names = PRODUCT_NAMES + typos
    rows = []
    for index in range(400):
        request_id, ts, *_ = rng.choice(requests[:300])
        if index % 2:
            request_id = None
            ts = BASE_TIME - timedelta(days=rng.randrange(100))
        items = rng.choice(item_lists) if rng.random() < 0.3 else None
        user = rng.choice([*USERS, None])
        price = rng.choice(PRICES)
        total = rng.choice(PRICES)
        rows.append(
            (request_id, user, rng.choice(names), money(price), items, money(total), ts)
        )
    tied_rows = [
        (None, f"tied {number}", None, money(5), None, None, BASE_TIME)
        for number in range(20)
    ]
    return rows + tied_rows


def _generate_catalog_versions(
    rng: random.Random, requests: list[tuple]
) -> dict[str, list[tuple]]:
    """Generate out-of-order versions at order timestamps; 4 is empty and 9 is never published."""
    timestamps = sorted(
        ts for _, ts, endpoint, _ in requests if endpoint.endswith("bulk-auto")
    )
    versions = [
        (3, timestamps[40]),
        (1, timestamps[80]),
        (2, timestamps[80]),
        (4, timestamps[120]),
        (0, timestamps[160]),
    ]
    items = [
        (version, *_generate_product(rng, id))
        for version in (0, 1, 2, 3, 9)
        for id in (5, 2, 99)
    ]
    return {
        "bulk_catalog_versions": versions,
        "bulk_catalog_items": _with_duplicates(rng, items),
    }


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    catalog = [_generate_product(rng, id) for id in rng.sample(range(1, 70), 60)] + [
        (0,) + (None,) * 7
    ]
    request_tables = _generate_requests(rng)
    product_ids = [7] * 30 + list(range(-1, 80))
    event_tables = {
        **request_tables,
        "gateway_log": _generate_log_rows(rng),
        "order_ledger": _generate_ledger_rows(
            rng, catalog, request_tables["order_requests"]
        ),
        "product_updates": [
            (
                number,
                ts,
                rng.random() < 0.25,
                *_generate_product(rng, rng.choice(product_ids[:50] + [90, 91])),
            )
            for number, ts in zip(
                rng.sample(range(999), 300), _generate_timestamps(rng, 1500)[::5]
            )
        ]
        + [
            (1000 + number, order[1], False, *_generate_product(rng, 7))
            for number, order in enumerate(request_tables["order_requests"][:60])
        ],
        "product_requests": [
            (
                request_id,
                ts,
                rng.choice(ADDRESSES),
                rng.choice(product_ids + [None] * 30),
                category,
            )
            for request_id, ts in enumerate(
                _generate_timestamps(rng, 600)
                + [ts - timedelta(days=10) for ts in _generate_timestamps(rng, 150)]
                + [
                    row[1] - timedelta(seconds=rng.choice(GAP_SECONDS))
                    for row in request_tables["order_requests"]
                ]
            )
            for category in [rng.choice([*CATEGORIES, "Boats"])]
        ],
    }
    return {
        **{name: _with_duplicates(rng, rows) for name, rows in event_tables.items()},
        "gateway_routes": ROUTES,
        "products": catalog,
        "bulk_catalog": catalog[-12:],
        **_generate_catalog_versions(rng, request_tables["order_requests"]),
        "ledger_files": [
            (f"orders {n}+%.json", text) for n, text in enumerate(FILE_TEXTS)
        ],
    }
