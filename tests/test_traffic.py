"""Tests for gateway traffic reports against hand-computed or brute-force expected results."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    time_at,
    to_epoch_seconds,
    create_df,
    sha256,
    token,
    measure_query,
    write_rows,
)
from tillworks.functions.urls import query_parameter
from tillworks.jobs.models import forecast_traffic
from tillworks.operators import (
    console_log,
    delivery,
    expiry,
    security,
    sessions,
    sizing,
    traffic,
)
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.schemas import (
    GATEWAY_LOG_SCHEMA,
    GATEWAY_REQUESTS_SCHEMA,
    GATEWAY_ROUTES_SCHEMA,
    LOGIN_REQUESTS_SCHEMA,
    ORDER_REQUESTS_SCHEMA,
)

# Funnel steps: login, product listing and order.
STEPS = {
    "L": ("POST", "https://shop.test/api/auth/login"),
    "P": ("GET", "https://shop.test/api/products"),
    "O": ("POST", "https://shop.test/api/orders"),
}


def create_gateway_requests(spark, calls):
    """Create gateway requests from (seconds, client, step, header) tuples, duplicating each row."""
    rows = [
        (id, time_at(second), client, *STEPS[step], header)
        for id, (second, client, step, header) in enumerate(calls)
    ]
    return create_df(spark, rows * 2, GATEWAY_REQUESTS_SCHEMA)


@pytest.mark.parametrize("pause", [0, 500, 1800])
def test_funnel_counts_match_regex_for_all_six_step_sequences(spark, pause):
    visits = ["".join(steps) for steps in product(STEPS, repeat=6)]
    calls = [
        (i * pause, visit, step, None)
        for visit in visits
        for i, step in enumerate(visit)
    ]
    patterns = ("", "L", "L.*P", "L.*P.*O")
    stage_counts = [
        sum(bool(re.search(pattern, visit)) for visit in visits) for pattern in patterns
    ]
    assert_same_rows(
        sessions.compute_purchase_funnel(create_gateway_requests(spark, calls)),
        [(time_at().date(), *stage_counts)],
    )


def test_rate_limit_breaches_match_brute_force_sliding_window(spark):
    rng = random.Random(4)
    offsets = [
        rng.randrange(86_000, 86_800) + rng.choice([0, 0, 0.25]) for _ in range(300)
    ]
    loads = [
        (now, sum(now - 60 < other <= now for other in offsets)) for now in offsets
    ]
    breaches = [(time_at(now), load) for now, load in loads if load > 20]
    expected = [
        (
            "a",
            day,
            count,
            max(load for _, load in day_breaches),
            min(ts for ts, _ in day_breaches),
        )
        for day, count in Counter(ts.date() for ts, _ in breaches).items()
        for day_breaches in [[breach for breach in breaches if breach[0].date() == day]]
    ]
    assert len(expected) == 2
    requests_df = create_gateway_requests(
        spark, [(now, "a", "P", None) for now in offsets]
    )
    assert_same_rows(traffic.rate_limit_breaches(requests_df), expected)


def test_shared_token_detection_ignores_use_after_expiry(spark):
    # The tokens are synthetic test data.
    shared = token({"user": "ann"})
    expiring = token({"user": "bob", "exp": to_epoch_seconds(time_at(5))})
    uses = [
        (0, "a", shared),
        (1, "b", f"Bearer {shared}"),
        (2, "b", shared),
        (900, "a", shared),
    ]
    uses += [(0, "a", expiring), (9, "b", expiring)]
    requests_df = create_gateway_requests(
        spark, [(second, client, "P", header) for second, client, header in uses]
    )
    assert_same_rows(
        security.find_shared_tokens(requests_df, SAMPLE_SIGNING_KEY),
        [(sha256(shared), "ann", 2, 4, 2)],
    )


def test_identity_audit_joins_orders_to_requests_on_any_path(spark, as_on_a_cluster):
    # The token is synthetic test data.
    requests_df = create_gateway_requests(
        spark, [(0, "a", step, token({"user": "ann"})) for step in "OPLP"]
    )
    rows = [(id, time_at(), "/orders", '{"user":"ann"}') for id in (0, 1, 1, 2, 9)]
    audit_df = security.verify_order_identities(
        create_df(spark, rows, ORDER_REQUESTS_SCHEMA), requests_df, SAMPLE_SIGNING_KEY
    )
    assert_same_rows(
        audit_df.select("request_id", "verdict"),
        [(0, "match"), (1, "match"), (2, "match"), (9, "bypassed")],
    )


def test_identity_audit_does_not_shuffle_tokens(spark, monkeypatch):
    # Treat these rows like a large input, which needs no repartitioning across the cores.
    monkeypatch.setattr(sizing, "_SMALLEST_SPLIT_BYTES", 0)
    # The tokens are synthetic test data, each with a long, incompressible claim.
    rng = random.Random(7)
    tokens = [
        token({"user": "ann", "nonce": rng.randbytes(500).hex()}) for _ in range(500)
    ]
    requests_df = create_gateway_requests(
        spark, [(0, "a", "O", header) for header in tokens]
    )
    rows = [(id, time_at(), "/orders", '{"user":"ann"}') for id in range(len(tokens))]
    orders_df = create_df(spark, rows, ORDER_REQUESTS_SCHEMA)
    metrics = measure_query(
        spark,
        lambda: security.verify_order_identities(
            orders_df, requests_df, SAMPLE_SIGNING_KEY
        ),
    )
    assert 0 < metrics.shuffled_bytes < sum(map(len, tokens)) / 4


def test_identity_audit_handles_duplicate_and_incomplete_requests(
    spark, as_on_a_cluster
):
    # The tokens and the malformed body are synthetic test data.
    ann_token = token({"user": "ann"})
    url = STEPS["O"][1]
    headers = [ann_token, token({"user": ""}), token({}), token({"exp": 1}), None, ""]
    calls = [(id, time_at(), url, header) for id, header in enumerate(headers)]
    calls += [
        (6, None, url, ann_token),
        (7, time_at(), None, ann_token),
        (None, time_at(), url, ann_token),
    ]
    calls += [(8, time_at(), url, ann_token), (9, time_at(), url, ann_token)]
    bodies = {
        **dict.fromkeys([*range(8), None], '{"user":"ann"}'),
        8: '{"user":null}',
        9: "{",
    }
    orders = [(id, time_at(), "/orders", body) for id, body in bodies.items()]
    requests = [(id, ts, "a", "POST", url, header) for id, ts, url, header in calls]
    audit_df = security.verify_order_identities(
        create_df(spark, orders * 2, ORDER_REQUESTS_SCHEMA),
        create_df(spark, requests * 3, GATEWAY_REQUESTS_SCHEMA),
        SAMPLE_SIGNING_KEY,
    )
    assert_same_rows(
        audit_df,
        [
            (0, "ann", "ann", "match"),
            (1, "ann", "", "mismatch"),
            (2, "ann", None, "anonymous"),
            *((id, "ann", None, "no_valid_token") for id in (3, 4, 5)),
            (6, "ann", "ann", "bypassed"),
            *((id, "ann", None, "bypassed") for id in (7, None)),
            (8, None, "ann", "anonymous"),
        ],
    )


def test_token_is_rejected_once_its_age_reaches_the_lifetime(spark):
    # The tokens are synthetic test data.
    expiring = token({"exp": to_epoch_seconds(time_at(3600))})
    non_expiring = token({})
    calls = [
        (599, "a", "P", expiring),
        (600, "a", "P", expiring),
        (3600, "b", "O", expiring),
    ]
    calls += [(9000, "c", "L", expiring), (9000, "c", "O", non_expiring)]
    assert_same_rows(
        expiry.count_refusals_by_lifetime(
            create_gateway_requests(spark, calls), SAMPLE_SIGNING_KEY, [10, 60, 120]
        ),
        [(10, 2, 1, 2), (60, 1, 1, 1), (120, 0, 0, 0)],
    )


def test_empty_input_reports_zero_refusals_for_every_lifetime(spark):
    assert_same_rows(
        expiry.count_refusals_by_lifetime(
            create_gateway_requests(spark, []), SAMPLE_SIGNING_KEY
        ),
        [(minutes, 0, 0, 0) for minutes in (5, 15, 30, 60, 120, 480, 1440)],
    )


def test_status_lines_are_matched_to_interleaved_requests(spark):
    # The log is synthetic test data.
    def request_line(call):
        method, path = call.split(" ", 1)
        return f"[{time_at()}] {method} http://shop.test{path}"

    def status_line(call):
        return f'INFO: 10.0.0.1:1 - "{call} HTTP/1.1" 200 OK'

    lines = [request_line("GET /api/products?a=1"), request_line("POST /api/orders")]
    lines += [
        "Traceback (most recent call last):",
        status_line("GET /api/products?a=1"),
    ]
    lines += [request_line("GET /tea pot")] * 3 + [status_line("GET /tea%20pot")] * 2
    lines += [
        status_line("GET /cut"),
        request_line("GET /cut"),
        status_line("HEAD /cut"),
    ]
    log_df = create_df(
        spark,
        [("a.log", *line) for line in enumerate(lines, 1)] * 2,
        GATEWAY_LOG_SCHEMA,
    )
    assert_same_rows(
        console_log.unanswered_requests(log_df).select("line_no", "path", "crashed"),
        [(2, "/api/orders", True), (5, "/tea pot", False), (11, "/cut", False)],
    )


def test_delivery_stats_report_exact_latency_percentiles_and_lost_requests(spark):
    requests_df = create_gateway_requests(
        spark, [(0, "a", "L", None)] * 22 + [(0, "a", "O", None)]
    )
    logins_df = create_df(
        spark,
        [(id, time_at(id - 1), None) for id in range(21)] * 2,
        LOGIN_REQUESTS_SCHEMA,
    )
    routes_df = create_df(spark, awkward.ROUTES, GATEWAY_ROUTES_SCHEMA)
    report_df = delivery.compute_daily_delivery_stats(
        requests_df, routes_df, {"auth": logins_df}, SAMPLE_SIGNING_KEY
    )
    assert_same_rows(
        report_df, [(time_at().date(), "auth", "/login", 22, 1, 9e6, 18e6, 19e6, 19e6)]
    )


def test_expired_token_order_retry_requires_same_user_within_window(spark):
    # The tokens are synthetic test data.
    expired, valid, other_user = map(
        token, [{"user": "ann", "exp": 1}, {"user": "ann"}, {"user": "bob"}]
    )
    attempts = [
        (0, expired),
        (1, expired),
        (2, other_user),
        (1801, valid),
        (1801, valid),
        (1801, expired),
    ]
    requests_df = create_gateway_requests(
        spark, [(second, "a", "O", header) for second, header in attempts]
    )
    assert_same_rows(
        expiry.find_expired_token_orders(requests_df, SAMPLE_SIGNING_KEY).select(
            "request_id", "retry_request_id"
        ),
        [(0, None), (1, 3), (5, None)],
    )


def test_forecast_repeats_weekly_pattern_despite_outlier(spark, tmp_path):
    def hourly_load(day: int, hour: int) -> int:
        return (1 + day % 7) * (hour % 3)

    baseline = [
        time_at(days=d, hours=h)
        for d in range(21)
        for h in range(24)
        for _ in range(hourly_load(d, h))
    ]
    timestamps = baseline + [time_at(days=9, hours=3)] * 500
    calls = [(id, ts, "a", *STEPS["P"], None) for id, ts in enumerate(timestamps)]
    requests_path = write_rows(
        tmp_path / "calls.parquet", calls * 2, GATEWAY_REQUESTS_SCHEMA
    )
    assert_same_rows(
        forecast_traffic(spark, requests_path, f"{tmp_path}/forecast"),
        [
            (time_at(days=d, hours=h), hourly_load(d, h))
            for d in range(21, 28)
            for h in range(24)
        ],
    )
    empty_path = write_rows(tmp_path / "none.parquet", [], GATEWAY_REQUESTS_SCHEMA)
    assert forecast_traffic(spark, empty_path, f"{tmp_path}/forecast").isEmpty()


def test_query_parameter_handles_edge_cases(spark):
    cases = {
        "/?category=Bath+%26+Spa&page=2": "Bath & Spa",
        "/?category=Toys&category=Caf%C3%A9": "Café",
        "/?category=100%": "100%",
        "/?subcategory=Toys": "",
        "/#?category=Toys": "",
        "/&category=Toys": "",
    }
    urls_df = create_df(spark, zip(cases), "url string")
    assert_same_rows(urls_df.select("url", query_parameter("category")), cases.items())
