"""Tests for tokens, the access log and gateway jobs. All keys and tokens are synthetic."""

from __future__ import annotations

import gzip
import hmac
import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests import awkward
from tests.support import (
    assert_same_rows,
    time_at,
    to_epoch_seconds,
    create_df,
    product,
    collect_rows,
    sha256,
    token,
    write_rows,
    write_shop_tables,
)
from tillworks.functions import tokens
from tillworks.jobs import gateway as jobs
from tillworks.operators import gateway, logins
from tillworks.operators.catalog import SNAPSHOT_BYTES_SETTING, CatalogTooLarge
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.schemas import (
    GATEWAY_REQUESTS_SCHEMA,
    LEDGER_SCHEMA,
    LOGIN_REQUESTS_SCHEMA,
)
from tillworks.sources.access_log import (
    read_access_log,
    read_log_lines,
    write_access_log,
)
from tillworks.sources.tables import (
    get_current_version_path,
    read_table,
    get_table_path,
)

KEY = "made-up-key"
VALID_TOKEN = token({"user": "ann", "exp": to_epoch_seconds(time_at(days=2))}, key=KEY)
BULK_URL = "https://shop.test/api/orders/bulk-auto"
REQUESTS = [
    (1, time_at(0.12), "a", "POST", BULK_URL, f"Bearer {VALID_TOKEN}"),
    (2, time_at(days=1), "b", "POST", BULK_URL, VALID_TOKEN),
    (3, time_at(days=2), "a", "POST", BULK_URL, VALID_TOKEN),
    (4, time_at(), None, "GET", "https://shop.test/tea kettle?é", None),
    (5, time_at(), "c", "GET", "https://shop.test/api/auth/login?x=1", "nonsense"),
]


@pytest.mark.parametrize("key", ["k", "clé", "x" * 64, "x" * 65])
def test_hmac_matches_stdlib(spark, key):
    messages = ["", "é", "long " * 500]
    messages_df = create_df(spark, zip(messages), "text string")
    assert_same_rows(
        messages_df.select(tokens.hmac_sha256(col("text"), key)),
        [(hmac.digest(key.encode(), text.encode(), "sha256"),) for text in messages],
    )


def test_verify_tokens_requires_signing_key(spark):
    with pytest.raises(ValueError, match="signing key"):
        gateway.verify_tokens(create_df(spark, REQUESTS, GATEWAY_REQUESTS_SCHEMA), "")


def test_explain_output_does_not_leak_signing_key(spark, capsys):
    gateway.verify_tokens(
        create_df(spark, REQUESTS, GATEWAY_REQUESTS_SCHEMA), KEY
    ).explain(True)
    plan = capsys.readouterr().out.lower()
    assert "sha2" in plan
    for pad in (0, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in KEY.encode()).hex() not in plan


def test_verify_tokens_reports_each_failure_reason(spark):
    now = to_epoch_seconds(time_at())
    cases = {
        token({"exp": now + 1, "nbf": now, "iat": now}, key=KEY): None,
        f"bearer {VALID_TOKEN}": "malformed",
        token({}, header='{"alg":"none"}', key=KEY): "algorithm",
        token({"exp": 0}, key="other"): "signature",
        token({"exp": "soon"}, key=KEY): "claims",
        token({"exp": now}, key=KEY): "expired",
        token({"nbf": now + 1}, key=KEY): "not_yet_valid",
    }
    rows = [(0, time_at(0.999999), None, "GET", BULK_URL, header) for header in cases]
    verified = gateway.verify_tokens(
        create_df(spark, rows, GATEWAY_REQUESTS_SCHEMA), KEY
    )
    assert_same_rows(verified.select("auth_header", "token_fault"), cases.items())


def test_plain_token_fast_path_matches_full_parser(spark):
    rng = random.Random(6)
    mutations = [*'"\\{}:, 09-.e\n\x7fé?>~', "", '","exp":7,"x":"']
    payloads = []
    for _ in range(5_000):
        payload = f'{{"user":"ann{rng.randrange(1_000)}","exp":1700000000}}'
        pos = rng.randrange(len(payload) + 1)
        payloads.append(
            payload[:pos] + rng.choice(mutations) + payload[pos + rng.randrange(2) :]
        )
    signing_inputs = [token(payload).rpartition(".")[0] for payload in payloads]
    signing_inputs += [
        base + suffix
        for base in signing_inputs[:300]
        for suffix in ("A", "=", "+", " ")
    ]
    tokens_df = create_df(spark, zip(signing_inputs), "signed string").withColumn(
        "token", tokens.sign_token(col("signed"), KEY)
    )
    fast_path_claims = tokens.read_plain_claims(tokens.plain_claims_text(col("signed")))
    has_valid_header = tokens.header_error(col("token")).isNull()
    parsed_claims = collect_rows(
        tokens_df.select(
            fast_path_claims, when(has_valid_header, tokens.read_claims(col("token")))
        )
    )
    fast_path_hits = [(fast, full) for fast, full in parsed_claims if fast]
    assert len(fast_path_hits) > 500 and all(
        fast == full for fast, full in fast_path_hits
    )


NAMES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=4,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    names=st.lists(st.text() | NAMES, min_size=30, max_size=30), escaped=st.booleans()
)
def test_registered_tokens_match_python_reference(spark, names, escaped):
    bodies = [
        json.dumps({"username": name}, ensure_ascii=escaped, indent=1) for name in names
    ]
    requests = create_df(
        spark,
        [(n, time_at(0.5), body) for n, body in enumerate(bodies)],
        LOGIN_REQUESTS_SCHEMA,
    )
    expected = [
        token({"user": name, "exp": to_epoch_seconds(time_at(3600))}, key=KEY)
        for name in names
    ]
    assert_same_rows(
        logins.build_token_register(requests, KEY).select("request_id", "token_sha256"),
        enumerate(map(sha256, expected)),
    )


def test_access_log_round_trips_with_microsecond_precision(spark, tmp_path):
    write_access_log(create_df(spark, REQUESTS, GATEWAY_REQUESTS_SCHEMA), str(tmp_path))
    lines = {line for (line,) in collect_rows(read_log_lines(spark, str(tmp_path)))}
    assert f"[2025-06-02 00:00:00.120000] POST {BULK_URL}" in lines
    assert f"[2025-06-03 00:00:00] POST {BULK_URL}" in lines
    assert_same_rows(
        read_access_log(spark, str(tmp_path)).drop("path"),
        [(ts, method, url) for _, ts, _, method, url, _ in REQUESTS],
    )


@pytest.fixture
def shop(tmp_path):
    data_dir = write_shop_tables(
        tmp_path / "in",
        gateway_requests=REQUESTS,
        gateway_routes=awkward.ROUTES,
        order_requests=[
            (n, time_at(7), "/orders", '{"user":"bob"}') for n in (1, 1, 3)
        ],
        bulk_catalog=[product(1, 4)],
    )
    return lambda *names: [get_table_path(data_dir, name) for name in names]


def test_audit_is_partitioned_by_date_and_idempotent(spark, tmp_path, shop):
    log_path = f"{tmp_path}/log"
    audit_path = f"{tmp_path}/audit"
    for _ in range(2):
        inputs = shop("gateway_requests", "gateway_routes")
        audit = jobs.audit_gateway(spark, *inputs, log_path, audit_path, KEY)
        assert read_log_lines(spark, log_path).count() == len(REQUESTS)
        assert_same_rows(
            audit.select("request_id", "outcome", "status", "service"),
            [
                (1, "allowed", None, "order"),
                (2, "allowed", None, "order"),
                (3, "invalid", 401, None),
                (4, "missing", 401, None),
                (5, "public", 405, None),
            ],
        )
    assert (
        len(
            list(
                Path(get_current_version_path(spark, audit_path)).glob("request_date=*")
            )
        )
        == 3
    )
    assert VALID_TOKEN not in str(
        collect_rows(audit) + collect_rows(read_log_lines(spark, log_path))
    )


@pytest.mark.parametrize("first_run", [None, "monday"])
def test_named_audit_batches_append_idempotently_to_date_partitions(
    spark, tmp_path, shop, first_run
):
    log_path = f"{tmp_path}/log"
    audit_path = f"{tmp_path}/audit"
    runs = [
        (first_run, REQUESTS[:2]),
        ("tuesday", REQUESTS[2:]),
        ("tuesday", REQUESTS[2:]),
    ]
    for run, (batch, rows) in enumerate([*runs, ("quiet-day", [])]):
        requests_path = write_rows(
            tmp_path / f"{run}.parquet", rows, GATEWAY_REQUESTS_SCHEMA
        )
        audit = jobs.audit_gateway(
            spark,
            requests_path,
            *shop("gateway_routes"),
            log_path,
            audit_path,
            KEY,
            batch,
        )
    assert read_log_lines(spark, log_path).count() == len(REQUESTS)
    assert_same_rows(
        audit.select("request_id", "request_date"),
        [(id, ts.date()) for id, ts, *_ in REQUESTS],
    )
    assert all("/request_date=2025-06-0" in file for file in audit.inputFiles())


def test_time_claim_accepts_only_integer_literals_of_any_size(spark):
    validity_by_exp = {
        "9" * 45: True,
        "10000000000000000000.0": False,
        "1e19": False,
        f'"{"9" * 45}"': False,
    }
    headers = [token(f'{{"exp":{exp}}}') for exp in validity_by_exp]
    rows = [(n, time_at(), "a", "GET", "/", header) for n, header in enumerate(headers)]
    verified = gateway.verify_tokens(
        create_df(spark, rows, GATEWAY_REQUESTS_SCHEMA), SAMPLE_SIGNING_KEY
    )
    assert_same_rows(
        verified.select("request_id", "token_valid"),
        enumerate(validity_by_exp.values()),
    )


def test_bulk_checkout_writes_one_order_per_successful_request(spark, tmp_path, shop):
    inputs = shop("gateway_requests", "order_requests", "bulk_catalog")
    outputs = f"{tmp_path}/answers", f"{tmp_path}/ledger"
    for _ in range(2):
        responses = jobs.check_out_bulk_orders(spark, *inputs, *outputs, KEY)
        assert_same_rows(
            responses.select("request_id", "status", "detail"),
            [
                (1, 200, "Bulk order created"),
                (2, None, "Not received"),
                (3, 401, "Invalid token"),
            ],
        )
        assert_same_rows(
            read_table(spark, f"{tmp_path}/ledger", LEDGER_SCHEMA),
            [(1, "bob", None, None, [product(1, 4)], 4, time_at(7))],
        )


def test_single_checkout_writes_only_accepted_orders(spark, tmp_path):
    url = "https://shop.test/api/orders"
    body = '{"user":"bob","product":"Kettle","price":3}'
    gateway_requests = [
        (n, time_at(), "a", "POST", url, header)
        for n, header in enumerate([VALID_TOKEN, VALID_TOKEN, None])
    ]
    order_requests = [
        (n, time_at(1), "/orders", payload)
        for n, payload in enumerate([body, '{"price":3}', body])
    ]
    data_dir = write_shop_tables(
        tmp_path / "in",
        gateway_requests=gateway_requests * 2,
        order_requests=order_requests,
    )
    inputs = [
        get_table_path(data_dir, name)
        for name in ("gateway_requests", "order_requests")
    ]
    outputs = f"{tmp_path}/answers", f"{tmp_path}/ledger"
    for _ in range(2):
        responses = jobs.check_out_single_orders(spark, *inputs, *outputs, KEY)
        assert_same_rows(
            responses.select("status", "price"), [(200, 3), (400, None), (401, None)]
        )
        assert_same_rows(
            read_table(spark, outputs[1], LEDGER_SCHEMA),
            [(0, "bob", "Kettle", 3, None, None, time_at(1))],
        )


def test_timed_out_request_returns_error_but_still_creates_order(spark, tmp_path):
    gateway_requests = [
        (n, time_at(), "a", "POST", "https://shop.test/api/orders", VALID_TOKEN)
        for n in range(3)
    ]
    cases = [(10, '{"user":"bob"}'), (10.000001, '{"user":"bob"}'), (11, "{}")]
    order_requests = [
        (n, time_at(delay), "/orders", body) for n, (delay, body) in enumerate(cases)
    ]
    data_dir = write_shop_tables(
        tmp_path / "in",
        gateway_requests=gateway_requests,
        order_requests=order_requests,
    )
    inputs = [
        get_table_path(data_dir, name)
        for name in ("gateway_requests", "order_requests")
    ]
    responses = jobs.check_out_single_orders(
        spark, *inputs, f"{tmp_path}/a", f"{tmp_path}/l", KEY
    )
    assert_same_rows(
        responses.select("request_id", "status", "order_created"),
        [(0, 200, True), (1, 500, True), (2, 500, False)],
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/l", "request_id bigint"), [(0,), (1,)]
    )


def test_responses_are_not_published_when_order_write_fails(
    spark, tmp_path, shop, configure
):
    configure({SNAPSHOT_BYTES_SETTING: 1})
    inputs = shop("gateway_requests", "order_requests", "bulk_catalog")
    with pytest.raises(CatalogTooLarge):
        jobs.check_out_bulk_orders(
            spark, *inputs, f"{tmp_path}/answers", f"{tmp_path}/ledger", KEY
        )
    assert read_table(spark, f"{tmp_path}/answers", "status int").isEmpty()


def test_console_lines_are_numbered_across_splits(
    spark, tmp_path, configure, as_on_a_cluster
):
    lines = [
        f"{n} {line}" if n % 7 else ""
        for n, line in enumerate(awkward.EDGE_CASE_LOG_LINES * 40)
    ]
    (tmp_path / "logs" / "gw 1").mkdir(parents=True)
    (tmp_path / "logs" / "gw 1" / "out.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "logs" / "old.log.gz").write_bytes(gzip.compress(b"first\r\nlast"))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2_000,
            "spark.sql.files.maxPartitionNum": 5,
        }
    )
    assert_same_rows(
        jobs.import_console_log(spark, f"{tmp_path}/logs", f"{tmp_path}/table"),
        [
            ("gw 1/out.log", *numbered_line)
            for numbered_line in enumerate(lines, start=1)
        ]
        + [("old.log.gz", 1, "first"), ("old.log.gz", 2, "last")],
    )


def test_client_sketches_merge_across_runs(spark, tmp_path):
    for run, rows in enumerate([REQUESTS[:2], REQUESTS[1:]]):
        requests_path = write_rows(
            tmp_path / f"part-{run}.parquet", rows, GATEWAY_REQUESTS_SCHEMA
        )
        estimates = jobs.count_active_clients(
            spark, requests_path, f"{tmp_path}/sketches"
        )
    assert_same_rows(estimates.drop("request_date"), [(2, 2, 2), (1, 3, 3), (1, 3, 3)])
