"""Tests for order request bodies, records and jobs. All bodies, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests import awkward
from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    money,
    product,
    collect_rows,
    write_rows,
)
from tillworks.jobs import orders as jobs
from tillworks.operators import catalog, orders
from tillworks.schemas import (
    LEDGER_SCHEMA,
    ORDER_REQUESTS_SCHEMA,
    PRODUCTS_SCHEMA,
    REJECTED_REQUESTS_SCHEMA,
)
from tillworks.sources.tables import append, read_table

BULK_PATH = "/orders/bulk-auto"
CATALOG = [product(9, None), product(2, 2.5, description="😀"), product(5, -1)]
REQUESTS = [
    (1, time_at(1), BULK_PATH, '{"user":"ann","total_price":1}'),
    (1, time_at(1), BULK_PATH, '{"user":"ann","total_price":1}'),
    (2, time_at(2), BULK_PATH, '{"User":"ann"}'),
    (3, time_at(3), "/orders", '{"user":null,"product":"Kettle","price":10}'),
    (4, time_at(4), "/orders", "[]"),
    (5, time_at(5), "/refunds", '{"user":"ann"}'),
]
BULK_ORDER = (1, "ann", None, None, sorted(CATALOG), money(1.5), time_at(1))
SINGLE_ORDER = (3, None, "Kettle", money(10), None, None, time_at(3))


def create_order_requests(spark, bodies):
    rows = [(n, time_at(), "/orders", body) for n, body in enumerate(bodies)]
    return create_df(spark, rows, ORDER_REQUESTS_SCHEMA)


def test_validation_returns_expected_user_status_and_detail(spark):
    cases = {
        '{"user":""}': ("", 200, None),
        '{"user":null}': (None, 200, None),
        '{"user":"a","user":{"b": [1, 2.50], "a": null}}': (
            '{"b":[1,2.5],"a":null}',
            200,
            None,
        ),
        '{"x":{"user":"a"}}': (None, 400, "Missing user"),
        '{"user":"a"} x': (None, 422, "Invalid body"),
        None: (None, 422, "Invalid body"),
    }
    validated_df = orders.validate_requests(create_order_requests(spark, cases))
    assert_same_rows(
        validated_df.select("body", "user_name", "status", "detail"),
        [(body, *expected) for body, expected in cases.items()],
    )


def test_price_parsing_preserves_decimal_precision(spark):
    cases = {
        "1234567890123456.785": "1234567890123456.79",
        "9999999999999999.994": "9999999999999999.99",
        "9999999999999999.995": None,
        "0.00499999999999999999": "0.00",
        "-0.005": "-0.01",
    }
    parsed_df = orders.parse_bodies(
        create_order_requests(
            spark, [f'{{"price":{raw_price}}}' for raw_price in cases]
        )
    )
    assert_same_rows(
        parsed_df.select("request_id", "price"), enumerate(map(money, cases.values()))
    )


def test_validation_of_fuzzed_bodies_matches_python_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_expected_status(body):
        try:
            value = json.loads(body, parse_constant=reject_constant)
        except ValueError:
            return 422
        return (200 if "user" in value else 400) if isinstance(value, dict) else 422

    rng = random.Random(3)
    fragments = [
        *"{}[]\",:\\ \n0.e-+/#'é\x00\x0c ",
        "",
        "",
        "null",
        '"value":',
        "/**/",
        "{}",
    ]
    bodies = []
    for _ in range(30_000):
        body = (rng.choice(awkward.EDGE_CASE_BODIES) or "").replace("KEY", "user")
        for _ in range(rng.randrange(3)):
            position = rng.choice([len(body), rng.randrange(len(body) + 1)])
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.randrange(2) :]
            )
        bodies.append(body)
    validated_df = orders.validate_requests(
        create_order_requests(spark, bodies)
    ).select("body", "status", "price")
    assert [
        row
        for row in collect_rows(validated_df)
        if row[1] != get_expected_status(row[0])
    ] == []


@pytest.fixture
def inputs(tmp_path):
    return (
        write_rows(tmp_path / "requests.parquet", REQUESTS, ORDER_REQUESTS_SCHEMA),
        write_rows(tmp_path / "catalog.parquet", CATALOG, PRODUCTS_SCHEMA),
    )


def test_order_jobs_share_ledger_and_quarantine_tables(spark, tmp_path, inputs):
    requests_path, products_path = inputs
    ledger_path = f"{tmp_path}/ledger"
    quarantine_path = f"{tmp_path}/quarantine"
    assert_same_rows(
        jobs.take_single_orders(spark, requests_path, ledger_path, quarantine_path),
        [SINGLE_ORDER],
    )
    assert_same_rows(
        jobs.take_bulk_orders(
            spark, requests_path, products_path, ledger_path, quarantine_path
        ),
        [SINGLE_ORDER, BULK_ORDER, BULK_ORDER],
    )
    assert_same_rows(
        read_table(spark, quarantine_path, REJECTED_REQUESTS_SCHEMA),
        [(*REQUESTS[2], 400, "Missing user"), (*REQUESTS[4], 422, "Invalid body")],
    )


def test_named_batch_is_idempotent(spark, tmp_path, inputs):
    output_paths = f"{tmp_path}/ledger", f"{tmp_path}/quarantine"
    for batch_name, batch_count in [("monday", 1), ("monday", 1), ("tuesday", 2)]:
        ledger_df = jobs.take_bulk_orders(spark, *inputs, *output_paths, batch_name)
        assert_same_rows(ledger_df, [BULK_ORDER, BULK_ORDER] * batch_count)
        assert (
            read_table(spark, output_paths[1], REJECTED_REQUESTS_SCHEMA).count()
            == batch_count
        )
    with pytest.raises(ValueError, match="batch name"):
        jobs.take_bulk_orders(spark, *inputs, *output_paths, "*")


def test_large_catalog_is_not_duplicated_on_disk_per_order(spark, tmp_path):
    products_df = catalog.generate_catalog(spark, 1_000).withColumn(
        "description",
        expr("array_join(transform(sequence(1, 40), n -> md5(name || n)), '')"),
    )
    requests_df = create_df(spark, [REQUESTS[0]] * 20, ORDER_REQUESTS_SCHEMA)
    append(
        orders.build_bulk_orders(requests_df, products_df).coalesce(1), str(tmp_path)
    )
    text_bytes = 1_000 * 40 * 32
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.parquet")) < 2 * text_bytes
    )


def test_order_lines_are_published_in_catalog_order(spark, tmp_path, inputs):
    lines_df = jobs.publish_order_lines(spark, *inputs, f"{tmp_path}/lines")
    assert_same_rows(
        lines_df.select("item_no", "product_id"), [(1, 2), (2, 5), (3, 9)] * 2
    )


def test_replay_appends_missing_orders_once_without_rewriting_files(
    spark, tmp_path, inputs
):
    existing_file = Path(
        write_rows(
            tmp_path / "ledger" / "old.parquet", [SINGLE_ORDER] * 2, LEDGER_SCHEMA
        )
    )
    original_bytes = existing_file.read_bytes()
    for _ in range(2):
        merged_df = jobs.replay_orders(spark, *inputs, f"{tmp_path}/ledger")
        assert_same_rows(
            [row[:7] for row in collect_rows(merged_df)],
            [SINGLE_ORDER, SINGLE_ORDER, BULK_ORDER],
        )
    assert existing_file.read_bytes() == original_bytes


def test_order_lines_are_unchanged_when_catalog_is_too_large_to_embed(
    spark, configure, as_on_a_cluster
):
    requests_df = create_df(spark, REQUESTS * 2, ORDER_REQUESTS_SCHEMA)
    products_df = catalog.generate_catalog(spark, 3_000)
    expected = collect_rows(orders.build_bulk_order_lines(requests_df, products_df))
    configure({catalog.SNAPSHOT_BYTES_SETTING: 1})
    assert len(expected) == 4 * 3_000
    assert_same_rows(orders.build_bulk_order_lines(requests_df, products_df), expected)


def test_retry_chain_can_span_longer_than_max_gap(spark):
    offset_seconds = [0, 60, 120, 120, 180.000001, 200]
    rows = [
        (n, time_at(second), BULK_PATH, '{"user":"ann"}')
        for n, second in enumerate(offset_seconds)
    ]
    retries_df = orders.find_retried_orders(
        create_df(spark, rows * 2, ORDER_REQUESTS_SCHEMA)
    )
    assert_same_rows(
        retries_df.select("request_id", "original_request_id", "retry_no"),
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (5, 4, 1)],
    )


def test_oversized_catalog_blocks_only_bulk_orders(spark, tmp_path, configure):
    configure({catalog.SNAPSHOT_BYTES_SETTING: 1})
    products_path = write_rows(tmp_path / "catalog.parquet", CATALOG, PRODUCTS_SCHEMA)

    def replay(*endpoints):
        rows = [
            (id, time_at(), endpoint, '{"user":"ann"}')
            for id, endpoint in enumerate(endpoints)
        ]
        requests_path = write_rows(
            tmp_path / f"{len(rows)}.parquet", rows, ORDER_REQUESTS_SCHEMA
        )
        jobs.replay_orders(spark, requests_path, products_path, f"{tmp_path}/ledger")

    replay("/orders")
    with pytest.raises(catalog.CatalogTooLarge):
        replay("/orders", "/orders", BULK_PATH)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/ledger", "request_id bigint"), [(0,), (1,)]
    )
