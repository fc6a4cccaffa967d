"""Check that the documentation lists every query, table and job, and that its examples work."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

import pytest

from tests.support import time_at, token, write_rows
from tillworks import cli, schemas
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.plans.index import QUERIES
from tillworks.sources.tables import read_table

ROOT = Path(__file__).parents[1]


@pytest.mark.parametrize(
    ("page", "names"),
    [
        ("queries.md", QUERIES),
        ("tables.md", schemas.TABLE_SCHEMAS),
        ("jobs.md", [job.__name__.replace("_", "-") for job in cli.JOBS]),
    ],
)
def test_each_page_has_one_row_per_name(page, names):
    documented = re.findall(
        r"^\| `([\w-]+)`", (ROOT / "docs" / page).read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(names)


def read_example_commands(page: str) -> list[str]:
    text = (ROOT / page).read_text().replace("\\\n", " ")
    return re.findall(r"^python -m tillworks (.*)", text, re.MULTILINE)


@pytest.mark.parametrize("page", ["README.md", "docs/jobs.md"])
def test_example_commands_parse(page):
    assert read_example_commands(page)
    for example in read_example_commands(page):
        arguments = shlex.split(
            example.replace("/secrets/signing-key", shlex.quote(__file__))
        )
        cli.build_parser().parse_args(arguments)


def test_documented_migration_runs_and_is_idempotent(spark, tmp_path):
    # The files, log and token are synthetic test data.
    order = (
        '{"user":"ann","product":"Kettle","price":10,"timestamp":"2024-10-01 10:00:00"}'
    )
    file_contents = {
        "in/order-files/sound.json": f"[{order}]",
        "in/order-files/cut.json": f"[{order},",
        "in/logs/out.log": "[2025-05-20 08:15:02] POST http://shop.test/api/orders\n"
        'INFO: 10.0.0.1:1 - "POST /api/orders HTTP/1.1" 503 Unavailable',
        "secrets/signing-key": SAMPLE_SIGNING_KEY,
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    gateway_request = (
        1,
        time_at(),
        "a",
        "POST",
        "http://shop.test/api/orders/bulk-auto",
        token({}),
    )
    order_request = (1, time_at(), "/orders/bulk-auto", '{"user":"bob"}')
    route = ("POST", "/api/orders/bulk-auto", "order", "/orders/bulk-auto")
    write_rows(
        tmp_path / "in/calls/2025-06-02/0.parquet",
        [gateway_request],
        schemas.GATEWAY_REQUESTS_SCHEMA,
    )
    write_rows(
        tmp_path / "in/requests/2025-06-02/0.parquet",
        [order_request],
        schemas.ORDER_REQUESTS_SCHEMA,
    )
    write_rows(
        tmp_path / "shop/gateway_routes.parquet", [route], schemas.GATEWAY_ROUTES_SCHEMA
    )

    for example in read_example_commands("docs/jobs.md") * 2:
        cli.main(
            [
                f"{tmp_path}{arg}" if arg[0] == "/" else arg
                for arg in shlex.split(example)
            ]
        )

    data_dir = f"{tmp_path}/shop"
    revenue = QUERIES["daily_revenue"](spark, data_dir).select("shape", "revenue")
    assert dict(revenue.collect()) == {"single": 10, "bulk": 248_830}
    assert QUERIES["order_service_outages"](spark, data_dir).count() == 1
    assert (
        read_table(spark, f"{data_dir}/rescued-orders", schemas.LEDGER_SCHEMA).count()
        == 1
    )
    audit = read_table(spark, f"{data_dir}/audit", "service string, request_date date")
    assert audit.collect() == [("order", time_at().date())]
