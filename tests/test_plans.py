"""Tests for the physical plan properties that queries need to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import sample_dir
from tillworks.operators import console_log
from tillworks.plans.index import QUERIES
from tillworks.sources.tables import load


@pytest.fixture
def plan(spark, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("products_by_category", "EqualTo(category,Kitchen)"),
        ("product_by_id", "In(id, [-1,42])"),
        ("bulk_order_receipt", "EqualTo(endpoint,/orders/bulk-auto)"),
        ("product_lookup", "IsNotNull(product_id)"),
        ("access_log_read", "StringStartsWith(line_text,[)"),
        ("unrouted_product_demand", "EqualTo(http_method,GET)"),
        ("stock_oversell", "LessThan(stock,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


def test_receipts_read_only_prices_and_shuffle_only_partial_aggregates(plan):
    plan_text = plan("bulk_order_receipt")
    assert "ReadSchema: struct<price:decimal(18,2)>" in plan_text
    assert set(re.findall(r"Exchange (\w+)", plan_text)) == {"SinglePartition"}


@pytest.mark.parametrize(
    "name", ["bulk_order_receipt", "order_request_validate", "login_claims"]
)
def test_request_body_is_parsed_once(plan, name):
    assert plan(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "masked_bulk_rejections",
        "order_identity_audit",
        "request_auth_audit",
        "token_failure_reasons",
        "token_lifetime_tradeoff",
        "token_login_trace",
        "token_verify",
    ],
)
def test_signature_is_computed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("sha2(") == 2
    assert not re.search("Python|Arrow", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "bulk_revenue_rollup",
        "daily_revenue",
        "embedded_price_drift",
        "ledger_total_check",
        "order_value_quantiles",
    ],
)
def test_reports_prune_nested_product_descriptions(plan, name):
    schemas = re.findall(r"ReadSchema: (.*)", plan(name))
    assert schemas and not any("description" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["product_lookup", "route_resolve", "product_request_answers"]
)
def test_tables_are_broadcast_only_within_the_threshold(plan, configure, name):
    assert "BroadcastHashJoin" in plan(name)
    configure({"spark.sql.autoBroadcastJoinThreshold": 10})
    assert "Broadcast" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "bulk_order_record",
        "bulk_receipts_as_of",
        "ledger_reconcile",
        "orders_attach_catalog",
        "product_by_id",
        "rate_limit_breaches",
        "single_order_catalog_match",
        "view_to_order_attribution",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan("top_viewed_products"))


def shuffled_columns(df) -> set[str]:
    """Return the names of all columns that pass through an Exchange node in the plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    column_names = set()
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            column_names |= set(node.schema().fieldNames())
    return column_names


@pytest.mark.parametrize("name", ["orders_after_timeout", "masked_bulk_rejections"])
def test_checkout_does_not_shuffle_request_body(spark, as_on_a_cluster, name):
    columns = shuffled_columns(QUERIES[name](spark, sample_dir("sf0.001")))
    assert "request_id" in columns and "body" not in columns


@pytest.mark.parametrize("name", ["orders_after_timeout", "masked_bulk_rejections"])
def test_checkout_does_not_aggregate_request_body(plan, name):
    assert "first(body" not in plan(name)


@pytest.mark.parametrize(
    "report",
    [
        console_log.hourly_statuses,
        console_log.order_outages,
        console_log.error_traces,
        console_log.unanswered_requests,
    ],
)
def test_log_report_scans_log_once(spark, report):
    log_df = load(spark, sample_dir("sf0.001"), "gateway_log")
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    report(log_df.mapInArrow(count_lines, log_df.schema)).collect()
    assert lines_read.value == log_df.count()


def test_single_large_log_file_is_distributed_across_partitions(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": 16})
    sample_lines = lit(
        [
            "[2025-05-20 08:15:02] GET http://shop.test/",
            'INFO: a - "GET / HTTP/1.1" 200',
        ]
    )
    line = sample_lines[(col("id") % 2).cast("int")]
    log_df = spark.range(40_000).select(lit("a.log"), "id", line)
    responses_df = console_log.extract_timestamped_responses(
        log_df.toDF("log_file", "line_no", "line_text")
    )
    partition_sizes = responses_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 20_000 / 5
