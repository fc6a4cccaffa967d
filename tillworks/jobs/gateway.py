"""Batch jobs for the gateway and the login service. No output contains a token."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg

from tillworks import schemas
from tillworks.operators import checkout, gateway, orders
from tillworks.operators.console_log import number_lines
from tillworks.operators.ledger import filter_not_in_ledger
from tillworks.operators.logins import build_token_register
from tillworks.operators.traffic import (
    estimate_active_clients,
    build_daily_client_sketches,
)
from tillworks.sources.access_log import write_access_log
from tillworks.sources.console_text import read_console_lines
from tillworks.sources.tables import (
    append,
    publish_table,
    publishing,
    read_or_empty,
    read_table,
)


def audit_gateway(
    spark: SparkSession,
    gateway_requests: str,
    routes: str,
    log: str,
    audit: str,
    signing_key: str,
    batch: str | None = None,
) -> DataFrame:
    """Publish the access log and a date-partitioned table of per-request gateway decisions.

    Both outputs are overwritten by default. With a `batch` name, the run appends idempotently, so
    a daily run reads only that day's input and late-arriving rows still land under their own dates.
    """
    requests_df = read_table(spark, gateway_requests, schemas.GATEWAY_REQUESTS_SCHEMA)
    decisions_df = gateway.decide(
        requests_df,
        read_table(spark, routes, schemas.GATEWAY_ROUTES_SCHEMA),
        signing_key,
    )
    write_access_log(requests_df, log, batch)
    if batch is None:
        return publish_table(decisions_df, audit, partition_by=["request_date"])
    append(decisions_df, audit, batch, partition_by=["request_date"])
    return read_table(spark, audit, decisions_df.schema).select(*decisions_df.columns)


def import_console_log(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Publish a folder of console output as a table of numbered lines for the log reports."""
    return publish_table(number_lines(read_console_lines(spark, folder)), output)


def _get_unstored_orders(answers: DataFrame, ledger: str) -> DataFrame:
    ledger_df = read_or_empty(answers.sparkSession, ledger, schemas.LEDGER_SCHEMA)
    return filter_not_in_ledger(answers.filter("order_created"), ledger_df)


def check_out_bulk_orders(
    spark: SparkSession,
    gateway_requests: str,
    order_requests: str,
    catalog: str,
    answers: str,
    ledger: str,
    signing_key: str,
) -> DataFrame:
    """Publish the response to each bulk order request and append created orders to the ledger.

    Responses become visible only after their orders are written. Orders already in the ledger
    are skipped.
    """
    gateway_df = read_table(spark, gateway_requests, schemas.GATEWAY_REQUESTS_SCHEMA)
    requests_df = read_table(spark, order_requests, schemas.ORDER_REQUESTS_SCHEMA)
    catalog_df = read_table(spark, catalog, schemas.PRODUCTS_SCHEMA)
    responses_df = checkout.build_bulk_order_responses(
        gateway_df, requests_df, catalog_df, signing_key
    )
    with publishing(responses_df, answers) as staged_df:
        append(
            orders.embed_catalog(_get_unstored_orders(staged_df, ledger), catalog_df),
            ledger,
        )
    return read_table(spark, answers, responses_df.schema)


def check_out_single_orders(
    spark: SparkSession,
    gateway_requests: str,
    order_requests: str,
    answers: str,
    ledger: str,
    signing_key: str,
) -> DataFrame:
    """Publish the response to each single order request and append created orders to the ledger.

    Responses become visible only after their orders are written. Orders already in the ledger
    are skipped.
    """
    gateway_df = read_table(spark, gateway_requests, schemas.GATEWAY_REQUESTS_SCHEMA)
    requests_df = read_table(spark, order_requests, schemas.ORDER_REQUESTS_SCHEMA)
    responses_df = checkout.build_single_order_responses(
        gateway_df, requests_df, signing_key
    )
    with publishing(responses_df, answers) as staged_df:
        append(
            orders.build_single_order_records(_get_unstored_orders(staged_df, ledger)),
            ledger,
        )
    return read_table(spark, answers, responses_df.schema)


def register_tokens(
    spark: SparkSession, login_requests: str, output: str, signing_key: str
) -> DataFrame:
    """Publish the claims and the token fingerprint of every accepted login."""
    requests_df = read_table(spark, login_requests, schemas.LOGIN_REQUESTS_SCHEMA)
    return publish_table(build_token_register(requests_df, signing_key), output)


def count_active_clients(
    spark: SparkSession, gateway_requests: str, sketches: str
) -> DataFrame:
    """Merge request clients into the stored daily HyperLogLog sketches and estimate active clients.

    Sketches ignore duplicate clients, so requests can be loaded incrementally or reprocessed.
    """
    new_sketches_df = build_daily_client_sketches(
        read_table(spark, gateway_requests, schemas.GATEWAY_REQUESTS_SCHEMA)
    )
    merged_df = (
        new_sketches_df.unionByName(
            read_or_empty(spark, sketches, "request_date date, clients binary")
        )
        .groupBy("request_date")
        .agg(hll_union_agg("clients").alias("clients"))
    )
    return estimate_active_clients(publish_table(merged_df, sketches))
