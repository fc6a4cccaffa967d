"""Queries that apply the gateway and login service logic to recorded requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import gateway as jobs
from tillworks.operators import checkout, gateway, logins
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import load, get_table_path


def protected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that require a token."""
    requests = gateway.filter_protected(load(spark, data_dir, "gateway_requests"))
    return requests.select("request_id", "ts", "http_method", "path")


def bearer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and SHA-256 fingerprint of the token in each Authorization header."""
    return gateway.describe_tokens(load(spark, data_dir, "gateway_requests"))


def token_verify(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Return each token's validity at request time, along with the claims of valid tokens."""
    verified = gateway.verify_tokens(
        load(spark, data_dir, "gateway_requests"), signing_key
    )
    return verified.select("request_id", "token_valid", "user_name", "exp")


def request_auth_audit(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Return each request's authorization outcome, with the status and reason if rejected."""
    requests = load(spark, data_dir, "gateway_requests")
    auth_results = gateway.authorize(requests, signing_key, verify_public=False)
    return auth_results.select("request_id", "path", "outcome", "status", "detail")


def route_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream service for each request, or the reason no route matches."""
    routed = gateway.resolve_routes(
        load(spark, data_dir, "gateway_requests"),
        load(spark, data_dir, "gateway_routes"),
    )
    return routed.select(
        "request_id", "http_method", "path", "route_status", "service", "upstream_path"
    )


def gateway_audit_job(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Log, authorize and route every request, and return the persisted audit table."""
    scratch_dir = new_scratch_path(spark, "gateway-audit")
    return jobs.audit_gateway(
        spark,
        get_table_path(data_dir, "gateway_requests"),
        get_table_path(data_dir, "gateway_routes"),
        f"{scratch_dir}/log",
        f"{scratch_dir}/audit",
        signing_key,
    )


def gateway_checkout_job(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Process the gateway's bulk order requests into a new ledger and return the responses."""
    scratch_dir = new_scratch_path(spark, "checkout")
    responses = jobs.check_out_bulk_orders(
        spark,
        get_table_path(data_dir, "gateway_requests"),
        get_table_path(data_dir, "order_requests"),
        get_table_path(data_dir, "bulk_catalog"),
        f"{scratch_dir}/answers",
        f"{scratch_dir}/ledger",
        signing_key,
    )
    return responses.drop("ts", "order_created")


def gateway_single_checkout_job(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Process the gateway's single order requests into a new ledger and return the responses."""
    scratch_dir = new_scratch_path(spark, "single-checkout")
    responses = jobs.check_out_single_orders(
        spark,
        get_table_path(data_dir, "gateway_requests"),
        get_table_path(data_dir, "order_requests"),
        f"{scratch_dir}/answers",
        f"{scratch_dir}/ledger",
        signing_key,
    )
    return responses.drop("ts")


def orders_after_timeout(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Find orders that were charged after the gateway timed out and returned an error."""
    requests = load(spark, data_dir, "gateway_requests")
    return checkout.find_orders_created_after_timeout(
        requests, load(spark, data_dir, "order_requests"), signing_key
    )


def masked_bulk_rejections(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Find bulk orders that the order service rejected but the gateway reported as successful."""
    requests = load(spark, data_dir, "gateway_requests")
    return checkout.find_masked_rejections(
        requests, load(spark, data_dir, "order_requests"), signing_key
    )


def login_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and expiry claims issued for each login."""
    claims = logins.with_claims(load(spark, data_dir, "login_requests"))
    return claims.select("request_id", "status", "user_name", "exp")


def login_token_register(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Write and return a registry of each login's claims and token fingerprint."""
    output_path = new_scratch_path(spark, "token-register")
    return jobs.register_tokens(
        spark, get_table_path(data_dir, "login_requests"), output_path, signing_key
    )
