"""Queries on login abuse, token misuse, impersonation and the impact of token expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import expiry, security
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.sources.tables import load


def order_identity_audit(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Check whether each order went through the gateway and matches its token's user."""
    order_requests = load(spark, data_dir, "order_requests")
    return security.verify_order_identities(
        order_requests, load(spark, data_dir, "gateway_requests"), signing_key
    )


def token_failure_reasons(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """The causes of the gateway's answer 'Invalid token', per day."""
    return security.summarise_token_failures(
        load(spark, data_dir, "gateway_requests"), signing_key
    )


def token_login_trace(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Trace each valid token to the login that issued it, if any."""
    requests = load(spark, data_dir, "gateway_requests")
    return security.trace_tokens(
        requests, load(spark, data_dir, "login_requests"), signing_key
    )


def shared_tokens(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Find tokens used from more than one client address while valid."""
    return security.find_shared_tokens(
        load(spark, data_dir, "gateway_requests"), signing_key
    )


def token_lifetime_tradeoff(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Count the requests, orders and clients that each candidate token lifetime would reject."""
    return expiry.count_refusals_by_lifetime(
        load(spark, data_dir, "gateway_requests"), signing_key
    )


def expired_order_recovery(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Find orders rejected for an expired token and check whether the user retried soon after."""
    return expiry.find_expired_token_orders(
        load(spark, data_dir, "gateway_requests"), signing_key
    )


def login_name_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect client addresses that log in with at least five usernames within an hour."""
    return security.detect_username_spraying(
        load(spark, data_dir, "login_requests"),
        load(spark, data_dir, "gateway_requests"),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by shared login addresses."""
    return security.cluster_linked_accounts(
        load(spark, data_dir, "login_requests"),
        load(spark, data_dir, "gateway_requests"),
    )


def forgery_exposure_hops(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Compute each account's hop distance to an address that sent forged tokens."""
    logins = load(spark, data_dir, "login_requests")
    return security.compute_forgery_exposure(
        logins, load(spark, data_dir, "gateway_requests"), signing_key
    )
