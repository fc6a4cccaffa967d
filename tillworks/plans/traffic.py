"""Queries on gateway traffic, clients and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.gateway import count_active_clients
from tillworks.operators import delivery, logins, sessions, traffic
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import load, get_table_path


def route_traffic_hourly(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Compute hourly request and rejection counts for each upstream service."""
    requests = load(spark, data_dir, "gateway_requests")
    return traffic.compute_hourly_traffic(
        requests, load(spark, data_dir, "gateway_routes"), signing_key
    )


def service_delivery_daily(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Compute delivery latency and loss counts for forwarded requests by day and route."""
    requests_by_service = {
        "auth": load(spark, data_dir, "login_requests"),
        "order": load(spark, data_dir, "order_requests"),
    }
    requests, routes = (
        load(spark, data_dir, f"gateway_{name}") for name in ("requests", "routes")
    )
    return delivery.compute_daily_delivery_stats(
        requests, routes, requests_by_service, signing_key
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests, splitting on inactivity gaps of over 30 minutes."""
    return sessions.build_client_sessions(load(spark, data_dir, "gateway_requests"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage: login, product list, then order."""
    return sessions.compute_purchase_funnel(load(spark, data_dir, "gateway_requests"))


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that would exceed a rate limit of 20 requests per minute, by day."""
    return traffic.rate_limit_breaches(load(spark, data_dir, "gateway_requests"))


def unknown_paths_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most requested path patterns that have no gateway route."""
    return traffic.get_top_unknown_paths(
        load(spark, data_dir, "gateway_requests"),
        load(spark, data_dir, "gateway_routes"),
    )


def unrouted_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for each product by id, a route the gateway does not expose."""
    return traffic.unrouted_product_demand(
        load(spark, data_dir, "gateway_requests"), load(spark, data_dir, "products")
    )


def dropped_category_filters(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Summarise the category filters the gateway drops and the excess products returned."""
    requests = load(spark, data_dir, "gateway_requests")
    return traffic.summarise_dropped_filters(
        requests, load(spark, data_dir, "products"), signing_key
    )


def active_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active clients from one stored sketch per day."""
    sketches_path = new_scratch_path(spark, "client-sketches")
    return count_active_clients(
        spark, get_table_path(data_dir, "gateway_requests"), sketches_path
    )


def live_tokens_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently valid logins per hour."""
    return logins.compute_peak_concurrent_logins(
        load(spark, data_dir, "login_requests")
    )
