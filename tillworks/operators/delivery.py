"""Delivery latency and loss metrics for calls that the gateway forwards to upstream services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, when

from tillworks.functions.times import day_of, epoch_micros
from tillworks.operators.gateway import authorize, is_refused, resolve_routes
from tillworks.operators.ordered import with_position
from tillworks.operators.skew import join_lookup, materialize_summary
from tillworks.sources.tables import materialize

PERCENTILES = {"p50_micros": 50, "p95_micros": 95, "p99_micros": 99, "max_micros": 100}

_GROUP_KEYS = ["request_date", "service", "upstream_path"]


def _compute_delays(
    requests: DataFrame,
    routes: DataFrame,
    service_requests: dict[str, DataFrame],
    signing_key: str,
) -> DataFrame:
    """Return one row per forwarded call with its group keys and `delay` (null if it was lost)."""
    # Routing is cheap, so do it first and verify tokens only for calls to these services.
    routed = (
        resolve_routes(requests, routes)
        .filter(col("service").isin(*service_requests))
        .drop("path")
    )
    forwarded = authorize(routed, signing_key, verify_public=False).filter(
        ~is_refused()
    )
    calls = forwarded.select(
        "request_id", "service", "upstream_path", col("ts").alias("sent_at")
    )
    for service, received in service_requests.items():
        arrival_times = received.select(
            "request_id", lit(service).alias("service"), "ts"
        )
        calls = calls.unionByName(arrival_times, allowMissingColumns=True)
    return (
        calls.groupBy("request_id", "service")
        .agg(
            day_of(F.max("sent_at")).alias("request_date"),
            F.max("upstream_path").alias("upstream_path"),
            (epoch_micros(F.max("ts")) - epoch_micros(F.max("sent_at"))).alias("delay"),
        )
        .filter(col("request_date").isNotNull())
    )


def compute_daily_delivery_stats(
    requests: DataFrame,
    routes: DataFrame,
    service_requests: dict[str, DataFrame],
    signing_key: str,
) -> DataFrame:
    """Compute forwarded and lost call counts and exact delay `PERCENTILES` per day and route.

    `service_requests` maps each service name to the requests it received. Delays are ranked using
    range partitioning to avoid sending all of a route's calls for a day to a single task.
    """
    delays = materialize(
        _compute_delays(requests, routes, service_requests, signing_key), "delays"
    )
    ranked = with_position(delays, *_GROUP_KEYS, asc_nulls_last("delay"), "request_id")
    group_stats = ranked.groupBy(*_GROUP_KEYS).agg(
        F.min("position").alias("first"), count("delay").alias("arrived")
    )

    def compute_percentile(percent: int) -> Column:
        is_at_or_above = 100 * (col("position") - col("first") + 1) >= percent * col(
            "arrived"
        )
        return F.min(when(is_at_or_above, col("delay")))

    return (
        join_lookup(
            ranked,
            materialize_summary(group_stats, "delay-groups"),
            _GROUP_KEYS,
            "inner",
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("forwarded_count"),
            count_if(col("delay").isNull()).alias("lost_count"),
            *(
                compute_percentile(percent).alias(name)
                for name, percent in PERCENTILES.items()
            ),
        )
    )
