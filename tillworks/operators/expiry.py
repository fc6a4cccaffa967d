"""Measure the impact of fixed token lifetimes: tokens are not renewable and can expire mid-session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tillworks.functions.times import MINUTE, seconds
from tillworks.functions.urls import ORDER_PATHS
from tillworks.operators.gateway import authorize, filter_by_route
from tillworks.operators.logins import TOKEN_LIFETIME_SECONDS
from tillworks.operators.ordered import aggregate_preceding, with_position
from tillworks.operators.sessions import SESSION_GAP

LIFETIMES_IN_MINUTES = (5, 15, 30, 60, 120, 480, 1440)


def _is_expired() -> Column:
    return (col("outcome") == "invalid") & (col("token_fault") == "expired")


def _filter_valid_or_expired(requests: DataFrame, signing_key: str) -> DataFrame:
    """Return requests to protected routes whose token is valid or is invalid only due to expiry."""
    auth_results = authorize(requests.filter(col("auth_header") != ""), signing_key)
    return auth_results.filter((col("outcome") == "allowed") | _is_expired())


def count_refusals_by_lifetime(
    requests: DataFrame,
    signing_key: str,
    lifetimes: Sequence[int] = LIFETIMES_IN_MINUTES,
) -> DataFrame:
    """Count the calls, order calls and clients that would be refused under each token lifetime.

    `lifetimes` are in minutes. Token age is derived from the `exp` claim, and tokens without it
    never expire. Client behavior is assumed not to change. A lifetime with no refusals gets a row
    of zeros.
    """
    token_age = (TOKEN_LIFETIME_SECONDS - col("seconds_left")) / MINUTE
    is_order = (col("http_method") == "POST") & col("path").isin(*ORDER_PATHS)
    lifetime_col = explode(lit(sorted(set(lifetimes)))).alias("lifetime_minutes")
    return (
        _filter_valid_or_expired(requests, signing_key)
        .select(
            "request_id",
            "client_addr",
            is_order.alias("is_order"),
            token_age.alias("age"),
        )
        .filter(col("age") >= min(lifetimes))
        .distinct()
        .select("*", lifetime_col)
        .filter(col("age") >= col("lifetime_minutes"))
        .unionByName(
            requests.sparkSession.range(1).select(lifetime_col),
            allowMissingColumns=True,
        )
        .groupBy("lifetime_minutes")
        .agg(
            count("request_id").alias("refused_count"),
            count_if("is_order").alias("refused_orders"),
            count_distinct("client_addr").alias("client_count"),
        )
    )


def find_expired_token_orders(
    requests: DataFrame, signing_key: str, retry_window: int = SESSION_GAP
) -> DataFrame:
    """Find order calls refused because an identified user's token expired, along with any retry.

    A retry is the user's next authorized order call, ordered by timestamp and then request id, if
    it occurs within `retry_window` seconds. Without one, the sale was probably lost.
    """
    calls = (
        _filter_valid_or_expired(
            filter_by_route(requests, "POST", *ORDER_PATHS), signing_key
        )
        .filter(col("signed_user").isNotNull())
        .select(
            "request_id", "signed_user", "path", "ts", _is_expired().alias("is_expired")
        )
        .distinct()
    )
    timeline = with_position(calls, "signed_user", "ts", "request_id").withColumn(
        "retry", when(~col("is_expired"), struct("position", "request_id", "ts"))
    )
    retry = when(col("retry.ts") <= col("ts") + seconds(retry_window), col("retry"))
    return (
        aggregate_preceding(timeline, ["signed_user"], -col("position"), retry=F.min)
        .filter("is_expired")
        .select(
            "request_id",
            col("signed_user").alias("user_name"),
            "path",
            col("ts").alias("refused_at"),
            retry["request_id"].alias("retry_request_id"),
            retry["ts"].alias("retried_at"),
        )
    )
