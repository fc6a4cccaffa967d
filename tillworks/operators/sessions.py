"""Sessionization: group each client's requests into sessions separated by an inactivity gap.

Requests are pre-aggregated into time slots as long as that gap, so even a continuously active proxy
contributes at most 48 rows per day to the sessionization step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from tillworks.functions.times import MINUTE, day_of, seconds, time_slot
from tillworks.functions.urls import LOGIN_PATH, ORDER_PATHS, PRODUCTS_PATH, url_path
from tillworks.operators.skew import join_lookup, materialize_summary
from tillworks.sources.tables import materialize

SESSION_GAP = 30 * MINUTE


def filter_known_clients(requests: DataFrame) -> DataFrame:
    """Return requests with a non-null client address."""
    return requests.filter(col("client_addr").isNotNull())


def aggregate_slot_spans(requests: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute started_at, ended_at and the given aggregates per client_addr and `slot`."""
    return requests.groupBy(
        "client_addr", time_slot("ts", SESSION_GAP).alias("slot")
    ).agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *aggregates)


def sessionize_spans(spans: DataFrame) -> DataFrame:
    """Add `chain_start`, the start time of the session that each span belongs to.

    A span runs from `started_at` to `ended_at`. It starts a new session if it begins more than
    `SESSION_GAP` after all of the client's earlier spans ended.
    """
    client_window = Window.partitionBy("client_addr").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("started_at") <= max_previous_end + seconds(SESSION_GAP)
    return spans.withColumn(
        "chain_start", when(continues_session, None).otherwise(col("started_at"))
    ).withColumn("chain_start", F.max("chain_start").over(client_window))


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each client's spans into sessions with started_at, ended_at and `aggregates`."""
    return (
        sessionize_spans(spans)
        .groupBy("client_addr", col("chain_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), *aggregates)
    )


def build_client_sessions(requests: DataFrame) -> DataFrame:
    """Return one row per gateway session with its request count, entry path and exit path."""
    calls = (
        filter_known_clients(requests)
        .select("request_id", "ts", "client_addr", url_path().alias("path"))
        .distinct()
    )
    call = struct("ts", "request_id", "path")
    spans = aggregate_slot_spans(
        calls,
        count("*").alias("calls"),
        F.min(call).alias("first"),
        F.max(call).alias("last"),
    )
    return merge_spans(
        spans,
        F.sum("calls").alias("request_count"),
        F.min("first")["path"].alias("entry_path"),
        F.max("last")["path"].alias("exit_path"),
    )


def _extract_funnel_steps(requests: DataFrame) -> DataFrame:
    """Project one column per funnel step: (ts, request_id) if the request matches, else null."""

    def build_step_column(method: str, *paths: str) -> Column:
        matches_step = (col("http_method") == method) & col("path").isin(*paths)
        return when(matches_step, struct("ts", "request_id"))

    return (
        filter_known_clients(requests)
        .withColumn("path", url_path())
        .select(
            "client_addr",
            "ts",
            build_step_column("POST", LOGIN_PATH).alias("login"),
            build_step_column("GET", PRODUCTS_PATH).alias("listing"),
            build_step_column("POST", *ORDER_PATHS).alias("order"),
        )
    )


def _completes_funnel(listing_col: str) -> Column:
    """Check whether a listing falls between the session's first login and last order."""
    return (col("first_login") < col(listing_col)) & (
        col(listing_col) < col("last_order")
    )


def _build_funnel_sessions(steps: DataFrame) -> DataFrame:
    """Return one row of funnel flags per session, based on each slot's first and last listing.

    A session is `in_doubt` if its first login and a later last order fall between such a pair.
    """
    spans = aggregate_slot_spans(
        steps,
        F.min("login").alias("first_login"),
        F.min("listing").alias("first_listing"),
        F.max("listing").alias("last_listing"),
        F.max("order").alias("last_order"),
    )
    session_window = Window.partitionBy("client_addr", "chain_start")
    login = col("first_login")
    order = col("last_order")
    is_ambiguous = (
        (col("first_listing") < login) & (login < order) & (order < col("last_listing"))
    )
    return (
        sessionize_spans(spans)
        .withColumns(
            {
                "first_login": F.min(login).over(session_window),
                "last_order": F.max(order).over(session_window),
            }
        )
        .groupBy("client_addr", "chain_start", login, order)
        .agg(
            bool_or(login < col("last_listing")).alias("browsed"),
            bool_or(
                _completes_funnel("first_listing") | _completes_funnel("last_listing")
            ).alias("ordered"),
            bool_or(is_ambiguous).alias("in_doubt"),
        )
    )


def compute_purchase_funnel(requests: DataFrame) -> DataFrame:
    """Count the sessions per day that log in, then list products, then order.

    Min and max aggregates resolve nearly all sessions and are unaffected by duplicates, so raw
    requests are not shuffled. Only ambiguous sessions are checked against individual listings.
    """
    steps = _extract_funnel_steps(requests)
    sessions = materialize(_build_funnel_sessions(steps), "visits")
    ambiguous_sessions = sessions.filter("in_doubt").withColumn(
        "slot", time_slot("first_login.ts", SESSION_GAP)
    )
    listings = steps.filter(col("listing").isNotNull()).select(
        "client_addr", time_slot("ts", SESSION_GAP).alias("slot"), "listing"
    )
    confirmed_sessions = (
        join_lookup(
            listings,
            materialize_summary(ambiguous_sessions, "in-doubt"),
            ["client_addr", "slot"],
            "inner",
        )
        .filter(_completes_funnel("listing"))
        .select("client_addr", "chain_start", lit(True).alias("ordered"))
        .distinct()
    )
    return (
        sessions.withColumn("is_visit", lit(True))
        .unionByName(confirmed_sessions, allowMissingColumns=True)
        .groupBy(day_of("chain_start").alias("visit_date"))
        .agg(
            count("is_visit").alias("session_count"),
            count("first_login").alias("logged_in"),
            count_if("browsed").alias("browsed"),
            count_if("ordered").alias("ordered"),
        )
    )
