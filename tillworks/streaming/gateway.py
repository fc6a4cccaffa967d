"""Gateway request streams. Tokens are validated as of each request's event time, never stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    from_epoch_seconds,
    seconds,
    time_slot,
)
from tillworks.operators import gateway, orders
from tillworks.operators.sessions import filter_known_clients
from tillworks.schemas import GATEWAY_REQUESTS_SCHEMA, ORDER_REQUESTS_SCHEMA
from tillworks.sources.tables import stream_table
from tillworks.streaming.common import (
    append_batch,
    start_append_stream,
    start_foreach_batch,
)
from tillworks.streaming.keyed_table import (
    KeyedTable,
    day_partition_expr,
    explode_day_partitions,
)

AUDIT_SCHEMA = "request_id bigint, ts timestamp_ntz, path string, outcome string, status int, detail string"
AUTHORIZED_ORDERS_SCHEMA = (
    "request_id bigint, endpoint string, user_name string, ordered_at timestamp_ntz, "
    "delay_micros bigint"
)

_REQUEST_EVENTS_SCHEMA = "request_id bigint, ts timestamp_ntz, is_order boolean, endpoint string, user_name string"
_AUTH_FAILURES_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, client_addr string, outcome string"
)
# Slide interval of the alert windows. The window duration is twice this.
_WINDOW_SLIDE = 5 * MINUTE


def _authorize_request_stream(
    spark: SparkSession, path: str, signing_key: str
) -> DataFrame:
    request_stream = stream_table(spark, path, GATEWAY_REQUESTS_SCHEMA)
    return gateway.authorize(request_stream, signing_key, verify_public=False)


def stream_request_audit(
    spark: SparkSession,
    gateway_requests: str,
    audit: str,
    checkpoint: str,
    signing_key: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming request and its token validation outcome to the audit table."""
    outcomes = _authorize_request_stream(spark, gateway_requests, signing_key).select(
        "request_id", "ts", "path", "outcome", "status", "detail"
    )
    return start_append_stream(outcomes, audit, checkpoint, every)


def stream_authorized_orders(
    spark: SparkSession,
    gateway_requests: str,
    order_requests: str,
    output: str,
    checkpoint: str,
    signing_key: str,
    max_seconds_apart: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Emit accepted orders that match an allowed gateway request within `max_seconds_apart`.

    Either side of the join may arrive first.
    """
    requests = _authorize_request_stream(spark, gateway_requests, signing_key)
    allowed = requests.filter(col("outcome") == "allowed")
    accepted = orders.filter_accepted(
        stream_table(spark, order_requests, ORDER_REQUESTS_SCHEMA)
    )
    order_events = accepted.selectExpr(
        "request_id", "ts", "true AS is_order", "endpoint", "user_name"
    )
    events = order_events.union(
        allowed.selectExpr("request_id", "ts", "false", "NULL", "NULL")
    )
    seen = KeyedTable(
        f"{checkpoint}/seen",
        _REQUEST_EVENTS_SCHEMA,
        ("request_id", "is_order"),
        day_partition_expr("ts"),
    )

    def emit_matched_orders(batch: DataFrame, batch_id: int) -> None:
        ts = col("ts")
        tolerance = seconds(max_seconds_apart)
        is_order = col("is_order")
        new_events = seen.first_arrivals(batch, batch_id)
        # Look up only request IDs with a new event on either side, so each pair is emitted once.
        lookup_keys = new_events.select(
            "request_id", explode_day_partitions(ts - tolerance, ts + tolerance)
        )
        ordered_at, allowed_at = (
            F.max(when(side, ts)) for side in (is_order, ~is_order)
        )
        pairs = (
            seen.lookup(lookup_keys, before=batch_id + 1)
            .groupBy("request_id")
            .agg(
                F.max("endpoint").alias("endpoint"),
                F.max("user_name").alias("user_name"),
                ordered_at.alias("ordered_at"),
                (epoch_micros(ordered_at) - epoch_micros(allowed_at)).alias(
                    "delay_micros"
                ),
            )
        )
        matched_orders = pairs.filter(
            F.abs("delay_micros") <= max_seconds_apart * MICROS_PER_SECOND
        )
        append_batch(matched_orders, output, batch_id)

    return start_foreach_batch(events, emit_matched_orders, checkpoint, every)


def get_alert_table(path: str) -> KeyedTable:
    """Return the table maintained by `stream_auth_alerts`."""
    schema = "client_addr string, window_start timestamp_ntz, failure_count bigint, invalid_count bigint"
    return KeyedTable(
        path,
        schema,
        ("client_addr", "window_start"),
        day_partition_expr("window_start"),
    )


def stream_auth_alerts(
    spark: SparkSession,
    gateway_requests: str,
    alerts: str,
    checkpoint: str,
    signing_key: str,
    min_failures: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of client addresses with at least `min_failures` auth failures per window.

    Windows are ten minutes long and slide every five minutes.
    """
    refused = _authorize_request_stream(spark, gateway_requests, signing_key).filter(
        gateway.is_refused()
    )
    failures = filter_known_clients(refused).select(
        "request_id", "ts", "client_addr", "outcome"
    )
    seen = KeyedTable(
        f"{checkpoint}/seen",
        _AUTH_FAILURES_SCHEMA,
        ("request_id",),
        day_partition_expr("ts"),
    )
    window_counts = get_alert_table(f"{checkpoint}/windows")
    alert_table = get_alert_table(alerts)

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        slot = time_slot("ts", _WINDOW_SLIDE)
        window_starts = (
            from_epoch_seconds((slot - offset) * _WINDOW_SLIDE) for offset in (0, 1)
        )
        deltas = seen.first_arrivals(batch, batch_id).select(
            "client_addr",
            explode(array(*window_starts)).alias("window_start"),
            lit(1).alias("failure_count"),
            (col("outcome") == "invalid").cast("int").alias("invalid_count"),
        )
        sums = (F.sum(name).alias(name) for name in ("failure_count", "invalid_count"))
        updated_windows = window_counts.merge(deltas, batch_id, *sums)
        alert_table.upsert(
            updated_windows.filter(col("failure_count") >= min_failures), batch_id
        )

    return start_foreach_batch(failures, upsert_alerts, checkpoint, every)
