"""Trace order calls from the gateway to the order service and determine their responses.

The first matching rule determines the response: the gateway rejects the token, the service never
receives the call, the service rejects the body, or the order is created. As in the services, the
token's user is not checked against the order's user. Duplicate calls are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from tillworks.functions.times import epoch_micros, seconds
from tillworks.functions.urls import BULK_ORDER_PATH, SINGLE_ORDER_PATH
from tillworks.operators import orders
from tillworks.operators.catalog import with_catalog_totals
from tillworks.operators.gateway import UNAUTHORIZED, authorize, filter_by_route
from tillworks.operators.sizing import fits_broadcast
from tillworks.operators.skew import materialize_summary, deduplicate_requests

NOT_RECEIVED = "Not received"
SINGLE_ORDER_CREATED = "Order created"

# The gateway's timeout for single orders, and the response it returns on timeout.
GATEWAY_TIMEOUT_SECONDS = 10
SERVER_ERROR = 500
TIMED_OUT = "Timed out"


def _validate_received_requests(
    order_requests: DataFrame, calls: DataFrame, path: str
) -> DataFrame:
    """Return the order service's validation result for each request.

    Bodies are parsed before deduplication, so they are never shuffled. Bulk calls are rare, so
    their ids are used to prefilter the requests when they are small enough to broadcast.
    """
    if path == BULK_ORDER_PATH:
        bulk_ids = materialize_summary(calls.select("request_id"), "bulk-calls")
        if fits_broadcast(bulk_ids):
            order_requests = order_requests.join(
                broadcast(bulk_ids), "request_id", "semi"
            )
    fields = ("request_id", "ts", "status", "detail", "user_name", "product", "price")
    return deduplicate_requests(
        orders.validate_requests(order_requests).select(*fields)
    )


def _trace_order_calls(
    requests: DataFrame, order_requests: DataFrame, path: str, signing_key: str
) -> DataFrame:
    """Return each call's `status`, error `detail`, `order_created` flag and body fields."""
    calls = filter_by_route(requests, "POST", path)
    auth_results = authorize(calls, signing_key).select(
        "request_id",
        "client_addr",
        col("user_name").alias("token_user"),
        col("ts").alias("called_at"),
        col("detail").alias("refusal"),
    )
    is_refused = col("refusal").isNotNull()
    is_received = col("ts").isNotNull()
    response_cols = {
        "status": when(is_refused, UNAUTHORIZED).otherwise(col("status")),
        "detail": coalesce("refusal", when(~is_received, NOT_RECEIVED), "detail"),
        "order_created": ~is_refused & col("status").eqNullSafe(orders.ACCEPTED),
    }
    received = _validate_received_requests(order_requests, calls, path)
    return (
        deduplicate_requests(auth_results)
        .join(received, "request_id", "left")
        .withColumns(response_cols)
    )


def _build_responses(
    traced_calls: DataFrame, success_message: str, *order_fields: str
) -> DataFrame:
    """Build the responses, populating `order_fields` only when an order was created."""
    return traced_calls.select(
        "request_id",
        "status",
        coalesce("detail", lit(success_message)).alias("detail"),
        *(when(col("order_created"), col(name)).alias(name) for name in order_fields),
        "order_created",
    )


def _is_timed_out(timeout: int) -> Column:
    return col("refusal").isNull() & (col("ts") > col("called_at") + seconds(timeout))


def build_bulk_order_responses(
    requests: DataFrame, order_requests: DataFrame, catalog: DataFrame, signing_key: str
) -> DataFrame:
    """Build the response to each bulk order call, with catalog totals and the service's `ts`."""
    traced_calls = _trace_order_calls(
        requests, order_requests, BULK_ORDER_PATH, signing_key
    )
    fields = ("user_name", "total_products", "total_price", "ts")
    return _build_responses(
        with_catalog_totals(traced_calls, catalog), orders.BULK_ORDER_CREATED, *fields
    )


def build_single_order_responses(
    requests: DataFrame,
    order_requests: DataFrame,
    signing_key: str,
    timeout: int = GATEWAY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Build the response to each single order call, with order details and the service's `ts`.

    A call that takes more than `timeout` seconds to reach the service gets a server error,
    regardless of the service's result. `order_created` indicates whether it was still charged.
    """
    timeout_overrides = {
        "status": when(_is_timed_out(timeout), SERVER_ERROR).otherwise(col("status")),
        "detail": when(_is_timed_out(timeout), TIMED_OUT).otherwise(col("detail")),
    }
    traced_calls = _trace_order_calls(
        requests, order_requests, SINGLE_ORDER_PATH, signing_key
    )
    fields = ("user_name", "product", "price", "ts")
    return _build_responses(
        traced_calls.withColumns(timeout_overrides), SINGLE_ORDER_CREATED, *fields
    )


def find_orders_created_after_timeout(
    requests: DataFrame,
    order_requests: DataFrame,
    signing_key: str,
    timeout: int = GATEWAY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Find single orders that the service created after the gateway timed out.

    These customers were told that the order failed but are still charged.
    """
    traced_calls = _trace_order_calls(
        requests, order_requests, SINGLE_ORDER_PATH, signing_key
    )
    delay = epoch_micros("ts") - epoch_micros("called_at")
    return traced_calls.filter(_is_timed_out(timeout) & col("order_created")).select(
        "request_id",
        "user_name",
        "product",
        "price",
        "called_at",
        delay.alias("delay_micros"),
    )


def find_masked_rejections(
    requests: DataFrame, order_requests: DataFrame, signing_key: str
) -> DataFrame:
    """Find authorized bulk order calls the service rejected, with the address and user to notify.

    On this route the gateway forwards the service's response without its status code, so a client
    that only checks the status assumes the order was placed.
    """
    traced_calls = _trace_order_calls(
        requests, order_requests, BULK_ORDER_PATH, signing_key
    )
    return traced_calls.filter(col("status").isin(*orders.REJECTION_MESSAGES)).select(
        "request_id", "called_at", "client_addr", "token_user", "status", "detail"
    )
