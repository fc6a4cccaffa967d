"""Gateway traffic reports: load, rate limits, active clients and unrouted requests.

Duplicate requests are counted once. Unneeded columns are pruned before the deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    minute,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.columns import evaluate_once
from tillworks.functions.counting import distinct_ids, id_range
from tillworks.functions.times import MINUTE, day_of, hour_start, seconds, time_slot
from tillworks.functions.urls import PRODUCTS_PATH, query_parameter, url_path
from tillworks.operators.catalog import look_up, with_catalog_totals
from tillworks.operators.gateway import (
    authorize,
    filter_by_route,
    is_refused,
    resolve_routes,
)
from tillworks.operators.ordered import aggregate_preceding, with_position
from tillworks.operators.sessions import filter_known_clients
from tillworks.operators.skew import (
    join_lookup,
    join_group_aggregates,
    materialize_summary,
)
from tillworks.sources.tables import materialize

ACTIVE_CLIENT_WINDOW_DAYS = (1, 7, 28)

# 2**14 registers keep a day's sketch at 16 KB and the standard error under 1%.
_SKETCH_BITS = 14
# Longer slots replicate fewer requests into the next slot; shorter ones are pruned more often.
_PERIODS_PER_SLOT = 5


def compute_hourly_traffic(
    requests: DataFrame, routes: DataFrame, signing_key: str
) -> DataFrame:
    """Count requests, auth failures, clients and peak requests per minute, by hour and service.

    Grouping sets aggregate by minute and by client in one pass. Duplicates affect neither, so each
    task partially aggregates its rows and raw requests are not shuffled.
    """
    calls = resolve_routes(authorize(requests, signing_key), routes).select(
        hour_start("ts").alias("hour_start"),
        coalesce("service", lit("unrouted")).alias("service"),
        minute("ts").alias("minute"),
        "outcome",
        id_range("request_id"),
        "request_id",
        "client_addr",
    )
    group_keys = ["hour_start", "service"]
    by_minute = [*group_keys, "minute", "outcome", "id_range"]
    by_client = [*group_keys, "client_addr"]

    def count_calls_with(outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col("calls")).otherwise(0))

    # The per-client groups have a null minute, so they aggregate into a separate row.
    minute_stats = (
        calls.groupingSets([by_minute, by_client], *by_minute, "client_addr")
        .agg(distinct_ids("request_id").alias("calls"))
        .groupBy(*group_keys, "minute")
        .agg(
            F.sum(when(col("minute").isNotNull(), col("calls"))).alias("calls"),
            count_calls_with("missing").alias("missing"),
            count_calls_with("invalid").alias("invalid"),
            count("client_addr").alias("clients"),
        )
    )
    return minute_stats.groupBy(*group_keys).agg(
        F.sum("calls").alias("request_count"),
        F.sum("missing").alias("missing_count"),
        F.sum("invalid").alias("invalid_count"),
        F.sum("clients").alias("client_count"),
        F.max("calls").alias("peak_per_minute"),
    )


def rate_limit_breaches(
    requests: DataFrame, limit: int = 20, period: int = MINUTE
) -> DataFrame:
    """Count requests that exceed `limit` in a sliding `period`-second window, per client and day.

    Each client's requests are bucketed into time slots that also include the preceding period. An
    initial count, duplicates included, prunes the many slots with too few requests for a breach. In
    the rest, requests are counted per timestamp and the load is the difference of two running sums.
    The sums are computed in blocks of positions, so even a single burst is spread over many tasks.
    """
    slot_seconds = period * _PERIODS_PER_SLOT
    request_slot = time_slot("ts", slot_seconds)
    last_affected_slot = time_slot(col("ts") + seconds(period), slot_seconds)
    slot_keys = ["client_addr", "slot"]
    slots = explode(sequence(request_slot, last_affected_slot)).alias("slot")
    calls = filter_known_clients(requests).select(
        "request_id", "ts", "client_addr", slots
    )
    counts_by_ts = (
        join_group_aggregates(calls, slot_keys, min_rows=limit + 1, few=True)
        .groupBy(*slot_keys, "ts")
        .agg(count_distinct("request_id").alias("calls"))
    )
    # Evaluate the running sum twice per timestamp: at the end and at the start of its window.
    is_start, ts = col("is_start"), col("ts")
    boundaries = materialize(counts_by_ts, "call-instants").select(
        "*", explode(lit([False, True])).alias("is_start")
    )
    boundary_ts = when(is_start, ts - seconds(period)).otherwise(ts)
    timeline = with_position(boundaries, *slot_keys, boundary_ts, is_start).withColumn(
        "earlier", when(~is_start, col("calls"))
    )
    preceding_count = zeroifnull("earlier")
    return (
        aggregate_preceding(timeline, slot_keys, "position", earlier=F.sum)
        .groupBy(*slot_keys, "ts", "calls")
        .agg(
            F.sum(
                when(is_start, -preceding_count).otherwise(
                    preceding_count + col("calls")
                )
            ).alias("load")
        )
        .filter((col("load") > limit) & (col("slot") == request_slot))
        .groupBy("client_addr", day_of("ts").alias("request_date"))
        .agg(
            F.sum("calls").alias("breach_count"),
            F.max("load").alias("peak_load"),
            F.min("ts").alias("first_breach_at"),
        )
    )


def get_top_unknown_paths(
    requests: DataFrame, routes: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the most requested unrouted path patterns, with digit sequences normalized to '#'."""
    calls = requests.select(
        "request_id", "ts", "client_addr", evaluate_once(url_path()).alias("path")
    )
    known_paths = routes.select(col("route_path").alias("path"))
    sort_keys = [desc("request_count"), "path_pattern"]
    top_patterns = (
        join_lookup(calls, known_paths, ["path"], "anti")
        .distinct()
        .groupBy(regexp_replace("path", "[0-9]+", "#").alias("path_pattern"))
        .agg(
            count("*").alias("request_count"),
            count_distinct("client_addr").alias("client_count"),
            F.min("ts").alias("first_seen"),
        )
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    return top_patterns.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )


def unrouted_product_demand(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Count gateway requests per product id, with the response the product service would give."""
    prefix = f"{PRODUCTS_PATH}/"
    id_text = col("id_text")
    is_number = id_text.rlike(r"^-?[0-9]++\z")
    demand = (
        requests.filter((col("http_method") == "GET") & col("url").contains(prefix))
        .withColumn(
            "id_text",
            evaluate_once(regexp_extract(url_path(), rf"^{prefix}([^/]++)\z", 1)),
        )
        .filter(id_text != "")
        .groupBy("id_text")
        .agg(count_distinct("request_id").alias("request_count"))
        .withColumn("product_id", when(is_number, id_text.try_cast("bigint")))
    )
    response = coalesce(
        when(col("product_id").isNull(), "Invalid id"), "error", lit("Found")
    )
    return look_up(
        materialize_summary(demand, "product-demand"), products.select("id", "name")
    ).select("id_text", "request_count", "product_id", response.alias("answer"), "name")


def summarise_dropped_filters(
    requests: DataFrame, products: DataFrame, signing_key: str
) -> DataFrame:
    """Count the products over-fetched by authorized list requests, per requested category.

    The gateway forwards list requests without the query string, so callers get the whole catalog.
    """
    category_requests = (
        filter_by_route(requests, "GET", PRODUCTS_PATH)
        .withColumn("category", evaluate_once(query_parameter("category")))
        .filter(col("category") != "")
    )
    demand = (
        authorize(category_requests, signing_key)
        .filter(~is_refused())
        .select("request_id", "client_addr", "category")
        .distinct()
        .groupBy("category")
        .agg(
            count("*").alias("request_count"),
            count_distinct("client_addr").alias("client_count"),
        )
    )
    product_counts = products.groupBy("category").agg(count("*").alias("matching"))
    matching_count = zeroifnull("matching")
    return with_catalog_totals(
        demand.join(product_counts, "category", "left"), products
    ).select(
        *demand.columns,
        matching_count.alias("products_wanted"),
        col("total_products").alias("products_sent"),
        (col("request_count") * (col("total_products") - matching_count)).alias(
            "total_surplus"
        ),
    )


def build_daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of client addresses per day."""
    return (
        filter_known_clients(requests).groupBy(day_of("ts").alias("request_date"))
        # Hash the address first, because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("client_addr"), _SKETCH_BITS).alias("clients"))
    )


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients over the trailing `ACTIVE_CLIENT_WINDOW_DAYS`, per sketch date."""
    day_offsets = explode(sequence(lit(0), lit(max(ACTIVE_CLIENT_WINDOW_DAYS) - 1)))

    def estimate_clients(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("clients")), True)
        return hll_sketch_estimate(merged_sketch).alias(f"clients_{days}d")

    return (
        sketches.withColumn("age", day_offsets)
        .groupBy(date_add("request_date", "age").alias("request_date"))
        .agg(
            F.min("age").alias("youngest"),
            *map(estimate_clients, ACTIVE_CLIENT_WINDOW_DAYS),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )
