"""Catalog history and point-in-time queries, built from an initial catalog and its change feed.

Updates to a product are resolved by latest `changed_at`, with ties broken by highest `update_id`.
Duplicates and arrival order do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    nvl2,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.times import epoch_micros
from tillworks.operators.catalog import with_catalog_totals
from tillworks.operators.ordered import (
    join_as_of,
    aggregate_preceding,
    compute_min_active_value,
    with_lags,
)
from tillworks.operators.skew import join_lookup
from tillworks.schemas import TOTAL_TYPE
from tillworks.sources.tables import materialize

# Sentinel bounds for open-ended periods, in epoch microseconds.
_ALWAYS, _NEVER = -(2**63), 2**63 - 1


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per product. Each task drops superseded rows before the shuffle."""
    newest_first = Window.partitionBy("id").orderBy(
        desc("changed_at"), desc("update_id")
    )
    return (
        updates.withColumn("_place", row_number().over(newest_first))
        .filter("_place = 1")
        .drop("_place")
    )


def apply_updates(
    existing: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing products with no updates, and the latest row for each updated product.

    Both inputs use the change feed schema. An existing product that has never changed has a null
    `changed_at`, so any update supersedes it. The latest rows include deletes as tombstones: pass
    them back in with later updates so that a stale, late-arriving update cannot restore a product.
    """
    updated_ids = updates.select("id").distinct()
    prior_updates = existing.filter(col("changed_at").isNotNull()).join(
        updated_ids, "id", "semi"
    )
    return existing.join(updated_ids, "id", "anti"), get_latest_updates(
        updates.unionByName(prior_updates)
    )


def _get_state_transitions(
    products: DataFrame, updates: DataFrame, field: str = "price"
) -> DataFrame:
    """Return a row for each time an updated product's `state` differs from its `before` state.

    The state is null while the product is absent, and otherwise a struct containing `field`, which
    may itself be null. The state from the initial catalog has a null `changed_at`.
    """
    updated_ids = updates.select("id").distinct()
    initial = products.join(updated_ids, "id", "semi").select(
        "id", struct(field).alias("state")
    )
    changes = (
        updates.groupBy("id", "changed_at")
        .agg(*(max_by(name, "update_id").alias(name) for name in ("is_delete", field)))
        .select(
            "id", "changed_at", when(~col("is_delete"), struct(field)).alias("state")
        )
    )
    states = changes.unionByName(initial, allowMissingColumns=True)
    lagged_states = with_lags(states, ["id"], ["changed_at"], "state", before=1)
    return lagged_states.filter(~col("state").eqNullSafe(col("before")))


def _is_present(col_name: str) -> Column:
    return col(col_name).isNotNull()


def build_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with null bounds for open-ended periods.

    Each numbered version covers a period in which a product was listed at one price.
    """
    transitions = _get_state_transitions(products, updates).withColumn(
        "begun", _is_present("state").cast("bigint")
    )
    # A transition closes the previous version and opens the next one.
    prev_version = zeroifnull("begun")
    affected_versions = array(
        when(_is_present("before"), prev_version),
        when(_is_present("state"), prev_version + 1),
    )
    is_version_start = col("version_no") > prev_version
    changed = (
        aggregate_preceding(transitions, ["id"], "position", begun=F.sum)
        .withColumn("version_no", explode(affected_versions))
        .filter(col("version_no").isNotNull())
        .groupBy("id", "version_no")
        .agg(
            F.max(when(is_version_start, col("state.price"))).alias("price"),
            F.max(when(is_version_start, col("changed_at"))).alias("valid_from"),
            F.max(when(~is_version_start, col("changed_at"))).alias("valid_to"),
        )
    )
    unchanged = products.join(updates.select("id").distinct(), "id", "anti").select(
        "id", lit(1).alias("version_no"), "price"
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)


def _get_change_events(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the state transitions after the initial catalog, with `changed_at` renamed to `ts`."""
    transitions = _get_state_transitions(products, updates).withColumnRenamed(
        "changed_at", "ts"
    )
    return transitions.filter(col("ts").isNotNull())


def totals_as_of(
    requests: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the catalog's product count and total price as of the `ts` of each `request_id`.

    To avoid rebuilding historical catalogs, each change is converted to a delta on the totals, and
    a running sum is taken over the combined changes and requests.
    """

    def get_count(state_col: str) -> Column:
        return _is_present(state_col).cast("bigint")

    def get_price(state_col: str) -> Column:
        return coalesce(f"{state_col}.price", lit(0))

    deltas = (
        _get_change_events(products, updates)
        .groupBy("ts")
        .agg(
            F.sum(get_count("state") - get_count("before")).alias("count_change"),
            F.sum(get_price("state") - get_price("before")).alias("price_change"),
        )
    )
    cumulative_deltas = join_as_of(
        requests, deltas, [], count_change=F.sum, price_change=F.sum
    )
    return with_catalog_totals(cumulative_deltas, products).select(
        "request_id",
        "ts",
        (col("total_products") + zeroifnull("count_change")).alias("total_products"),
        (col("total_price") + zeroifnull("price_change"))
        .cast(TOTAL_TYPE)
        .alias("total_price"),
    )


def _build_name_validity_periods(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return validity periods in epoch microseconds for each name (`product`) and id (`value`)."""
    transitions = _get_state_transitions(products, updates, "name").drop("position")
    changed = with_lags(
        transitions, ["id"], ["changed_at"], "changed_at", ended_at=-1
    ).select(
        col("state.name").alias("product"),
        col("id").alias("value"),
        coalesce(epoch_micros("changed_at"), lit(_ALWAYS)).alias("since"),
        coalesce(epoch_micros("ended_at"), lit(_NEVER)).alias("until"),
    )
    unchanged = products.join(updates.select("id").distinct(), "id", "anti")
    return changed.union(
        unchanged.groupBy("name").agg(F.min("id"), lit(_ALWAYS), lit(_NEVER))
    )


def _resolve_names(
    orders: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Resolve each order's product name to the lowest matching `id` as of its `ts`.

    If no product had the name at that time, fall back to the id that had it most recently.
    """
    names = orders.select("product").distinct()
    periods = _build_name_validity_periods(products, updates).join(
        names, "product", "semi"
    )
    mapping = struct("ts", "value")
    name_mappings = materialize(
        compute_min_active_value(periods, ["product"]), "name-holders"
    ).select(
        "product",
        "ts",
        mapping.alias("now"),
        when(_is_present("value"), mapping).alias("last"),
    )
    order_events = orders.withColumns(
        {"ordered_at": col("ts"), "ts": epoch_micros("ts")}
    )
    return join_as_of(
        order_events, name_mappings, ["product"], now=F.max, last=F.max
    ).selectExpr(
        "request_id",
        "ordered_at ts",
        "price",
        "last.value id",
        "now.value IS NOT NULL is_listed",
    )


def check_prices(
    orders: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare each single order's submitted `price` with the catalog price as of its `ts`.

    An order's `product` is matched exactly against the product names at that time, with ties broken
    by lowest id. The verdict is the first that applies: unmatched (no product has had the name
    yet), withdrawn (no product has it any more), unpriced (either price is null), current, outdated
    (matches the price before the last change), under or over.
    """
    resolved_orders = _resolve_names(
        materialize(orders, "single-orders"), products, updates
    )
    initial_prices = products.select("id", col("price").alias("starting_price"))
    enriched_orders = join_lookup(
        materialize(resolved_orders, "named-orders"), initial_prices, ["id"]
    )
    changes = _get_change_events(products, updates).select(
        "id", "ts", struct("ts", "state", "before").alias("change")
    )
    order_price = col("price")
    catalog_price = col("catalog_price")
    is_listed = col("is_listed")
    effective_price = nvl2("change", "change.state.price", "starting_price")
    verdict = (
        when(col("id").isNull(), "unmatched")
        .when(~is_listed, "withdrawn")
        .when(order_price.isNull() | catalog_price.isNull(), "unpriced")
        .when(order_price == catalog_price, "current")
        .when(order_price == col("change.before.price"), "outdated")
        .when(order_price < catalog_price, "under")
        .otherwise("over")
    )
    return (
        join_as_of(enriched_orders, changes, ["id"], change=F.max)
        .withColumns(
            {"product_id": col("id"), "catalog_price": when(is_listed, effective_price)}
        )
        .select(
            "request_id",
            "product_id",
            "price",
            "catalog_price",
            verdict.alias("verdict"),
        )
    )
