"""Revenue, buyer and price reports on the order ledger. Identical rows count as separate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    every,
    explode,
    expr,
    grouping_id,
    inline,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    to_json,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from tillworks.functions.money import (
    is_bulk,
    item_count,
    money_sum,
    order_amount,
    order_shape,
)
from tillworks.functions.times import DAY, day_of, epoch_micros, month_of, seconds
from tillworks.operators.ordered import (
    join_as_of,
    aggregate_preceding,
    compute_min_active_value,
    with_lags,
    with_position,
)
from tillworks.operators.skew import join_lookup, materialize_summary
from tillworks.schemas import PRICE_TYPE, REVENUE_TYPE, TOTAL_TYPE
from tillworks.sources.tables import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Minimal input schema for `bulk_revenue_rollup`. Read the ledger with this schema, because Spark
# does not prune the nested fields of an array whose elements are checked for null.
ROLLUP_INPUT_SCHEMA = (
    f"products array<struct<price {PRICE_TYPE}, category string, brand string>>, "
    "ordered_at timestamp_ntz"
)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Amounts below this have at most 15 digits, so they round-trip through a double without loss.
_DOUBLE_PRECISION_LIMIT = 10**13


def _filter_orders_with_buyer(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("user_name").isNotNull())


def daily_revenue(ledger: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue per day and order shape, with rolling 7-day revenue."""
    group_cols = day_of("ordered_at").alias("order_date"), order_shape().alias("shape")
    daily_totals = ledger.groupBy(*group_cols).agg(
        count("*").alias("order_count"),
        count_distinct("user_name").alias("buyer_count"),
        money_sum(order_amount(), REVENUE_TYPE).alias("revenue"),
    )
    window_7d = (
        Window.partitionBy("shape").orderBy(unix_date("order_date")).rangeBetween(-6, 0)
    )
    return daily_totals.withColumn("revenue_7d", F.sum("revenue").over(window_7d))


def compute_imported_revenue(ledger: DataFrame) -> DataFrame:
    """Compute daily file counts, order counts and revenue for orders imported from files."""
    return (
        ledger.filter(col("file_name").isNotNull())
        .groupBy(day_of("ordered_at").alias("order_date"))
        .agg(
            count_distinct("file_name").alias("file_count"),
            count("*").alias("order_count"),
            money_sum(order_amount(), REVENUE_TYPE).alias("revenue"),
        )
    )


def summarise_buyers(ledger: DataFrame) -> DataFrame:
    """Return each buyer's order counts, spend, order dates, favourite product and spend rank."""
    by_product = (
        _filter_orders_with_buyer(ledger)
        .groupBy("user_name", when(~is_bulk(), col("product")).alias("product"))
        .agg(
            count("*").alias("orders"),
            count_if(is_bulk()).alias("bulk_orders"),
            F.sum(order_amount()).alias("amount"),
            F.min("ordered_at").alias("first_at"),
            F.max("ordered_at").alias("last_at"),
        )
    )
    sort_key = when(col("product").isNotNull(), struct(-col("orders"), "product"))
    buyers = by_product.groupBy("user_name").agg(
        F.sum("orders").alias("order_count"),
        F.sum("bulk_orders").alias("bulk_count"),
        money_sum("amount", REVENUE_TYPE).alias("spend"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
        min_by("product", sort_key).alias("favourite_product"),
    )
    numbered = with_position(buyers, desc("spend"), "user_name")
    ranks = numbered.groupBy("spend").agg(F.min("position").alias("spend_rank"))
    return join_lookup(numbered, ranks, ["spend"]).select(*buyers.columns, "spend_rank")


def compute_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by the week of the first order."""
    week = trunc(day_of("ordered_at"), "week")
    # Deduplicate to one row per buyer and week so that heavy buyers do not skew the window.
    buyer_weeks = (
        _filter_orders_with_buyer(ledger)
        .select("user_name", week.alias("week"))
        .distinct()
    )
    # Every cohort member is active in week 0, so the maximum is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_week"))
    return (
        buyer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_name"))
        )
        .withColumn("week_no", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_no")
        .agg(count("*").alias("active_buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def bulk_revenue_rollup(ledger: DataFrame) -> DataFrame:
    """Aggregate bulk order units and revenue by month, category and brand, with subtotals."""
    items = ledger.withColumn("order_month", month_of("ordered_at")).select(
        "order_month", explode("products").alias("item")
    )
    # Pre-aggregate at the finest grain so that the rollup does not expand every item to four rows.
    brand_totals = (
        items.filter(col("item").isNotNull())
        .select("order_month", "item.category", "item.brand", "item.price")
        .groupBy("order_month", "category", "brand")
        .agg(count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    grain = lit(["brand", "category", "month", "all"])[bit_count(grouping_id())]
    return (
        brand_totals.rollup("order_month", "category", "brand")
        .agg(
            grain.alias("grain"),
            F.sum("units").alias("units"),
            money_sum("revenue", REVENUE_TYPE).alias("revenue"),
        )
        .select("grain", "order_month", "category", "brand", "units", "revenue")
    )


def compute_price_drift(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's prices recorded in bulk orders with its current catalog price."""
    price_lists = ledger.select("products.id", "products.price")
    by_price = (
        price_lists.select(inline(arrays_zip("id", "price")))
        .filter(col("id").isNotNull())
        .groupBy("id", "price")
        .agg(count("*").alias("units"), F.sum("price").alias("charged"))
    )
    current_prices = products.select(
        "id", col("price").alias("current_price"), lit(True).alias("listed")
    )
    price_matches = col("price").eqNullSafe(col("current_price"))
    mismatched_units = when(
        col("listed"), when(price_matches, 0).otherwise(col("units"))
    )
    return (
        join_lookup(
            materialize_summary(by_price, "embedded-prices"), current_prices, ["id"]
        )
        .groupBy("id")
        .agg(
            F.sum("units").alias("units"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            money_sum("charged", REVENUE_TYPE).alias("charged"),
            (count("listed") == 0).alias("is_retired"),
            F.max("current_price").alias("current_price"),
            F.sum(mismatched_units).alias("units_off_price"),
        )
    )


def _find_active_periods(observations: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize each `list` into [`since`, `until`) periods, split at gaps over `max_gap` seconds."""
    is_start = coalesce(col("ts") > col("previous") + seconds(max_gap), lit(True))
    flagged = with_lags(observations, ["list"], ["ts"], "ts", previous=1).withColumn(
        "since", when(is_start, col("ts"))
    )
    return (
        aggregate_preceding(flagged, ["list"], "position", since=F.max)
        .groupBy(
            "list", when(is_start, col("ts")).otherwise(col("since")).alias("since")
        )
        .agg((F.max("ts") + expr("INTERVAL 1 MICROSECOND")).alias("until"))
    )


def _find_version_starts(observations: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the timestamps (`first_seen`) at which the latest active period, by `since`, changes."""
    sort_key = struct((-epoch_micros("since")).alias("age"), "since")
    latest_active = compute_min_active_value(
        periods.withColumn("value", sort_key), []
    ).select("ts", struct("ts", "value.since").alias("current"))
    timestamps = observations.select("ts").distinct().withColumn("request_id", lit(0))
    current = join_as_of(
        timestamps, materialize(latest_active, "spells"), [], current=F.max
    )
    current = materialize(current.select("ts", "current.since"), "current-spells")
    changes = with_lags(current, [], ["ts"], "since", before=1).filter(
        "NOT since <=> before"
    )
    return with_position(
        changes.selectExpr("ts first_seen", "since"), "first_seen", name="step"
    )


def detect_price_list_changes(ledger: DataFrame, max_gap: int = DAY) -> DataFrame:
    """Reconstruct the catalog's history of added, retired and repriced products from bulk orders.

    During the rollout of a new price list, orders may alternate between the old and new lists. A
    list's *active period* therefore continues as long as it recurs within `max_gap` seconds, and
    the catalog at each order is the active list whose period started last. A list that reappears,
    such as after a sale, is a new version. Versions with changes are numbered from 2. Lists that
    start at the same timestamp are merged into one version, using the lowest price for each id.
    """
    embedded = ledger.filter(item_count() > 0).select(
        "products.id", "products.price", "ordered_at"
    )
    list_hash = xxhash64(to_json(struct("id", "price"))).alias("list")
    observations = embedded.select(list_hash, col("ordered_at").alias("ts")).distinct()
    observations = materialize(observations, "list-sightings")
    periods = materialize(_find_active_periods(observations, max_gap), "list-spells")
    versions = _find_version_starts(observations, periods)
    # Partial aggregation deduplicates the lists within each task before the shuffle.
    price_lists = materialize(
        embedded.drop("ordered_at").distinct().select("*", list_hash), "price-lists"
    )
    entries = join_lookup(
        versions.join(periods, "since"), price_lists, ["list"], "inner"
    ).select("step", inline(arrays_zip("id", "price")))
    is_old = col("is_old")
    old_price, new_price = (
        F.min(when(cond, col("price"))) for cond in (is_old, ~is_old)
    )
    change_type = (
        when(every(~is_old), "added")
        .when(every(is_old), "retired")
        .when(~old_price.eqNullSafe(new_price), "repriced")
    )
    # Emit each entry twice: as the new value for its version and the old value for the next.
    changes = (
        entries.filter(col("id").isNotNull())
        .withColumn("is_old", explode(lit([False, True])))
        .groupBy((col("step") + is_old.cast("int")).alias("step"), "id")
        .agg(
            change_type.alias("change"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )
        .filter(col("change").isNotNull() & (col("step") > 1))
    )
    changes = materialize(changes, "list-changes")
    changed_versions = with_position(
        versions.join(changes.select("step").distinct(), "step"), "step"
    )
    return join_lookup(changes, changed_versions, ["step"], "inner").select(
        (col("position") + 1).alias("version_no"), *changes.columns[1:], "first_seen"
    )


def order_value_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of order value per month and shape. Each is an actual order amount.

    `percentile_approx` works in doubles. The rare amounts too large for a double to represent to
    the cent are recovered by a second scan, which Parquet's min/max statistics make very cheap.
    """
    group_cols = ["order_month", "shape"]

    def select_amounts(df: DataFrame) -> DataFrame:
        return df.select(
            month_of("ordered_at").alias("order_month"),
            order_shape().alias("shape"),
            order_amount().alias("amount"),
            order_amount().cast("double").alias("estimate"),
        ).filter(col("amount").isNotNull())

    approx_quantiles = percentile_approx(
        "estimate", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = (
        select_amounts(ledger)
        .groupBy(*group_cols)
        .agg(count("*").alias("order_count"), approx_quantiles.alias("estimates"))
        .select(
            *group_cols,
            "order_count",
            posexplode("estimates").alias("index", "estimate"),
        )
    )
    limits = (-_DOUBLE_PRECISION_LIMIT, _DOUBLE_PRECISION_LIMIT)
    exceeds_precision = ~col("price").between(*limits) | ~col("total_price").between(
        *limits
    )
    exact_amounts = (
        select_amounts(ledger.filter(exceeds_precision))
        .groupBy(*group_cols, "estimate")
        .agg(F.min("amount").alias("amount"))
    )
    amount = coalesce("amount", col("estimate").try_cast(TOTAL_TYPE))
    return (
        estimates.join(exact_amounts, [*group_cols, "estimate"], "left")
        .groupBy(*group_cols, "order_count")
        .agg(
            *(
                F.max(when(col("index") == index, amount)).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )
