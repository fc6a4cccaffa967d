"""Product catalog generation, filtering, lookups, aggregations and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    grouping,
    grouping_id,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)

from tillworks.functions.money import money_sum
from tillworks.operators.skew import join_lookup, materialize_summary
from tillworks.schemas import PRICE_TYPE, PRODUCT_COLUMNS, TOTAL_TYPE
from tillworks.sources.tables import materialize

# The sample catalog's size and the categories and brands that it cycles through.
SAMPLE_SIZE = 500
SAMPLE_CATEGORIES = ("Electronics", "Accessories", "Home", "Sports", "Fashion")
SAMPLE_BRANDS = ("Acme", "Nova", "Zenith", "Pulse", "Orion", "Vertex", "Atlas", "Luna")

# Error message the product service returns for an unknown id.
NOT_FOUND = "Not found"

SNAPSHOT_BYTES_SETTING = "spark.tillworks.maxSnapshotBytes"
DEFAULT_SNAPSHOT_BYTES = 16 * 2**20
_FIXED_BYTES_PER_PRODUCT = 96


class CatalogTooLarge(ValueError):
    """Raised when the catalog snapshot is too large to embed in a bulk order."""


def generate_catalog(spark: SparkSession, size: int = SAMPLE_SIZE) -> DataFrame:
    """Generate a sample catalog with ids 1 to `size`, deriving every field from the id."""
    product_id = col("id")
    id_str = col("id").cast("string")

    def cycle_values(values: Sequence[str]) -> Column:
        return lit(list(values))[((product_id - 1) % len(values)).cast("int")]

    name_prefixes = [f"{category} Item " for category in SAMPLE_CATEGORIES]
    desc_prefixes = [
        f"Sample {category.lower()} product number " for category in SAMPLE_CATEGORIES
    ]
    return spark.range(1, size + 1).select(
        "id",
        concat(cycle_values(name_prefixes), id_str).alias("name"),
        (20 + product_id * 17 % 980).cast(PRICE_TYPE).alias("price"),
        cycle_values(SAMPLE_CATEGORIES).alias("category"),
        cycle_values(SAMPLE_BRANDS).alias("brand"),
        (5 + product_id * 11 % 95).alias("stock"),
        ((30 + product_id * 13 % 20) / 10).alias("rating"),
        concat(cycle_values(desc_prefixes), id_str, lit(".")).alias("description"),
    )


def filter_by_category(products: DataFrame, category: str | None = None) -> DataFrame:
    """Filter products by exact category, or return all of them if `category` is None or empty."""
    return products.filter(col("category") == category) if category else products


def _flag_not_found(joined: DataFrame) -> DataFrame:
    return joined.withColumn("error", when(col("id").isNull(), NOT_FOUND))


def find_by_id(products: DataFrame, *ids: int) -> DataFrame:
    """Return one row per requested id, with null fields and an `error` if it is not found.

    The id filter is pushed down to the scan.
    """
    requested_ids = products.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(ids)).cast("array<bigint>")).alias("wanted_id")
    )
    matches = products.filter(col("id").isin(*ids)).withColumn("wanted_id", col("id"))
    return _flag_not_found(requested_ids.join(matches, "wanted_id", "left"))


def look_up(
    lookups: DataFrame, products: DataFrame, order_by: str | None = None
) -> DataFrame:
    """Left join `lookups` to products on `product_id`, setting `error` on unmatched rows.

    Product ids are assumed to be unique. If they are not, pass `order_by` to deduplicate them,
    keeping the first row per id when sorted by that column.
    """
    if order_by:
        row_number = F.row_number().over(Window.partitionBy("id").orderBy(order_by))
        products = (
            products.withColumn("_place", row_number)
            .filter("_place = 1")
            .drop("_place")
        )
    lookup_table = products.withColumn("product_id", col("id"))
    return _flag_not_found(join_lookup(lookups, lookup_table, ["product_id"])).drop(
        "id"
    )


def compute_catalog_totals(products: DataFrame) -> DataFrame:
    """Return one row with the product count and total price, both 0 for an empty catalog.

    The count includes products with a null price.
    """
    return products.agg(
        count("*").alias("total_products"), money_sum("price").alias("total_price")
    )


def with_catalog_totals(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalog totals to every row, computing them once and without shuffling `df`."""
    totals = (
        compute_catalog_totals(products)
        .select(struct("total_products", "total_price"))
        .scalar()
    )
    return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")


def measure_snapshot_bytes(products: DataFrame, *group_cols: str) -> int:
    """Return the snapshot size in bytes, or that of the largest group if `group_cols` are given."""
    text = concat_ws("", "name", "category", "brand", "description")
    size_bytes = F.sum(octet_length(text) + _FIXED_BYTES_PER_PRODUCT).alias("size")
    return (
        products.groupBy(*group_cols).agg(size_bytes).agg(F.max("size")).first()[0] or 0
    )


def get_max_snapshot_bytes(spark: SparkSession) -> int:
    """Return the snapshot size limit configured by `spark.tillworks.maxSnapshotBytes`."""
    return int(spark.conf.get(SNAPSHOT_BYTES_SETTING, str(DEFAULT_SNAPSHOT_BYTES)))


def build_snapshot(
    products: DataFrame, size_bytes: int | None = None, *group_cols: str
) -> DataFrame:
    """Collect the catalog into one row with a `products` array sorted by id and its `total_price`.

    The array must fit in a single task, so its size is checked first, and is measured unless the
    caller passes `size_bytes`. Receipts and order lines have no such limit. With `group_cols`, the
    result has one row per group.
    """
    if (
        size_bytes or measure_snapshot_bytes(products, *group_cols)
    ) > get_max_snapshot_bytes(products.sparkSession):
        raise CatalogTooLarge(
            f"the catalog exceeds {SNAPSHOT_BYTES_SETTING}; store bulk orders as order lines"
        )
    return products.groupBy(*group_cols).agg(
        sort_array(collect_list(struct(*PRODUCT_COLUMNS))).alias("products"),
        money_sum("price").alias("total_price"),
    )


def explode_products(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the `products` array into rows of `keep_cols`, `item_no` and the product fields."""
    exploded = df.select(*keep_cols, posexplode("products").alias("index", "item"))
    return exploded.select(
        *keep_cols, (col("index").cast("bigint") + 1).alias("item_no"), "item.*"
    )


def answer_product_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize the product service's response to each id lookup or filtered list request.

    Requests are joined to per-category aggregates, so the product lists are never built.
    """
    is_lookup = col("product_id").isNotNull()
    is_found = col("error").isNull()
    lookup_responses = look_up(
        requests.filter(is_lookup).select("request_id", "product_id"),
        products.select("id", "price"),
    ).select(
        "request_id",
        lit("lookup").alias("kind"),
        is_found.cast("bigint").alias("result_count"),
        coalesce("price", lit(0)).cast(TOTAL_TYPE).alias("total_price"),
        when(is_found, col("product_id")).alias("first_id"),
        "error",
    )

    # An empty filter matches all products, so the empty join key maps to the grand total rather
    # than to the empty category.
    is_grand_total = grouping("category") == 1
    summaries = (
        products.rollup("category")
        .agg(
            when(is_grand_total, "")
            .otherwise(nullif("category", lit("")))
            .alias("wanted"),
            count("*").alias("result_count"),
            money_sum("price").alias("total_price"),
            F.min("id").alias("first_id"),
        )
        .drop("category")
    )
    list_requests = requests.filter(~is_lookup).select(
        "request_id", coalesce("category", lit("")).alias("wanted")
    )
    list_responses = join_lookup(
        list_requests, materialize_summary(summaries, "category-summaries"), ["wanted"]
    ).select(
        "request_id",
        lit("list").alias("kind"),
        coalesce("result_count", lit(0)).alias("result_count"),
        coalesce("total_price", lit(0)).cast(TOTAL_TYPE).alias("total_price"),
        "first_id",
    )
    return lookup_responses.unionByName(list_responses, allowMissingColumns=True)


def compute_facets(products: DataFrame) -> DataFrame:
    """Aggregate counts, prices, stock and ratings by category, by brand, by both, and overall."""
    valid_rating = when(col("rating").between(0, 5), col("rating"))
    group_stats = products.groupBy("category", "brand").agg(
        count("*").alias("total_products"),
        count_if(col("stock") > 0).alias("in_stock"),
        F.sum("price").alias("total_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(valid_rating).alias("rating_sum"),
        count(valid_rating).alias("rating_count"),
    )
    # A cube over empty input has no grand total, so add a row of zeros to handle an empty catalog.
    zero_row = products.sparkSession.sql("SELECT 0L AS total_products, 0L AS in_stock")
    grain = lit(["both", "category", "brand", "all"])[grouping_id().cast("int")]
    cube = (
        group_stats.unionByName(zero_row, allowMissingColumns=True)
        .cube("category", "brand")
        .agg(
            grain.alias("grain"),
            F.sum("total_products").alias("total_products"),
            F.sum("in_stock").alias("in_stock"),
            money_sum("total_price").alias("total_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
        )
    )
    return cube.select("grain", *cube.drop("grain").columns).filter(
        (col("total_products") > 0) | (col("grain") == "all")
    )


def _is_blank(col_name: str) -> Column:
    return coalesce(trim(col_name), lit("")) == ""


def _find_category_variants(products: DataFrame) -> DataFrame:
    """Find category spellings that differ from a more common one only in case or padding."""
    category_counts = (
        products.filter(~_is_blank("category"))
        .groupBy("category")
        .agg(count("*").alias("uses"))
    )
    window = Window.partitionBy(lower(trim("category"))).orderBy(
        desc("uses"), "category"
    )
    is_variant = F.row_number().over(window) > 1
    return category_counts.select("category", is_variant.alias("_is_variant")).filter(
        "_is_variant"
    )


def with_quality_problems(products: DataFrame) -> DataFrame:
    """Add a `problems` array listing the data quality checks that each product fails.

    The checks flag values that would distort totals or hide a product from the category filter.
    """
    rules = {
        "no_name": _is_blank("name"),
        "no_category": _is_blank("category"),
        "no_price": col("price").isNull(),
        "bad_price": col("price") <= 0,
        "bad_stock": col("stock") < 0,
        # Spark treats NaN as greater than any number, so this also catches NaN ratings.
        "bad_rating": ~col("rating").between(0, 5),
        "category_variant": col("_is_variant"),
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in rules.items()))
    )
    variants = materialize(_find_category_variants(products), "category-variants")
    return join_lookup(products, variants, ["category"]).select(
        *products.columns, problems.alias("problems")
    )
