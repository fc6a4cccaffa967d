"""Queries on the catalog, its change feed and product service requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillworks.jobs import catalog as jobs
from tillworks.operators import browsing, catalog
from tillworks.schemas import PRODUCT_COLUMNS
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import load, get_table_path


def catalog_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and publish a synthetic catalog at least as large as the real one."""
    num_products = max(catalog.SAMPLE_SIZE, load(spark, data_dir, "products").count())
    return jobs.generate_catalog(
        spark, num_products, new_scratch_path(spark, "sample-catalog")
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog to a new table and read back every product unchanged."""
    output_path = new_scratch_path(spark, "catalog")
    return jobs.publish_catalog(
        spark, get_table_path(data_dir, "products"), output_path
    )


def catalog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in the catalog, which is the number that a bulk order buys."""
    return catalog.compute_catalog_totals(load(spark, data_dir, "products")).select(
        "total_products"
    )


def catalog_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prices of all products, treating null prices as 0."""
    return catalog.compute_catalog_totals(load(spark, data_dir, "products")).select(
        "total_price"
    )


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the bulk catalog as the array that bulk orders embed, then explode it into rows."""
    output_path = new_scratch_path(spark, "snapshot")
    snapshot = jobs.snapshot_catalog(
        spark, get_table_path(data_dir, "bulk_catalog"), output_path
    )
    return catalog.explode_products(snapshot)


def products_by_category(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Kitchen", "Boats", ""),
) -> DataFrame:
    """Return the products matching each category filter; an empty filter matches all products."""
    products = load(spark, data_dir, "products")
    results = (
        catalog.filter_by_category(products, category).select(
            lit(category).alias("wanted"), "*"
        )
        for category in categories
    )
    return reduce(DataFrame.union, results)


def product_by_id(
    spark: SparkSession, data_dir: str, ids: Sequence[int] = (42, -1)
) -> DataFrame:
    """Return the product for each requested id, or a not-found error."""
    return catalog.find_by_id(load(spark, data_dir, "products"), *ids)


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup request to its product, flagging unmatched requests with an error."""
    calls = browsing.filter_product_lookups(load(spark, data_dir, "product_requests"))
    responses = catalog.look_up(
        calls.select("request_id", "product_id"), load(spark, data_dir, "products")
    )
    return responses.select("request_id", "product_id", *PRODUCT_COLUMNS[1:], "error")


def product_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the product service's response to each list or lookup request."""
    return catalog.answer_product_requests(
        load(spark, data_dir, "product_requests"), load(spark, data_dir, "products")
    )


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, prices, stock and ratings overall and by category and brand."""
    return catalog.compute_facets(load(spark, data_dir, "products"))


def catalog_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog and return one row per quarantined product and failed check."""
    work_dir = new_scratch_path(spark, "catalog-check")
    quarantine = jobs.validate_catalog(
        spark,
        get_table_path(data_dir, "products"),
        f"{work_dir}/clean",
        f"{work_dir}/quarantine",
    )
    return quarantine.select("id", explode("problems").alias("problem"))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a stored copy of the catalog and return the result."""
    catalog_path = new_scratch_path(spark, "catalog")
    jobs.publish_catalog(spark, get_table_path(data_dir, "products"), catalog_path)
    return jobs.update_catalog(
        spark, get_table_path(data_dir, "product_updates"), catalog_path
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as versioned validity periods (SCD Type 2)."""
    return jobs.publish_price_history(
        spark,
        get_table_path(data_dir, "products"),
        get_table_path(data_dir, "product_updates"),
        new_scratch_path(spark, "price-history"),
    )


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by distinct clients that looked them up."""
    return browsing.get_top_viewed_products(
        load(spark, data_dir, "product_requests"), load(spark, data_dir, "products")
    )


def hot_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids that receive at least 0.2% of all lookups, as candidates for caching."""
    return browsing.find_hot_products(load(spark, data_dir, "product_requests"))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by the browsing traffic they receive from other products."""
    return browsing.compute_browse_rank(
        load(spark, data_dir, "product_requests"), load(spark, data_dir, "products")
    )
