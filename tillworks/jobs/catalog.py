"""Jobs that publish and maintain the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.operators import catalog, catalog_changes
from tillworks.schemas import PRODUCT_COLUMNS, PRODUCT_UPDATES_SCHEMA, PRODUCTS_SCHEMA
from tillworks.sources.tables import (
    cached,
    get_current_version_path,
    stage_next_version,
    publish_table,
    read_or_empty,
    read_table,
)


def generate_catalog(spark: SparkSession, size: int, output: str) -> DataFrame:
    """Publish the sample catalog with `size` products."""
    return publish_table(catalog.generate_catalog(spark, size), output)


def publish_catalog(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Publish the products, unchanged, as the next version of a catalog table."""
    return publish_table(read_table(spark, products, PRODUCTS_SCHEMA), output)


def snapshot_catalog(spark: SparkSession, products: str, output: str) -> DataFrame:
    """Publish a single-row catalog snapshot containing the product list that bulk orders embed."""
    return publish_table(
        catalog.build_snapshot(read_table(spark, products, PRODUCTS_SCHEMA)), output
    )


def update_catalog(spark: SparkSession, updates: str, catalog_table: str) -> DataFrame:
    """Idempotently merge a change feed into a catalog table, allowing out-of-order updates.

    The result is a new version, so the previous one stays readable until the write completes. Each
    version stores its tombstones in a subdirectory that catalog readers do not see.
    """
    version_path = get_current_version_path(spark, catalog_table)
    current_df = spark.read.schema(PRODUCT_UPDATES_SCHEMA).parquet(version_path)
    tombstones_df = read_or_empty(
        spark, f"{version_path}/deleted", PRODUCT_UPDATES_SCHEMA
    )
    unchanged_df, latest_changes_df = catalog_changes.apply_updates(
        current_df,
        tombstones_df.unionByName(read_table(spark, updates, PRODUCT_UPDATES_SCHEMA)),
    )
    with cached(latest_changes_df), stage_next_version(
        spark, catalog_table
    ) as staging_path:
        unchanged_df.unionByName(
            latest_changes_df.filter(~col("is_delete"))
        ).write.parquet(staging_path)
        latest_changes_df.filter("is_delete").write.parquet(f"{staging_path}/deleted")
    return read_table(spark, catalog_table, PRODUCT_UPDATES_SCHEMA).select(
        *PRODUCT_COLUMNS, "changed_at"
    )


def publish_price_history(
    spark: SparkSession, products: str, updates: str, output: str
) -> DataFrame:
    """Publish each product's price history, with one row per period of constant price."""
    history_df = catalog_changes.build_price_history(
        read_table(spark, products, PRODUCTS_SCHEMA),
        read_table(spark, updates, PRODUCT_UPDATES_SCHEMA),
    )
    return publish_table(history_df, output)


def validate_catalog(
    spark: SparkSession, products: str, clean: str, quarantine: str
) -> DataFrame:
    """Publish valid products, quarantine invalid ones, and return the quarantined rows."""
    checked_df = catalog.with_quality_problems(
        read_table(spark, products, PRODUCTS_SCHEMA)
    )
    is_valid = F.size("problems") == 0
    publish_table(checked_df.filter(is_valid).drop("problems"), clean)
    return publish_table(checked_df.filter(~is_valid), quarantine)
