"""Queries that train a model on the shop's data and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.models import recommend_products
from tillworks.models import buyers, products, traffic
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import load, get_table_path


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    model_path = new_scratch_path(spark, "segment-model")
    return buyers.segment_buyers(load(spark, data_dir, "order_ledger"), model_path)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's purchase probability and true label for the ledger's last four weeks."""
    model_path = new_scratch_path(spark, "repeat-model")
    return buyers.predict_repeat_purchases(
        load(spark, data_dir, "order_ledger"), model_path
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its text, so the category filter covers all products."""
    model_path = new_scratch_path(spark, "category-model")
    return products.fit_predict_categories(
        load(spark, data_dir, "products"), model_path
    )


def product_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every product, including unpriced ones that bulk orders treat as free."""
    model_path = new_scratch_path(spark, "price-model")
    return products.fit_predict_prices(load(spark, data_dir, "products"), model_path)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per client, training on lookups with the last week held out."""
    return recommend_products(
        spark,
        get_table_path(data_dir, "product_requests"),
        get_table_path(data_dir, "products"),
        new_scratch_path(spark, "recommendations"),
        held_out_days=7,
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gateway's hourly traffic in the last week with a week-ahead forecast."""
    return traffic.forecast_last_week(load(spark, data_dir, "gateway_requests"))


def client_anomaly_scores(
    spark: SparkSession, data_dir: str, signing_key: str = SAMPLE_SIGNING_KEY
) -> DataFrame:
    """Compute daily anomaly scores per client from request rate, paths and token failures."""
    requests = load(spark, data_dir, "gateway_requests")
    return traffic.compute_anomaly_scores(
        requests, load(spark, data_dir, "gateway_routes"), signing_key
    )
