"""Jobs that train and save models, and score current data with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import buyers, products, recommendations, traffic
from tillworks.models.store import load_model
from tillworks.operators.browsing import get_client_views
from tillworks.schemas import (
    GATEWAY_REQUESTS_SCHEMA,
    LEDGER_SCHEMA,
    PRODUCT_REQUESTS_SCHEMA,
    PRODUCTS_SCHEMA,
)
from tillworks.sources.tables import publish_table, read_table


def train_product_models(spark: SparkSession, catalog: str, models: str) -> DataFrame:
    """Train the category and price models, save them under `models` and return holdout metrics."""
    catalog_df = read_table(spark, catalog, PRODUCTS_SCHEMA)
    return products.evaluate_on_holdout(
        products.fit_predict_categories(catalog_df, f"{models}/category"),
        products.fit_predict_prices(catalog_df, f"{models}/price"),
    )


def score_products(
    spark: SparkSession, catalog: str, models: str, output: str
) -> DataFrame:
    """Publish each product with the category and price predicted by the saved models."""
    categorized_df = products.with_predicted_category(
        read_table(spark, catalog, PRODUCTS_SCHEMA),
        load_model(spark, f"{models}/category"),
    )
    scored_df = products.with_predicted_price(
        categorized_df, load_model(spark, f"{models}/price")
    )
    return publish_table(scored_df, output)


def train_buyer_models(spark: SparkSession, ledger: str, models: str) -> DataFrame:
    """Save segment and repeat-purchase models under `models`; return the latter's test results."""
    ledger_df = read_table(spark, ledger, LEDGER_SCHEMA)
    buyers.segment_buyers(ledger_df, f"{models}/segments")
    return buyers.predict_repeat_purchases(ledger_df, f"{models}/repeat")


def score_buyers(
    spark: SparkSession, ledger: str, models: str, output: str
) -> DataFrame:
    """Publish each buyer's segment and probability of ordering in the next four weeks."""
    scored_df = buyers.score_current_buyers(
        read_table(spark, ledger, LEDGER_SCHEMA),
        load_model(spark, f"{models}/segments"),
        load_model(spark, f"{models}/repeat"),
    )
    return publish_table(scored_df, output)


def recommend_products(
    spark: SparkSession,
    product_requests: str,
    catalog: str,
    output: str,
    held_out_days: int = 0,
) -> DataFrame:
    """Publish ten unseen products per client, excluding the last `held_out_days` for evaluation."""
    requests_df = read_table(spark, product_requests, PRODUCT_REQUESTS_SCHEMA)
    views_df = get_client_views(
        recommendations.exclude_last_days(requests_df, held_out_days),
        read_table(spark, catalog, PRODUCTS_SCHEMA),
    )
    return publish_table(recommendations.recommend(views_df), output)


def forecast_traffic(
    spark: SparkSession, gateway_requests: str, output: str
) -> DataFrame:
    """Publish an hourly forecast of gateway load for the next week."""
    requests_df = read_table(spark, gateway_requests, GATEWAY_REQUESTS_SCHEMA)
    return publish_table(traffic.forecast_next_week(requests_df), output)
