"""Buyer models: RFM (recency, frequency, monetary) segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from tillworks.functions.money import money_sum, order_amount
from tillworks.functions.times import day_of
from tillworks.models.store import save_model
from tillworks.schemas import REVENUE_TYPE
from tillworks.sources.tables import cached, materialize

NUM_SEGMENTS = 5
HORIZON_DAYS = 28

_SEED = 7
_MIN_TASKS = 8
_BUYERS_PER_TASK = 500_000
_PROFILE_FEATURES = ("recency_days", "order_count", "spend")
_HISTORY_FEATURES = (
    "prior_orders",
    "active_days",
    "recent_days",
    "earlier_days",
    "recency",
    "tenure",
)


def _filter_orders_with_buyer(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("user_name").isNotNull())


def _get_day_after_last_order(ledger: DataFrame) -> date:
    """Return the day after the last order, or an arbitrary date if the ledger is empty."""
    return ledger.agg(date_add(day_of(F.max("ordered_at")), 1)).first()[0] or date(
        2000, 1, 1
    )


def _with_log_features(buyers: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """Add log1p of each feature, clipping negatives to 0, so that outliers do not dominate."""
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0))) for name in feature_cols
    }
    return buyers.withColumns(log_features)


def _build_assembler(feature_cols: tuple[str, ...], output_col: str) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[f"log_{name}" for name in feature_cols], outputCol=output_col
    )


def build_buyer_profiles(ledger: DataFrame) -> DataFrame:
    """Return each buyer's recency in days (as of the ledger's last order), order count and spend."""
    last_day = ledger.agg(day_of(F.max("ordered_at"))).scalar()
    totals = (
        _filter_orders_with_buyer(ledger)
        .groupBy("user_name")
        .agg(
            day_of(F.max("ordered_at")).alias("last_order"),
            count("*").alias("order_count"),
            money_sum(order_amount(), REVENUE_TYPE).alias("spend"),
        )
    )
    recency = datediff(last_day, "last_order")
    return totals.withColumn("recency_days", recency).select(
        "user_name", *_PROFILE_FEATURES
    )


def fit_segments(profiles: DataFrame) -> PipelineModel | None:
    """Fit a scaler and k-means pipeline on the output of `build_buyer_profiles`.

    Return None if there are fewer than two distinct feature vectors.
    """
    features = array(*(f"log_{name}" for name in _PROFILE_FEATURES))
    buyer_count, has_variance = (
        _with_log_features(profiles, _PROFILE_FEATURES)
        .agg(count("*"), F.min(features) != F.max(features))
        .first()
    )
    if not has_variance:
        return None
    # K-means initialization samples per partition, so partitioning and row order must depend only
    # on the data.
    num_partitions = max(_MIN_TASKS, buyer_count // _BUYERS_PER_TASK)
    partitioned = profiles.repartition(
        num_partitions, "user_name"
    ).sortWithinPartitions("user_name")
    stages = [
        _build_assembler(_PROFILE_FEATURES, "point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=NUM_SEGMENTS, seed=_SEED, maxIter=50, tol=0.01, predictionCol="segment"
        ),
    ]
    with cached(_with_log_features(partitioned, _PROFILE_FEATURES)) as examples:
        return Pipeline(stages=stages).fit(examples)


def with_segment(profiles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the nearest cluster as `segment`, defaulting to 0 if `model` is None."""
    if model is None:
        return profiles.withColumn("segment", lit(0))
    return model.transform(_with_log_features(profiles, _PROFILE_FEATURES)).select(
        *profiles.columns, "segment"
    )


def segment_buyers(ledger: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the segmentation model, and return each buyer's profile and segment."""
    profiles = materialize(build_buyer_profiles(ledger), "buyer-profiles")
    model = fit_segments(profiles)
    if model is not None:
        save_model(ledger.sparkSession, model, model_path)
    return with_segment(profiles, model)


def count_daily_buyer_orders(ledger: DataFrame) -> DataFrame:
    """Count `orders` per `user_name` and `day`."""
    grouped = _filter_orders_with_buyer(ledger).groupBy(
        "user_name", day_of("ordered_at").alias("day")
    )
    return grouped.agg(count("*").alias("orders"))


def build_buyer_histories(daily_orders: DataFrame, cutoff: date) -> DataFrame:
    """Build per-buyer features from the `count_daily_buyer_orders` rows before `cutoff`.

    The `ordered_again` label is true if the buyer ordered within the horizon starting at `cutoff`.
    """
    days_ago = datediff(lit(cutoff), "day")

    def when_before_cutoff(value: Column) -> Column:
        return when(days_ago > 0, value)

    return (
        daily_orders.groupBy("user_name")
        .agg(
            F.sum(when_before_cutoff(col("orders"))).alias("prior_orders"),
            count_if(days_ago > 0).alias("active_days"),
            count_if(days_ago.between(1, HORIZON_DAYS)).alias("recent_days"),
            count_if(days_ago.between(HORIZON_DAYS + 1, 2 * HORIZON_DAYS)).alias(
                "earlier_days"
            ),
            F.min(when_before_cutoff(days_ago)).alias("recency"),
            F.max(when_before_cutoff(days_ago)).alias("tenure"),
            bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("ordered_again"),
        )
        .filter(col("active_days") > 0)
    )


def fit_repeat_model(histories: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for `ordered_again` on the output of `build_buyer_histories`.

    Return None if the input is empty.
    """
    label = col("ordered_again").cast("int")
    examples = materialize(
        _with_log_features(histories, _HISTORY_FEATURES).withColumn("label", label),
        "examples",
    )
    stages = [
        _build_assembler(_HISTORY_FEATURES, "features"),
        LogisticRegression(regParam=0.001, tol=1e-4),
    ]
    return None if examples.isEmpty() else Pipeline(stages=stages).fit(examples)


def with_repeat_probability(
    histories: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add the `probability` of an order within the horizon, or 0.5 if `model` is None."""
    if model is None:
        return histories.withColumn("probability", lit(0.5))
    scored = model.transform(_with_log_features(histories, _HISTORY_FEATURES))
    return scored.select(
        *histories.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_repeat_purchases(ledger: DataFrame, model_path: str) -> DataFrame:
    """Return predicted and actual repeat purchases for the ledger's last four weeks.

    The saved model is trained with a cutoff four weeks earlier, so no data leaks from the test
    period.
    """
    horizon = timedelta(days=HORIZON_DAYS)
    test_start = _get_day_after_last_order(ledger) - horizon
    daily_orders = materialize(count_daily_buyer_orders(ledger), "buyer-days")
    model = fit_repeat_model(build_buyer_histories(daily_orders, test_start - horizon))
    if model is not None:
        save_model(ledger.sparkSession, model, model_path)
    return with_repeat_probability(
        build_buyer_histories(daily_orders, test_start), model
    ).select("user_name", "prior_orders", "ordered_again", "probability")


def score_current_buyers(
    ledger: DataFrame, segment_model: PipelineModel, repeat_model: PipelineModel
) -> DataFrame:
    """Return each buyer's profile, segment and repeat probability as of the end of the ledger."""
    histories = build_buyer_histories(
        count_daily_buyer_orders(ledger), _get_day_after_last_order(ledger)
    )
    probabilities = with_repeat_probability(histories, repeat_model).select(
        "user_name", "probability"
    )
    return with_segment(build_buyer_profiles(ledger), segment_model).join(
        probabilities, "user_name"
    )
