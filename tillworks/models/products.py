"""Catalog imputation: predict a product's category from its text and its price from its attributes.

Labelled products whose id is divisible by five are held out, so every run can be evaluated.
All terms are encoded with feature hashing, so there is no vocabulary size limit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_union,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    trim,
    unwrap_udt,
    when,
)

from tillworks.models.ridge import fit_ridge
from tillworks.models.store import save_model
from tillworks.operators.sizing import repartition_if_small
from tillworks.sources.tables import cached, materialize

_HOLDOUT_MODULUS = 5
# Hash buckets per distinct term, chosen to keep collisions rare.
_FEATURES_PER_TERM = 8
# Cap model size to bound the data exchanged between tasks, at the cost of more hash collisions.
_MAX_MODEL_WEIGHTS = 2**22
# A weight of 1 must reduce the squared error by this much, which a term that appears in a single
# product can achieve.
_PRICE_L2_PENALTY = 1.0


def _assign_split(is_labelled: Column) -> Column:
    is_holdout = col("id") % _HOLDOUT_MODULUS == 0
    return when(is_labelled, when(is_holdout, "test").otherwise("train")).otherwise(
        "unlabelled"
    )


def _with_terms(products: DataFrame, *categorical_cols: str) -> DataFrame:
    """Add `terms`: distinct name and description tokens, plus one term per categorical column."""
    text = lower(concat_ws(" ", "name", "description"))
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]++"), 0)
    categorical_terms = (
        concat_ws("=", lit(name), lower(trim(name))) for name in categorical_cols
    )
    terms = array_union(tokens, array(*categorical_terms))
    return repartition_if_small(products).withColumn("terms", terms)


def _build_hashing_tf(examples: DataFrame, num_outputs: int = 1) -> HashingTF:
    """Build a binary HashingTF sized for the distinct `terms` and `num_outputs` weights per feature."""
    terms = examples.select(explode("terms").alias("term"))
    target_size = (
        _FEATURES_PER_TERM * terms.agg(approx_count_distinct("term")).first()[0]
    )
    num_features = 2**10 + min(target_size, _MAX_MODEL_WEIGHTS // num_outputs)
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )


def fit_category_model(labelled_products: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes on name, description and brand terms, or return None for empty input."""
    if labelled_products.isEmpty():
        return None
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(
        labelled_products
    )
    examples = indexer.transform(_with_terms(labelled_products, "brand")).select(
        "terms", "label"
    )
    classifier = NaiveBayes(smoothing=0.1, rawPredictionCol="", probabilityCol="")
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_category")
    with cached(examples):
        stages = [
            _build_hashing_tf(examples, len(indexer.labels)),
            classifier,
            decoder.setLabels(indexer.labels),
        ]
        return Pipeline(stages=stages).fit(examples)


def with_predicted_category(
    products: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add `predicted_category`, which is null if `model` is None."""
    if model is None:
        return products.withColumn("predicted_category", lit(None).cast("string"))
    scored = model.transform(_with_terms(products, "brand"))
    return scored.select(*products.columns, "predicted_category")


def fit_predict_categories(products: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a category model, and return each product's split and prediction."""
    split_products = products.withColumn("split", _assign_split(col("category") != ""))
    model = fit_category_model(split_products.filter(col("split") == "train"))
    if model is not None:
        save_model(products.sparkSession, model, model_path)
    return with_predicted_category(split_products, model).select(
        "id", "category", "split", "predicted_category"
    )


def fit_price_model(priced_products: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of log price on text tokens, brand and category.

    Return None if the input is empty.
    """
    if priced_products.isEmpty():
        return None
    label = log("price").alias("label")
    with cached(
        _with_terms(priced_products, "brand", "category").select("terms", label)
    ) as examples:
        hashing_tf = _build_hashing_tf(examples)
        feature_indices = unwrap_udt("features")["indices"].alias("features")
        hashed = materialize(
            hashing_tf.transform(examples).select(feature_indices, "label"), "examples"
        )
    intercept, weights = fit_ridge(
        hashed, hashing_tf.getNumFeatures(), _PRICE_L2_PENALTY
    )
    weight_stage = ElementwiseProduct(inputCol="features", outputCol="effects")
    intercept_stage = SQLTransformer(
        statement=f"SELECT *, double('{intercept}') AS usual FROM __THIS__"
    )
    return PipelineModel(
        [
            hashing_tf,
            weight_stage.setScalingVec(Vectors.dense(weights)),
            intercept_stage,
        ]
    )


def with_predicted_price(products: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_price`, clamped to the price column's range, or null if `model` is None."""
    if model is None:
        return products.withColumn("predicted_price", lit(None).cast("double"))
    log_price = aggregate(
        unwrap_udt("effects")["values"], "usual", lambda acc, x: acc + x
    )
    price = least(greatest(exp(log_price), lit(0.01)), lit(1e16))
    scored = model.transform(_with_terms(products, "brand", "category"))
    return scored.select(*products.columns, price.alias("predicted_price"))


def fit_predict_prices(products: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a price model, and return each product's split and prediction."""
    split_products = products.withColumn("split", _assign_split(col("price") > 0))
    model = fit_price_model(split_products.filter(col("split") == "train"))
    if model is not None:
        save_model(products.sparkSession, model, model_path)
    return with_predicted_price(split_products, model).select(
        "id", "price", "split", "predicted_price"
    )


def evaluate_on_holdout(
    category_predictions: DataFrame, price_predictions: DataFrame
) -> DataFrame:
    """Return the mean test error of `fit_predict_categories` and of `fit_predict_prices`."""

    def compute_mean_error(
        scored: DataFrame, metric_name: str, error: Column
    ) -> DataFrame:
        return scored.filter(col("split") == "test").agg(
            lit(metric_name).alias("measure"),
            count("*").alias("test_products"),
            avg(error).alias("mean_error"),
        )

    is_misclassified = (col("predicted_category") != col("category")).cast("int")
    log_error = F.abs(log(col("predicted_price") / col("price")))
    return compute_mean_error(
        category_predictions, "wrong category", is_misclassified
    ).union(
        compute_mean_error(price_predictions, "absolute log price ratio", log_error)
    )
