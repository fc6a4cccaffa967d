"""Tests for scoring with saved models, holdout leakage and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, desc, lit

from tests import awkward
from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    product,
    collect_rows,
    sample_dir,
    token,
)
from tillworks import schemas
from tillworks.jobs import models as jobs
from tillworks.models import buyers, products, recommendations, traffic
from tillworks.models.store import load_model
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.sources.tables import load, get_table_path

VIEWS_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, client_addr string, product_id bigint"
)


@pytest.fixture
def rakes_and_pans(spark):
    """Build a catalog whose holdout products have a wrong category and price to expose leakage."""
    product_types = [(10, "Garden", "steel rake"), (80, "Kitchen", "steel pan")]
    rows = [
        product(id, *((9999, "Leak") if id % 5 == 0 else (price, category)), name=name)
        for id in range(60)
        for price, category, name in [product_types[id % 2]]
    ]
    return create_df(spark, rows, schemas.PRODUCTS_SCHEMA)


@pytest.fixture
def new_products(spark):
    rows = [
        product(1, None, "Garden", name="Big RAKE"),
        product(2, None, "Kitchen", name="pan"),
    ]
    return create_df(spark, rows, schemas.PRODUCTS_SCHEMA)


def test_saved_category_model_scores_new_products(
    spark, tmp_path, rakes_and_pans, new_products
):
    predictions_df = products.fit_predict_categories(rakes_and_pans, str(tmp_path))
    assert {row[3] for row in collect_rows(predictions_df)} == {"Garden", "Kitchen"}
    scored_df = products.with_predicted_category(
        new_products, load_model(spark, str(tmp_path))
    )
    assert_same_rows(
        scored_df.select("id", "predicted_category"), [(1, "Garden"), (2, "Kitchen")]
    )


def test_saved_price_model_scores_new_products(
    spark, tmp_path, rakes_and_pans, new_products
):
    products.fit_predict_prices(rakes_and_pans, str(tmp_path))
    scored_df = products.with_predicted_price(
        new_products, load_model(spark, str(tmp_path))
    )
    prices = dict(collect_rows(scored_df.select("id", "predicted_price")))
    assert prices == pytest.approx({1: 10, 2: 80}, rel=0.05)


def test_rare_brand_affects_predictions_with_large_vocabulary(spark, tmp_path):
    def make_product(id, price, category, brand):
        words = " ".join(f"word{id % 300}x{n}" for n in range(10))
        return product(
            5 * id + 1, price, category, name=words if id < 900 else None, brand=brand
        )

    rows = [
        make_product(id, 10, f"Aisle {id % 300 // 100}", "Plain") for id in range(900)
    ]
    rows += [make_product(id, 1000, "Aisle 2", "Rare") for id in (900, 901)]
    rows += [
        make_product(902, None, None, "Rare"),
        make_product(903, None, None, "Unheard of"),
    ]
    catalog_df = create_df(spark, rows, schemas.PRODUCTS_SCHEMA)
    *_, rare_row, unseen_row = sorted(
        collect_rows(products.fit_predict_prices(catalog_df, f"{tmp_path}/a"))
    )
    assert rare_row[3] > 3 * unseen_row[3]
    *_, rare_row, _ = sorted(
        collect_rows(products.fit_predict_categories(catalog_df, f"{tmp_path}/b"))
    )
    assert rare_row[3] == "Aisle 2"


def test_predicted_prices_are_independent_of_partitioning(spark, tmp_path):
    catalog_df = load(spark, sample_dir("sf0.001"), "products")
    input_dfs = catalog_df, catalog_df.repartition(3, "name").sortWithinPartitions(
        "stock"
    )
    first, second = (
        collect_rows(products.fit_predict_prices(df, str(tmp_path))) for df in input_dfs
    )
    assert sorted(first) == sorted(second)


def test_models_train_on_single_product_without_text(spark, tmp_path):
    df = create_df(
        spark,
        [product(1, 7, name=None), product(2, None, None)],
        schemas.PRODUCTS_SCHEMA,
    )
    categories = [
        row[3]
        for row in collect_rows(products.fit_predict_categories(df, f"{tmp_path}/a"))
    ]
    assert categories == ["Tools", "Tools"]
    prices = [
        row[3] for row in collect_rows(products.fit_predict_prices(df, f"{tmp_path}/b"))
    ]
    assert prices == pytest.approx([7, 7])


def test_segments_are_stable_across_repartitioning_and_model_reload(
    spark, tmp_path, configure
):
    ledger_df = load(spark, sample_dir("sf0.01"), "order_ledger")
    expected = collect_rows(buyers.segment_buyers(ledger_df, str(tmp_path)))
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5})
    assert_same_rows(
        buyers.segment_buyers(ledger_df.repartition(3), str(tmp_path)), expected
    )
    saved_model = load_model(spark, str(tmp_path))
    assert_same_rows(
        buyers.with_segment(buyers.build_buyer_profiles(ledger_df), saved_model),
        expected,
    )


@pytest.mark.parametrize("days", [[0], [0, 40], [0, 40, 80], [0, 100]])
def test_buyer_models_handle_single_buyer(spark, tmp_path, days):
    rows = [(None, "ann", None, None, None, None, time_at(days=day)) for day in days]
    ledger_df = create_df(spark, rows, schemas.LEDGER_SCHEMA)
    assert collect_rows(buyers.segment_buyers(ledger_df, f"{tmp_path}/a")) == [
        ("ann", 0, len(days), 0, 0)
    ]
    probabilities = [
        row[3]
        for row in collect_rows(
            buyers.predict_repeat_purchases(ledger_df, f"{tmp_path}/b")
        )
    ]
    assert len(probabilities) == (len(days) > 1) and all(
        0 <= p <= 1 for p in probabilities
    )


def test_last_four_weeks_do_not_leak_into_repeat_purchase_probabilities(
    spark, tmp_path
):
    ledger_df = load(spark, sample_dir("sf0.01"), "order_ledger")
    last_day = ledger_df.agg(F.max("ordered_at").cast("date")).first()[0]
    age_days = datediff(lit(last_day), "ordered_at")

    def predict(orders_df):
        predictions_df = buyers.predict_repeat_purchases(orders_df, str(tmp_path))
        return dict(collect_rows(predictions_df.select("user_name", "probability")))

    assert predict(ledger_df.filter(~age_days.between(1, 27))) == pytest.approx(
        predict(ledger_df), abs=1e-6
    )


def test_recommendations_rank_same_group_products_above_popular_products(spark):
    histories = {f"fan {n}": [1, 2, 3] for n in range(3)} | {"newcomer": [1, 2]}
    histories |= {f"passer-by {n}": [9] for n in range(5)}
    rows = [
        (n, time_at(n), client, id)
        for client, ids in histories.items()
        for n, id in enumerate(ids)
    ]
    ranked_df = recommendations.recommend(create_df(spark, rows, VIEWS_SCHEMA)).filter(
        "client_addr = 'newcomer'"
    )
    assert_same_rows(ranked_df.select("place", "product_id"), [(1, 3), (2, 9)])


def test_detects_large_product_group_regardless_of_distance_between_views(spark):
    histories = {f"fan {n}": range(300) for n in range(3)} | {
        "newcomer": range(0, 300, 10)
    }
    histories |= {
        f"other {n}": range(1000 + n // 4 * 100, 1100 + n // 4 * 100) for n in range(20)
    }
    rows = [
        (n, time_at(n), client, id)
        for client, ids in histories.items()
        for n, id in enumerate(ids)
    ]
    ranked_df = recommendations.recommend(create_df(spark, rows, VIEWS_SCHEMA)).filter(
        "client_addr = 'newcomer'"
    )
    assert_same_rows(ranked_df.select("product_id"), zip([*range(1, 10), 11]))


def test_recommends_unseen_products_when_client_viewed_most_of_catalog(spark):
    rows = [(id, time_at(id), "crawler", id) for id in range(100)]
    rows += [(id, time_at(), f"client {id}", id) for id in range(100, 112)]
    ranked_df = recommendations.recommend(create_df(spark, rows, VIEWS_SCHEMA)).filter(
        "client_addr = 'crawler'"
    )
    assert_same_rows(
        ranked_df.select("place", "product_id"), enumerate(range(100, 110), start=1)
    )


@pytest.mark.parametrize(
    "strays", [[], [time_at(days=-20_000)]], ids=["clean", "stray date"]
)
def test_forecast_learns_weekly_seasonality_despite_traffic_spike(spark, strays):
    def get_baseline(hour: int) -> int:
        return (2 if hour // 24 % 7 > 4 else 1) * (3 if 9 <= hour % 24 < 18 else 1)

    hourly_counts = {hour: get_baseline(hour) for hour in range(21 * 24)} | {
        50: 900,
        28 * 24 - 1: 700,
    }
    timestamps = [
        time_at(hours=hour)
        for hour, count in hourly_counts.items()
        for _ in range(count)
    ]
    requests_df = create_df(
        spark, enumerate(timestamps + strays), "request_id bigint, ts timestamp_ntz"
    )
    forecast = dict(
        collect_rows(traffic.forecast_last_week(requests_df).drop("request_count"))
    )
    assert forecast == pytest.approx(
        {time_at(hours=n): get_baseline(n) for n in range(21 * 24, 28 * 24)}
    )


def test_abusive_clients_score_highest_with_expected_main_signal(spark):
    # These tokens are synthetic test data.
    valid_token = token({"user": "ann"})
    forged_token = token({"user": "ann"}, key="guess")
    requests = [
        (600 * n, f"client {c}", "/api/products", valid_token)
        for c in range(200)
        for n in range(4)
    ]
    requests += [
        (0, "client 0", "/typo", valid_token),
        (0, "client 1", "/api/products", None),
    ]
    requests += [(n / 10, "flooder", "/api/products", valid_token) for n in range(300)]
    requests += [(600 * n, "scanner", f"/admin/{n}", valid_token) for n in range(30)]
    requests += [(600 * n, "guesser", "/api/products", forged_token) for n in range(30)]
    rows = [
        (id, time_at(second), client, "GET", f"http://shop.test{path}", header)
        for id, (second, client, path, header) in enumerate(requests)
    ]
    scores_df = traffic.compute_anomaly_scores(
        create_df(spark, rows, schemas.GATEWAY_REQUESTS_SCHEMA),
        create_df(spark, awkward.ROUTES, schemas.GATEWAY_ROUTES_SCHEMA),
        SAMPLE_SIGNING_KEY,
    )
    assert_same_rows(
        scores_df.orderBy(desc("anomaly_score"))
        .limit(3)
        .select("client_addr", "main_signal"),
        [("flooder", "pace"), ("scanner", "path"), ("guesser", "token")],
    )


def test_jobs_score_new_data_with_saved_models(spark, tmp_path):
    def get_sample_paths(table_name):
        return [
            get_table_path(sample_dir(scale), table_name)
            for scale in ("sf0.01", "sf0.001")
        ]

    models_dir = f"{tmp_path}/models"
    train_path, score_path = get_sample_paths("products")
    errors = [
        row[2]
        for row in collect_rows(
            jobs.train_product_models(spark, train_path, models_dir)
        )
    ]
    assert len(errors) == 2 and max(errors) < 0.4
    scored_df = jobs.score_products(
        spark, score_path, models_dir, f"{tmp_path}/products"
    )
    assert (
        scored_df.dropna(subset=scored_df.columns[-2:]).count()
        == spark.read.parquet(score_path).count()
    )

    train_path, score_path = get_sample_paths("order_ledger")
    jobs.train_buyer_models(spark, train_path, models_dir)
    assert_same_rows(
        jobs.score_buyers(spark, score_path, models_dir, f"{tmp_path}/buyers")
        .dropna()
        .select("user_name"),
        spark.read.parquet(score_path).select("user_name").dropna().distinct(),
    )
