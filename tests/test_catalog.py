"""Tests for catalog rules and jobs, using hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    money,
    product,
    collect_rows,
    write_rows,
)
from tillworks.jobs import catalog as jobs
from tillworks.operators import catalog, catalog_changes, sales
from tillworks.schemas import (
    LEDGER_SCHEMA,
    PRICE_TYPE,
    PRODUCT_UPDATES_SCHEMA,
    PRODUCTS_SCHEMA,
)
from tillworks.sources.tables import read_table


def test_sample_catalog_has_expected_values(spark):
    sample = catalog.generate_catalog(spark)
    assert collect_rows(catalog.compute_catalog_totals(sample)) == [
        (500, money(248_830))
    ]
    assert sample.agg(F.sum("stock")).first()[0] == 26_025
    assert_same_rows(
        sample.filter("id IN (1, 58, 500)").drop("description"),
        [
            (1, "Electronics Item 1", 37, "Electronics", "Acme", 16, 4.3),
            (58, "Home Item 58", 26, "Home", "Nova", 73, 4.4),
            (500, "Fashion Item 500", 680, "Fashion", "Pulse", 90, 3.0),
        ],
    )
    assert sample.first().description == "Sample electronics product number 1."


@pytest.mark.parametrize(
    ("wanted", "count"), [(None, 500), ("", 500), ("Home", 100), ("home", 0)]
)
def test_category_filter(spark, wanted, count):
    assert (
        catalog.filter_by_category(catalog.generate_catalog(spark), wanted).count()
        == count
    )


def test_find_by_id_matches_product_with_null_attributes(spark):
    products = create_df(spark, [(1,) + (None,) * 7], PRODUCTS_SCHEMA)
    responses = catalog.find_by_id(products, 1, 501).select("wanted_id", "id", "error")
    assert_same_rows(responses, [(1, 1, None), (501, None, "Not found")])


def test_lookup_returns_first_match_for_duplicate_id(spark):
    products = create_df(
        spark, [product(1, name="second"), product(1, name="first")], PRODUCTS_SCHEMA
    )
    requests = create_df(spark, [(1,), (1,), (2,)], "product_id bigint")
    responses = catalog.look_up(requests, products, order_by="name").select(
        "name", "error"
    )
    assert_same_rows(responses, [("first", None), ("first", None), (None, "Not found")])


def test_snapshot_of_empty_catalog_is_empty_list(spark):
    assert collect_rows(
        catalog.build_snapshot(create_df(spark, [], PRODUCTS_SCHEMA))
    ) == [([], 0)]


def test_snapshot_raises_when_catalog_exceeds_size_limit(spark, configure):
    configure({catalog.SNAPSHOT_BYTES_SETTING: 10_000})
    with pytest.raises(catalog.CatalogTooLarge):
        catalog.build_snapshot(catalog.generate_catalog(spark))


def test_price_history_has_expected_validity_intervals(spark):
    updates = [
        (1, time_at(10), False, *product(1, 5, name="renamed")),
        (2, time_at(hours=1), False, *product(1, 9)),
        (3, time_at(hours=1), False, *product(1, None)),
        (4, time_at(hours=2), True, *product(1)),
        (5, time_at(hours=3), False, *product(1, None)),
        (6, time_at(0), True, *product(3)),
    ]
    history = catalog_changes.build_price_history(
        create_df(spark, [product(1, 5), product(2, 7)], PRODUCTS_SCHEMA),
        create_df(spark, updates, PRODUCT_UPDATES_SCHEMA),
    )
    assert_same_rows(
        history,
        [
            (1, 1, 5, None, time_at(hours=1)),
            (1, 2, None, time_at(hours=1), time_at(hours=2)),
            (1, 3, None, time_at(hours=3), None),
            (2, 1, 7, None, None),
        ],
    )


@pytest.fixture
def stored_catalog(spark, tmp_path):
    source = write_rows(
        tmp_path / "products.parquet", [product(n) for n in (1, 2, 3)], PRODUCTS_SCHEMA
    )
    jobs.publish_catalog(spark, source, f"{tmp_path}/catalog")
    return f"{tmp_path}/catalog"


def test_ignores_stale_and_duplicate_updates(spark, tmp_path, stored_catalog):
    newer = [
        (8, time_at(20), True, *product(1)),
        (9, time_at(20), False, *product(2, 20)),
    ]
    older = [
        (1, time_at(10), False, *product(1, 10)),
        (2, time_at(10), True, *product(2)),
    ]
    for run, updates in enumerate([newer, older, older, newer]):
        feed_path = write_rows(
            tmp_path / f"feed-{run}.parquet", updates, PRODUCT_UPDATES_SCHEMA
        )
        merged = jobs.update_catalog(spark, feed_path, stored_catalog)
        assert_same_rows(
            merged.select("id", "price", "changed_at"),
            [(2, 20, time_at(20)), (3, 1, None)],
        )


def test_failed_update_leaves_catalog_readable(spark, tmp_path, stored_catalog):
    # Use a deliberately invalid Parquet file so that the job fails mid-write.
    (tmp_path / "feed.parquet").write_text("damaged")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.update_catalog(spark, f"{tmp_path}/feed.parquet", stored_catalog)
    assert read_table(spark, stored_catalog, PRODUCTS_SCHEMA).count() == 3


def test_validation_routes_each_product_to_exactly_one_table(spark, tmp_path):
    rows = [
        product(1),
        product(2),
        product(3, 0, "tools "),
        product(4, rating=float("nan")),
    ]
    source = write_rows(tmp_path / "products.parquet", rows, PRODUCTS_SCHEMA)
    quarantine = jobs.validate_catalog(
        spark, source, f"{tmp_path}/clean", f"{tmp_path}/bad"
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/clean", PRODUCTS_SCHEMA), rows[:2])
    assert_same_rows(
        quarantine,
        [(*rows[2], ["bad_price", "category_variant"]), (*rows[3], ["bad_rating"])],
    )


def test_check_prices_matches_product_name_as_of_order_time(spark):
    initial_products = [
        product(1, 5, name="Pot"),
        product(2, 7, name="Pot"),
        product(3, 9, name="Mug"),
    ]
    updates = [
        (1, time_at(10), False, *product(4, 3, name="Lid")),
        (2, time_at(10), False, *product(1, 5, name="Pan")),
        (3, time_at(10), True, *product(3, None, name=None)),
        (4, time_at(20), False, *product(2, 8, name="Pot")),
    ]
    # Order (offset in seconds, product name, price), then expected (product ID, price, verdict).
    cases = [
        (9, "Lid", 3, None, None, "unmatched"),
        (10, "Lid", 3, 4, 3, "current"),
        (9, "Pot", 5, 1, 5, "current"),
        (10, "Pot", 5, 2, 7, "under"),
        (20, "Pot", 7, 2, 8, "outdated"),
        (10, "Pan", 6, 1, 5, "over"),
        (9, "Mug", None, 3, 9, "unpriced"),
        (10, "Mug", 9, 3, None, "withdrawn"),
        (10, "Cup", 1, None, None, "unmatched"),
        (10, None, 1, None, None, "unmatched"),
    ]
    rows = [
        (id, time_at(case[0]), case[1], money(case[2])) for id, case in enumerate(cases)
    ]
    checked = catalog_changes.check_prices(
        create_df(
            spark,
            rows,
            f"request_id bigint, ts timestamp_ntz, product string, price {PRICE_TYPE}",
        ),
        create_df(spark, initial_products, PRODUCTS_SCHEMA),
        create_df(spark, updates, PRODUCT_UPDATES_SCHEMA),
    )
    assert_same_rows(
        checked, [(id, case[3], case[2], *case[4:]) for id, case in enumerate(cases)]
    )


@pytest.mark.parametrize(
    ("prices_by_hour", "changes"),
    [
        ({0: 10, 24: 8, 48: 10, 72: 12}, [(24, 10, 8), (48, 8, 10), (72, 10, 12)]),
        ({0: 10, 1: 8, 2: 10, 3: 8, 4: 8, 99: 8}, [(1, 10, 8)]),
        ({0: 10, 1: 8, 2: 8, 3: 10, 4: 10}, [(1, 10, 8), (3, 8, 10)]),
    ],
    ids=["a sale ends", "lists alternate during a rollout", "a sale within a day"],
)
def test_detects_price_changes_from_embedded_product_lists(
    spark, prices_by_hour, changes
):
    orders = [
        (None, None, None, None, [product(1, price)], None, time_at(hours=hour))
        for hour, price in prices_by_hour.items()
    ]
    assert_same_rows(
        sales.detect_price_list_changes(create_df(spark, orders, LEDGER_SCHEMA)),
        [
            (n, 1, "repriced", old, new, time_at(hours=h))
            for n, (h, old, new) in enumerate(changes, 2)
        ],
    )
