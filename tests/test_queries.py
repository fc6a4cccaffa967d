"""Check every named query against its reference SQL, or in plain Python if it has no SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward, brute_force
from tests.support import (
    assert_matches_sql,
    collect_rows,
    sample_dir,
    write_shop_tables,
)
from tillworks.plans.index import QUERIES, SQL
from tillworks.session import derive_session

CATALOG_READERS = [
    "bulk_order_job",
    "bulk_order_receipt",
    "bulk_order_stream",
    "bulk_receipts_as_of",
    "catalog_totals_stream",
    "catalog_upsert",
    "gateway_checkout_job",
    "order_spend_stream",
    "orders_attach_catalog",
    "product_request_answers",
    "route_resolve",
]
LARGE_SAMPLE_QUERIES = [
    "product_recommendations",
    "repeat_purchase_model",
    "traffic_forecast",
]


class QueryResults:
    """Query results needed by the selected tests for one data directory.

    Queries run concurrently because each uses only one core on small data.
    """

    def __init__(self, request, spark, data_dir: str):
        selected_tests = (
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        )
        self.data_dir = data_dir
        with ThreadPoolExecutor(max_workers=4) as pool:
            self.outcomes = {
                name: pool.submit(
                    lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
                )
                for name in (test.callspec.params["name"] for test in selected_tests)
            }

    def check(self, name: str) -> int:
        """Validate a query's result and return its row count."""
        result = self.outcomes[name].result()
        if name in SQL:
            assert_matches_sql(result, self.data_dir, SQL[name])
        else:
            getattr(brute_force, name)(collect_rows(result), self.data_dir)
        return result.num_rows


@pytest.fixture(scope="module")
def on_sample(request, spark):
    return QueryResults(request, spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_large_sample(request, spark):
    return QueryResults(request, spark, sample_dir("sf0.1"))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, tmp_path_factory, cluster_settings):
    settings = {**cluster_settings, "spark.sql.session.timeZone": "America/New_York"}
    data_dir = write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )
    return QueryResults(request, derive_session(spark, settings), data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return QueryResults(
        request, spark, write_shop_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="module")
def on_empty_catalog(request, spark, tmp_path_factory):
    tables = {
        **awkward.generate_tables(),
        "products": [],
        "bulk_catalog": [],
        "gateway_routes": [],
    }
    return QueryResults(
        request, spark, write_shop_tables(tmp_path_factory.mktemp("bare"), **tables)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_sample_data(on_sample, name):
    assert on_sample.check(name) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_edge_cases_with_cluster_settings_in_another_time_zone(on_awkward_rows, name):
    assert on_awkward_rows.check(name) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty_tables, name):
    on_empty_tables.check(name)


@pytest.mark.parametrize("name", CATALOG_READERS)
def test_requests_without_catalog_or_routes(on_empty_catalog, name):
    on_empty_catalog.check(name)


@pytest.mark.parametrize("name", LARGE_SAMPLE_QUERIES)
def test_models_outperform_baselines_on_large_sample(on_large_sample, name):
    on_large_sample.check(name)
