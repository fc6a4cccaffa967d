"""Tests that task counts scale with row count where stored size greatly understates the work."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, time_at, create_df, money, product
from tillworks import schemas
from tillworks.operators.matching import match_single_orders
from tillworks.operators.product_sales import monthly_sales

LINES_SCHEMA = (
    "user_name string, ordered_at timestamp_ntz, kind string, product_id bigint, "
    "price decimal(18,2)"
)


@pytest.fixture(params=[2, 4])
def tasks(spark, configure, request):
    configure({"spark.tillworks.taskRows": 100})
    return request.param * spark.sparkContext.defaultParallelism


def find_exchanges(df, column: str) -> list[tuple[set[str], int]]:
    """Return the column names and partition count of each shuffle that includes `column`."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    exchanges = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in (
            names := set(node.schema().fieldNames())
        ):
            exchanges.append((names, node.outputPartitioning().numPartitions()))
    return exchanges


def test_variant_shuffle_excludes_text_and_scales_with_row_count(spark, tasks):
    # Each product name, including the misspelled one, has ten variants.
    products = [product(id, name=f"Pan {id:05d}") for id in range(10 * tasks - 1)]
    order = (None, "ann", "Pen 00007", money(1), None, None, time_at())
    matches_df = match_single_orders(
        create_df(spark, [order], schemas.LEDGER_SCHEMA),
        create_df(spark, products, schemas.PRODUCTS_SCHEMA),
    )
    shuffles = {
        ("text" in columns, count)
        for columns, count in find_exchanges(matches_df, "cut")
    }
    assert shuffles == {(False, tasks)}
    assert_same_rows(
        matches_df.select("product", "product_id", "edits"), [("Pen 00007", 7, 1)]
    )


def test_distinct_buyer_shuffle_scales_with_row_count(spark, tasks):
    row_count = 100 * tasks
    rows = [
        (f"buyer {i // 2}", time_at(), "bulk", 1, money(2)) for i in range(row_count)
    ]
    sales_df = monthly_sales(
        create_df(spark, rows, LINES_SCHEMA),
        create_df(spark, [product(1)], schemas.PRODUCTS_SCHEMA),
    )
    assert [count for _, count in find_exchanges(sales_df, "user_name")] == [tasks]
    month = time_at().date().replace(day=1)
    assert_same_rows(
        sales_df,
        [(month, 1, "Tools", 0, row_count, row_count // 2, money(2 * row_count))],
    )
