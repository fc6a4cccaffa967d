"""Column expressions for exact price sums and ledger order amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, col, lit, when

from tillworks.schemas import TOTAL_TYPE


def money_sum(amount: Column | str, result_type: str = TOTAL_TYPE) -> Column:
    """Sum `amount`, treating nulls as 0 and returning 0 rather than null for empty input."""
    return coalesce(F.sum(amount), lit(0)).cast(result_type)


def is_bulk() -> Column:
    """Check whether a ledger order embeds a product list.

    Reading one nested field lets the Parquet scan prune the others, which make up most of a ledger.
    """
    return col("products.price").isNotNull()


def item_count() -> Column:
    """Return the length of an order's product list, or null if it has no list."""
    return array_size("products.price").cast("bigint")


def items_total() -> Column:
    """Sum an order's product prices, treating null prices as 0; return null if it has no list."""
    zero = lit(0).cast(TOTAL_TYPE)
    return aggregate(
        "products.price",
        zero,
        lambda total, price: (total + coalesce(price, zero)).cast(TOTAL_TYPE),
    )


def order_shape() -> Column:
    """Classify an order as 'bulk' or 'single'."""
    return when(is_bulk(), "bulk").otherwise("single")


def order_amount() -> Column:
    """Return the amount charged: the stored total for a bulk order, otherwise the price."""
    return when(is_bulk(), col("total_price")).otherwise(col("price"))
