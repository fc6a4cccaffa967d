"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive `expr` once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, but Catalyst stops at a
    generator. Like any generator, the result must be a top-level expression in its `select`.
    """
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), body)[0]
