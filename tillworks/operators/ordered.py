"""Skew-resistant window operations that never send all rows of a key to one task.

Each row needs a *position* in the sort order, either assigned by `with_position` or already
present, such as a log line number. Windows are then partitioned by blocks of consecutive positions,
so partition size is bounded even if all of a key's rows share the same timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    when,
)

from tillworks.functions.columns import as_column
from tillworks.operators.sizing import estimate_bytes
from tillworks.operators.skew import join_lookup
from tillworks.sources.tables import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_POSITION_BITS = 33
_MOST_ROWS_PER_BLOCK = 1_000_000


def with_position(
    df: DataFrame, *order: Column | str, name: str = "position"
) -> DataFrame:
    """Add a 1-based global row number, sorted by `order`, which must be unique.

    The rows are range-partitioned and materialized so that partition boundaries cannot change
    between reads. Only the row count of each partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_mark", monotonically_increasing_id()), name
    )
    partition_id = shiftright("_mark", _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(row_counts, default=0))
    offsets = accumulate((row_counts.get(i, 0) for i in partition_ids), initial=1)
    partition_offset = expr(f"array({', '.join(f'{n}L' for n in offsets)})")[
        partition_id
    ]
    position = partition_offset + col("_mark") % 2**_POSITION_BITS
    return sorted_df.withColumn(name, position).drop("_mark")


def _block_size(df: DataFrame) -> int:
    """Return rows per block, using the square root of the table size to balance size and count."""
    return min(1 + math.isqrt(estimate_bytes(df)), _MOST_ROWS_PER_BLOCK)


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    **lags: int,
) -> DataFrame:
    """Add `position` and, for each `name=n`, a column with `value` lagged by n rows per key.

    A negative n acts as a lead. `order` must be unique within a key. Rows near a block boundary
    are replicated to the adjacent block so that lags can cross it.
    """
    numbered = with_position(df, *keys, *order)
    block_size = _block_size(numbered)

    def get_block_id(offset: int) -> Column:
        return floor((col("position") + offset) / block_size)

    blocks = sequence(
        get_block_id(min(0, *lags.values())), get_block_id(max(0, *lags.values()))
    )
    window = Window.partitionBy("_block", *keys).orderBy("position")
    return (
        numbered.withColumn("_block", explode(blocks))
        .withColumns(
            {name: F.lag(value, lag).over(window) for name, lag in lags.items()}
        )
        .filter(col("_block") == get_block_id(0))
        .drop("_block")
    )


def _scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    aggs: dict[str, Callable[[str], Column]],
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    # A block's prefix aggregate row has a null position, so it sorts first.
    block_window = Window.partitionBy("_block", *keys).orderBy("_position")
    preceding_rows = block_window.rowsBetween(*preceding_frame)

    pos_col = as_column(position)
    blocks = df.withColumns(
        {"_position": pos_col, "_block": floor(pos_col / _block_size(df))}
    )
    prefix_aggregates = (
        blocks.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(preceding_blocks) for name, agg_fn in aggs.items()}
        )
        .dropna(how="all", subset=list(aggs))
    )
    return (
        blocks.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(preceding_rows) for name, agg_fn in aggs.items()}
        )
        .withColumn(
            "_is_copy",
            F.lag("_position").over(block_window).eqNullSafe(col("_position")),
        )
        .filter(col("_position").isNotNull())
        .drop("_position", "_block")
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    **aggs: Callable[[str], Column],
) -> DataFrame:
    """For each `column=aggregate`, replace the column with its aggregate over the key's prior rows.

    The aggregate must be able to merge its own partial results: `F.sum` for running totals, or
    `F.max` of a struct whose first field is the position to forward-fill the latest value. Each
    block is seeded with the aggregate of all preceding blocks, so the per-key window sees only one
    row per block. `df` is read twice, so materialize it first if it is expensive to compute.
    """
    return _scan_blocks(df, keys, position, aggs).drop("_is_copy")


def forward_fill(
    df: DataFrame, keys: Sequence[str], position: str, *columns: str
) -> DataFrame:
    """Like `aggregate_preceding` with `F.max`, but also deduplicate rows in the same shuffle."""
    filled = _scan_blocks(df, keys, position, dict.fromkeys(columns, F.max))
    return filled.filter("NOT _is_copy").drop("_is_copy")


def compute_min_active_value(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum active `value` per key at each `ts` where a period starts or ends.

    A period is the half-open interval [`since`, `until`). The boundary timestamps it covers are
    split into aligned blocks of size 1, 2, 4, ... as in a segment tree, and each timestamp looks up
    only its enclosing block at each level. This avoids a range join of timestamps to periods.
    """
    periods = materialize(
        periods.withColumn("_period", monotonically_increasing_id()), "periods"
    )
    bounds = periods.selectExpr(
        *keys, "_period", "value", "explode(array(since, until)) AS ts"
    )
    timeline = with_position(bounds.select(*keys, "ts").distinct(), *keys, "ts")
    spans = materialize(
        join_lookup(bounds, timeline, [*keys, "ts"], "inner")
        .groupBy("_period", "value")
        .agg(F.min("position").alias("first"), F.max("position").alias("end")),
        "period-spans",
    )
    max_span = spans.agg(F.max(col("end") - col("first"))).first()[0] or 1
    levels = explode(lit(list(range(max_span.bit_length()))))
    start = expr("shiftright(first - 1, level) + 1")
    end = expr("shiftright(end, level)")
    boundary_blocks = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    block_minimums = (
        spans.withColumn("level", levels)
        .filter(start < end)
        .withColumn("block", explode(array_compact(boundary_blocks)))
        .groupBy("level", "block")
        .agg(F.min("value").alias("value"))
    )
    probes = timeline.withColumn("level", levels).selectExpr(
        "*", "shiftright(position, level) block"
    )
    candidates = join_lookup(probes, block_minimums, ["level", "block"])
    return candidates.groupBy(*keys, "ts").agg(F.min("value").alias("value"))


def join_as_of(
    requests: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    **aggs: Callable[[str], Column],
) -> DataFrame:
    """Join each request to the aggregates of its key's history, up to and including its `ts`.

    `requests` must have one row per request_id, and `history` one per key and ts. Both are unioned
    into one timeline for `aggregate_preceding`, which avoids a range join to all prior history.
    """
    events = requests.unionByName(history, allowMissingColumns=True)
    # History rows have a null request_id, so they sort before requests with the same timestamp.
    timeline = with_position(events, *keys, "ts", "request_id")
    return aggregate_preceding(timeline, keys, "position", **aggs).filter(
        col("request_id").isNotNull()
    )
