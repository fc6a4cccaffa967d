"""Exact distinct id counts using bitmaps that are partially aggregated before the shuffle.

`count_distinct` shuffles one row per id. Here 64 consecutive ids share one bitmap row: add
`id_range` to the grouping keys, aggregate with `distinct_ids`, then sum the counts. Ids that roughly
follow arrival order greatly reduce the shuffle size, and sparse ids cost no more than before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, shiftright

_RANGE_BITS = 6


def id_range(id_column: str) -> Column:
    """Return the index of the 64-id bucket containing the id, aliased as `id_range`."""
    return shiftright(id_column, _RANGE_BITS).alias("id_range")


def distinct_ids(id_column: str) -> Column:
    """Count the distinct ids in a group, which must lie within a single `id_range`."""
    bit_position = col(id_column).bitwiseAND(2**_RANGE_BITS - 1).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    return bit_count(bit_or(bit_mask)).cast("bigint")
