"""Helpers for choosing join strategies and partition counts based on data size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

TASK_ROWS_SETTING = "spark.tillworks.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Spark targets one file split per core, but by default no smaller than this.
_SMALLEST_SPLIT_BYTES = 4 * 2**20
# Minimum output size that justifies a separate task and file.
_SMALLEST_OUTPUT_BYTES = 16 * 2**20
# Assumed on-disk row size. It is deliberately low, to err towards more tasks.
_STORED_ROW_BYTES = 4


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes after column pruning, ignoring filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `table` is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Parquet stores repeated lists in next to no space, so lists are decoded and measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = estimate_bytes(df)
    array_cols = [name for name, dtype in df.dtypes if "array<" in dtype]
    if size_bytes <= threshold and array_cols:
        size_bytes += (
            df.agg(F.sum(octet_length(to_json(struct(*array_cols))))).first()[0] or 0
        )
    return size_bytes <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Given a row count, return a partition count that caps rows per task and uses every core.

    Spark sizes partitions by compressed bytes, which are a poor indicator of in-memory size.
    """
    max_rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, -(-rows // max_rows_per_task))


def _leaves_cores_idle(rows: DataFrame) -> bool:
    return (
        not rows.isStreaming
        and estimate_bytes(rows)
        <= _get_default_parallelism(rows) * _SMALLEST_SPLIT_BYTES
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    return (
        rows.repartition(_get_default_parallelism(rows))
        if _leaves_cores_idle(rows)
        else rows
    )


def spread(rows: DataFrame, output_row_bytes: int | None = None) -> DataFrame:
    """Repartition rows evenly before a step that multiplies their size.

    Spark sizes tasks by their input, which would give each far too much output. If the expanded row
    size `output_row_bytes` is given, the partition count is capped so that a small micro-batch does
    not write one file per core.
    """
    num_partitions = max(
        _get_default_parallelism(rows),
        0 if _leaves_cores_idle(rows) else get_shuffle_partitions(rows.sparkSession),
    )
    if output_row_bytes is not None and not rows.isStreaming:
        output_bytes = estimate_bytes(rows) // _STORED_ROW_BYTES * output_row_bytes
        num_partitions = min(num_partitions, 1 + output_bytes // _SMALLEST_OUTPUT_BYTES)
    return rows.repartition(num_partitions)
