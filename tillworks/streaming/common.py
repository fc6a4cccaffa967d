"""Helpers for starting streaming queries and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.sources.tables import append


def _build_stream_writer(
    rows: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_append_stream(
    rows: DataFrame, output_path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query that appends to a Parquet directory, which must have no other writers."""
    return (
        _build_stream_writer(rows, checkpoint, every)
        .format("parquet")
        .start(output_path)
    )


def start_foreach_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch. A failure may replay a batch."""
    return _build_stream_writer(rows, checkpoint, every).foreachBatch(handler).start()


def get_stream_id(spark: SparkSession) -> str:
    """Return the query ID of the current micro-batch. The ID is tied to the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "unnamed"


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to a table that other jobs may also write to."""
    append(rows, path, f"{get_stream_id(rows.sparkSession)}-{batch_id}")
