"""Read Parquet tables with an explicit schema, publish them atomically, or append to them.

A published table is a directory of numbered versions, and readers use the latest. Reruns therefore
create no duplicates, and a failed run leaves the previous version readable.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.sources.folders import (
    exists,
    list_matching_names,
    new_scratch_path,
    staged_folder,
)

FILE_STREAM_OPTIONS = {
    # Split a backlog into micro-batches to limit reprocessing after a failure.
    "maxBytesPerTrigger": 64 * 2**30,
    # Copied files may keep an old modification time, which would make Spark skip them.
    "maxFileAge": "36500d",
}

_APPEND_OPTIONS = {
    "maxRecordsPerFile": 0,
    # Bulk orders repeat catalog strings, which are stored only once if they fit in the dictionary.
    "parquet.dictionary.page.size": 16 * 2**20,
}
_VERSION_DIGITS = 8
_BATCH_NAME_PATTERN = "[A-Za-z0-9._-]+"

_log = logging.getLogger(__name__)


def get_latest_version(spark: SparkSession, path: str) -> int:
    """Return the latest version number published at `path`, or 0 if there is none."""
    version_names = list_matching_names(spark, f"{path}/v{'[0-9]' * _VERSION_DIGITS}")
    return int(version_names[-1][1:]) if version_names else 0


def _format_version_name(version: int) -> str:
    return f"v{version:0{_VERSION_DIGITS}d}"


def get_version_path(path: str, version: int) -> str:
    """Return the path of a version. Version 0 is `path` itself, as for a plain Parquet table."""
    return f"{path}/{_format_version_name(version)}" if version else path


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's current version."""
    return get_version_path(path, get_latest_version(spark, path))


def stage_next_version(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Yield a staging path that becomes the next version of `path` if the block succeeds."""
    return staged_folder(
        spark, path, _format_version_name(get_latest_version(spark, path) + 1)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).limit(0).select(null_struct).select("row.*")


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read plain Parquet, a versioned table, or a table with appended batches."""
    version_path = get_current_version_path(spark, path)
    # Partition discovery works at any depth, but other subdirectories need recursiveFileLookup.
    reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
    return reader.parquet(
        version_path, recursiveFileLookup=exists(spark, f"{version_path}/batch-*")
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    source = get_current_version_path(spark, path)
    # The file source accepts a directory or a glob pattern, but not a plain file path.
    pattern = f"{source[:-1]}[t]" if source.endswith(".parquet") else source
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(
        pattern, recursiveFileLookup=not exists(spark, f"{source}/*=*")
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named shop table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named shop table from `data_dir`."""
    return read_table(
        spark, get_table_path(data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def _build_parquet_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Build a Parquet writer, first rebalancing on the partition columns if there are any.

    Rebalancing splits a skewed partition across tasks, and keeps each task from writing a small
    file to every partition for which it has a late-arriving row.
    """
    if not partition_by:
        return rows.write.format("parquet")
    return (
        rows.hint("rebalance", *partition_by)
        .write.format("parquet")
        .partitionBy(*partition_by)
    )


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `rows` as a new version of the table at `path` and read it back."""
    with stage_next_version(rows.sparkSession, path) as staging_path:
        _build_parquet_writer(rows, partition_by).save(staging_path)
    return read_table(rows.sparkSession, path, rows.schema).select(*rows.columns)


@contextmanager
def publishing(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Stage `rows`, yield the staged data, and publish it only if the block succeeds."""
    with stage_next_version(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            f"{staging_path}/part-*"
        )


def commit_batch(
    spark: SparkSession,
    path: str,
    batch_name: str,
    write: Callable[[str], None],
    divided: bool = False,
) -> None:
    """Atomically add the output of `write` to a table, unless the batch is already committed.

    Set `divided` if the batch is partitioned; the directory name records this for readers.
    """
    if not re.fullmatch(_BATCH_NAME_PATTERN, batch_name):
        raise ValueError(
            f"a batch name must match {_BATCH_NAME_PATTERN}: {batch_name!r}"
        )
    version_path = get_current_version_path(spark, path)
    name = f"divided-batch-{batch_name}" if divided else f"batch-{batch_name}"
    if exists(spark, f"{version_path}/{name}"):
        _log.info(
            "%s already has the batch %s; nothing added", version_path, batch_name
        )
        return
    with staged_folder(spark, version_path, name) as staging_path:
        write(staging_path)


def append(
    rows: DataFrame,
    path: str,
    batch_name: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Append rows to a table, creating it if missing. Each task writes one file per directory.

    With a `batch_name`, the append is atomic and idempotent.
    """
    writer = _build_parquet_writer(rows, partition_by).options(**_APPEND_OPTIONS)
    if batch_name is None:
        writer.save(get_current_version_path(rows.sparkSession, path), mode="append")
        _log.info("appended to %s", path)
    else:
        commit_batch(
            rows.sparkSession, path, batch_name, writer.save, divided=bool(partition_by)
        )


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared checkpoint directory and reading them back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    It is read in the `reader` session if given, otherwise in the session of `rows`. `compression`
    defaults to the session's codec.
    """
    scratch_path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(scratch_path, compression=compression)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
