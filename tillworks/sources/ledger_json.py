"""Read and write the ledger as the order service's JSON array files or as JSON Lines."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    json_object_keys,
    nvl2,
    overlay,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillworks import schemas
from tillworks.functions.times import parse_time, format_time
from tillworks.session import derive_session
from tillworks.sources.folders import exists, relative_file_path
from tillworks.sources.tables import (
    FILE_STREAM_OPTIONS,
    get_current_version_path,
    create_empty_df,
    materialize,
    stage_next_version,
    read_table,
)

# By default a task reads at most 32 files, however small, which leads to tiny output files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 64 * 2**10}
_FILE_LISTING_OPTIONS = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_JSON_RECORD_SCHEMA = (
    f"request_id bigint, user string, product string, price {schemas.PRICE_TYPE}, "
    f"products {schemas.PRODUCT_LIST_TYPE}, total_price {schemas.TOTAL_TYPE}, timestamp string"
)


def _select_file_name_and_text(files: DataFrame, path: str) -> DataFrame:
    return files.select(
        relative_file_path(files.sparkSession, path).alias("file_name"),
        col("content").cast("string").alias("file_text"),
    )


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file under `path` as one row of `file_name` and `file_text`.

    All service instances use the same base name, so `file_name` includes subdirectories. A
    missing directory, or a file deleted before it is read, is skipped without an error.
    """
    if not exists(spark, path):
        return create_empty_df(spark, schemas.LEDGER_FILES_SCHEMA)
    reader = derive_session(spark, _SMALL_FILE_SETTINGS).read.options(
        **_FILE_LISTING_OPTIONS
    )
    return _select_file_name_and_text(reader.load(path, "binaryFile"), path)


def stream_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of `read_ledger_files`. Each file must be complete when it appears."""
    reader = derive_session(spark, _SMALL_FILE_SETTINGS).readStream.options(
        **_FILE_LISTING_OPTIONS
    )
    files = reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **FILE_STREAM_OPTIONS)
    return _select_file_name_and_text(files, path)


def exclude_ingested_files(files: DataFrame, *table_paths: str) -> DataFrame:
    """Drop files, batch or streaming, whose `file_name` is in any of the tables at call time."""
    spark = files.sparkSession
    for path in table_paths:
        if exists(spark, path):
            ingested = (
                read_table(spark, path, "file_name string")
                .select("file_name")
                .distinct()
            )
            files = files.join(
                materialize(ingested, "known-files"), "file_name", "anti"
            )
    return files


def _to_service_records(ledger: DataFrame) -> DataFrame:
    """Convert orders to the order service's field names and timestamp format."""
    return ledger.select(
        "request_id",
        col("user_name").alias("user"),
        "product",
        "price",
        "products",
        "total_price",
        format_time("ordered_at").alias("timestamp"),
    )


def write_ledger_files(ledger: DataFrame, path: str) -> None:
    """Publish orders as JSON array files that the order service can load.

    Each file holds one Arrow batch, so Spark's Arrow batch limits cap its row count and size.
    Request IDs (unknown to the service) and non-finite ratings (invalid in JSON) are omitted. To
    match the service, the `user` key is written even when its value is null.
    """

    def nullify_non_finite(item: Column) -> Column:
        rating = item["rating"]
        return item.withField("rating", when(F.abs(rating) < float("inf"), rating))

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = ",\n".join(batch[0].to_pylist())
            yield pa.record_batch({"file_text": [f"[\n{entries}\n]"]})

    records = _to_service_records(
        ledger.withColumn("products", transform("products", nullify_non_finite))
    )
    entry = to_json(struct(*records.drop("request_id").columns), _IGNORE_NULLS_OPTIONS)
    null_user_prefix = when(entry == "{}", '{"user":null').otherwise('{"user":null,')
    json_entries = records.select(
        nvl2("user", entry, overlay(entry, null_user_prefix, 1, 1))
    )
    with stage_next_version(ledger.sparkSession, path) as staging_path:
        files = json_entries.toDF("entry").mapInArrow(
            to_json_arrays, "file_text string"
        )
        files.write.option("maxRecordsPerFile", 1).text(staging_path)


def write_json_records(ledger: DataFrame, path: str, replace: bool) -> None:
    """Export orders as JSON Lines with the order service's field names, omitting null values.

    With `replace`, the records are published as a new version of `path`; otherwise they are
    appended to the current version.
    """
    writer = _to_service_records(ledger).write.options(**_IGNORE_NULLS_OPTIONS)
    if replace:
        with stage_next_version(ledger.sparkSession, path) as staging_path:
            writer.json(staging_path)
    else:
        writer.json(get_current_version_path(ledger.sparkSession, path), mode="append")


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export as a ledger, adding `timestamp_text` and sorted `record_keys`."""
    records = spark.read.text(get_current_version_path(spark, path)).select(
        from_json("value", _JSON_RECORD_SCHEMA).alias("record"),
        array_join(sort_array(json_object_keys("value")), ",").alias("record_keys"),
    )
    return (
        records.select("record.*", "record_keys")
        .withColumnsRenamed({"user": "user_name", "timestamp": "timestamp_text"})
        .withColumn("ordered_at", parse_time(col("timestamp_text")))
        .select(*schemas.LEDGER_COLUMNS, "timestamp_text", "record_keys")
    )
