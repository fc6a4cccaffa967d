"""Store `file_name` and `file_text` rows as named files, which Spark's writers do not support.

Names that could allow path traversal, be rejected by a file system, or be skipped by Spark's file
listing are replaced with their SHA-256 hash. The `_manifest` table records every original name.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    raise_error,
    sha2,
    when,
)

from tillworks.sources.folders import qualify_path
from tillworks.sources.ledger_json import read_ledger_files

_PATH_SEGMENT_PATTERN = r"[A-Za-z0-9][\w.-]{0,99}"
_SAFE_NAME_PATTERN = rf"^(?!renamed/)(?:{_PATH_SEGMENT_PATTERN}(?<!\.json)/){{0,8}}{_PATH_SEGMENT_PATTERN}\.json\z"


def _safe_file_name() -> Column:
    name = col("file_name")
    hashed_name = format_string("renamed/%s.json", sha2(name, 256))
    return when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(hashed_name)


def write_named_files(files: DataFrame, path: str) -> None:
    """Write one file per row to a new directory, from the executors.

    All columns except `file_text` are stored in the manifest.
    """
    uri = quote(qualify_path(files.sparkSession, path), safe="/:@")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            file_paths = [f"{root}/{name}" for name in batch["stored_name"].to_pylist()]
            for parent in set(map(posixpath.dirname, file_paths)):
                fs.create_dir(parent)
            for file_path, text in zip(file_paths, batch["file_text"]):
                with fs.open_output_stream(file_path) as sink:
                    sink.write(text.as_buffer())
            yield batch.drop_columns("file_text")

    rows = files.withColumns(
        {"stored_name": _safe_file_name(), "bytes": octet_length("file_text")}
    )
    rows.mapInArrow(write, rows.drop("file_text").schema).write.parquet(
        f"{path}/_manifest/names"
    )


def read_named_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back the rows stored by `write_named_files`, failing on missing or truncated files."""
    files = read_ledger_files(spark, path).withColumnRenamed("file_name", "stored_name")
    manifest = files.sparkSession.read.parquet(f"{path}/_manifest/names")
    text = coalesce("file_text", lit(""))
    error_message = format_string("the file %s is not as it was written", "stored_name")
    size_matches = octet_length(text) == col("bytes")
    return (
        files.join(manifest, "stored_name", "right")
        .withColumn(
            "file_text", when(size_matches, text).otherwise(raise_error(error_message))
        )
        .drop("stored_name", "bytes")
    )
