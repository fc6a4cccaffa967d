"""Read gateway console output from text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tillworks.sources.folders import relative_file_path
from tillworks.sources.tables import materialize


def read_console_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read every line of the files under `log_dir` as log_file, line_text and position columns.

    Large files are read in splits by multiple tasks. `split_start` orders the splits of a file,
    and `mark` increments by one per line within a split. The result is materialized so that all
    downstream steps see the same splits.
    """
    lines = spark.read.text(log_dir, recursiveFileLookup=True).select(
        relative_file_path(spark, log_dir).alias("log_file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("mark"),
        col("value").alias("line_text"),
    )
    return materialize(lines, "console-lines")
