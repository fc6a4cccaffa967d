"""Read and write the gateway access log: one '[<time>] <method> <url>' line per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    split,
    substr,
    substring_index,
    when,
)

from tillworks.functions.columns import evaluate_once
from tillworks.functions.times import TIME_PATTERN, format_time
from tillworks.functions.urls import url_path
from tillworks.sources.tables import (
    commit_batch,
    get_current_version_path,
    stage_next_version,
)

_REQUEST_LINE_PATTERN = rf"(?s)^\[{TIME_PATTERN}\] [A-Z]++ ."


def parse_request_time(line: Column) -> Column:
    """Parse the timestamp of a request line; return null for other lines and invalid dates."""
    timestamp_str = substr(substring_index(line, "]", 1), lit(2))
    return when(
        line.rlike(_REQUEST_LINE_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def _extract_field(line: Column, index: int) -> Column:
    """Extract the date, time, method or URL field by index. Only the URL may contain spaces."""
    return get(split(line, " ", 4), index)


def parse_request_method(line: Column) -> Column:
    """Extract the HTTP method from a line that `parse_request_time` accepts."""
    return _extract_field(line, 2)


def parse_request_url(line: Column) -> Column:
    """Extract the URL from a line that `parse_request_time` accepts."""
    return _extract_field(line, 3)


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into ts, http_method, url and path, dropping non-request lines."""
    line = col("line_text")
    return (
        lines.filter(line.startswith("["))
        .withColumn("ts", evaluate_once(parse_request_time(line)))
        .filter(col("ts").isNotNull())
        .withColumns(
            {"http_method": parse_request_method(line), "url": parse_request_url(line)}
        )
        .withColumn("path", url_path())
        .drop("line_text")
    )


def write_access_log(
    requests: DataFrame, path: str, batch_name: str | None = None
) -> None:
    """Write `requests` as a new version of the text log, or append them if `batch_name` is set.

    Client addresses and headers are never written.
    """
    line = concat(
        lit("["), format_time("ts"), lit("] "), col("http_method"), lit(" "), col("url")
    )
    write_text = requests.select(line).write.text
    if batch_name is None:
        with stage_next_version(requests.sparkSession, path) as staging_dir:
            write_text(staging_dir)
    else:
        commit_batch(requests.sparkSession, path, batch_name, write_text)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text log into a `line_text` column."""
    return spark.read.text(
        get_current_version_path(spark, path), recursiveFileLookup=True
    ).toDF("line_text")


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the requests in a text log as ts, http_method, url and path columns."""
    return parse_request_lines(read_log_lines(spark, path))
