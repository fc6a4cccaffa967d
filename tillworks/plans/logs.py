"""Queries that write the gateway's access log and parse its console output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import console_log
from tillworks.sources.access_log import read_log_lines, write_access_log
from tillworks.sources.folders import new_scratch_path
from tillworks.sources.tables import load


def access_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all requests, including rejected ones, to a text access log and read it back."""
    log_path = new_scratch_path(spark, "access-log")
    write_access_log(load(spark, data_dir, "gateway_requests"), log_path)
    return read_log_lines(spark, log_path)


def access_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request lines in the console output."""
    return console_log.request_lines(load(spark, data_dir, "gateway_log"))


def response_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by hour and status code.

    Status lines have no timestamp, so each uses that of the preceding request line.
    """
    return console_log.hourly_statuses(load(spark, data_dir, "gateway_log"))


def order_service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a gateway returned only server errors for order requests."""
    return console_log.order_outages(load(spark, data_dir, "gateway_log"))


def gateway_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse multi-line tracebacks and match each to the preceding request."""
    return console_log.error_traces(load(spark, data_dir, "gateway_log"))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged requests with no status line and flag those explained by a crash."""
    return console_log.unanswered_requests(load(spark, data_dir, "gateway_log"))
