"""Parse and analyze gateway console logs, where a line's meaning depends on the preceding lines.

Status lines and tracebacks have no timestamp and inherit it from the closest preceding request
line. Files are processed in blocks of lines, so one large file parallelizes like many small ones.
Each report parses the text once and materializes only the lines and fields that it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    nullif,
    nvl2,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    try_url_decode,
    when,
    zeroifnull,
)

from tillworks.functions.columns import evaluate_once
from tillworks.functions.times import hour_start
from tillworks.functions.urls import ORDER_PATHS, url_path
from tillworks.operators.gateway import UNAUTHORIZED
from tillworks.operators.ordered import forward_fill, aggregate_preceding
from tillworks.operators.skew import join_lookup, materialize_summary
from tillworks.sources.access_log import (
    parse_request_lines,
    parse_request_method,
    parse_request_time,
    parse_request_url,
)
from tillworks.sources.tables import materialize

# Patterns for web server and interpreter output interleaved with the gateway's request lines.
_STATUS_LINE_PATTERN = r'^INFO: +[^ ]+ - "([^ ]+ [^ ]+ HTTP/[^ ]+" [0-9]{3})(?: |\z)'
_TRACEBACK_HEADER = "Traceback (most recent call last):"
_TRACEBACK_FRAME_PREFIX = "  File "
_ERROR_TYPE_PATTERN = r"^([A-Z0-9_.]*+[a-z][\w.]*+)(?::|\z)"

_SERVER_ERROR = 500
_SERVICE_UNAVAILABLE = 503


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert `read_console_lines` output to log_file, line_no (1-based per file) and line_text.

    To avoid sorting the lines, each line number is computed as its position within its split plus
    the line count of the preceding splits.
    """
    split_keys = ["log_file", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("log_file").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("mark").alias("last_mark"))
        .select(*split_keys, (cumulative_lines - col("last_mark")).alias("offset"))
    )
    return join_lookup(
        lines, materialize_summary(offsets, "split-offsets"), split_keys, "inner"
    ).select("log_file", (col("mark") + col("offset")).alias("line_no"), "line_text")


def request_lines(log: DataFrame) -> DataFrame:
    """Parse and deduplicate request lines, returning one row per log_file and line_no."""
    return parse_request_lines(log).distinct()


def _parse_status_line(line: Column) -> Column:
    """Split a status line into method, target, protocol and status; other lines yield `[""]`."""
    return split(regexp_extract(line, _STATUS_LINE_PATTERN, 1), " ")


def extract_timestamped_responses(log: DataFrame) -> DataFrame:
    """Extract the status lines that follow a request line, using that request's timestamp.

    The output columns are log_file, line_no, ts, status and is_order_call.
    """
    line = col("line_text")
    is_request = col("ts").isNotNull()
    method, target, status = (get("response", index) for index in (0, 1, 3))
    is_order_call = (method == "POST") & substring_index(target, "?", 1).isin(
        *ORDER_PATHS
    )
    lines = (
        log.withColumn("response", evaluate_once(_parse_status_line(line)))
        .withColumn("ts", evaluate_once(parse_request_time(line)))
        .filter(is_request | status.isNotNull())
        .select(
            "log_file",
            "line_no",
            when(is_request, struct("line_no", "ts")).alias("request"),
            status.cast("int").alias("status"),
            is_order_call.alias("is_order_call"),
        )
    )
    return (
        forward_fill(
            materialize(lines, "log-lines"), ["log_file"], "line_no", "request"
        )
        .filter(col("status").isNotNull() & col("request").isNotNull())
        .select("log_file", "line_no", "request.ts", "status", "is_order_call")
    )


def hourly_statuses(log: DataFrame) -> DataFrame:
    """Count responses by hour and status, with each status's share of the hourly total."""
    hourly_total = F.sum("response_count").over(Window.partitionBy("hour_start"))
    return (
        extract_timestamped_responses(log)
        .groupBy(hour_start("ts").alias("hour_start"), "status")
        .agg(count("*").alias("response_count"))
        .withColumn("share", col("response_count") / hourly_total)
    )


def order_outages(log: DataFrame) -> DataFrame:
    """Find runs of consecutive server errors on order calls, with the recovery time of each run.

    Unauthorized calls are excluded because they never reached the order service. Failures are
    grouped into runs by the next successful call.
    """
    is_server_error = col("status") >= _SERVER_ERROR
    calls = materialize(
        extract_timestamped_responses(log)
        .filter(col("is_order_call") & (col("status") != UNAUTHORIZED))
        .withColumn("recovery", when(~is_server_error, struct("line_no", "ts"))),
        "order-responses",
    )
    return (
        aggregate_preceding(calls, ["log_file"], -col("line_no"), recovery=F.min)
        .filter(is_server_error)
        .groupBy("log_file", "recovery")
        .agg(
            F.min("line_no").alias("first_line_no"),
            min_by("ts", "line_no").alias("started_at"),
            max_by("ts", "line_no").alias("last_failed_at"),
            count("*").alias("failure_count"),
            count_if(col("status") == _SERVICE_UNAVAILABLE).alias("unreachable_count"),
        )
        .withColumn("recovered_at", col("recovery.ts"))
        .drop("recovery")
    )


def error_traces(log: DataFrame) -> DataFrame:
    """Return one row per traceback with its error type, frame count and preceding request."""
    line = col("line_text")
    is_trace_start = (line == _TRACEBACK_HEADER).alias("opens_trace")
    request = struct("line_no", "ts", url_path(parse_request_url(line)).alias("path"))
    lines = log.withColumn("ts", parse_request_time(line)).select(
        "log_file",
        "line_no",
        is_trace_start,
        line.startswith(_TRACEBACK_FRAME_PREFIX).alias("is_frame"),
        regexp_extract(line, _ERROR_TYPE_PATTERN, 1).alias("error_type"),
        when(col("ts").isNotNull(), request).alias("request"),
        when(~line.startswith(" "), struct("line_no", is_trace_start)).alias("heading"),
    )
    lines = materialize(
        lines.filter(col("heading").isNotNull() | col("is_frame")), "log-lines"
    )
    # Frames and the final exception line belong to a traceback when the closest preceding
    # unindented line is its header.
    filled_lines = forward_fill(lines, ["log_file"], "line_no", "request", "heading")
    start_line_no = when(col("opens_trace"), col("line_no")).otherwise(
        col("heading.line_no")
    )
    return (
        filled_lines.filter(col("opens_trace") | col("heading.opens_trace"))
        .groupBy("log_file", start_line_no.alias("line_no"), "request")
        .agg(
            nullif(F.max("error_type"), lit("")).alias("error_type"),
            count_if("is_frame").alias("frame_count"),
        )
        .select(
            "log_file",
            "line_no",
            "error_type",
            "frame_count",
            "request.ts",
            "request.path",
        )
    )


def unanswered_requests(log: DataFrame) -> DataFrame:
    """Find requests with no matching status line, whose clients may not have received a response.

    Calls can overlap, so each status line is matched to the most recent open request with the same
    file, method and path (LIFO). `crashed` indicates whether a traceback started before the next
    request line.
    """
    line = col("line_text")
    is_request = col("ts").isNotNull()
    # Paths are URL-encoded in status lines but not in request lines.
    target = substring_index(get("response", 1), "?", 1)
    decoded_path = coalesce(
        try_url_decode(replace(target, lit("+"), lit("%2B"))), target
    )
    lines = (
        log.withColumn("response", evaluate_once(_parse_status_line(line)))
        .withColumn("ts", evaluate_once(parse_request_time(line)))
        .filter(is_request | target.isNotNull() | (line == _TRACEBACK_HEADER))
        .select(
            "log_file",
            "line_no",
            "ts",
            nvl2("ts", parse_request_method(line), get("response", 0)).alias("method"),
            nvl2("ts", url_path(parse_request_url(line)), decoded_path).alias("path"),
        )
    )
    lines = materialize(lines.distinct(), "log-lines")

    call_keys = ["log_file", "method", "path"]
    delta = when(is_request, 1).otherwise(-1).cast("bigint")
    call_events = lines.filter(col("path").isNotNull()).withColumn("open", delta)
    open_counts = aggregate_preceding(
        call_events, call_keys, "line_no", open=F.sum
    ).withColumn("open", zeroifnull("open") + delta)
    open_counts = materialize(open_counts, "open-calls").withColumn(
        "fewest_later", col("open")
    )
    # A request is unanswered if the open call count never drops below its value at that request.
    unanswered = aggregate_preceding(
        open_counts, call_keys, -col("line_no"), fewest_later=F.min
    ).filter(is_request & (coalesce("fewest_later", "open") >= col("open")))

    requests_and_traces = lines.filter(is_request | col("path").isNull()).withColumn(
        "request_no", when(is_request, col("line_no"))
    )
    crashes = (
        aggregate_preceding(
            requests_and_traces, ["log_file"], "line_no", request_no=F.max
        )
        .filter(~is_request)
        .selectExpr("log_file", "request_no AS line_no", "true AS crashed")
        .distinct()
    )
    return unanswered.join(crashes, ["log_file", "line_no"], "left").select(
        "log_file", "line_no", "ts", "path", col("crashed").isNotNull().alias("crashed")
    )
