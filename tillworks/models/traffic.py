"""Gateway traffic models: week-ahead load forecasting and client anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    median,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.functions.counting import distinct_ids, id_range
from tillworks.functions.times import (
    HOUR,
    MINUTE,
    day_of,
    from_epoch_seconds,
    time_slot,
)
from tillworks.operators.gateway import authorize, is_refused, resolve_routes
from tillworks.operators.sessions import filter_known_clients
from tillworks.sources.tables import materialize

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
# Standard deviation floor. Keeps the pace score finite and moderate when nearly all clients have
# the same peak request rate.
_MIN_PACE_SPREAD = 0.25


def _count_hourly_requests(requests: DataFrame) -> DataFrame:
    """Count distinct requests per epoch `hour`, omitting hours with no traffic."""
    return materialize(
        requests.groupBy(time_slot("ts", HOUR).alias("hour"), id_range("request_id"))
        .agg(distinct_ids("request_id").alias("calls"))
        .groupBy("hour")
        .agg(F.sum("calls").alias("request_count")),
        "hourly-load",
    )


def _build_hourly_calendar(hourly_counts: DataFrame) -> DataFrame:
    """Generate every `hour` of each week with traffic, with `weeks_ago` relative to the last day.

    Empty weeks are skipped, so a single outlier date does not add years of zero counts.
    """
    day = floor(col("hour") / _HOURS_PER_DAY)
    day_range = hourly_counts.agg(
        struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    weeks = (
        hourly_counts.withColumn("span", day_range)
        .select(
            "span", floor((col("span.last") - day) / _DAYS_PER_WEEK).alias("weeks_ago")
        )
        .distinct()
    )
    week_end = (
        col("span.last") + 1 - col("weeks_ago") * _DAYS_PER_WEEK
    ) * _HOURS_PER_DAY
    hours = sequence(week_end - _DAYS_PER_WEEK * _HOURS_PER_DAY, week_end - 1)
    return (
        weeks.withColumn("hour", explode(hours))
        .filter((day >= col("span.first")) | (col("weeks_ago") == 0))
        .drop("span")
    )


def _forecast(hourly_counts: DataFrame) -> DataFrame:
    """Forecast each hour of the last seven days of `_count_hourly_requests` from the earlier days.

    The forecast is the weekday's median volume times the hour's median share of daily volume.
    Medians make it robust to outliers such as bursts from a scanner.
    """
    day = floor(col("hour") / _HOURS_PER_DAY)
    is_test = col("weeks_ago") == 0
    train_count = when(~is_test, col("request_count"))
    day_window = Window.partitionBy(day)
    weekday_window = Window.partitionBy(pmod(day, lit(_DAYS_PER_WEEK)))
    hour_of_day_window = Window.partitionBy(pmod("hour", lit(_HOURS_PER_DAY)))
    median_volume = coalesce(
        median("volume").over(weekday_window), median("volume").over(hour_of_day_window)
    )
    hourly_share = coalesce(
        try_divide("usual_share", F.sum("usual_share").over(day_window)),
        lit(1 / _HOURS_PER_DAY),
    )
    return (
        _build_hourly_calendar(hourly_counts)
        .join(hourly_counts, "hour", "left")
        .withColumn("request_count", zeroifnull("request_count"))
        .withColumn("volume", F.sum(train_count).over(day_window))
        .withColumn(
            "usual_share",
            median(try_divide(train_count, "volume")).over(hour_of_day_window),
        )
        .withColumn("forecast", zeroifnull(median_volume) * hourly_share)
        .filter(is_test)
        .select(
            from_epoch_seconds(col("hour") * HOUR).alias("hour_start"),
            "request_count",
            "forecast",
        )
    )


def forecast_last_week(requests: DataFrame) -> DataFrame:
    """Backtest on the last seven days, returning forecast and actual request counts per hour."""
    return _forecast(_count_hourly_requests(requests))


def forecast_next_week(requests: DataFrame) -> DataFrame:
    """Forecast hourly request counts for the seven days after the last request."""
    hourly_counts = _count_hourly_requests(requests)
    horizon = hourly_counts.agg(
        (F.max("hour") + _DAYS_PER_WEEK * _HOURS_PER_DAY).alias("hour")
    ).dropna()
    return _forecast(hourly_counts.unionByName(horizon, allowMissingColumns=True)).drop(
        "request_count"
    )


def _excess_rate_score(count_col: str, base_rate: Column) -> Column:
    """Score how far `count_col`'s share of daily requests exceeds `base_rate`, on a z-score scale.

    The score is the square root of the binomial deviance, which accounts for sample size: 1 of 2
    requests is weak evidence, while 50 of 100 is strong.
    """
    total = col("request_count")
    hits = col(count_col)

    def deviance_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(observed * log(try_divide(observed, expected)))

    deviance = 2 * (
        deviance_term(hits, total * base_rate)
        + deviance_term(total - hits, total * (1 - base_rate))
    )
    return when(hits > total * base_rate, sqrt(greatest(deviance, lit(0.0)))).otherwise(
        0.0
    )


def compute_anomaly_scores(
    requests: DataFrame, routes: DataFrame, signing_key: str
) -> DataFrame:
    """Score each client-day on peak request rate, unrouted paths and refused requests.

    Each signal is 0 at or below the baseline. `anomaly_score` is the L2 norm of the three signals,
    and `main_signal` names the largest. The baseline weights all client-days equally, so a
    high-volume proxy cannot dominate it.
    """
    flagged_requests = (
        resolve_routes(authorize(filter_known_clients(requests), signing_key), routes)
        .select(
            "request_id",
            "ts",
            "client_addr",
            (col("route_status") != "matched").alias("unrouted"),
            is_refused().alias("refused"),
        )
        .distinct()
    )
    daily_stats = materialize(
        flagged_requests.groupBy(
            "client_addr", day_of("ts").alias("request_date"), time_slot("ts", MINUTE)
        )
        .agg(
            count("*").alias("calls"),
            count_if("unrouted").alias("unrouted"),
            count_if("refused").alias("refused"),
        )
        .groupBy("client_addr", "request_date")
        .agg(
            F.sum("calls").alias("request_count"),
            F.max("calls").alias("peak_per_minute"),
            F.sum("unrouted").alias("unrouted_count"),
            F.sum("refused").alias("refused_count"),
        ),
        "client-days",
    )
    log_peak_rate = log("peak_per_minute")
    baseline = daily_stats.agg(
        struct(
            avg(log_peak_rate).alias("pace"),
            greatest(stddev_pop(log_peak_rate), lit(_MIN_PACE_SPREAD)).alias("spread"),
            avg(col("unrouted_count") / col("request_count")).alias("unrouted"),
            avg(col("refused_count") / col("request_count")).alias("refused"),
        )
    ).scalar()
    signals = {
        "pace": greatest(
            (log_peak_rate - col("usual.pace")) / col("usual.spread"), lit(0.0)
        ),
        "path": _excess_rate_score("unrouted_count", col("usual.unrouted")),
        "token": _excess_rate_score("refused_count", col("usual.refused")),
    }
    top_signal = greatest(
        *(struct(col(f"{name}_score").alias("score"), lit(name)) for name in signals)
    )
    return (
        daily_stats.withColumn("usual", baseline)
        .withColumns({f"{name}_score": score for name, score in signals.items()})
        .withColumn(
            "anomaly_score", sqrt(sum(col(f"{name}_score") ** 2 for name in signals))
        )
        .withColumn("main_signal", when(col("anomaly_score") > 0, top_signal["col2"]))
        .drop("usual")
    )
