"""SparkSession helpers with defaults tuned for these jobs.

Results do not depend on these settings, so every function also works with any other session.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Token validation embeds the padded signing key as 64-byte literals; redact them in plans.
    "spark.sql.redaction.string.regex": "0x[0-9A-F]{128}",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "tillworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and `settings` override the defaults."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # No session adds its own classes, and a shared class loader compiles plans faster.
        .config("spark.sql.artifact.isolation.enabled", "false")
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    spark_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def derive_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Copy the config of `spark` to a new session and apply `settings` to that session only."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            # Application-wide configs cannot be set at runtime and already apply to both sessions.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
