"""Shared fixtures for the Spark session and its configuration."""

from __future__ import annotations

import pytest

from tillworks.operators.skew import HOT_KEY_ROWS_SETTING
from tillworks.session import build_session

pytest.register_assert_rewrite("tests.brute_force", "tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "tillworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def cluster_settings():
    """Force large-scale code paths on small data: many splits, no broadcasts, salted hot keys."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.openCostInBytes": 4096,
        HOT_KEY_ROWS_SETTING: 3,
    }


@pytest.fixture
def as_on_a_cluster(configure, cluster_settings):
    configure(cluster_settings)
