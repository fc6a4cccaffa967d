"""Tests for derived Spark sessions and size-based partition counts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillworks.operators import sizing
from tillworks.session import derive_session


def test_derived_session_inherits_config_and_isolates_overrides(spark, configure):
    configure(
        {"spark.sql.session.timeZone": "Asia/Tokyo", "fs.example.region": "north"}
    )
    session = derive_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert session.conf.get("fs.example.region") == "north"
    assert (
        sizing.get_shuffle_partitions(session),
        sizing.get_shuffle_partitions(spark),
    ) == (3, 8)


def test_derive_session_handles_application_config_set_after_startup(spark):
    assert (
        SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
        is spark
    )
    assert derive_session(spark, {}).range(2).count() == 2


def test_only_small_inputs_are_repartitioned_to_default_parallelism(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**12)
    assert (
        sizing.repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert sizing.repartition_if_small(large_df) is large_df


def test_partition_count_scales_with_estimated_data_size(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": 300, "spark.sql.adaptive.enabled": False}
    )

    def count_partitions(row_count: int, expanded_row_bytes: int) -> int:
        return sizing.spread(
            spark.range(row_count), expanded_row_bytes
        ).rdd.getNumPartitions()

    assert count_partitions(10, 2**10) == 1
    assert count_partitions(1_000, 2**24) == spark.sparkContext.defaultParallelism
    assert count_partitions(10**12, 2**10) == 300
