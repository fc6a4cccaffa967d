"""Tests for table publishing, appends and scratch paths."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from tillworks.sources import folders, tables
from tillworks.streaming.common import start_append_stream

IDS_SCHEMA = "id bigint"


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    path = str(tmp_path)
    tables.publish_table(spark.range(2), path)
    with pytest.raises(InterruptedError), tables.stage_next_version(
        spark, path
    ) as staging_path:
        spark.range(9).write.parquet(staging_path)
        raise InterruptedError
    assert tables.read_table(spark, path, IDS_SCHEMA).count() == 2
    assert tables.publish_table(spark.range(3), path).count() == 3
    assert spark.read.parquet(tables.get_version_path(path, 1)).count() == 2


def test_concurrent_publish_fails_on_second_commit(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileExistsError), tables.stage_next_version(
        spark, path
    ) as staging_path:
        spark.range(9).write.parquet(staging_path)
        tables.publish_table(spark.range(2), path)
    assert tables.read_table(spark, path, IDS_SCHEMA).count() == 2


def test_table_supports_unnamed_appends_and_idempotent_named_batches(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert tables.read_or_empty(spark, path, IDS_SCHEMA).isEmpty()
    tables.append(spark.range(1), path)
    for _ in range(2):
        tables.append(spark.range(5, 6), path, "monday")
    assert_same_rows(tables.read_table(spark, path, IDS_SCHEMA), [(0,), (5,)])


@pytest.mark.parametrize("name", ["inbox", "inbox.parquet"])
@pytest.mark.parametrize("is_published", [False, True])
def test_streaming_read_matches_batch_read(spark, tmp_path, name, is_published):
    path = f"{tmp_path}/{name}"
    if is_published:
        tables.publish_table(spark.range(20, 30), path)
        tables.publish_table(spark.range(0), path)
    tables.append(spark.range(1), path)
    tables.append(spark.range(5, 6), path, "monday")
    with pytest.raises(InterruptedError), folders.staged_folder(
        spark, path, "cut"
    ) as staging_path:
        spark.range(9).write.parquet(staging_path)
        raise InterruptedError
    sink_paths = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    start_append_stream(
        tables.stream_table(spark, path, IDS_SCHEMA), *sink_paths, None
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(sink_paths[0]), [(0,), (5,)])


def test_streaming_read_preserves_partition_column(spark, tmp_path):
    input_df = spark.range(4).selectExpr("id", "id % 2 AS side")
    input_df.write.parquet(f"{tmp_path}/inbox", partitionBy="side")
    stream_df = tables.stream_table(
        spark, f"{tmp_path}/inbox", "id bigint, side bigint"
    )
    start_append_stream(
        stream_df, f"{tmp_path}/out", f"{tmp_path}/checkpoint", None
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), input_df)


def _fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_is_fully_qualified_under_checkpoint_dir(spark):
    session = _fake_session("yarn", "/shared/")
    session._jvm, session._jsc = spark._jvm, spark._jsc
    assert folders.new_scratch_path(session, "edges").startswith(
        "file:/shared/tillworks/app/edges-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(_fake_session("yarn", None), "edges")
