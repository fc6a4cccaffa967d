"""Hadoop file system utilities. Nothing in this module deletes or overwrites data."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from tillworks.session import is_local

_log = logging.getLogger(__name__)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return len(_glob(spark, pattern)) > 0


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, first) == qualify_path(spark, second)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    statuses = _glob(spark, pattern)
    return sorted(statuses[index].getPath().getName() for index in range(len(statuses)))


def relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each row's source file path, relative to a directory or a glob's base directory."""
    fs, root = _get_filesystem_and_path(spark, path)
    root = fs.makeQualified(root)
    while not fs.isDirectory(root):
        root = root.getParent()
    prefix_pattern = f"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{root.depth()}}}/"
    encoded_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    # Spark reports URI-encoded paths, where "+" is a literal and must not be decoded to a space.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def move_staged_folder(
    spark: SparkSession, staging_path: str, target_path: str
) -> None:
    """Rename a directory staged by this run to `target_path`, which must not exist yet."""
    fs, source = _get_filesystem_and_path(spark, staging_path)
    _, destination = _get_filesystem_and_path(spark, target_path)
    fs.mkdirs(destination.getParent())
    renamed = not fs.exists(destination) and fs.rename(source, destination)
    # If another run creates the target after the check, the rename moves the source inside it.
    if not renamed or exists(spark, f"{target_path}/{source.getName()}"):
        raise FileExistsError(f"another run has written {target_path}")


@contextmanager
def staged_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `parent/name` if the block succeeds.

    Readers never see a partial write. Like Structured Streaming checkpoints, this requires a
    file system with atomic directory renames.
    """
    staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
    yield staging_path
    move_staged_folder(spark, staging_path, f"{parent}/{name}")
    _log.info("wrote %s/%s", parent, name)


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillworks-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, qualified path under the shared folder that `spark.checkpoint.dir` names.

    Only a session that runs in one process, and names no such folder, gets a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = qualify_path(spark, root or f"file:{_get_local_scratch_root()}")
    return f"{root.rstrip('/')}/tillworks/{sc.applicationId}/{label}-{uuid.uuid4().hex}"
