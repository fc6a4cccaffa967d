"""A merge-on-read Parquet table that supports streaming upserts by key."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, sequence, unix_date

from tillworks.sources.folders import (
    exists,
    list_matching_names,
    move_staged_folder,
    staged_folder,
)
from tillworks.sources.tables import cached, create_empty_df
from tillworks.streaming.common import get_stream_id

# Number of hash partitions for tables whose keys have no time component.
NUM_HASH_PARTITIONS = 32


def day_partition_expr(time_col: str) -> str:
    """Return a SQL expression that partitions a table by the date of a timestamp column."""
    return f"unix_date(CAST({time_col} AS DATE))"


def explode_day_partitions(start: Column, end: Column) -> Column:
    """Generate one `part` row per day partition from `start` to `end`, inclusive."""
    day_bounds = (unix_date(ts.cast("date")) for ts in (start, end))
    return explode(sequence(*day_bounds)).alias("part")


def hash_partition_expr(key_col: str) -> str:
    """Return a SQL expression that partitions a table by the hash of a key column."""
    return f"pmod(xxhash64({key_col}), {NUM_HASH_PARTITIONS})"


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by the integer expression `part`, stored as `part_<part>/<batch>_<kind>`.

    A micro-batch lists, reads and writes only the affected partitions, and writes only changed
    rows; readers take the latest row per key. Once a partition has `compact_after` directories to
    read, the next batch that writes to it compacts it into a full snapshot.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    part: str = "0"
    compact_after: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        committed_ids = map(
            int, list_matching_names(spark, f"{self.path}/_stream-*/[-0-9]*")
        )
        partition_names = list_matching_names(spark, f"{self.path}/part_*")
        partitions = (int(name.removeprefix("part_")) for name in partition_names)
        live_dirs = self._live_folders(
            spark, partitions, before=max(committed_ids, default=-2) + 1
        )
        return self._present(self._scan(spark, live_dirs), live_dirs)

    def lookup(self, lookup_keys: DataFrame, before: int) -> DataFrame:
        """Return the rows matching `lookup_keys` prior to batch `before`, consistent on replay.

        `lookup_keys` must have some or all key columns, and either `part` or its source columns.
        """
        partitions = self._parts(
            lookup_keys, "part" if "part" in lookup_keys.columns else self.part
        )
        live_dirs = self._live_folders(lookup_keys.sparkSession, partitions, before)
        rows = self._scan(lookup_keys.sparkSession, live_dirs)
        join_conditions = [
            rows[key].eqNullSafe(lookup_keys[key])
            for key in self.keys
            if key in lookup_keys.columns
        ]
        join_keys = lookup_keys.select(
            *(key for key in self.keys if key in lookup_keys.columns)
        ).distinct()
        return self._present(rows.join(join_keys, join_conditions, "semi"), live_dirs)

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows that precede the first batch, unless already seeded."""
        if not exists(rows.sparkSession, f"{self.path}/_stream-seed/-1"):
            self._store(rows, -1, "seed")

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one row per changed key and read them back. A replayed batch is not rewritten.

        A row whose optional `removed` column is true is a tombstone: it deletes its key, unless
        the same batch also upserts that key.
        """
        stream_id = get_stream_id(changes.sparkSession)
        commit_logs = list_matching_names(
            changes.sparkSession, f"{self.path}/_stream-*"
        )
        if set(commit_logs) - {f"_stream-{stream_id}", "_stream-seed"}:
            raise ValueError(f"{self.path} belongs to a stream with another checkpoint")
        return self._store(changes, batch_id, stream_id)

    def merge(self, deltas: DataFrame, batch_id: int, *aggregates: Column) -> DataFrame:
        """Combine each key's `deltas` with its stored row using `aggregates`, then upsert it."""
        with cached(
            deltas.groupBy(*self.keys).agg(*aggregates).drop("removed")
        ) as batch_totals:
            combined = self.lookup(batch_totals, batch_id).unionByName(batch_totals)
            return self.upsert(combined.groupBy(*self.keys).agg(*aggregates), batch_id)

    def first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate across batches: store and return the distinct rows with unseen keys."""
        with cached(batch.distinct()) as rows:
            existing = self.lookup(rows, batch_id)
            return self.upsert(rows.join(existing, list(self.keys), "anti"), batch_id)

    def _store(self, changes: DataFrame, batch_id: int, stream_id: str) -> DataFrame:
        spark = changes.sparkSession
        commit_log = f"{self.path}/_stream-{stream_id}"
        removed = col("removed") if "removed" in changes.columns else lit(False)
        metadata_cols = {"batch_id": lit(batch_id).cast("bigint"), "removed": removed}
        with cached(changes.withColumns(metadata_cols)) as rows:
            live_dirs = self._live_folders(
                spark, self._parts(rows, self.part), batch_id
            )
            to_compact = {
                part: dirs
                for part, dirs in live_dirs.items()
                if len(dirs) >= self.compact_after
            }
            kinds = {
                part: "full" if part in to_compact else "changes" for part in live_dirs
            }
            new_dirs = {
                part: [f"{self.path}/part_{part}/{batch_id}_{kinds[part]}"]
                for part in live_dirs
            }
            if not exists(spark, f"{commit_log}/{batch_id}"):
                if to_compact:
                    rows = self._newest(self._scan(spark, to_compact).unionByName(rows))
                    rows = rows.filter(
                        ~(col("removed") & expr(self.part).isin(*to_compact))
                    )
                rebalanced = rows.withColumn("part", expr(self.part)).hint(
                    "rebalance", "part"
                )
                writer = rebalanced.sortWithinPartitions(
                    "part", *self.keys
                ).write.partitionBy("part")
                # Once its partitions are moved, the staging directory becomes the commit marker.
                with staged_folder(spark, commit_log, str(batch_id)) as staging_path:
                    writer.parquet(staging_path)
                    for part, (target_path,) in new_dirs.items():
                        if not exists(spark, target_path):
                            move_staged_folder(
                                spark, f"{staging_path}/part={part}", target_path
                            )
        stored = self._scan(spark, new_dirs).filter(
            f"batch_id = {batch_id} AND NOT removed"
        )
        return stored.drop(*metadata_cols)

    @staticmethod
    def _parts(rows: DataFrame, partition_expr: str) -> list[int]:
        return [
            part for (part,) in rows.selectExpr(partition_expr).distinct().collect()
        ]

    def _live_folders(
        self, spark: SparkSession, partitions: Iterable[int], before: int
    ) -> dict[int, list[str]]:
        live_dirs: dict[int, list[str]] = {part: [] for part in partitions}
        for part, dirs in live_dirs.items():
            partition_path = f"{self.path}/part_{part}"
            batches = (
                name.split("_")
                for name in list_matching_names(spark, f"{partition_path}/*")
            )
            for batch_id, kind in sorted(
                (int(batch_id), kind) for batch_id, kind in batches
            ):
                if batch_id < before:
                    if kind == "full":
                        dirs.clear()
                    dirs.append(f"{partition_path}/{batch_id}_{kind}")
        return live_dirs

    def _scan(
        self, spark: SparkSession, dirs_by_partition: dict[int, list[str]]
    ) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint, removed boolean"
        paths = [path for dirs in dirs_by_partition.values() for path in dirs]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.keys, expr(self.part))
        row_number = F.row_number().over(
            key_window.orderBy(desc("batch_id"), "removed")
        )
        return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _present(
        self, rows: DataFrame, dirs_by_partition: dict[int, list[str]]
    ) -> DataFrame:
        needs_dedup = any(len(dirs) > 1 for dirs in dirs_by_partition.values())
        latest = self._newest(rows) if needs_dedup else rows
        return latest.filter("NOT removed").drop("batch_id", "removed")
