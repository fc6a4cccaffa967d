"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.plans import SAMPLE_SIGNING_KEY

START_TIME = datetime(2025, 6, 2)


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def time_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def to_epoch_seconds(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def product(
    id: int, price: object = 1, category: str | None = "Tools", **fields: object
) -> tuple:
    values = {
        "id": id,
        "name": f"Item {id}",
        "price": money(price),
        "category": category,
        **fields,
    }
    return tuple(values.get(name) for name in schemas.PRODUCT_COLUMNS)


def encode_jwt_segment(content: bytes | str) -> str:
    raw = content.encode() if isinstance(content, str) else content
    return base64.urlsafe_b64encode(raw).decode().rstrip("=")


def token(
    claims: dict | str | bytes,
    header: str = '{"alg":"HS256","typ":"JWT"}',
    key: str = SAMPLE_SIGNING_KEY,
) -> str:
    """Build a test JWT signed with the standard library's HMAC implementation."""
    payload = (
        json.dumps(claims, separators=(",", ":"))
        if isinstance(claims, dict)
        else claims
    )
    signing_input = f"{encode_jwt_segment(header)}.{encode_jwt_segment(payload)}"
    return f"{signing_input}.{encode_jwt_segment(hmac.digest(key.encode(), signing_input.encode(), 'sha256'))}"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path, row_group_size=500)
    return str(path)


def write_shop_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every shop table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    rows = collect_rows(result) if isinstance(result, (DataFrame, pa.Table)) else result
    return Counter(map(_to_comparable, rows))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
        )


def assert_matches_sql(actual: pa.Table, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, statement)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual, expected)


def collect_with_shuffle_loss(df):
    """Yield rows one partition at a time, dropping all shuffle output between partitions."""
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    partitions = groupby(
        df.select(spark_partition_id(), "*").toLocalIterator(), lambda row: row[0]
    )
    for _, partition_rows in partitions:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        yield from (row[1:] for row in partition_rows)


class QueryMetrics(NamedTuple):
    read_rows: int
    shuffled_rows: int
    shuffled_bytes: int


def measure_query(spark: SparkSession, query: Callable[[], DataFrame]) -> QueryMetrics:
    """Return Spark metrics for building and collecting a query, including intermediate tables."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        query().collect()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return QueryMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )
