"""Jobs that move the ledger between JSON files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.times import day_of
from tillworks.operators import ledger_files, product_sales
from tillworks.operators.ledger import (
    extract_catalog_snapshots,
    with_product_lists,
    with_snapshot_keys,
)
from tillworks.schemas import (
    NORMALIZED_LEDGER_SCHEMA,
    LEDGER_SCHEMA,
    PRODUCTS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    LEDGER_WITH_LINEAGE_SCHEMA,
)
from tillworks.sources.folders import is_same_path, qualify_path
from tillworks.sources.ledger_json import (
    read_json_records,
    read_ledger_files,
    exclude_ingested_files,
    write_json_records,
    write_ledger_files,
)
from tillworks.sources.named_files import read_named_files, write_named_files
from tillworks.sources.tables import (
    append,
    get_current_version_path,
    materialize,
    stage_next_version,
    publish_table,
    read_table,
)


def import_files(files_df: DataFrame, ledger: str, quarantine: str) -> DataFrame:
    """Append orders from valid files to the ledger and quarantine the rejected files.

    Files already recorded in either table are skipped. All orders from a source file land in one
    output file, so rerunning after a failure never imports a file twice or partially.
    """
    new_files_df = exclude_ingested_files(files_df, ledger, quarantine)
    inspected_df = materialize(
        ledger_files.inspect_files(new_files_df), "inspected-files"
    )
    append(ledger_files.get_rejected_files(inspected_df), quarantine)
    append(ledger_files.extract_valid_orders(inspected_df), ledger)
    return read_table(files_df.sparkSession, ledger, LEDGER_WITH_LINEAGE_SCHEMA)


def import_ledger(
    spark: SparkSession, folder: str, ledger: str, quarantine: str
) -> DataFrame:
    """Ingest a folder of the order service's JSON files, quarantining corrupt ones."""
    return import_files(read_ledger_files(spark, folder), ledger, quarantine)


def inspect_ledger(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Publish the status of each JSON file in a folder and the orders an import would add."""
    inspected_df = ledger_files.inspect_files(read_ledger_files(spark, folder))
    return publish_table(ledger_files.build_file_report(inspected_df), output)


def salvage_ledger(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Recover and publish the complete orders from a folder's unreadable files."""
    return publish_table(
        ledger_files.recover_orders(read_ledger_files(spark, folder)), output
    )


def repair_files(files_df: DataFrame, output: str) -> DataFrame:
    """Publish a repaired copy of every file, then read the copies back and summarize them."""
    spark = files_df.sparkSession
    with stage_next_version(spark, output) as staging_dir:
        write_named_files(ledger_files.repair_files(files_df), staging_dir)
    return ledger_files.describe_arrays(
        read_named_files(spark, get_current_version_path(spark, output))
    )


def repair_ledger_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Publish copies of a folder's JSON files that the order service can load and append to.

    The service overwrites any file it cannot read when it receives its next order.
    """
    if f"{qualify_path(spark, output)}/".startswith(f"{qualify_path(spark, folder)}/"):
        raise ValueError(
            "write the repaired files outside the folder that they come from"
        )
    return repair_files(read_ledger_files(spark, folder), output)


def publish_sales(
    ledger: DataFrame,
    files_df: DataFrame,
    catalog_df: DataFrame,
    lines: str,
    output: str,
) -> DataFrame:
    """Publish order lines and monthly product sales for all ledger and archived orders."""
    archived_df = ledger_files.extract_valid_orders(
        ledger_files.inspect_files(files_df)
    ).select(*ledger.columns)
    orders_df = ledger.union(materialize(archived_df, "archived-orders"))
    order_lines_df = publish_table(
        product_sales.build_order_lines(orders_df, catalog_df), lines
    )
    return publish_table(
        product_sales.monthly_sales(order_lines_df, catalog_df), output
    )


def publish_product_sales(
    spark: SparkSession, ledger: str, folder: str, catalog: str, lines: str, output: str
) -> DataFrame:
    """Publish order lines and monthly sales from a ledger table and a folder of JSON files."""
    ledger_df = read_table(spark, ledger, LEDGER_SCHEMA)
    catalog_df = read_table(spark, catalog, PRODUCTS_SCHEMA)
    return publish_sales(
        ledger_df, read_ledger_files(spark, folder), catalog_df, lines, output
    )


def export_ledger(
    spark: SparkSession, ledger: str, output: str, replace: bool = True
) -> DataFrame:
    """Export the ledger as JSON records, overwriting or appending to any previous export."""
    write_json_records(read_table(spark, ledger, LEDGER_SCHEMA), output, replace)
    return read_json_records(spark, output)


def export_ledger_files(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Publish the ledger as JSON array files readable by the order service and the import job."""
    write_ledger_files(read_table(spark, ledger, LEDGER_SCHEMA), output)
    files_df = read_ledger_files(spark, get_current_version_path(spark, output))
    return ledger_files.extract_valid_orders(ledger_files.inspect_files(files_df))


def compact_ledger(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Publish a compacted copy of the ledger, clustered by order date.

    Streaming writes leave small files whose date ranges are widened by late-arriving orders.
    Reports open far fewer files on the copy, and filters on time or request id skip most of it.
    """
    if is_same_path(spark, ledger, output):
        raise ValueError(
            "compact into another table: a ledger must keep the names of its batches"
        )
    ledger_df = read_table(spark, ledger, LEDGER_WITH_LINEAGE_SCHEMA).withColumn(
        "day", day_of("ordered_at")
    )
    clustered_df = (
        ledger_df.hint("rebalance", "day")
        .drop("day")
        .sortWithinPartitions("ordered_at")
    )
    return publish_table(clustered_df, output)


def normalize_ledger(
    spark: SparkSession, ledger: str, orders: str, snapshots: str
) -> DataFrame:
    """Split the ledger into deduplicated catalog snapshots and orders referencing them by key."""
    ledger_df = read_table(spark, ledger, LEDGER_SCHEMA)
    # Publish snapshots first so that no published order references a missing snapshot.
    snapshots_df = publish_table(extract_catalog_snapshots(ledger_df), snapshots)
    publish_table(with_snapshot_keys(ledger_df), orders)
    return snapshots_df


def restore_ledger(
    spark: SparkSession, orders: str, snapshots: str, output: str
) -> DataFrame:
    """Reverse `normalize_ledger`: publish the ledger with its product lists embedded again."""
    orders_df = read_table(spark, orders, NORMALIZED_LEDGER_SCHEMA)
    snapshots_df = read_table(spark, snapshots, SNAPSHOTS_SCHEMA)
    return publish_table(with_product_lists(orders_df, snapshots_df), output)
