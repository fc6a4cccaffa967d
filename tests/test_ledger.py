"""Tests for ledger import, export, compaction and normalization. Corrupt files are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    money,
    product,
    collect_rows,
    write_rows,
)
from tillworks.jobs import ledger as jobs
from tillworks.operators import product_sales
from tillworks.operators.ledger import append_orders
from tillworks.schemas import (
    LEDGER_SCHEMA,
    LEDGER_COLUMNS,
    LEDGER_FILES_SCHEMA,
    PRODUCT_COLUMNS,
    PRODUCTS_SCHEMA,
    LEDGER_WITH_LINEAGE_SCHEMA,
)
from tillworks.sources.named_files import read_named_files, write_named_files
from tillworks.sources.tables import append, get_current_version_path, read_table
from tillworks.streaming.orders import stream_ledger_import

ITEM = dict(zip(PRODUCT_COLUMNS, (1, "é", 2.5, "Home", "Acme", 3, 4.5, "")))
SINGLE_ORDER_JSON = {
    "user": "ann",
    "product": "Kettle",
    "price": 10,
    "timestamp": "2025-06-02 00:00:00.120000",
}
BULK_ORDER_JSON = {
    "user": "bob",
    "products": [ITEM],
    "total_price": 2.5,
    "timestamp": "2025-06-02 00:00:01",
}
SINGLE_ORDER = (None, "ann", "Kettle", money(10), None, None, time_at(0.12))
BULK_ORDER = (None, "bob", None, None, [product(**ITEM)], money(2.5), time_at(1))
FILES = {
    "both é+1%.json": json.dumps([SINGLE_ORDER_JSON, BULK_ORDER_JSON], indent=2),
    "cut.json": json.dumps([BULK_ORDER_JSON, SINGLE_ORDER_JSON], indent=2)[:-20],
    "empty.json": "",
    "none.json": "[]",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    for name, text in FILES.items():
        (tmp_path / "files" / name).write_text(text)
    return tmp_path / "files"


def test_import_ingests_each_file_once_without_modifying_it(spark, tmp_path, folder):
    def run_import():
        ledger = jobs.import_ledger(
            spark, str(folder), f"{tmp_path}/ledger", f"{tmp_path}/bad"
        )
        return ledger.select("file_name", "order_no", *LEDGER_COLUMNS)

    expected = [
        ("both é+1%.json", 1, *SINGLE_ORDER),
        ("both é+1%.json", 2, *BULK_ORDER),
    ]
    assert_same_rows(run_import(), expected)
    assert {path.name: path.read_text() for path in folder.iterdir()} == FILES

    (folder / "bare.json").write_text(json.dumps(SINGLE_ORDER_JSON))
    assert_same_rows(run_import(), [*expected, ("bare.json", 1, *SINGLE_ORDER)])
    quarantine = read_table(spark, f"{tmp_path}/bad", LEDGER_FILES_SCHEMA)
    assert collect_rows(quarantine) == [("cut.json", FILES["cut.json"])]


def test_streaming_import_skips_backfilled_files(spark, tmp_path, folder):
    paths = str(folder), f"{tmp_path}/ledger", f"{tmp_path}/bad"
    jobs.import_ledger(spark, *paths)
    (folder / "bare.json").write_text(json.dumps(SINGLE_ORDER_JSON))
    stream_ledger_import(spark, *paths, f"{tmp_path}/checkpoint").awaitTermination()
    ledger = read_table(spark, paths[1], LEDGER_SCHEMA)
    assert_same_rows(ledger, [SINGLE_ORDER, BULK_ORDER, SINGLE_ORDER])
    assert read_table(spark, paths[2], LEDGER_FILES_SCHEMA).count() == 1


@pytest.mark.parametrize(
    ("pattern", "names"),
    [
        ("", ["north/sales.json", "south é/sales.json"]),
        ("/*/sales.json", ["north/sales.json", "south é/sales.json"]),
        ("/north/sales.json", ["sales.json"]),
    ],
)
def test_files_with_same_name_are_identified_by_relative_path(
    spark, tmp_path, pattern, names
):
    for instance in ("north", "south é"):
        (tmp_path / "all files" / instance).mkdir(parents=True)
        (tmp_path / "all files" / instance / "sales.json").write_text(
            json.dumps([SINGLE_ORDER_JSON])
        )
    outputs = f"{tmp_path}/ledger", f"{tmp_path}/bad"
    ledger = jobs.import_ledger(spark, f"{tmp_path}/all files{pattern}", *outputs)
    assert_same_rows(ledger.select("file_name"), zip(names))


def test_inspect_ledger_reports_file_status_and_counts(spark, tmp_path, folder):
    assert_same_rows(
        jobs.inspect_ledger(spark, str(folder), f"{tmp_path}/report"),
        [
            ("both é+1%.json", "sound", 2, 1),
            ("cut.json", "rejected", 0, 0),
            ("none.json", "sound", 0, 0),
        ],
    )


def test_import_from_missing_directory_returns_no_orders(spark, tmp_path):
    missing_dir, ledger_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("nowhere", "ledger", "bad")
    )
    assert jobs.import_ledger(
        spark, missing_dir, ledger_path, quarantine_path
    ).isEmpty()


def test_salvage_preserves_product_lists_and_handles_truncated_utf8(
    spark, tmp_path, folder
):
    (folder / "bytes.json").write_bytes(
        f'[{json.dumps(SINGLE_ORDER_JSON)}, {{"user": "é'.encode()[:-1]
    )
    recovered = jobs.salvage_ledger(spark, str(folder), f"{tmp_path}/rescued")
    assert_same_rows(
        recovered, [(*BULK_ORDER, "cut.json", 1), (*SINGLE_ORDER, "bytes.json", 1)]
    )


def test_export_writes_only_fields_for_each_order_type(spark, tmp_path):
    ledger_path = write_rows(
        tmp_path / "ledger.parquet", [SINGLE_ORDER, BULK_ORDER], LEDGER_SCHEMA
    )
    jobs.export_ledger(spark, ledger_path, f"{tmp_path}/out")
    part_files = Path(get_current_version_path(spark, f"{tmp_path}/out")).glob("*.json")
    records = [
        json.loads(line)
        for file in part_files
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(records, key=lambda record: record["user"]) == [
        SINGLE_ORDER_JSON,
        BULK_ORDER_JSON,
    ]


def test_array_files_respect_batch_size_and_are_valid_json(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    orders = [SINGLE_ORDER, BULK_ORDER] * 3
    ledger_path = write_rows(tmp_path / "ledger.parquet", orders, LEDGER_SCHEMA)
    exported = jobs.export_ledger_files(spark, ledger_path, f"{tmp_path}/out")
    assert_same_rows(exported.select(*LEDGER_COLUMNS), orders)
    files = Path(get_current_version_path(spark, f"{tmp_path}/out")).glob("part-*")
    assert [json.loads(file.read_bytes()) for file in files] == [
        [SINGLE_ORDER_JSON, BULK_ORDER_JSON]
    ] * 3


def test_array_files_preserve_null_user_field(spark, tmp_path):
    orders = [(None, None, "Pot", None, None, None, None), (None,) * 7]
    ledger_path = write_rows(tmp_path / "ledger.parquet", orders, LEDGER_SCHEMA)
    jobs.export_ledger_files(spark, ledger_path, f"{tmp_path}/out")
    (file,) = Path(get_current_version_path(spark, f"{tmp_path}/out")).glob("part-*")
    assert json.loads(file.read_bytes()) == [
        {"user": None, "product": "Pot"},
        {"user": None},
    ]


def test_repair_preserves_file_names_and_is_idempotent(spark, tmp_path):
    order = '{"user":null,"price":"ten","note":"]"}'
    file_contents = {
        "a/orders.json": f"[{order},{order}, {{",
        "bare.json": order,
        "junk.json": "junk",
    }
    for name, text in file_contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    first_report = jobs.repair_ledger_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out put"
    )
    assert_same_rows(
        first_report.select("file_name", "repair", "null_user_count"),
        [
            ("a/orders.json", "salvaged", 2),
            ("bare.json", "wrapped", 1),
            ("junk.json", "reset", 0),
        ],
    )
    repaired_dir = get_current_version_path(spark, f"{tmp_path}/out put")
    assert (
        json.loads(Path(repaired_dir, "a/orders.json").read_text())
        == [json.loads(order)] * 2
    )
    assert all(
        (tmp_path / "in" / name).read_text() == text
        for name, text in file_contents.items()
    )
    second_report = jobs.repair_ledger_files(spark, repaired_dir, f"{tmp_path}/again")
    assert_same_rows(
        second_report,
        [(name, "kept", *counts) for name, _, *counts in collect_rows(first_report)],
    )
    with pytest.raises(ValueError, match="outside"):
        jobs.repair_ledger_files(spark, f"{tmp_path}/in", f"{tmp_path}/in/repaired")


def test_named_files_round_trip_any_name_and_detect_incomplete_writes(spark, tmp_path):
    names = [
        "é" * 200,
        "../up.json",
        "_b.json",
        "",
        "a.json",
        "a.json/b.json",
        "renamed/c.json",
    ]
    files = create_df(
        spark, [(name, f"[{n}]") for n, name in enumerate(names)], LEDGER_FILES_SCHEMA
    )
    write_named_files(files, f"{tmp_path}/out")
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert_same_rows(
        read_named_files(spark, f"{tmp_path}/out").select(*files.columns), files
    )
    (tmp_path / "out" / "a.json").write_text("")
    with pytest.raises(Exception, match="a.json is not as it was written"):
        read_named_files(spark, f"{tmp_path}/out").collect()


def test_publish_product_sales_is_idempotent_and_preserves_line_items(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "old.json").write_text(
        json.dumps([SINGLE_ORDER_JSON, BULK_ORDER_JSON])
    )
    unmatched_order = (None, "ann", "Broom", money(1), None, None, time_at())
    inputs = (
        write_rows(
            tmp_path / "ledger.parquet", [SINGLE_ORDER, unmatched_order], LEDGER_SCHEMA
        ),
        f"{tmp_path}/files",
        write_rows(
            tmp_path / "catalog.parquet", [product(1, name="kettles")], PRODUCTS_SCHEMA
        ),
    )
    month = time_at().date().replace(day=1)
    for _ in range(2):
        assert_same_rows(
            jobs.publish_product_sales(
                spark, *inputs, f"{tmp_path}/lines", f"{tmp_path}/sales"
            ),
            [(month, 1, "Tools", 2, 1, 2, 22.5), (month, None, None, 1, 0, 1, 1)],
        )
        assert read_table(spark, f"{tmp_path}/lines", "kind string").count() == 4


def test_full_catalog_baskets_are_counted_but_skip_pair_generation(spark, monkeypatch):
    baskets = {"feed": range(50), "other feed": range(50), "ann": [1, 2], "bob": [2]}
    orders = [
        (None, user, f"Item {id}", None, None, None, time_at())
        for user, ids in baskets.items()
        for id in ids
    ]
    captured_inputs = []
    original_fn = product_sales._shared_baskets
    monkeypatch.setattr(
        product_sales,
        "_shared_baskets",
        lambda df: captured_inputs.append(df) or original_fn(df),
    )
    frequent_pairs = product_sales.find_frequent_product_pairs(
        create_df(spark, orders * 2, LEDGER_SCHEMA),
        create_df(spark, map(product, range(50)), PRODUCTS_SCHEMA),
    )
    assert_same_rows(
        frequent_pairs, [(1, 2, 3, 3, 4, 1.0, 1.0), (2, 1, 3, 4, 3, 0.75, 1.0)]
    )
    assert_same_rows(captured_inputs[0], [("ann", 1), ("ann", 2), ("bob", 2)])


@pytest.mark.parametrize("min_buyers", [1, 3])
def test_baskets_excluded_from_pairing_are_counted_with_one_lookup(
    spark, configure, capsys, min_buyers
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    rng = random.Random(5)
    baskets = {
        user: rng.sample(range(12), rng.randint(1, 9)) for user in ["", *"abcdefghijk"]
    }
    purchases = [(user, f"Item {id}") for user, ids in baskets.items() for id in ids]
    purchases += [(None, "Item 1"), (None, "Item 2"), ("a", None), ("b", "")]
    orders = [
        (None, user, product_name, None, None, None, time_at())
        for user, product_name in purchases
    ]
    frequent_pairs = product_sales.find_frequent_product_pairs(
        create_df(spark, orders * 2, LEDGER_SCHEMA),
        create_df(spark, map(product, range(12)), PRODUCTS_SCHEMA),
        min_buyers,
    )
    pair_counts = Counter(
        pair for ids in baskets.values() for pair in permutations(ids, 2)
    )
    assert_same_rows(
        frequent_pairs.select("product_id", "other_id", "pair_buyers"),
        [
            (*pair, buyers)
            for pair, buyers in pair_counts.items()
            if buyers >= min_buyers
        ],
    )
    frequent_pairs.explain()
    assert capsys.readouterr().out.count("/baskets-") == 1


@pytest.fixture
def awkward_orders():
    return awkward.generate_tables()["order_ledger"]


def test_export_round_trips_in_overwrite_and_append_modes(
    spark, tmp_path, awkward_orders
):
    ledger_path = write_rows(tmp_path / "ledger.parquet", awkward_orders, LEDGER_SCHEMA)
    for overwrite, copies in [(False, 1), (False, 2), (True, 1), (False, 2)]:
        records = jobs.export_ledger(spark, ledger_path, f"{tmp_path}/out", overwrite)
        assert_same_rows(records.select(*LEDGER_COLUMNS), awkward_orders * copies)


def test_compaction_preserves_orders_and_reduces_file_count(
    spark, tmp_path, awkward_orders
):
    ledger_path = f"{tmp_path}/ledger"
    for batch in range(3):
        orders = create_df(spark, awkward_orders[batch::3], LEDGER_SCHEMA)
        append(
            orders.selectExpr("*", f"{batch}L AS catalog_version"),
            ledger_path,
            f"part-{batch}",
        )
    compacted = jobs.compact_ledger(spark, ledger_path, f"{tmp_path}/copy")
    assert_same_rows(
        compacted, read_table(spark, ledger_path, LEDGER_WITH_LINEAGE_SCHEMA)
    )
    assert len(compacted.inputFiles()) == 1
    timestamps = collect_rows(compacted.select("ordered_at"))
    assert timestamps == sorted(timestamps)
    with pytest.raises(ValueError, match="another table"):
        jobs.compact_ledger(spark, ledger_path, f"file://{ledger_path}/")


def test_normalize_and_restore_ledger_round_trip(
    spark, tmp_path, awkward_orders, as_on_a_cluster
):
    signed_zero_orders = [
        (1, "ann", None, None, [product(1, rating=zero)], None, time_at())
        for zero in (-0.0, 0.0)
    ]
    ledger_path = write_rows(
        tmp_path / "ledger.parquet", awkward_orders + signed_zero_orders, LEDGER_SCHEMA
    )
    normalized_paths = f"{tmp_path}/orders", f"{tmp_path}/lists"
    jobs.normalize_ledger(spark, ledger_path, *normalized_paths)
    restored = jobs.restore_ledger(spark, *normalized_paths, f"{tmp_path}/restored")
    assert_same_rows(restored, awkward_orders + signed_zero_orders)


def test_append_keeps_duplicates_and_fills_missing_columns(spark):
    ledger = create_df(spark, [SINGLE_ORDER, BULK_ORDER], LEDGER_SCHEMA)
    single_orders = create_df(spark, [SINGLE_ORDER], LEDGER_SCHEMA).drop(
        "products", "total_price"
    )
    assert_same_rows(
        append_orders(ledger, single_orders), [SINGLE_ORDER, SINGLE_ORDER, BULK_ORDER]
    )
