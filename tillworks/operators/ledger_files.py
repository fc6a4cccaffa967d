"""Parsing and repair of the order service's JSON files, given as rows of file_name and file_text.

The service rewrites the whole array on every order without locking, so files can be truncated or
contain trailing data. A corrupt file never affects other files, and source files are not modified.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    arrow_udf,
    col,
    concat,
    forall,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillworks.functions.columns import let, evaluate_once
from tillworks.functions.json_text import (
    WHITE_SPACE,
    is_number_or_null,
    is_strict_json,
    json_number,
    prefix_json_strings,
    starts_with_bracket,
    strict_json,
    get_variant_field,
)
from tillworks.functions.money import item_count, items_total
from tillworks.functions.times import parse_time
from tillworks.operators.sizing import repartition_if_small
from tillworks.schemas import PRICE_TYPE, PRODUCT_COLUMNS, TOTAL_TYPE

# Read monetary fields as variants, because Spark would coerce numeric strings to decimals.
_ITEM_SCHEMA = (
    "struct<id bigint, name string, price variant, category string, brand string, stock bigint, "
    "rating double, description string>"
)
_ORDER_SCHEMA = (
    f"struct<user string, product string, price variant, products array<{_ITEM_SCHEMA}>, "
    "total_price variant, timestamp string>"
)
_ITEM_NUMERIC_TYPES = {
    "id": "bigint",
    "price": PRICE_TYPE,
    "stock": "bigint",
    "rating": "double",
}


def _matches_ledger_schema(order: Column) -> Column:
    prices = order["products"]["price"]
    return (
        order.isNotNull()
        & is_number_or_null(order["price"], PRICE_TYPE)
        & is_number_or_null(order["total_price"], TOTAL_TYPE)
        & (order["timestamp"].isNull() | parse_time(order["timestamp"]).isNotNull())
        & (
            prices.isNull()
            | forall(prices, lambda price: is_number_or_null(price, PRICE_TYPE))
        )
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Add `file_state` (missing, empty, sound or rejected) and the parsed `orders` of valid files.

    A file is valid ("sound") if it is entirely strict JSON, holds an array of orders or a single
    order object, and matches the ledger's types. `file_text` is retained only for rejected files.
    """
    text = col("file_text")

    def cast_item_price(item: Column) -> Column:
        return item.withField("price", json_number(item["price"], PRICE_TYPE))

    def cast_order(order: Column) -> Column:
        return struct(
            order["user"].alias("user_name"),
            order["product"].alias("product"),
            json_number(order["price"], PRICE_TYPE).alias("price"),
            transform(order["products"], cast_item_price).alias("products"),
            json_number(order["total_price"], TOTAL_TYPE).alias("total_price"),
            parse_time(order["timestamp"]).alias("ordered_at"),
        )

    entries = when(
        starts_with_bracket(text, "{"), array(strict_json(text, _ORDER_SCHEMA))
    ).otherwise(strict_json(text, f"array<{_ORDER_SCHEMA}>"))
    orders = let(
        entries,
        lambda raw: when(
            forall(raw, _matches_ledger_schema), transform(raw, cast_order)
        ),
    )
    state = (
        when(col("orders").isNotNull(), "sound")
        .when(text.isNull(), "missing")
        .when(text.rlike(rf"^{WHITE_SPACE}\z"), "empty")
        .otherwise("rejected")
    )
    return (
        repartition_if_small(files)
        .withColumn("orders", evaluate_once(orders))
        .withColumns(
            {"file_state": state, "file_text": when(state == "rejected", text)}
        )
    )


def extract_valid_orders(inspected_files: DataFrame) -> DataFrame:
    """Explode the orders from `inspect_files` into ledger rows with file_name and order_no."""
    return inspected_files.select(
        "file_name", posexplode("orders").alias("index", "entry")
    ).select(
        lit(None).cast("bigint").alias("request_id"),
        "entry.*",
        "file_name",
        (col("index").cast("bigint") + 1).alias("order_no"),
    )


def summarise_orders(file_orders: DataFrame) -> DataFrame:
    """Flatten file orders, replacing each product list with its item count and price total."""
    return file_orders.select(
        "file_name",
        "order_no",
        "user_name",
        "product",
        "price",
        item_count().alias("item_count"),
        items_total().alias("items_total"),
        "total_price",
        "ordered_at",
    )


def get_rejected_files(inspected_files: DataFrame) -> DataFrame:
    """Return the name and contents of each file rejected by `inspect_files`."""
    return inspected_files.filter(col("file_state") == "rejected").select(
        "file_name", "file_text"
    )


def build_file_report(inspected_files: DataFrame) -> DataFrame:
    """Return each file's state, order count and bulk order count."""
    bulk_orders = F.filter("orders", lambda order: order["products"].isNotNull())
    return inspected_files.select(
        "file_name",
        "file_state",
        zeroifnull(array_size("orders")).cast("bigint").alias("order_count"),
        zeroifnull(array_size(bulk_orders)).cast("bigint").alias("bulk_count"),
    )


def _extract_leading_objects(text: Column) -> Column:
    """Extract the complete objects at the start of a corrupt JSON array as raw strings.

    Spark's parsers do not report where a value ends, so this step alone runs in Python.
    """
    array_start_pattern = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*(?=\{)")
    separator_pattern = re.compile(r"[ \t\r\n]*,[ \t\r\n]*(?=\{)")

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def extract_objects(raw_json: str) -> list[str]:
        decoder = json.JSONDecoder(parse_constant=reject_constant)
        objects = []
        match = array_start_pattern.match(raw_json)
        while match:
            try:
                _, end = decoder.raw_decode(raw_json, match.end())
            except (ValueError, RecursionError):
                break
            objects.append(raw_json[match.end() : end])
            match = separator_pattern.match(raw_json, end)
        return objects

    @arrow_udf("array<string>")
    def leading_objects(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_objects(text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    # A file may be truncated in the middle of a multi-byte character.
    return leading_objects(make_valid_utf8(text))


def recover_orders(files: DataFrame) -> DataFrame:
    """Recover complete leading orders from malformed files, in the `extract_valid_orders` schema.

    Truncated orders are dropped entirely. Values that do not match their type become null.
    """
    text = col("file_text")
    corrupt_files = repartition_if_small(
        files.filter(starts_with_bracket(text, "[") & ~is_strict_json(text))
    )
    entries = corrupt_files.select(
        "file_name", posexplode(_extract_leading_objects(text)).alias("index", "entry")
    )
    item_fields_ddl = ", ".join(
        f"{name} {'variant' if name in _ITEM_NUMERIC_TYPES else 'string'}"
        for name in PRODUCT_COLUMNS
    )
    items = strict_json("entry", f"struct<products array<struct<{item_fields_ddl}>>>")[
        "products"
    ]
    string_fields = from_json("entry", "user string, product string, timestamp string")

    def cast_numeric_fields(item: Column) -> Column:
        result = item
        for name, numeric_type in _ITEM_NUMERIC_TYPES.items():
            result = result.withField(name, json_number(item[name], numeric_type))
        return result

    return entries.withColumn("texts", string_fields).select(
        lit(None).cast("bigint").alias("request_id"),
        col("texts.user").alias("user_name"),
        "texts.product",
        json_number(get_variant_field("entry", "price"), PRICE_TYPE).alias("price"),
        transform(items, cast_numeric_fields).alias("products"),
        json_number(get_variant_field("entry", "total_price"), TOTAL_TYPE).alias(
            "total_price"
        ),
        parse_time(col("texts.timestamp")).alias("ordered_at"),
        "file_name",
        (col("index").cast("bigint") + 1).alias("order_no"),
    )


def repair_files(files: DataFrame) -> DataFrame:
    """Convert each file's text to a strict JSON array and record the action taken in `repair`.

    A valid array is kept, a single object is wrapped, the complete leading objects of a corrupt
    array are salvaged, and anything else is reset to an empty array. Elements are kept verbatim.
    """
    text, repair = col("file_text"), col("repair")
    is_strict = col("is_strict")
    is_array = starts_with_bracket(text, "[")
    repair_action = (
        when(is_strict & is_array, "kept")
        .when(is_strict & starts_with_bracket(text, "{"), "wrapped")
        .when(size("objects") > 0, "salvaged")
        .otherwise("reset")
    )
    elements = when(repair == "wrapped", text).otherwise(array_join("objects", ",\n"))
    repaired_text = when(repair == "kept", text).otherwise(
        concat(lit("["), elements, lit("]"))
    )
    return (
        repartition_if_small(files)
        .withColumn("is_strict", evaluate_once(is_strict_json(text)))
        .withColumn(
            "objects", _extract_leading_objects(when(is_array & ~is_strict, text))
        )
        .withColumn("repair", repair_action)
        .select(
            "file_name", "repair", make_valid_utf8(repaired_text).alias("file_text")
        )
    )


def describe_arrays(files: DataFrame) -> DataFrame:
    """Replace each JSON array file's text with counts of orders, null users, keys and items."""

    def sum_over_orders(metric: Callable[[Column], Column]) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            "orders", zero, lambda acc, order: acc + zeroifnull(metric(order))
        )

    def parse_order(entry: Column) -> Column:
        fields = from_json(entry, "suser string, sproducts string")
        return fields.withField("keys", array_distinct(json_object_keys(entry)))

    def has_null_user(order: Column) -> Column:
        return (array_contains(order["keys"], "suser") & order["suser"].isNull()).cast(
            "int"
        )

    # Prefix every string so that only objects start with a brace and only arrays with a bracket.
    entries = from_json(prefix_json_strings("file_text"), "array<string>")
    orders = transform(
        F.filter(entries, lambda entry: entry.startswith("{")), parse_order
    )
    return files.withColumn("orders", evaluate_once(orders)).select(
        *files.drop("file_text").columns,
        size("orders").cast("bigint").alias("order_count"),
        sum_over_orders(has_null_user).alias("null_user_count"),
        sum_over_orders(lambda order: size(order["keys"])).alias("key_count"),
        sum_over_orders(lambda order: json_array_length(order["sproducts"])).alias(
            "item_count"
        ),
    )
