"""Profile the fields that clients send, since the services declare no request body schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    col,
    count,
    lit,
    max_by,
    posexplode,
    substr,
    when,
)

from tillworks.functions.json_text import prefix_json_strings, strict_json


def profile_body_keys(requests: DataFrame) -> DataFrame:
    """Count requests per endpoint, top-level key and JSON type, with first and last seen times.

    Duplicate requests count once. If a key is repeated within a body, only its last value is used.
    """
    request_cols = ["endpoint", "request_id", "ts"]
    prefixed = requests.select(*request_cols, prefix_json_strings("body").alias("body"))
    fields = prefixed.select(
        *request_cols,
        posexplode(strict_json("body", "map<string,string>")).alias(
            "index", "key", "value"
        ),
    )
    # With strings prefixed, the first character of a value identifies its JSON type.
    last_values = fields.groupBy(
        *request_cols, substr("key", lit(2)).alias("body_key")
    ).agg(char(max_by(F.ascii("value"), "index")).alias("initial"))
    first_char = col("initial")
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return last_values.groupBy(
        "endpoint", "body_key", json_type.alias("json_type")
    ).agg(
        count("*").alias("request_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
