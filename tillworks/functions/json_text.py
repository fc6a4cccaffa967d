"""Strict JSON parsing.

By default Spark accepts single quotes and NaN, returns partial results for truncated input, and
ignores trailing content after the first value. The shop's services reject all of these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    encode,
    from_json,
    instr,
    is_variant_null,
    json_array_length,
    json_object_keys,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    to_json,
    transform,
    translate,
    when,
)

from tillworks.functions.columns import as_column, let

WHITE_SPACE = r"[ \t\r\n]*+"

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_as_member(text: Column, schema: str) -> Column:
    """Parse `text` as a wrapper object's `value` field, so Spark can report corrupt records."""
    return from_json(concat(lit('{"value":'), text, lit("}")), schema, _STRICT)


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the first value, assuming `text` parses as an object member.

    Trailing content that is valid in an object is invalid in an array, so reparsing in brackets
    detects it. An object whose only closing brace is its last character needs no second parse.
    """
    is_flat_object = text.startswith("{") & (instr(text, "}") == length(text))
    return is_flat_object | json_array_length(
        concat(lit("["), text, lit("]"))
    ).eqNullSafe(1)


def is_strict_json(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value of any type."""
    return _parse_as_member(text, "damage string")[
        "damage"
    ].isNull() & _has_no_trailing_content(text)


def strict_json(text: Column | str, value_type: str) -> Column:
    """Parse `text` as `value_type`, returning null unless the entire input is one such value.

    Duplicate keys resolve to the last value. A field declared as a string accepts any value and
    stores non-string values as compact JSON.
    """
    text = as_column(text)
    return let(
        _parse_as_member(text, f"value {value_type}, damage string"),
        lambda parsed: when(
            parsed["damage"].isNull() & _has_no_trailing_content(text), parsed["value"]
        ),
    )


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether `text` starts with `bracket`, ignoring leading JSON whitespace."""
    return text.rlike(rf"^{WHITE_SPACE}\{bracket}")


def has_key(text: Column | str, key: str, parsed_value: Column) -> Column:
    """Check whether a JSON object has a top-level `key`, given that key's `parsed_value`.

    Both a missing key and a JSON null parse to null, so `text` is reparsed only in that case.
    """
    return parsed_value.isNotNull() | array_contains(json_object_keys(text), key)


def get_variant_field(text: Column | str, key: str) -> Column:
    """Extract a top-level `key` as a variant, preserving its JSON type and exact digits."""
    return from_json(text, f"`{key}` variant", _STRICT)[key]


def json_number(value: Column, number_type: str) -> Column:
    """Cast a variant to `number_type`; overflows and non-numbers (even quoted digits) become null.

    Decimals are rounded half away from zero.
    """
    return to_json(value).try_cast(number_type)


def is_number_or_null(value: Column, number_type: str) -> Column:
    """Check whether a variant is missing, JSON null, or a number that fits `number_type`."""
    return (
        value.isNull()
        | is_variant_null(value)
        | json_number(value, number_type).isNotNull()
    )


def prefix_json_strings(text: Column | str) -> Column:
    """Prefix every key and string with 's', so that "1" and 1 remain distinct after parsing."""
    return regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1')


def ascii_json(text: Column) -> Column:
    r"""Escape everything except printable ASCII in compact JSON as lowercase \uxxxx sequences."""

    def lower_hex(digits: Column) -> Column:
        return translate(digits, "ABCDEF", "abcdef")

    def escape(part: Column) -> Column:
        code_units = lower_hex(F.hex(encode(part, "UTF-16BE")))
        return (
            when(part.startswith("\\u"), lower_hex(part))
            .when(part.rlike("^[ -~]"), part)
            .otherwise(regexp_replace(code_units, "(.{4})", r"\\u$1"))
        )

    parts = regexp_extract_all(text, lit(r"\\u.{4}|\\.|[ -\[\]-~]++|[^ -~]++"), 0)
    escaped = array_join(transform(parts, escape), "")
    return when(text.rlike(r"[^ -~]|\\u"), escaped).otherwise(text)
