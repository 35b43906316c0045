"""Strict JSON Lines parsing: each line must be exactly one JSON object."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from forumlake.tables import STRING, struct_of

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
# Randomly generated on each run so that it can't collide with the input data.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"


def with_parsed_json(
    df: DataFrame, output_col: str, json_text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add `output_col` with the parsed object, or null if `json_text` doesn't match `schema`.

    `from_json` stops after the first value and silently drops trailing content, such as a second
    record after a missing newline. To detect this, the text is wrapped as the first entry of a map.
    A sentinel key names both the map and its second entry, and both are found only if the text is
    exactly one value.
    """
    envelope_schema = struct_of(
        {_SENTINEL_KEY: MapType(STRING, schema), "_corrupt": STRING}
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"text":'),
        json_text,
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    is_valid = F.isnull("_corrupt") & (
        F.get(F.map_keys(_SENTINEL_KEY), 1) == _SENTINEL_KEY
    )

    # The generator blocks predicate pushdown, so downstream filters don't parse the JSON again.
    parsed = df.select(
        "*", F.inline(F.array(F.from_json(wrapped, envelope_schema, _OPTIONS)))
    )
    return parsed.select(
        *df.columns,
        F.when(is_valid, F.get(F.map_values(_SENTINEL_KEY), 0)).alias(output_col),
    )


def extract_raw_values(valid_json: Column, keys: list[str]) -> Column:
    """Extract `keys` from a JSON object as a struct of strings, preserving number formatting.

    `from_json` alone would read `1.10` as `1.1`. To prevent this, each number is first converted to
    a sentinel-prefixed string, which takes several passes over the text.
    """
    schema = struct_of(dict.fromkeys(keys, STRING))
    quoted_json = F.regexp_replace(valid_json, _UP_TO_NUMBER, f'$1"{_SENTINEL_KEY}$2"')
    projected_json = F.to_json(F.from_json(quoted_json, schema, _OPTIONS))
    restored_json = F.regexp_replace(
        projected_json, rf'\\"{_SENTINEL_KEY}([^\\]+)\\"|{_SENTINEL_KEY}', "$1"
    )
    return F.from_json(restored_json, schema, _OPTIONS)


def explode_keys(df: DataFrame, json_text: Column) -> DataFrame:
    """Return one row per top-level key of each well-formed object, with `json_key` and `json_type`.

    Duplicate keys within an object are deduplicated, keeping the last value.
    """
    # Values are parsed as strings. Prefixing every JSON string with `s` distinguishes "7" from 7.
    prefixed_json = F.regexp_replace(json_text, _STRING_TOKEN, '"s$1')
    parsed = with_parsed_json(df, "_object", prefixed_json, MapType(STRING, STRING))

    keys = F.map_keys("_object")
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    entries = parsed.withColumn(
        "_backwards", F.when(has_duplicate_keys, F.reverse(keys))
    ).select(
        *df.columns,
        "_backwards",
        F.posexplode("_object").alias("_index", "_key", "_value"),
    )
    last_index = F.size("_backwards") - F.array_position("_backwards", F.col("_key"))
    return entries.where(
        F.col("_backwards").isNull() | (F.col("_index") == last_index)
    ).select(
        *df.columns,
        F.substr("_key", F.lit(2)).alias("json_key"),
        _json_type(F.substring("_value", 1, 1)).alias("json_type"),
    )


def _json_type(first_char: Column) -> Column:
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
