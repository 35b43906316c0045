"""Column expressions that clean raw dump fields for loading into tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER = r"^[+-]?\d+(\.\d*)?\z"
_ANY_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def strip_nul(text: Column) -> Column:
    """Remove NUL characters (U+0000), which relational databases reject in text."""
    return _remove_character(text, "\0")


def flatten_text(text: Column) -> Column:
    """Sanitize text for use as an unquoted TSV field.

    U+0000 and double quotes are removed; each LF, CR, tab and backslash becomes one space.
    """
    return F.regexp_replace(_remove_character(strip_nul(text), '"'), r"[\n\r\t\\]", " ")


def strip_type_prefix(prefixed_id: Column) -> Column:
    """Return the second `_`-delimited part (`t3_abc` -> `abc`), or the input if it has no `_`."""
    return F.substring_index(F.substring_index(prefixed_id, "_", 2), "_", -1)


def coerce_epoch(token: Column) -> Column:
    """Parse a numeric string as integer epoch seconds, truncating toward zero.

    Null and empty strings represent an unknown timestamp and return 0. Non-numeric strings and
    values that overflow 64 bits return null.
    """
    # Digits beyond the nineteenth can only affect the integer part by rounding up, so drop them.
    truncated = F.regexp_replace(token, r"(\.0*+\d{19})\d+", "$1")
    scientific = F.when(F.abs(token.try_cast("double")) < 1, 0).otherwise(
        truncated.try_cast("decimal(38,19)").try_cast("long")
    )
    return (
        F.when(token.isNull() | (token == ""), 0)
        .when(
            token.rlike(_PLAIN_NUMBER),
            F.substring_index(token, ".", 1).try_cast("long"),
        )
        .when(token.rlike(_ANY_NUMBER), scientific)
    )


def _remove_character(text: Column, character: str) -> Column:
    # `contains` is several times faster than `replace`, and few values need a replacement.
    return F.when(
        text.contains(character), F.replace(text, F.lit(character))
    ).otherwise(text)
