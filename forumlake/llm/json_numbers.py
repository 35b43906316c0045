"""Preserve JSON numbers that Spark's parser would alter by quoting them with a marker prefix.

Spark keeps up to 38 digits exactly, but parses longer numbers and any with an exponent as doubles.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Randomly generated on each run to avoid collisions with the input text.
_NUMBER_MARKER = f"number_{secrets.token_hex(8)}_"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SAFE_NUMBER = r"-?(?:[0-9.]{1,38}+|[0-9.]{1,15}+[eE][+-]?[0-9]{1,2}+)(?![0-9.eE])"
_ANY_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_OVERFLOWING_NUMBER = (
    r"[1-9][0-9.]*+[eE]\+?0*+(?:309|3[1-9][0-9]|[4-9][0-9]{2}|[1-9][0-9]{3,})"
)
_UP_TO_UNSAFE = rf'\G((?:{_STRING}|[^"0-9-]++|{_SAFE_NUMBER})*+)({_ANY_NUMBER})'


def quote_unsafe_numbers(json: Column) -> Column:
    """Replace each JSON number that could lose precision with a marker-prefixed string."""
    return F.regexp_replace(json, _UP_TO_UNSAFE, f'$1"{_NUMBER_MARKER}$2"')


def unsealed(text: Column) -> Column:
    """Restore marker-prefixed strings to numbers, in JSON text or a value extracted from it."""
    restored = F.regexp_replace(
        text, f'"{_NUMBER_MARKER}([^"]+)"|{_NUMBER_MARKER}', "$1"
    )
    return F.when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def clamp_overflowing_numbers(json: Column) -> Column:
    """Clamp numbers that would overflow a double, so that they still parse as numbers."""
    return unsealed(
        F.regexp_replace(
            quote_unsafe_numbers(json),
            f'"{_NUMBER_MARKER}(-?){_OVERFLOWING_NUMBER}"',
            r"$1\1e308",
        )
    )
