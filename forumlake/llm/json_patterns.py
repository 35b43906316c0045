"""Match strings against untrusted regex patterns without letting a bad pattern fail the job.

Spark raises an error if a pattern doesn't compile, and a group with an unbounded quantifier can
cause a stack overflow or catastrophic backtracking. Patterns are therefore only evaluated if they
fit a safe subset shared by JSON Schema and Java: literals, character classes and their quantifiers,
anchors, alternation, and up to two levels of groups that are optional or repeat at most nine times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.llm.columns import extract_matches

_ESCAPE = r"\\[dDwWsSnrt\p{Punct}]"
_CHAR_CLASS = (
    rf"\[\^?+(?!\])-?+(?:{_ESCAPE}|[A-Za-z0-9]-[A-Za-z0-9]|&(?!&)|[^\\\[\]&-])*+-?+\]"
)
_ATOM = rf"(?:{_ESCAPE}|{_CHAR_CLASS}|[^\\\[\](){{}}|?*+^$])"
_QUANTIFIER = r"(?:(?:[?*+]|\{\d{1,6}(?:,\d{0,6})?\})\??+)?+"


def _build_grammar(max_depth: int) -> str:
    group = (
        rf"|\((?:\?:)?+{_build_grammar(max_depth - 1)}\)(?:\?|\{{\d(?:,\d)?\}})?+"
        if max_depth
        else ""
    )
    return rf"(?:{_ATOM}{_QUANTIFIER}|[|^$]{group})*+"


def safe_regex_search(pattern: Column, text: Column) -> Column:
    """Return whether the pattern matches anywhere in the text, or null if the pattern is unsafe."""

    def has_reversed_bounds(bounds: Column) -> Column:
        lower, upper = (F.split(bounds, ",")[i].try_cast("int") for i in range(2))
        return lower > upper

    is_safe = (
        pattern.rlike(rf"\A{_build_grammar(2)}\z")
        & ~F.exists(extract_matches(pattern, r"(?<=\{)\d++,\d++"), has_reversed_bounds)
        & ~F.exists(
            extract_matches(
                F.array_join(extract_matches(pattern, rf"\\.|{_CHAR_CLASS}"), " "),
                r"[^\W_]-[^\W_]",
            ),
            lambda char_range: char_range.substr(1, 1) > char_range.substr(3, 1),
        )
    )
    # Use a strict end anchor, since Java's `$` also matches before a trailing line terminator.
    strict_pattern = F.regexp_replace(
        pattern, rf"\G((?:\\.|{_CHAR_CLASS}|[^$])*+)\$", r"$1\\z"
    )
    return F.when(is_safe, F.regexp_like(text, strict_pattern))
