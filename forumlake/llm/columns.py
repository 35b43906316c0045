"""Shared column expressions and helpers that isolate working columns from input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "input#"
_OUTPUT_PREFIX = "output#"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split on whitespace. Equivalent to extracting `WORD_PATTERN`, but about twice as fast."""
    return F.array_remove(F.split(text, r"\s"), "")


def has_words(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def row_key() -> Column:
    """Return a composite key that distinguishes documents even if ids are null or duplicated.

    Keys sort by id, with nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def stash_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns and prefix the input column names to avoid collisions."""
    stashed_names = (
        f"{_INPUT_PREFIX}{index}:{name}" for index, name in enumerate(rows.columns)
    )
    return rows.select("*", *_alias_columns(working_columns)).toDF(
        *stashed_names, *working_columns
    )


def restore_input_columns(
    rows: DataFrame, *names: str, **computed: Column
) -> DataFrame:
    """Restore the columns saved by `stash_input_columns` and append the given output columns.

    An output column replaces any input column with the same name, ignoring case.
    """
    output_names = {name.lower() for name in [*names, *computed]}
    input_names = {
        name: name.partition(":")[2]
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    }
    input_columns = (
        F.col("`" + stashed_name.replace("`", "``") + "`").alias(name)
        for stashed_name, name in input_names.items()
        if name.lower() not in output_names
    )
    # Compute outputs before restoring the input names. Otherwise a lambda could resolve a working
    # column reference to an input column with the same name.
    prefixed = {f"{_OUTPUT_PREFIX}{name}": column for name, column in computed.items()}
    output_columns = (
        F.col(f"`{_OUTPUT_PREFIX}{name}`").alias(name) for name in computed
    )
    return rows.select("*", *_alias_columns(prefixed)).select(
        *input_columns, *names, *output_columns
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer may inline a regular column's expression into a later filter, or into a lambda,
    where it would run for every array element. Generator expressions are never inlined.
    """
    return rows.select("*", F.inline(F.array(F.struct(*_alias_columns(columns)))))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
