"""Validate staged rows against a table's constraints and merge the valid ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import lookup_join
from forumlake.quality.foreign_keys import with_parent_flag
from forumlake.storage.barring import drop_blocked_authors
from forumlake.storage.scratch import materialize, temporary_folder
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    REJECTED_SUBMISSION,
    SUBMISSION,
    SUBMISSION_FLAGS,
    SUBREDDIT,
)

CONFLICT = "conflict"

_OPTIONAL_SUBMISSION_COLUMNS = ("thumbnail", "url", "url_overridden_by_dest")


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for a table.

    Attributes:
        key: The column whose non-null values must be unique.
        flags: Integer columns that may only hold 0 or 1.
        foreign_keys: Maps each foreign key column to a one-column DataFrame of unique parent keys.
    """

    key: str
    not_null: Sequence[str] = ()
    flags: Sequence[str] = ()
    foreign_keys: Mapping[str, DataFrame] = field(default_factory=dict)


def submission_constraints(subreddits: DataFrame) -> Constraints:
    """Return the constraints for the submission table."""
    return Constraints(
        key=SUBMISSION.key,
        not_null=[
            name
            for name in SUBMISSION.columns
            if name not in _OPTIONAL_SUBMISSION_COLUMNS
        ],
        flags=SUBMISSION_FLAGS,
        foreign_keys={"subreddit": subreddits.select(SUBREDDIT.key)},
    )


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count constraint violations per key, rule and column."""
    # Emit a primary key entry for every non-null key, so the same shuffle also detects duplicates.
    key_entry = _violation(F.isnotnull(constraints.key), "primary_key", constraints.key)
    return (
        _with_violations(df, constraints)
        .select(
            constraints.key,
            F.inline(F.array_compact(F.array_append("broken", key_entry))),
        )
        .groupBy(constraints.key, "rule", "column_name")
        .agg(F.count("*").alias("n_rows"))
        .where((F.col("rule") != "primary_key") | (F.col("n_rows") > 1))
    )


def merge_submissions(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the valid staged submissions with new ids, and return them.

    Identical rows are deduplicated. Invalid rows go to the `rejected_submission` table with their
    violations. Conflicting valid rows that share a new id are also rejected, since there is no way
    to tell which is correct. Rows from blocked authors are not written to either table.
    """
    warehouse.create(SUBMISSION, REJECTED_SUBMISSION)
    constraints = submission_constraints(warehouse.read(SUBREDDIT))
    reasons = F.transform(
        "broken", lambda entry: F.concat_ws(":", entry.rule, entry.column_name)
    )
    checked_df = _with_violations(
        drop_blocked_authors(staged_df, warehouse).distinct(), constraints
    ).select(*SUBMISSION.columns, F.array_join(reasons, ",").alias("reason"))
    with temporary_folder(warehouse.spark, "merge") as temp_dir:
        checked_df = materialize(checked_df, f"{temp_dir}/checked")
        valid_df = checked_df.where(F.col("reason") == "")
        new_ids = (
            valid_df.groupBy("id")
            .count()
            .join(warehouse.read(SUBMISSION), "id", "left_anti")
        )
        new_df = lookup_join(valid_df, materialize(new_ids, f"{temp_dir}/ids"), "id")

        conflicts_df = new_df.where(F.col("count") > 1).withColumn(
            "reason", F.lit(CONFLICT)
        )
        rejected_df = checked_df.where(F.col("reason") != "").unionByName(
            conflicts_df.drop("count")
        )
        newly_rejected_df = rejected_df.subtract(warehouse.read(REJECTED_SUBMISSION))
        warehouse.append(REJECTED_SUBMISSION, newly_rejected_df)

        flags = {name: F.col(name) == 1 for name in SUBMISSION_FLAGS}
        return warehouse.append(
            SUBMISSION, new_df.where(F.col("count") == 1).withColumns(flags)
        )


def _with_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Add a `broken` column listing row-level violations as `(rule, column_name)` structs."""
    checks = [
        _violation(F.isnull(name), "not_null", name) for name in constraints.not_null
    ]
    checks += [
        _violation(~F.col(name).isin(0, 1), "flag", name) for name in constraints.flags
    ]
    flagged_df = df
    for name, parent_keys in constraints.foreign_keys.items():
        flagged_df = with_parent_flag(flagged_df, name, parent_keys, f"_has_{name}")
        checks.append(
            _violation(F.isnotnull(name) & ~F.col(f"_has_{name}"), "foreign_key", name)
        )
    violations = F.array(*checks).cast("array<struct<rule string, column_name string>>")
    return flagged_df.select(*df.columns, F.array_compact(violations).alias("broken"))


def _violation(is_violated: Column, rule: str, column: str) -> Column:
    entry = F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))
    return F.when(is_violated, entry)
