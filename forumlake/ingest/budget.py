"""Error budget checks that fail a run when its dumps contain too many bad lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.frames import union_all
from forumlake.sources.dumps import Dumps
from forumlake.sources.records import KINDS, is_bad, classify_lines

# Maximum number of bad lines to skip: in total for a load, per file for an export.
DEFAULT_ERROR_BUDGET = 10_000


class ErrorBudgetExceeded(RuntimeError):
    """Raised when the number of bad lines exceeds the error budget."""


def check_run_budget(n_bad: int, budget: int) -> None:
    """Raise if a load's total bad line count exceeds the budget. A count equal to it passes."""
    if n_bad > budget:
        raise ErrorBudgetExceeded(f"{n_bad} bad lines exceed the budget of {budget}")


def check_file_budget(rejected_df: DataFrame, budget: int) -> None:
    """Raise if any single file in an export exceeds the error budget."""
    worst_file = (
        rejected_df.groupBy("file_name")
        .count()
        .orderBy(F.desc("count"), "file_name")
        .first()
    )
    if worst_file and worst_file["count"] > budget:
        raise ErrorBudgetExceeded(
            f"{worst_file['count']} bad lines in {worst_file.file_name} exceed the budget of {budget}"
        )


def build_budget_report(
    dumps: Dumps, budgets: Sequence[int] = (DEFAULT_ERROR_BUDGET,)
) -> DataFrame:
    """Report for each budget and dump file whether a load or export would fail at that file."""
    file_counts_df = (
        union_all(
            classify_lines(dumps, kind).select("file_name", "outcome") for kind in KINDS
        )
        .groupBy("file_name")
        .agg(F.count_if(is_bad()).alias("n_bad"))
    )
    # The unpartitioned window only processes one row per file, not one per line.
    cumulative_df = file_counts_df.withColumn(
        "n_bad_so_far", F.sum("n_bad").over(Window.orderBy("file_name"))
    )
    budget = F.explode(F.lit(list(budgets)).cast("array<long>")).alias("budget")
    return cumulative_df.select(budget, "*").withColumns(
        {
            "stops_load": F.col("n_bad_so_far") > F.col("budget"),
            "stops_export": F.col("n_bad") > F.col("budget"),
        }
    )
