"""Maintain the statistics that Spark's cost-based optimizer uses for queries on named tables.

Each data file is summarised once, in the `file_summary` table. A table's statistics are the merged
summaries of its active files, so an update reads only new files, and counts every row exactly once
even if an earlier update was interrupted. The result is stored in the table's log, and any
application that opens the warehouse passes it to its planner. A write that changes the table's
files invalidates the statistics until the next update.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.maintenance import summaries
from forumlake.operators.frames import union_all
from forumlake.session import map_concurrently
from forumlake.storage.catalog import STATISTICS
from forumlake.storage.warehouse import Warehouse, file_name
from forumlake.tables import CORE_TABLES, FILE_SUMMARY, LONG, Table

# Key in the `file_summary` manifest notes that lists the tables whose statistics are maintained.
_ANALYZED_KEY = "analyzed"
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(["table_name", "column_name"], pa.string())
    | dict.fromkeys(
        ["n_rows", "n_null", "min_value", "max_value", "est_distinct"], pa.int64()
    )
)


class MissingStatisticsError(LookupError):
    """A table was never analyzed, or has changed since its statistics were last updated."""


def analyze(warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES) -> None:
    """Compute full statistics for the given core tables and register them for future updates."""
    if unsupported := [table.name for table in tables if table not in CORE_TABLES]:
        raise ValueError(
            f"Only the core tables have statistics, not {', '.join(unsupported)}"
        )
    warehouse.create(FILE_SUMMARY)
    if not set(tables) <= set(analyzed := _get_analyzed_tables(warehouse)):
        warehouse.note(
            FILE_SUMMARY,
            **{_ANALYZED_KEY: sorted({t.name for t in [*analyzed, *tables]})},
        )
    update_statistics(warehouse)


def update_statistics(warehouse: Warehouse) -> None:
    """Incrementally update the statistics of any analyzed tables, reading only new files."""
    manifests = {
        t: warehouse.manifest(t)
        for t in _get_analyzed_tables(warehouse)
        if warehouse.exists(t)
    }
    stale = {
        table: manifest
        for table, manifest in manifests.items()
        if STATISTICS not in manifest.notes
    }
    if not stale:
        return
    summarised_files = {
        n
        for (n,) in warehouse.read(FILE_SUMMARY)
        .select("file_name")
        .distinct()
        .collect()
    }
    new_summaries = [
        summaries.summarise_files(
            table, warehouse.read_files(table, files).select("*", file_name())
        )
        for table, manifest in stale.items()
        if (
            files := [
                file for file in manifest.files if file.name not in summarised_files
            ]
        )
    ]
    if new_summaries:
        warehouse.append(FILE_SUMMARY, union_all(new_summaries).hint("rebalance"))

    file_names = [
        file.name for manifest in manifests.values() for file in manifest.files
    ]
    active_files = warehouse.spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    active_summaries = warehouse.read(FILE_SUMMARY).join(
        active_files, "file_name", "left_semi"
    )
    if len(summarised_files.difference(file_names)) >= max(len(file_names), 1):
        active_summaries = warehouse.replace(
            FILE_SUMMARY, active_summaries, notes=_read_summary_notes(warehouse)
        )
    is_stale = F.col("table_name").isin([table.name for table in stale])
    merged = summaries.merge_summaries(active_summaries.where(is_stale)).collect()

    def save_statistics(table: Table) -> None:
        column_summaries = [row for row in merged if row.table_name == table.name]
        statistics = summaries.to_planner_statistics(
            table, stale[table].size, column_summaries
        )
        if warehouse.manifest(table) == stale[table]:
            warehouse.note(table, **{STATISTICS: statistics})

    map_concurrently(warehouse.spark, save_statistics, stale)


def describe(warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES) -> DataFrame:
    """Report the stored statistics, one row per table and column, without scanning any table.

    `n_rows`, `n_null`, `min_value` and `max_value` are exact; the last two are set only for integer
    columns. `est_distinct` is the approximate number of distinct non-null values.
    """
    rows = []
    for table in tables:
        statistics = warehouse.manifest(table).notes.get(STATISTICS)
        if statistics is None:
            raise MissingStatisticsError(
                f"{table.name} has no current statistics; analyze it"
            )
        for name, column_stats in statistics["colStats"].items():
            has_min_max = table.columns[name] == LONG and "min" in column_stats
            min_max = (
                int(column_stats[bound]) if has_min_max else None
                for bound in ("min", "max")
            )
            counts = (statistics["rowCount"], column_stats["nullCount"])
            values = (
                table.name,
                name,
                *counts,
                *min_max,
                column_stats["distinctCount"],
            )
            rows.append(dict(zip(_REPORT_SCHEMA.names, values, strict=True)))
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


def estimate_row_count(query: DataFrame) -> int | None:
    """Return the optimizer's row count estimate, or None if it lacks the required statistics."""
    session_class = getattr(
        query.sparkSession._jvm, "org.apache.spark.sql.classic.SparkSession"
    )
    previous_session = session_class.active()
    # Estimates use the config of the thread's active session, which may not be the query's session.
    session_class.setActiveSession(query.sparkSession._jsparkSession)
    try:
        count = query._jdf.queryExecution().optimizedPlan().stats().rowCount()
    finally:
        session_class.setActiveSession(previous_session)
    return int(count.get()) if count.isDefined() else None


def _read_summary_notes(warehouse: Warehouse) -> dict:
    return (
        warehouse.manifest(FILE_SUMMARY).notes if warehouse.exists(FILE_SUMMARY) else {}
    )


def _get_analyzed_tables(warehouse: Warehouse) -> list[Table]:
    names = _read_summary_notes(warehouse).get(_ANALYZED_KEY, [])
    return [table for table in CORE_TABLES if table.name in names]
