"""Maintain clustered and partitioned table copies that act as indexes through data skipping.

A lookup always returns the same rows as the base table would. Rows loaded or changed since the copy
was last updated are read from the base table, which is scanned in full if it has been replaced.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.session import map_concurrently
from forumlake.storage.coverage import IndexCoverage, covering
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    COMMENT,
    COMMENT_BY_AUTHOR,
    COMMENT_BY_SUBREDDIT,
    COMMENT_PARTITIONED,
    SUBMISSION_BY_AUTHOR,
    SUBMISSION_BY_SUBREDDIT,
    Table,
)

DEFAULT_PARTITION = 0

# A copy supports lookups on any prefix of its sort columns.
CLUSTERED_COPIES = (
    COMMENT_BY_SUBREDDIT,
    COMMENT_BY_AUTHOR,
    SUBMISSION_BY_SUBREDDIT,
    SUBMISSION_BY_AUTHOR,
)

_log = logging.getLogger(__name__)


def partition_comments(
    comments: DataFrame, subreddits: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    """Write comments with one partition per listed subreddit and a default partition for the rest.

    Partitions are numbered by list position, because `0042` or an empty string wouldn't round-trip
    as a directory name. No shuffle is needed: each task writes its own part of a partition.
    """
    _write_copy(
        warehouse, COMMENT_PARTITIONED, comments, {"subreddits": list(subreddits)}
    )
    return warehouse.read(COMMENT_PARTITIONED)


def cluster_copies(
    rows_by_table: Mapping[Table, DataFrame],
    warehouse: Warehouse,
    copies: Sequence[Table] = CLUSTERED_COPIES,
) -> None:
    """Write the clustered copies of the given tables, by default all of them.

    Each Parquet row group and page then covers a narrow range of values, so lookups can skip data
    using min/max statistics. The key is the last sort column, which lets a large subreddit or a
    prolific author span many files.
    """
    copies = [copy for copy in copies if copy.index_of in rows_by_table]
    map_concurrently(
        warehouse.spark,
        lambda copy: _write_copy(warehouse, copy, rows_by_table[copy.index_of], {}),
        copies,
    )


def update_copies(warehouse: Warehouse) -> None:
    """Incrementally update each existing copy from its base table's new and changed files.

    An interrupted update neither loses nor duplicates rows. Copies of a replaced table are rebuilt.
    """

    def update_copy(copy: Table) -> None:
        coverage = IndexCoverage(warehouse, copy)
        properties = warehouse.properties(copy)
        if coverage.is_stale:
            _write_copy(warehouse, copy, warehouse.read(copy.index_of), properties)
        elif not coverage.is_current:
            coverage.catch_up(lambda rows: _apply_layout(copy, rows, properties))

    copies = filter(warehouse.exists, [*CLUSTERED_COPIES, COMMENT_PARTITIONED])
    map_concurrently(warehouse.spark, update_copy, copies)


def look_up(warehouse: Warehouse, table: Table, **values: str) -> DataFrame:
    """Return a table's rows with the given `subreddit`, `author` or both.

    Reads the matching clustered copy, falling back to the partitioned copy and then the base table.
    """
    matching_copies = [
        copy
        for copy in CLUSTERED_COPIES
        if copy.index_of is table and set(copy.sorted_by[: len(values)]) == set(values)
    ]
    if not values or not matching_copies:
        raise ValueError(
            f"No copy of {table.name} is arranged by {', '.join(values) or 'nothing'}"
        )
    predicate = reduce(
        and_, (F.col(column) == value for column, value in values.items())
    )
    if warehouse.exists(matching_copies[0]):
        return _read_current_rows(warehouse, matching_copies[0], F.lit(True), predicate)
    if (
        table is COMMENT
        and "subreddit" in values
        and warehouse.exists(COMMENT_PARTITIONED)
    ):
        return read_subreddit_partition(warehouse, values["subreddit"]).where(predicate)
    return warehouse.read(table).where(predicate)


def read_subreddit_partition(warehouse: Warehouse, subreddit: str) -> DataFrame:
    """Return a subreddit's comments, reading only the partition that holds them."""
    subreddits = warehouse.properties(COMMENT_PARTITIONED)["subreddits"]
    partition_no = (
        subreddits.index(subreddit) + 1
        if subreddit in subreddits
        else DEFAULT_PARTITION
    )
    partition_filter = F.col("partition_no") == partition_no
    return _read_current_rows(
        warehouse,
        COMMENT_PARTITIONED,
        partition_filter,
        F.col("subreddit") == subreddit,
    )


def _write_copy(
    warehouse: Warehouse, copy: Table, rows: DataFrame, properties: dict[str, Any]
) -> None:
    notes = covering(warehouse, copy.index_of, rows)
    warehouse.replace(
        copy, _apply_layout(copy, rows, properties), notes=notes, **properties
    )


def _apply_layout(
    copy: Table, rows: DataFrame, properties: dict[str, Any]
) -> DataFrame:
    if copy in CLUSTERED_COPIES:
        return rows.orderBy(*copy.file_order)
    subreddits = F.lit(properties["subreddits"]).cast("array<string>")
    position = F.coalesce(
        F.array_position(subreddits, F.col("subreddit")), F.lit(DEFAULT_PARTITION)
    )
    return rows.withColumn("partition_no", position.cast("int"))


def _read_current_rows(
    warehouse: Warehouse, copy: Table, partition_filter: Column, predicate: Column
) -> DataFrame:
    """Read matching rows from a copy, falling back to the base table where the copy is outdated."""
    table = copy.index_of
    coverage = IndexCoverage(warehouse, copy)
    if coverage.is_stale:
        _log.warning("Scanning %s, which was rewritten after %s", table.name, copy.name)
        return warehouse.read(table).where(predicate)
    indexed_rows = (
        coverage.index_rows().where(partition_filter & predicate).select(*table.columns)
    )
    return coverage.corrected(indexed_rows, lambda rows: rows.where(predicate))
