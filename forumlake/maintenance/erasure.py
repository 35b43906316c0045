"""Handle erasure requests by deleting the given authors' content from the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.maintenance import space
from forumlake.maintenance.upkeep import refresh_indexes
from forumlake.operators.joins import lookup_join
from forumlake.session import map_concurrently
from forumlake.storage.barring import extract_authors, block_authors
from forumlake.storage.row_changes import delete_where, update_rows
from forumlake.storage.scratch import materialize, temporary_folder
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    ALL_TABLES,
    REJECTED_LINE,
    STRING,
    SUBMISSION,
    THREAD_ENTRY,
    Table,
)

_TABLES_WITH_AUTHOR = [
    t for t in ALL_TABLES if t is REJECTED_LINE or "author" in (t.index_of or t).columns
]

_log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """The result of an erasure request.

    Attributes:
        n_deleted: Number of rows deleted per table. They are also deleted from its copies and index.
        left: Unused files from earlier applications, which may contain erased rows. Nothing reads
            them, but the erasure is incomplete until they are removed.
    """

    n_deleted: dict[Table, int]
    left: list[space.UnusedFile]

    @property
    def is_complete(self) -> bool:
        return not self.left


def erase_authors(warehouse: Warehouse, authors: Collection[str]) -> ErasureResult:
    """Delete the authors' rows from every table with an author, its copies and the search index.

    Names must match exactly. Rows without an author and replies by others are kept, but an erased
    submission's title is cleared from assembled threads. Only affected files are rewritten. Each
    table's log records the deleted keys until its indexes catch up, so lookups and searches exclude
    those rows even after an interruption, and a rerun completes the erasure.

    Unused files of these tables are then deleted if this application wrote them; see
    `ErasureResult.left` for the rest. Quarantined lines that name one of the authors are deleted.
    Dumps aren't modified, but the authors are blocked first, so their rows can't be re-ingested.
    """
    existing = list(filter(warehouse.exists, _TABLES_WITH_AUTHOR))
    if orphaned_indexes := [
        t.name for t in existing if t.index_of and t.index_of not in existing
    ]:
        raise ValueError(
            f"{', '.join(orphaned_indexes)} serve rows outside the warehouse; drop them first"
        )
    block_authors(warehouse, authors)
    warehouse.abandon_unfinished(_TABLES_WITH_AUTHOR)
    author_matches = F.col("author").isin(list(authors))
    line_matches = F.exists(
        extract_authors("line"), lambda name: name.isin(list(authors))
    )
    if THREAD_ENTRY in existing and SUBMISSION in existing:
        _clear_titles(warehouse, author_matches)

    def delete_author_rows(table: Table) -> int:
        return delete_where(
            warehouse, table, line_matches if table is REJECTED_LINE else author_matches
        )

    base_tables = [table for table in existing if not table.index_of]
    deleted_counts = map_concurrently(warehouse.spark, delete_author_rows, base_tables)
    refresh_indexes(warehouse)

    remaining_files = space.reclaim(
        warehouse, space.unused_files(warehouse, _TABLES_WITH_AUTHOR)
    ).left
    if remaining_files:
        _log.warning(
            "%d unused files may still hold erased rows; remove them",
            len(remaining_files),
        )
    return ErasureResult(
        dict(zip(base_tables, deleted_counts, strict=True)), remaining_files
    )


def _clear_titles(warehouse: Warehouse, author_matches: Column) -> None:
    thread_ids = (
        warehouse.read(SUBMISSION)
        .where(author_matches)
        .select(F.col("id").alias("submission_id"))
    )
    titled_entries = (
        warehouse.read(THREAD_ENTRY)
        .where(F.isnotnull("title"))
        .select("submission_id", "id")
    )
    updates = lookup_join(
        titled_entries, thread_ids, "submission_id", "left_semi"
    ).select("id", F.lit(None).cast(STRING).alias("title"))
    with temporary_folder(warehouse.spark, "titles") as folder:
        update_rows(warehouse, THREAD_ENTRY, materialize(updates, f"{folder}/rows"))
