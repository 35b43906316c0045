"""Compact the small files left by incremental loads into fewer, larger files.

Only small files are read, and no rows change. The table's log records which files each compacted
file replaced, so the search index and the lookup copies stay valid without being updated.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from forumlake.maintenance import planning, space
from forumlake.session import map_concurrently
from forumlake.storage.coverage import IndexCoverage
from forumlake.storage.log import DataFile
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import FILE_SUMMARY, Table

TARGET_FILE_BYTES = 256 << 20

# Maximum output files per commit, which bounds the work lost if a run is interrupted.
_FILES_PER_COMMIT = 2_000


class CompactionResult(NamedTuple):
    """The result of compacting one table.

    Attributes:
        replaced: The input files: deleted if this application wrote them, otherwise retained.
    """

    table: Table
    n_files_before: int
    n_files_after: int
    replaced: space.Reclaimed


def compact(
    warehouse: Warehouse,
    target_bytes: int = TARGET_FILE_BYTES,
    tables: Sequence[Table] | None = None,
) -> list[CompactionResult]:
    """Merge files smaller than half of `target_bytes` into files of up to about `target_bytes`.

    Afterwards each partition or bucket has at most one small file, so a second run is a no-op.
    Each merge commits atomically, and an interrupted run can simply be rerun.

    Args:
        tables: Defaults to all existing tables, including the search index and the lookup copies.
    """
    if target_bytes <= 0:
        raise ValueError(f"A target of {target_bytes} bytes leaves no room for rows")
    tables = warehouse.tables() if tables is None else tables
    initial_manifests = {table: warehouse.manifest(table) for table in tables}
    replaced_paths: set[str] = set()

    def compact_table(table: Table) -> None:
        folder = warehouse.folder(table)
        watermarks = sorted(
            IndexCoverage(warehouse, i).last_write for i in warehouse.indexes_of(table)
        )
        # An output file is smaller than its inputs combined, so it may need compacting again.
        while groups := group_small_files(
            warehouse.manifest(table).files, target_bytes, watermarks
        ):
            groups = groups[:_FILES_PER_COMMIT]
            warehouse.rewrite(table, groups)
            replaced_paths.update(
                [f"{folder}/{file.path}" for group in groups for file in group]
            )

    # Compact the summary table last, because the other tables' new files add rows to it.
    summary_tables = [table for table in tables if table is FILE_SUMMARY]
    map_concurrently(
        warehouse.spark,
        compact_table,
        [table for table in tables if table not in summary_tables],
    )
    planning.update_statistics(warehouse)
    for table in summary_tables:
        compact_table(table)

    unused = (
        file
        for file in space.unused_files(warehouse, tables)
        if file.path in replaced_paths
    )
    reclaimed = (
        space.reclaim(warehouse, unused) if replaced_paths else space.Reclaimed([], [])
    )
    return [
        CompactionResult(
            table,
            len(initial_manifests[table].files),
            len(warehouse.manifest(table).files),
            space.Reclaimed(
                *([f for f in files if f.table is table] for files in reclaimed)
            ),
        )
        for table in tables
    ]


def group_small_files(
    files: Iterable[DataFile], target_bytes: int, watermarks: Sequence[int] = ()
) -> list[list[DataFile]]:
    """Bin-pack the small files of each partition and bucket into groups of two or more.

    Files are packed by key range, then load order, which keeps the output files' ranges narrow.

    Args:
        watermarks: Write sequence numbers in ascending order. Files aren't merged across a
            watermark, so an index that is current up to it can still identify the new rows.
    """
    candidates = defaultdict(list)
    for file in files:
        if 2 * file.size < target_bytes:
            candidates[
                file.partition, file.bucket, bisect_left(watermarks, file.last_load)
            ].append(file)

    groups: list[list[DataFile]] = []
    for small_files in candidates.values():
        remaining_bytes = -1
        for file in sorted(
            small_files, key=lambda f: (f.key_ranges or [], f.first_load, f.path)
        ):
            if file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = target_bytes
            groups[-1].append(file)
            remaining_bytes -= file.size
    return [group for group in groups if len(group) > 1]
