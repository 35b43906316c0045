"""Incrementally sync a search index or lookup copy with its source table.

Each index commit records the last source table write that it reflects. The table's commit log lists
everything since: files of appended rows, and the keys of updated or deleted rows. Compaction
changes no rows, so it doesn't affect indexes. A refresh is safe to interrupt at any point, and
until it completes, results from the index can be corrected against the source table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame

from forumlake.storage import files
from forumlake.storage.log import DataFile, RowChange
from forumlake.storage.row_changes import delete_from_index
from forumlake.storage.warehouse import COVERAGE_KEY, Warehouse, get_coverage_position
from forumlake.tables import Table

Transform = Callable[[DataFrame], DataFrame]


class StaleIndexError(RuntimeError):
    """Raised when an index or lookup copy was built on a table version that no longer exists."""


def covering(warehouse: Warehouse, table: Table, df: DataFrame) -> dict[str, Any]:
    """Return coverage metadata for an index of `df`, or `{}` unless it reads every table file."""
    if warehouse.exists(table):
        manifest = warehouse.manifest(table)
        if {file.name for file in manifest.files} <= files.input_file_names(df):
            return {COVERAGE_KEY: get_coverage_position(manifest)}
    return {}


class IndexCoverage:
    """The sync state of an index or lookup copy, captured when this object is created.

    An index whose source table isn't in the warehouse is always current, as no load affects it.

    Args:
        columns: The source columns that the index depends on. Defaults to all columns.

    Attributes:
        last_write: The last source table write that the index reflects.
        is_stale: Whether the table has since been replaced, so the index needs a full rebuild.
        new_files: The source files that haven't been indexed yet.
        changes: The later writes that deleted rows or updated columns that the index depends on.
    """

    def __init__(
        self, warehouse: Warehouse, index: Table, columns: Collection[str] | None = None
    ) -> None:
        self._warehouse = warehouse
        self._index = index
        self._table = index.index_of
        self._index_manifest = warehouse.manifest(index)
        version, self.last_write = self._index_manifest.notes.get(
            COVERAGE_KEY, (None, 0)
        )
        self.is_stale = False
        self.new_files: list[DataFile] = []
        self.changes: list[RowChange] = []
        if not warehouse.exists(self._table):
            return
        self._manifest = manifest = warehouse.manifest(self._table)
        self.new_files = [
            file for file in manifest.files if file.last_load > self.last_write
        ]
        has_partly_indexed_file = any(
            file.first_load <= self.last_write for file in self.new_files
        )
        self.is_stale = (
            has_partly_indexed_file or version != get_coverage_position(manifest)[0]
        )
        indexed_columns = set(columns or self._table.columns)
        self.changes = [
            change
            for change in manifest.changes
            if change.write > self.last_write
            and (not change.columns or indexed_columns & {*change.columns})
        ]

    @property
    def is_current(self) -> bool:
        return not (self.is_stale or self.new_files or self.changes)

    def index_rows(self) -> DataFrame:
        """Read the index as of this object's creation, ignoring any later updates."""
        return self._warehouse.read(self._index, self._index_manifest)

    def corrected(self, results_df: DataFrame, query: Transform) -> DataFrame:
        """Correct results from the index to match running `query` on the full source table."""
        if self.changes:
            results_df = results_df.join(
                self._changed_keys(), self._table.key, "left_anti"
            )
        return (
            results_df.unionByName(query(self._missing_rows()))
            if self._lacks_rows()
            else results_df
        )

    def catch_up(self, build_entries: Transform) -> DataFrame:
        """Refresh the index, and return the new entries built from the unindexed rows.

        Entries for changed rows are deleted first. That doesn't advance the coverage position, so
        results stay correct if the refresh is interrupted at that point.
        """
        warehouse, index = self._warehouse, self._index
        if self.is_stale:
            table_name = self._table.name
            raise StaleIndexError(
                f"The {table_name} table was rewritten; build {index.name} anew"
            )
        if self.changes:
            delete_from_index(warehouse, index, self._changed_keys())
        if self._lacks_rows():
            metadata = {COVERAGE_KEY: get_coverage_position(self._manifest)}
            return warehouse.append(
                index, build_entries(self._missing_rows()), notes=metadata
            )
        if warehouse.exists(self._table) and self.last_write < self._last_change():
            warehouse.note(
                index, **{COVERAGE_KEY: get_coverage_position(self._manifest)}
            )
        return warehouse.read_files(index, [])

    def _last_change(self) -> int:
        return max((change.write for change in self._manifest.changes), default=0)

    def _has_altered_rows(self) -> bool:
        return any(change.columns for change in self.changes)

    def _lacks_rows(self) -> bool:
        return bool(self.new_files) or self._has_altered_rows()

    def _changed_keys(self) -> DataFrame:
        folders = [self._manifest.keys_folder(change.write) for change in self.changes]
        keys_df = self._warehouse.spark.read.schema(self._table.schema).parquet(
            *folders
        )
        return keys_df.select(self._table.key).distinct()

    def _missing_rows(self) -> DataFrame:
        new_df = self._warehouse.read_files(self._table, self.new_files)
        if not self._has_altered_rows():
            return new_df
        rewritten_files = [
            f
            for f in self._manifest.files
            if f.last_load <= self.last_write < f.written
        ]
        rewritten_df = self._warehouse.read_files(self._table, rewritten_files)
        return new_df.unionByName(
            rewritten_df.join(self._changed_keys(), self._table.key, "left_semi")
        )
