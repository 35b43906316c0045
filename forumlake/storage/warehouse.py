"""Parquet tables stored under one root folder and registered in the Spark SQL catalog.

Each table's data is stored in a numbered version folder, such as `comment/000002`. Appends and
file rewrites commit through that folder's transaction log. Replacing, truncating or dropping a
table creates a new version, which becomes visible only once its marker file exists. Every change
is therefore atomic, and an interrupted job leaves the previous data readable. Writes never delete
stored files; `maintenance.space` handles unreferenced ones.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.frames import fits_broadcast
from forumlake.operators.joins import lookup_join
from forumlake.operators.keys import exclude_stored_keys
from forumlake.session import map_concurrently
from forumlake.storage import files, key_ranges
from forumlake.storage.catalog import STATISTICS, Catalog, file_name_predicate
from forumlake.storage.log import (
    ConcurrentWriteError,
    DataFile,
    Manifest,
    RowChange,
    TableLog,
    Write,
)
from forumlake.tables import ALL_TABLES, Table

# Manifest note key for the source table version and commit that an index or lookup copy reflects.
COVERAGE_KEY = "covers"

_READY = ".ready"
_DROPPED = ".dropped"
_STOPPED = ".stopped"
_PROPERTIES_FILE = "_properties.json"
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"
_FILE_COUNT_THRESHOLD = 32
_MAX_KEYS_IN_FILTER = 100


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class _Version(NamedTuple):
    log: TableLog
    properties: dict[str, Any]

    @property
    def buckets(self) -> int | None:
        return self.properties["buckets"]


def file_name() -> Column:
    """Return a `_file` column with the name of each row's data file."""
    return F.col("_metadata.file_name").alias("_file")


def get_coverage_position(manifest: Manifest) -> list:
    """Return the `COVERAGE_KEY` value for an index that is up to date with this manifest."""
    return [manifest.folder.rpartition("/")[2], manifest.number]


def _noop_pre_commit() -> None:
    """Do nothing, so that the write commits immediately."""


class Warehouse:
    """The tables stored under `root`, registered in one catalog database.

    Opening a warehouse registers its stored statistics with the planner, then enables cost-based
    optimization unless the session has explicitly disabled it.

    Args:
        database: The SQL database name, as in `forum.comment`. Derived from `root` by default.
        buckets: The number of key buckets for new comment and submission tables. Bucketing lets
            a load check for existing keys without shuffling the stored data.
        sort_by_key: If those tables are unbucketed, sort each write by key so that a key maps to
            just one file per write. Existing tables keep their current layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        database: str | None = None,
        buckets: int | None = None,
        sort_by_key: bool = False,
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = (
            database or f"forum_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        self._layout = {"buckets": buckets, "sort_by_key": sort_by_key}
        self._versions: dict[str, _Version] = {}
        self._catalog = Catalog(spark, self.database, self.root)
        for table in self.tables():
            self.read(table)

    def tables(self) -> list[Table]:
        """List the existing tables."""
        names = files.list_names(self.spark, self.root)
        return [
            table for table in ALL_TABLES if table.name in names and self.exists(table)
        ]

    def indexes_of(self, table: Table) -> list[Table]:
        """List the table's existing search index and lookup copies."""
        return [
            index
            for index in ALL_TABLES
            if index.index_of is table and self.exists(index)
        ]

    def exists(self, table: Table) -> bool:
        if table.partition_of:
            return self.exists(table.partition_of[0])
        return self._current_version(table) is not None

    def sql_name(self, table: Table) -> str:
        """Return the qualified table name for use with `spark.sql` and `spark.table`."""
        return self._catalog.name(table)

    def folder(self, table: Table) -> str:
        """Return the table's current version folder, which may also contain unreferenced files."""
        version = self._current_version(table)
        if version is None:
            raise MissingTableError(f"{self.root} has no table {table.name}")
        return f"{self._home(table)}/{version}"

    def properties(self, table: Table) -> dict[str, Any]:
        """Return the properties that the table was written with."""
        return self._version(table).properties

    def manifest(self, table: Table) -> Manifest:
        """Return the table's current manifest of data files and metadata."""
        return self._version(table).log.manifest()

    def read(self, table: Table, as_of: Manifest | None = None) -> DataFrame:
        """Read the table's current snapshot, or the snapshot at an earlier manifest.

        Later writes don't affect the result as long as the files they replace still exist.
        """
        if table.partition_of:
            parent, value = table.partition_of
            return (
                self.read(parent)
                .where(F.col(parent.partition_by) == value)
                .select(*table.columns)
            )
        version = self._version(table)
        manifest = version.log.manifest()
        df = self._catalog.show(table, manifest, version.buckets)
        return (
            df
            if as_of in (None, manifest)
            else self._read_paths(table, as_of, as_of.files)
        )

    def read_files(self, table: Table, data_files: Sequence[DataFile]) -> DataFrame:
        """Read the given data files of a table."""
        manifest = self.manifest(table)
        if {file.path for file in data_files} == {file.path for file in manifest.files}:
            return self.read(table, manifest)
        return self._read_paths(table, manifest, data_files)

    def read_added(self, table: Table, since: Manifest) -> DataFrame:
        """Read rows appended since a manifest. Raise if they were compacted with older rows."""
        added = [
            file for file in self.manifest(table).files if file.last_load > since.number
        ]
        if self.folder(table) != since.folder or any(
            f.first_load <= since.number for f in added
        ):
            raise ValueError(
                f"The new rows of {table.name} aren't stored apart any more"
            )
        return self.read_files(table, added)

    def read_around(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return a pruned scan containing all rows with the given keys, and possibly others.

        Files are pruned by key range. For small key sets, predicate pushdown also skips pages.
        """
        keys, version = keys.select(table.key), self._version(table)
        manifest = version.log.manifest()
        candidates, n_keys = key_ranges.prune_files_by_keys(
            manifest.files, keys, version.buckets
        )
        if n_keys <= _MAX_KEYS_IN_FILTER:
            key_values = [key for (key,) in keys.dropna().collect()]
            return self.read_files(table, candidates).where(
                F.col(table.key).isin(key_values)
            )
        if version.buckets and 0 < len(candidates) < len(manifest.files):
            # Spark only uses bucketing metadata when the table is read through the catalog.
            return self.read(table, manifest).where(
                file_name_predicate(file.name for file in candidates)
            )
        return self.read_files(table, candidates)

    def fetch(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching `keys`. Duplicate keys don't duplicate rows."""
        return self.read_around(table, keys).join(
            keys.select(table.key), table.key, "left_semi"
        )

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for table in tables:
            if not self.exists(table):
                self._publish(table, None, {}, {})

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        notes: Mapping[str, Any] | None = None,
        before_commit: Callable[[], object] = _noop_pre_commit,
    ) -> DataFrame:
        """Atomically append rows to a table and return them, read back from the new files.

        Args:
            before_commit: Hook called after the files are written. It may block, or raise to abort.
        """
        with self._writing(table) as write:
            self._stage(table, rows, write, self._version(table))
            write.notes.update(notes or {})
            before_commit()
        return self.read_files(table, list(write.added.values()))

    def insert_absent(
        self,
        table: Table,
        rows: DataFrame,
        *,
        keys_like: DataFrame | None = None,
        before_commit: Callable[[], object] = _noop_pre_commit,
    ) -> DataFrame:
        """Append and return the rows whose key is not stored yet. `rows` must be unique by key.

        Unless the table is small, only the files that may contain one of the keys are scanned.

        Args:
            keys_like: An alternative source of all the keys, if `rows` is expensive to recompute.
        """
        existing_df = self.read(table)
        if len(
            self.manifest(table).files
        ) > _FILE_COUNT_THRESHOLD or not fits_broadcast(existing_df):
            existing_df = self.read_around(
                table, rows if keys_like is None else keys_like
            )
        return self.append(
            table,
            exclude_stored_keys(rows, existing_df, table.key),
            before_commit=before_commit,
        )

    def rewrite(
        self,
        table: Table,
        groups: Sequence[list[DataFile]],
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        *,
        changed_keys: DataFrame | None = None,
        changed_columns: Sequence[str] = (),
    ) -> None:
        """Atomically rewrite each file group as a single file, leaving other files unchanged.

        Args:
            groups: File groups, each within one partition and bucket, and written by one task.
            transform: Updates or deletes rows. Must preserve key, partition and any extra columns.
            changed_keys: The keys of the affected rows, recorded for index maintenance.
            changed_columns: The updated columns, or empty if the rows were deleted.
        """
        replaced = [file for group in groups for file in group]
        group_ids = [group_id for group_id, group in enumerate(groups) for _ in group]
        group_lookup = {
            "_file": [file.name for file in replaced],
            "_group": pa.array(group_ids, "int32"),
        }
        with self._writing(table) as write:
            paths_by_name = {file.name: file.path for file in write.before.files}
            if len(paths_by_name) < len(write.before.files):
                raise ValueError(
                    f"{table.name} has files of the same name; write it anew first"
                )
            if any(paths_by_name.get(file.name) != file.path for file in replaced):
                raise ValueError(f"{table.name} no longer has all the files to rewrite")

            df = self.read_files(table, replaced).select("*", file_name())
            df = lookup_join(
                df, self.spark.createDataFrame(pa.table(group_lookup)), "_file"
            )
            (
                transform(df.drop("_file"))
                .select(
                    *(name for name in table.columns if name != table.partition_by),
                    "_group",
                )
                .repartitionById(len(groups), "_group")
                .sortWithinPartitions("_group", *table.file_order)
                .write.parquet(
                    write.staging, partitionBy="_group", compression=self._codec(table)
                )
            )
            for staged in self._staged_files(table, write, self._version(table)):
                write.add(
                    staged, groups[int(staged.partition.rstrip("/").partition("=")[2])]
                )
            write.removed += replaced
            if changed_keys is not None and self.indexes_of(table):
                self._record_change(
                    write, changed_keys.select(table.key), changed_columns
                )

    def note(self, table: Table, **notes: Any) -> None:
        """Commit small JSON metadata values to the table's manifest."""
        with self._writing(table) as write:
            write.notes.update(notes)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        notes: Mapping[str, Any] | None = None,
        before_commit: Callable[[], object] = _noop_pre_commit,
        **properties: Any,
    ) -> DataFrame:
        """Atomically overwrite the table and return it. `rows` may read from the old version."""
        return self._publish(table, rows, properties, notes or {}, before_commit)

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently. Each table commits independently."""
        map_concurrently(
            self.spark,
            lambda table: self.replace(table, dfs_by_table[table]),
            dfs_by_table,
        )

    def truncate(self, table: Table) -> None:
        """Truncate a table, its lookup copies and its search index, preserving their layouts."""
        self._publish(table, None, self.properties(table), {})
        coverage = {COVERAGE_KEY: get_coverage_position(self.manifest(table))}
        for index in self.indexes_of(table):
            self._publish(index, None, self.properties(index), coverage)

    def drop(self, table: Table) -> None:
        """Drop a table, its lookup copies and its search index, if they exist."""
        for target in (*self.indexes_of(table), table):
            if self.exists(target):
                files.write_text(self.spark, self._next_folder(target) + _DROPPED)
            self._catalog.forget(target)

    def abandon_unfinished(self, tables: Sequence[Table] = ALL_TABLES) -> None:
        """Abort uncommitted writes, such as those left by a killed application.

        Their files are then treated as unreferenced. A write that is still running fails to commit.
        """
        for table in tables:
            names = files.list_names(self.spark, self._home(table))
            for name in filter(str.isdigit, names):
                if not {name + _READY, name + _STOPPED}.intersection(names):
                    files.write_text(
                        self.spark, f"{self._home(table)}/{name}{_STOPPED}"
                    )
            if self.exists(table) and self._version(table).log.write_in_progress():
                self.note(table)

    def superseded_folders(self, tables: Sequence[Table] = ALL_TABLES) -> list[str]:
        """List the folders of superseded, dropped or aborted table versions."""
        folders = []
        for table in tables:
            names = files.list_names(self.spark, self._home(table))
            latest = _latest_marker(names).partition(".")[0]
            obsolete = (
                n
                for n in names
                if n.isdigit() and (n < latest or n + _STOPPED in names)
            )
            folders += [f"{self._home(table)}/{name}" for name in obsolete]
        return folders

    def _home(self, table: Table) -> str:
        if table.partition_of:
            raise ValueError(
                f"{table.name} changes only with {table.partition_of[0].name}"
            )
        return f"{self.root}/{table.name}"

    def _current_version(self, table: Table) -> str | None:
        marker = _latest_marker(files.list_names(self.spark, self._home(table)))
        return marker.removesuffix(_READY) if marker.endswith(_READY) else None

    def _next_folder(self, table: Table) -> str:
        stems = [
            name.partition(".")[0]
            for name in files.list_names(self.spark, self._home(table))
        ]
        max_version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        return f"{self._home(table)}/{max_version + 1:06d}"

    def _version(self, table: Table) -> _Version:
        folder = self.folder(table)
        if folder not in self._versions:
            properties = json.loads(
                files.read_text(self.spark, f"{folder}/{_PROPERTIES_FILE}")
            )
            self._versions[folder] = _Version(TableLog(self.spark, folder), properties)
        return self._versions[folder]

    def _read_paths(
        self, table: Table, manifest: Manifest, data_files: Sequence[DataFile]
    ) -> DataFrame:
        if not data_files:
            return self.read(table).where("false")
        reader = self.spark.read.schema(table.schema).option(
            "basePath", manifest.folder
        )
        return reader.parquet(
            *(f"{manifest.folder}/{file.path}" for file in data_files)
        )

    def _layout_of(self, table: Table) -> dict[str, Any]:
        if not table.bucketed:
            return {"buckets": None}
        layout = self.properties(table) if self.exists(table) else self._layout
        return {name: layout.get(name) for name in self._layout}

    @contextmanager
    def _writing(self, table: Table) -> Iterator[Write]:
        with self._version(table).log.writing() as write:
            yield write
            if write.added or write.removed:
                write.notes[STATISTICS] = None
        self.read(table)

    def _publish(
        self,
        table: Table,
        rows: DataFrame | None,
        properties: Mapping[str, Any],
        notes: Mapping[str, Any],
        before_commit: Callable[[], object] = _noop_pre_commit,
    ) -> DataFrame:
        """Write a new table version, then atomically make it the current one."""
        folder = self._next_folder(table)
        version = _Version(
            TableLog(self.spark, folder), {**self._layout_of(table), **properties}
        )
        files.write_text(
            self.spark, f"{folder}/{_PROPERTIES_FILE}", json.dumps(version.properties)
        )
        try:
            if rows is not None or notes:
                with version.log.writing() as write:
                    write.notes.update(notes)
                    if rows is not None:
                        self._stage(table, rows, write, version)
            before_commit()
        except BaseException:
            files.write_text(self.spark, folder + _STOPPED)
            raise
        if files.exists(self.spark, folder + _STOPPED):
            raise ConcurrentWriteError(
                f"The write to {folder} was abandoned; try again"
            )
        files.write_text(self.spark, folder + _READY)
        self._versions[folder] = version
        return self.read(table)

    def _stage(
        self, table: Table, rows: DataFrame, write: Write, version: _Version
    ) -> None:
        rows = rows.select(*table.columns).to(table.schema)
        if version.buckets:
            self._catalog.write_bucketed(table, rows, write.staging, version.buckets)
        else:
            rows = (
                rows.orderBy(table.key)
                if version.properties.get("sort_by_key")
                else rows
            )
            codec = self._codec(table)
            rows.write.parquet(
                write.staging, partitionBy=table.partition_by, compression=codec
            )
        for staged in self._staged_files(table, write, version):
            write.add(staged)

    def _codec(self, table: Table) -> str | None:
        """Default to zstd for lookup copies and indexes, which are larger than their table."""
        return (
            self.spark.conf.get(_CODEC_CONFIG_KEY, "zstd") if table.index_of else None
        )

    def _staged_files(
        self, table: Table, write: Write, version: _Version
    ) -> list[DataFile]:
        """List staged files. For the large tables, add key ranges and exclude empty files."""
        folder = write.staging
        sizes = sorted(files.list_file_sizes(self.spark, folder).items())
        staged = [
            DataFile(path, size) for path, size in sizes if path.endswith(".parquet")
        ]
        if not table.bucketed or not staged:
            return staged
        folder_suffix = "/".join(folder.split("/")[-2:]) + "/"
        path = F.substring_index("_metadata.file_path", folder_suffix, -1).alias(
            "_file"
        )
        keys = (
            self.spark.read.schema(table.schema).parquet(folder).select(table.key, path)
        )
        ranges = key_ranges.measure(keys, table.key, version.buckets)
        return [
            f._replace(key_ranges=ranges[f.path]) for f in staged if f.path in ranges
        ]

    def _record_change(
        self, write: Write, keys: DataFrame, columns: Sequence[str]
    ) -> None:
        folder = write.before.keys_folder(write.number)
        keys.write.parquet(folder)
        for path in files.list_file_sizes(self.spark, folder):
            files.register_owned_file(f"{folder}/{path}")
        write.changes.append(RowChange(write.number, list(columns)))


def _latest_marker(names: list[str]) -> str:
    return max(
        (name for name in names if name.endswith((_READY, _DROPPED))), default=""
    )
