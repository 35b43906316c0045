"""Register a warehouse's tables in the Spark SQL catalog.

`comment_files` is an external table over the whole folder, which carries the layout and the
statistics. `comment` is a view restricted to the files in the manifest. Spark evaluates the view's
file-name predicate before it opens any file.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections import defaultdict
from collections.abc import Iterable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forumlake.storage import files
from forumlake.storage.log import DATA_FILE, Manifest
from forumlake.tables import NAMED_PARTITIONS, Table

# Commit log metadata key for table statistics, which follow Spark's `CatalogStatistics` structure.
STATISTICS = "statistics"

_FILE_NAME = "_metadata.file_name"
_COST_BASED_PLANNING = ("spark.sql.cbo.enabled", "spark.sql.cbo.joinReorder.enabled")


class _RegisteredState(NamedTuple):
    folder: str
    number: int
    condition: str


class Catalog:
    """A database in the session catalog, kept in sync with the tables' commit logs."""

    def __init__(self, spark: SparkSession, database: str, root: str) -> None:
        self._spark, self._database = spark, database
        self._shown: dict[Table, _RegisteredState] = {}
        self._locks: dict[Table, threading.Lock] = defaultdict(threading.Lock)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :root", {"root": root}
        )

    def name(self, table: Table) -> str:
        return f"`{self._database}`.{table.name}"

    def show(
        self, table: Table, manifest: Manifest, n_buckets: int | None
    ) -> DataFrame:
        """Register a manifest's files under the table's name, and return a DataFrame over them."""
        with self._locks[table]:
            state, files_table = self._shown.get(table), self._files_name(table)
            if (
                state is None
                or state.folder != manifest.folder
                or state.number < manifest.number
            ):
                state = self._shown[table] = self._register(
                    table, manifest, n_buckets, state
                )
            # Another thread may have already registered a later commit.
            is_registered = state.number == manifest.number
            condition = (
                state.condition
                if is_registered
                else self._condition(files_table, manifest)
            )
            return self._spark.table(files_table).where(condition)

    def forget(self, table: Table) -> None:
        for name in (
            *map(self.name, [*_named_partitions(table), table]),
            self._files_name(table),
        ):
            self._free(name)
        self._shown.pop(table, None)

    def write_bucketed(
        self, table: Table, df: DataFrame, folder: str, n_buckets: int
    ) -> None:
        """Write one sorted file per bucket. Spark only supports this for catalog tables."""
        staging_table = f"{self.name(table)}_pending"
        self._create(table, staging_table, folder, n_buckets)
        try:
            # Streaming micro-batches run in a cloned session, which has its own table cache.
            self._forget_listing(df.sparkSession, staging_table)
            df.repartition(n_buckets, table.key).write.insertInto(staging_table)
        finally:
            self._spark.sql(f"DROP TABLE {staging_table}")

    def _files_name(self, table: Table) -> str:
        return f"{self.name(table)}_files"

    def _register(
        self,
        table: Table,
        manifest: Manifest,
        n_buckets: int | None,
        previous: _RegisteredState | None,
    ) -> _RegisteredState:
        spark = self._spark
        files_table = self._files_name(table)
        if previous is None or previous.folder != manifest.folder:
            self._create(table, files_table, manifest.folder, n_buckets)
        if table.partition_by:
            spark.catalog.recoverPartitions(files_table)
        self._set_statistics(files_table, manifest.notes.get(STATISTICS))
        self._forget_listing(spark, files_table)

        condition = self._condition(files_table, manifest)
        view_queries = {table: f"SELECT * FROM {files_table} WHERE {condition}"}
        for partition in _named_partitions(table):
            partition_filter = f"{table.partition_by} = '{partition.partition_of[1]}'"
            columns = ", ".join(partition.columns)
            view_queries[partition] = (
                f"SELECT {columns} FROM {self.name(table)} WHERE {partition_filter}"
            )
        for view, query in view_queries.items():
            if previous is None:
                self._free(self.name(view), keep_view=True)
            spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")
        return _RegisteredState(manifest.folder, manifest.number, condition)

    def _condition(self, files_table: str, manifest: Manifest) -> str:
        """Build the manifest's file predicate. It stays valid as newer file names sort later."""
        names = {file.name for file in manifest.files}
        if not names:
            return "false"
        first, last = min(names), max(names)
        condition = f"{_FILE_NAME} >= '{first}' AND {_FILE_NAME} <= '{last}'"
        if manifest.has_gaps or not DATA_FILE.fullmatch(first):
            listed_names = files.input_file_names(self._spark.table(files_table))
            if unreferenced := [
                name for name in listed_names - names if first < name < last
            ]:
                condition += f" AND NOT {file_name_predicate(unreferenced)}"
        return condition

    def _create(
        self, table: Table, name: str, folder: str, n_buckets: int | None
    ) -> None:
        layout = ""
        if table.partition_by:
            layout = f"PARTITIONED BY ({table.partition_by})"
        elif n_buckets:
            layout = f"CLUSTERED BY ({table.key}) SORTED BY ({table.key}) INTO {n_buckets:d} BUCKETS"
        columns = ", ".join(
            f"`{c}` {dtype.simpleString()}" for c, dtype in table.columns.items()
        )

        # Don't recreate a table whose definition is unchanged, as it may have concurrent readers.
        fingerprint = hashlib.sha256(
            f"{folder} {columns} {layout}".encode()
        ).hexdigest()
        catalog = self._spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).description == fingerprint:
                return
            self._free(name)
        self._spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {layout}"
            f" COMMENT '{fingerprint}' LOCATION :folder",
            {"folder": folder},
        )

    def _free(self, name: str, keep_view: bool = False) -> None:
        """Drop an external table or view. Raise for a managed table to avoid deleting its files."""
        catalog = self._spark.catalog
        table_type = (
            catalog.getTable(name).tableType if catalog.tableExists(name) else None
        )
        if table_type == "EXTERNAL":
            self._spark.sql(f"DROP TABLE {name}")
        elif table_type == "VIEW" and not keep_view:
            self._spark.sql(f"DROP VIEW {name}")
        elif table_type not in (None, "VIEW"):
            raise FileExistsError(
                f"{name} isn't a table of this warehouse; use another database"
            )

    def _set_statistics(self, name: str, statistics: dict[str, Any] | None) -> None:
        """Pass stored statistics to the planner via the JVM, since SQL can only recompute them."""
        jvm, catalog_stats = self._spark._jvm, None
        if statistics:
            jackson = jvm.com.fasterxml.jackson
            mapper = jackson.databind.ObjectMapper()
            mapper.registerModule(jackson.module.scala.DefaultScalaModule())
            mapper.configure(
                jackson.databind.DeserializationFeature.USE_LONG_FOR_INTS, True
            )
            stats_class = (
                jvm.org.apache.spark.sql.catalyst.catalog.CatalogStatistics._java_lang_class
            )
            catalog_stats = mapper.readValue(json.dumps(statistics), stats_class)
            for config_key in _COST_BASED_PLANNING:
                self._spark.conf.set(
                    config_key, self._spark.conf.get(config_key, "true")
                )
        catalog, identifier = _session_catalog(self._spark, name)
        catalog.alterTableStats(
            identifier, getattr(jvm, "scala.Option").apply(catalog_stats)
        )

    @staticmethod
    def _forget_listing(spark: SparkSession, name: str) -> None:
        """Invalidate the cached file listing.

        Unlike `REFRESH TABLE`, this doesn't change which files existing DataFrames read.
        """
        catalog, identifier = _session_catalog(spark, name)
        catalog.invalidateCachedTable(identifier)


def file_name_predicate(names: Iterable[str]) -> str:
    """Return a SQL predicate that restricts a file scan to the given file names."""
    quoted = (
        "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for name in sorted(names)
    )
    return f"{_FILE_NAME} IN ({', '.join(quoted)})"


def _named_partitions(table: Table) -> list[Table]:
    return [
        partition
        for partition in NAMED_PARTITIONS
        if partition.partition_of[0] is table
    ]


def _session_catalog(spark: SparkSession, name: str):
    state = spark._jsparkSession.sessionState()
    return state.catalog(), state.sqlParser().parseTableIdentifier(name)
