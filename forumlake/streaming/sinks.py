"""Parquet sinks with exactly-once micro-batch commits.

Each batch is written to its own folder and committed by a marker file. If Spark replays an
interrupted batch, readers use one committed attempt and ignore the others. Reading with `before`
returns the state at the start of that batch, no matter how often it is replayed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlake.operators.keys import first_per_key
from forumlake.storage import files
from forumlake.tables import BOOLEAN, LONG, struct_of

PARTS_PER_COMPACTION = 32

_DONE_SUFFIX = ".done"
_KEY_BUCKETS = 16
_MAX_KEYS_IN_FILTER = 1_000
_MOST_BROADCAST_KEYS = 1_000_000


class _Part(NamedTuple):
    batch_id: int
    is_whole_table: bool
    path: str


class AppendTable:
    """A sink table that each batch appends rows to.

    Args:
        compact: Selects the rows to retain during compaction. If set, the table is periodically
            compacted into a single part to keep reads fast.
        key: The lookup column for `read_matching`. Parts are hash-partitioned and sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        compact: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._compact = compact
        self._key = key

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Write and commit a batch's rows."""
        rows = rows.select(*self._schema.names)
        kind = "added"
        if self._compact and self.n_parts(batch_id) >= PARTS_PER_COMPACTION:
            rows = self._compact(rows.unionByName(self.read(batch_id)))
            kind = "whole"
        path = f"{self._folder}/{batch_id:09d}-{kind}-{uuid.uuid4().hex}"
        if self._key:
            bucketed_df = rows.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            sorted_df = bucketed_df.sortWithinPartitions("bucket", self._key)
            sorted_df.write.partitionBy("bucket").parquet(path)
        else:
            rows.write.parquet(path)
        files.write_text(self._spark, path + _DONE_SUFFIX)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those before the given batch id."""
        return self._read_folders([part.path for part in self._parts(before)])

    def read_matching(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return the rows whose key appears in `lookup_df`, which is evaluated more than once.

        Partition pruning and predicate pushdown limit the scan to pages that may contain the keys.
        Stored rows are only shuffled if there are over a million keys.
        """
        key, parts = F.col(self._key), self._parts(before)
        if not parts:
            return self._read_folders([])
        keys = lookup_df.select(key).dropna().distinct()
        key_stats = keys.agg(
            F.count("*"), F.min(key), F.max(key), F.collect_set(self._bucket())
        )
        n_keys, min_key, max_key, buckets = key_stats.first()
        partition_names = {f"bucket={bucket}" for bucket in buckets}
        # Parts written before the table had a key are unpartitioned, so all their files are read.
        df = self._read_folders(
            [
                f"{part.path}/{name}"
                for part in parts
                for name in files.list_names(self._spark, part.path)
                if name in partition_names or name.endswith(".parquet")
            ]
        )
        if n_keys <= _MAX_KEYS_IN_FILTER:
            return df.where(key.isin([row[0] for row in keys.collect()]))
        keys = F.broadcast(keys) if n_keys <= _MOST_BROADCAST_KEYS else keys
        matched_df = df.where(key.between(min_key, max_key)).join(
            keys, self._key, "left_semi"
        )
        return matched_df.select(*self._schema.names)

    def n_parts(self, before: int | None = None) -> int:
        """Count the part folders that a read has to combine."""
        return len(self._parts(before))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(_KEY_BUCKETS))

    def _read_folders(self, paths: list[str]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)

    def _parts(self, before: int | None) -> list[_Part]:
        parts: dict[int, _Part] = {}
        for name in files.list_names(self._spark, self._folder):
            if name.endswith(_DONE_SUFFIX):
                batch_id, kind, _ = name.split("-")
                path = f"{self._folder}/{name.removesuffix(_DONE_SUFFIX)}"
                parts[int(batch_id)] = _Part(int(batch_id), kind == "whole", path)
        visible = [
            part for part in parts.values() if before is None or part.batch_id < before
        ]
        base_batch_id = max(
            (part.batch_id for part in visible if part.is_whole_table), default=0
        )
        return [part for part in visible if part.batch_id >= base_batch_id]


class UpsertTable:
    """A merge-on-read sink table in which each batch upserts or deletes rows by key.

    Each batch writes only its changes, and readers select the latest change per key.

    Args:
        found_by: The key column to partition and sort changes by, for `read(matching=...)`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        found_by: str | None = None,
    ) -> None:
        log_schema = StructType(
            [*schema, *struct_of({"_batch": LONG, "is_removed": BOOLEAN})]
        )
        self._changes = AppendTable(
            spark, folder, log_schema, compact=self._latest, key=found_by
        )
        self._columns = schema.names
        self._key = list(key)

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Commit one change per key. A row with `is_removed` set to true deletes its key."""
        if "is_removed" not in changes.columns:
            changes = changes.withColumn("is_removed", F.lit(False))
        self._changes.commit(
            batch_id, changes.withColumn("_batch", F.lit(batch_id).cast("long"))
        )

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch `before`.

        Args:
            narrow: A filter applied before the shuffle by key. If it keeps a change, it must also
                keep all later changes for that key.
            matching: Rows with the `found_by` values to look up. Only their partitions are read.
        """
        if matching is None:
            changes = self._changes.read(before)
        else:
            changes = self._changes.read_matching(matching, before)
        if narrow:
            changes = narrow(changes)
        if self._changes.n_parts(before) > 1:
            changes = self._latest(changes)
        return changes.where(~F.col("is_removed")).select(*self._columns)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self._key, [F.desc("_batch")]).where(
            ~F.col("is_removed")
        )
