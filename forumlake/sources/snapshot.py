"""Read a snapshot folder: an archive's stored tables and pending dumps, one Parquet table each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumlake.sources.archives import LINE_SCHEMA
from forumlake.sources.dumps import Dumps
from forumlake.tables import (
    COMMENT,
    INT,
    SUBMISSION,
    SUBMISSION_FLAGS,
    SUBREDDIT,
    Table,
    struct_of,
)

_MAX_STOP_WORDS = 100_000
_BYTES_PER_BATCH = 64 << 30

_SNAPSHOT_TABLE_NAMES = {
    COMMENT: "forum_comments",
    SUBMISSION: "forum_submissions",
    SUBREDDIT: "forum_subreddits",
}
SCHEMAS: dict[str, StructType | str] = {
    **{name: table.schema for table, name in _SNAPSHOT_TABLE_NAMES.items()},
    "dump_lines": LINE_SCHEMA,
    "dump_archives": "file_name string, content binary",
    "staged_submissions": struct_of(
        SUBMISSION.columns | dict.fromkeys(SUBMISSION_FLAGS, INT)
    ),
    "saved_searches": "search_id long, terms string",
    "stop_words": "word string",
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to tables at `<folder>/<name>.parquet`, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table in size-limited micro-batches, picking up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        path_glob = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).parquet(path_glob)

    def stored(self, table: Table) -> DataFrame:
        """Read one of the three core tables."""
        return self.read(_SNAPSHOT_TABLE_NAMES[table])

    @property
    def core_tables(self) -> dict[Table, DataFrame]:
        return {table: self.stored(table) for table in _SNAPSHOT_TABLE_NAMES}

    @property
    def comments(self) -> DataFrame:
        return self.stored(COMMENT)

    @property
    def submissions(self) -> DataFrame:
        return self.stored(SUBMISSION)

    @property
    def subreddits(self) -> DataFrame:
        return self.stored(SUBREDDIT)

    @property
    def dumps(self) -> Dumps:
        """The dumps pending ingestion."""
        return Dumps.from_lines(self.read("dump_lines"))

    def stop_words(self) -> list[str]:
        """Return the search stop words. The list is size-limited because every task receives it."""
        rows = self.read("stop_words").coalesce(1).take(_MAX_STOP_WORDS + 1)
        if len(rows) > _MAX_STOP_WORDS:
            raise ValueError(
                f"A stop-word list can hold at most {_MAX_STOP_WORDS} words"
            )
        return sorted(row.word for row in rows)
