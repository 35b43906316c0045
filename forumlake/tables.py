"""Table definitions for the warehouse data model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def struct_of(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        key: The primary key column. Parquet does not enforce uniqueness, so writers must.
        bucketed: Whether rows are looked up by `key`. If so, the files have key ranges, and are
            bucketed or sorted by the key when the warehouse enables it.
        sorted_by: The sort columns, if different from the key.
        partition_by: The partition column, if any. Must be the last column.
        index_of: The base table that this table indexes.
        partition_of: The parent table and partition value that this table is a read-only view of.
    """

    name: str
    columns: dict[str, DataType]
    key: str | None = None
    bucketed: bool = False
    sorted_by: tuple[str, ...] = ()
    partition_by: str | None = None
    index_of: Table | None = None
    partition_of: tuple[Table, str] | None = None

    @property
    def schema(self) -> StructType:
        return struct_of(self.columns)

    @property
    def file_order(self) -> tuple[str, ...]:
        """The sort columns within a sorted file, ending with the primary key if there is one."""
        key = (self.index_of or self).key
        return (*self.sorted_by, key) if key else self.sorted_by

    def __repr__(self) -> str:
        return f"Table({self.name})"


def _sorted_copy(table: Table, *sort_cols: str) -> Table:
    return Table(
        f"{table.name}_by_{sort_cols[0]}",
        table.columns,
        sorted_by=sort_cols,
        index_of=table,
    )


# Core archive tables. Timestamps are epoch seconds, and 0 means unknown.

COMMENT = Table(
    "comment",
    {
        "id": STRING,
        "text": STRING,
        "submission_id": STRING,
        "parent_id": STRING,
        "subreddit": STRING,
        "author": STRING,
        "score": LONG,
        "created_utc": LONG,
    },
    key="id",
    bucketed=True,
)
SUBMISSION = Table(
    "submission",
    {
        "id": STRING,
        "author": STRING,
        "author_created_utc": LONG,
        "created_utc": LONG,
        "domain": STRING,
        "is_original_content": BOOLEAN,
        "is_self": BOOLEAN,
        "name": STRING,
        "num_comments": LONG,
        "num_crossposts": LONG,
        "over18": BOOLEAN,
        "pinned": BOOLEAN,
        "score": LONG,
        "subreddit": STRING,
        "thumbnail": STRING,
        "title": STRING,
        "total_awards_received": LONG,
        "upvote_ratio": DOUBLE,
        "url": STRING,
        "url_overridden_by_dest": STRING,
        "view_count": LONG,
    },
    key="id",
    bucketed=True,
)
SUBREDDIT = Table(
    "subreddit",
    {"name": STRING, "id": STRING, "subscribers": LONG, "type": STRING},
    key="name",
)
CORE_TABLES = (COMMENT, SUBMISSION, SUBREDDIT)

SUBMISSION_FLAGS = tuple(
    name for name, data_type in SUBMISSION.columns.items() if data_type == BOOLEAN
)

# Quarantine tables for rejected rows.

REJECTED_LINE = Table(
    "rejected_line",
    {"file_name": STRING, "line_no": LONG, "line": STRING, "reason": STRING},
)
REJECTED_SUBMISSION = Table(
    "rejected_submission",
    SUBMISSION.columns | dict.fromkeys(SUBMISSION_FLAGS, INT) | {"reason": STRING},
)

# Blocklist of authors whose rows must never be re-ingested.

BLOCKED_AUTHOR = Table("barred_author", {"name_sha256": STRING}, key="name_sha256")

# Variants of the comment table.

COMMENT_TRIAL = Table("comment_trial", COMMENT.columns, key="id")
COMMENT_CHECKED = Table(
    "comment_checked",
    COMMENT.columns | {"state": STRING},
    key="id",
    partition_by="state",
)
COMMENT_LINKED = Table(
    "comment_linked",
    COMMENT.columns,
    key="id",
    partition_of=(COMMENT_CHECKED, "linked"),
)
COMMENT_ORPHAN = Table(
    "comment_orphan",
    COMMENT.columns,
    key="id",
    partition_of=(COMMENT_CHECKED, "orphan"),
)
COMMENT_UNPLACED = Table("comment_unplaced", COMMENT.columns, key="id")
COMMENT_SEARCHABLE = Table(
    "comment_searchable", COMMENT.columns | {"tsv": ArrayType(STRING)}, key="id"
)

# Derived tables that act as secondary indexes.

POSTING = Table(
    "posting",
    {"lexeme": STRING, "id": STRING, "file_tag": LONG, "shard": INT},
    sorted_by=("lexeme",),
    partition_by="shard",
    index_of=COMMENT,
)
COMMENT_PARTITIONED = Table(
    "comment_partitioned",
    COMMENT.columns | {"partition_no": INT},
    partition_by="partition_no",
    index_of=COMMENT,
)
COMMENT_BY_SUBREDDIT = _sorted_copy(COMMENT, "subreddit", "author")
COMMENT_BY_AUTHOR = _sorted_copy(COMMENT, "author")
SUBMISSION_BY_SUBREDDIT = _sorted_copy(SUBMISSION, "subreddit", "author")
SUBMISSION_BY_AUTHOR = _sorted_copy(SUBMISSION, "author")

# Materialized results.

COLUMN_PROFILE = Table(
    "column_profile",
    {
        "table_name": STRING,
        "column_name": STRING,
        "n_rows": LONG,
        "n_null": LONG,
        "n_distinct": LONG,
        "min_text": STRING,
        "max_text": STRING,
        "min_number": DOUBLE,
        "max_number": DOUBLE,
    },
)
FILE_SUMMARY = Table(
    "file_summary",
    {
        "table_name": STRING,
        "file_name": STRING,
        "column_name": STRING,
        "n_rows": LONG,
        "n_null": LONG,
        "least": LONG,
        "greatest": LONG,
        "least_number": DOUBLE,
        "greatest_number": DOUBLE,
        "n_bytes": LONG,
        "most_bytes": LONG,
        "values": BinaryType(),
        "numbers": BinaryType(),
    },
)
MONTHLY_AUTHORS = Table(
    "monthly_authors", {"month_no": INT, "n_comments": LONG, "authors": BinaryType()}
)
SUGGESTION = Table(
    "suggestion", {"author": STRING, "position": INT, "subreddit": STRING}
)
THREAD_ENTRY = Table(
    "thread_entry",
    {
        "submission_id": STRING,
        "position": LONG,
        "indent": INT,
        "id": STRING,
        "author": STRING,
        "score": LONG,
        "text": STRING,
        "title": STRING,
    },
    key="id",
    sorted_by=("submission_id", "position"),
)

ALL_TABLES = (
    *CORE_TABLES,
    REJECTED_LINE,
    REJECTED_SUBMISSION,
    BLOCKED_AUTHOR,
    COMMENT_TRIAL,
    COMMENT_CHECKED,
    COMMENT_UNPLACED,
    COMMENT_SEARCHABLE,
    POSTING,
    COMMENT_PARTITIONED,
    COMMENT_BY_SUBREDDIT,
    COMMENT_BY_AUTHOR,
    SUBMISSION_BY_SUBREDDIT,
    SUBMISSION_BY_AUTHOR,
    COLUMN_PROFILE,
    FILE_SUMMARY,
    MONTHLY_AUTHORS,
    SUGGESTION,
    THREAD_ENTRY,
)
NAMED_PARTITIONS = (COMMENT_LINKED, COMMENT_ORPHAN)
