"""The first step of every load: decompress and parse each line exactly once."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.operators.keys import first_per_key
from forumlake.sources import records
from forumlake.sources.dumps import DUMP_ORDER, Dumps, has_prefix, is_dump_file
from forumlake.sources.records import COMMENTS, KINDS, SUBMISSIONS, RecordKind
from forumlake.storage.barring import extract_authors, with_blocked_flag
from forumlake.storage.scratch import materialize_measured, temporary_folder
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    BLOCKED_AUTHOR,
    COMMENT,
    REJECTED_LINE,
    SUBMISSION,
    SUBREDDIT,
    Table,
)

# The kind of dump file that feeds each table.
SOURCE_KIND_BY_TABLE = {
    COMMENT: COMMENTS,
    SUBMISSION: SUBMISSIONS,
    SUBREDDIT: SUBMISSIONS,
}

_MAX_NAMES_IN_WARNING = 20

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedBatch:
    """The classified lines of one run, with counts of accepted and bad lines."""

    judged: DataFrame
    n_accepted: dict[RecordKind, int]
    n_bad: int

    def accepted(self, kind: RecordKind) -> DataFrame:
        return records.accepted(self.judged, kind)

    def rejected(self) -> DataFrame:
        return records.rejected(self.judged)

    def offers(self, table: Table) -> DataFrame:
        """Return all candidate rows for a table, including duplicates."""
        return _get_candidate_rows(self.accepted(SOURCE_KIND_BY_TABLE[table]), table)

    def first_offers(self, table: Table) -> DataFrame:
        """Return the first candidate row in dump order for each key of a table."""
        return first_offers(self.accepted(SOURCE_KIND_BY_TABLE[table]), table)


@contextmanager
def take_in(dumps: Dumps, kinds: Sequence[RecordKind]) -> Iterator[ValidatedBatch]:
    """Parse the dumps and stage them in shared scratch space until the context exits.

    The budget check, the quarantine and each table then read only the columns they need, and losing
    an executor never forces an archive to be decompressed again.
    """
    classified = union_all(records.classify_lines(dumps, kind) for kind in kinds)
    classified = classified.withColumn("line", F.when(records.is_bad(), F.col("line")))
    n_accepted = {
        kind.table.name: F.count_if(has_prefix(kind.prefix) & records.is_accepted())
        for kind in kinds
    }
    with temporary_folder(dumps.spark, "intake") as temp_dir:
        staged, counts = materialize_measured(
            classified,
            f"{temp_dir}/lines",
            n_bad=F.count_if(records.is_bad()),
            **n_accepted,
        )
        yield ValidatedBatch(
            staged, {kind: counts[kind.table.name] for kind in kinds}, counts["n_bad"]
        )


def warn_about_unrecognized_files(dumps: Dumps) -> None:
    """Log unrecognized file names, since a misnamed dump would otherwise be skipped silently."""
    unrecognized = dumps.names.where(~is_dump_file()).distinct().orderBy("file_name")
    if names := [row.file_name for row in unrecognized.take(_MAX_NAMES_IN_WARNING)]:
        total = (
            len(names) if len(names) < _MAX_NAMES_IN_WARNING else unrecognized.count()
        )
        _log.warning(
            "Skipping %d files not named like dumps, such as %s",
            total,
            ", ".join(names),
        )


def to_subreddit_records(submission_records: DataFrame) -> DataFrame:
    """Select each submission's subreddit attributes, creation time and position in the dumps."""
    return submission_records.select(
        F.col("subreddit").alias("name"),
        F.col("subreddit_id").alias("id"),
        F.col("subreddit_subscribers").alias("subscribers"),
        F.col("subreddit_type").alias("type"),
        "created_utc",
        *DUMP_ORDER,
    )


def first_offers(accepted: DataFrame, table: Table) -> DataFrame:
    """Deduplicate accepted records into table rows, keeping the first per key in dump order.

    Subreddits are derived from all submission records, so a duplicate submission can still add one.
    """
    return first_per_key(
        _get_candidate_rows(accepted, table), table.key, DUMP_ORDER
    ).select(*table.columns)


def _get_candidate_rows(accepted: DataFrame, table: Table) -> DataFrame:
    return to_subreddit_records(accepted) if table is SUBREDDIT else accepted


def split_valid_and_rejected(
    dumps: Dumps, warehouse: Warehouse, accepted_folder: str
) -> None:
    """Quarantine all bad lines, with no error budget, and export valid records without loading.

    The records go to new Parquet folders `comment` and `submission` under `accepted_folder`.
    """
    with take_in(dumps, KINDS) as batch:
        quarantine(batch.rejected(), warehouse)
        for kind in KINDS:
            batch.accepted(kind).write.parquet(f"{accepted_folder}/{kind.table.name}")


def quarantine(rejected: DataFrame, warehouse: Warehouse) -> None:
    """Store bad lines for inspection, skipping those already quarantined from the same file.

    Lines that name a blocked author are dropped.
    """
    warehouse.create(REJECTED_LINE)
    key = F.struct("file_name", "line").alias("key")
    excluded_keys = warehouse.read(REJECTED_LINE).select(key)
    if warehouse.exists(BLOCKED_AUTHOR):
        line_authors = rejected.select(
            key, F.explode(extract_authors("line")).alias("author")
        )
        excluded_keys = excluded_keys.union(
            with_blocked_flag(line_authors, warehouse).where("is_barred").select("key")
        )
    new_lines = lookup_join(
        rejected.select("*", key), excluded_keys.distinct(), "key", "left_anti"
    )
    warehouse.append(REJECTED_LINE, new_lines.hint("rebalance"))
