"""Load dumps into the comment, submission and subreddit tables.

A load only inserts rows with new keys and never updates existing rows. It is therefore idempotent,
and an interrupted load can be completed by rerunning it. Comments are loaded even if their
submission is missing, since it may belong to a month that isn't loaded yet. Rows from erased
authors are excluded (see `storage.barring`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.ingest.budget import DEFAULT_ERROR_BUDGET, check_run_budget
from forumlake.ingest.intake import (
    SOURCE_KIND_BY_TABLE,
    ValidatedBatch,
    to_subreddit_records,
    quarantine,
    take_in,
    warn_about_unrecognized_files,
)
from forumlake.operators.keys import first_per_key
from forumlake.session import map_concurrently, meanwhile
from forumlake.sources.dumps import DUMP_ORDER, Dumps
from forumlake.sources.jdbc import Database
from forumlake.sources.records import SUBMISSIONS, read_records
from forumlake.storage.barring import drop_blocked_authors
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    COMMENT,
    CORE_TABLES,
    REJECTED_LINE,
    SUBMISSION,
    SUBREDDIT,
    Table,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The inserted rows and line counts of a load.

    Attributes:
        inserted: The new rows of each table, as stored.
        n_offered: The number of accepted source lines for each table, including duplicates.
    """

    inserted: dict[Table, DataFrame]
    n_offered: dict[Table, int]
    n_bad: int


def _log_progress(table: Table) -> None:
    _log.info("The %s table is loaded", table.name)


def load(
    dumps: Dumps,
    warehouse: Warehouse,
    tables: Sequence[Table] = CORE_TABLES,
    *,
    budget: int = DEFAULT_ERROR_BUDGET,
    on_table_written: Callable[[Table], None] = _log_progress,
) -> LoadResult:
    """Insert new rows from the dumps into the given tables, creating any missing tables.

    Raises:
        ErrorBudgetExceeded: If there are more than `budget` bad lines. The bad lines are still
            quarantined, and no other table is modified.
    """
    with screened(dumps, tables, warehouse, budget) as batch:
        return LoadResult(
            inserted=insert(batch, warehouse, tables, on_table_written),
            n_offered={
                table: batch.n_accepted[SOURCE_KIND_BY_TABLE[table]] for table in tables
            },
            n_bad=batch.n_bad,
        )


def insert(
    batch: ValidatedBatch,
    warehouse: Warehouse,
    tables: Sequence[Table],
    on_table_written: Callable[[Table], None] = _log_progress,
) -> dict[Table, DataFrame]:
    """Insert the new rows of a batch from `screened` into the tables, and return them as stored.

    All tables are written concurrently, but submissions are committed only after subreddits.
    """
    spark, inserted = warehouse.spark, {}
    warehouse.create(*tables)

    def write_table(
        table: Table, before_commit: Callable[[], object] = lambda: None
    ) -> None:
        if table in tables:
            rows = drop_blocked_authors(batch.first_offers(table), warehouse)
            candidates = batch.offers(table)
            inserted[table] = warehouse.insert_absent(
                table, rows, keys_like=candidates, before_commit=before_commit
            )
            on_table_written(table)

    with (
        meanwhile(spark, lambda: write_table(COMMENT)),
        meanwhile(spark, lambda: write_table(SUBREDDIT)) as subreddit_future,
    ):
        write_table(SUBMISSION, before_commit=subreddit_future.result)
    return {table: inserted[table] for table in tables}


def load_folder(
    dump_path: str,
    warehouse: Warehouse,
    *,
    month: str | None = None,
    budget: int = DEFAULT_ERROR_BUDGET,
) -> LoadResult:
    """Load all dumps at a path (see `Dumps.at`), or only the files for one month (`YYYY-MM`)."""
    dumps = Dumps.at(warehouse.spark, dump_path)
    return load(
        dumps if month is None else dumps.of_month(month), warehouse, budget=budget
    )


def load_database(
    dumps: Dumps,
    database: Database,
    warehouse: Warehouse,
    *,
    budget: int = DEFAULT_ERROR_BUDGET,
) -> dict[Table, int]:
    """Load the dumps into a relational database, and return the inserted row count per table.

    The warehouse only stores the quarantine and the list of blocked authors.
    """
    with screened(dumps, CORE_TABLES, warehouse, budget) as batch:
        database.create(*CORE_TABLES)

        def write_sequentially(tables: Sequence[Table]) -> dict[Table, int]:
            rows = {
                table: drop_blocked_authors(batch.first_offers(table), warehouse)
                for table in tables
            }
            return {
                table: database.insert_absent(table, rows[table]) for table in tables
            }

        # Subreddits must be inserted before their submissions. Comments can load concurrently.
        table_groups = [(SUBREDDIT, SUBMISSION), (COMMENT,)]
        post_counts, comment_counts = map_concurrently(
            database.spark, write_sequentially, table_groups
        )
        return post_counts | comment_counts


def refresh_subreddits(dumps: Dumps, warehouse: Warehouse) -> DataFrame:
    """Upsert each subreddit from its latest submission, unlike a load, which keeps the first.

    Returns the new table with an `action` per row: `inserted`, `updated` or `kept`.
    """
    warehouse.create(SUBREDDIT)
    existing = warehouse.read(SUBREDDIT)
    newest_first = [F.desc(name) for name in ("created_utc", *DUMP_ORDER)]
    # Existing rows have no timestamp, so they sort last and are kept only if absent from the dumps.
    incoming = to_subreddit_records(read_records(dumps, SUBMISSIONS))
    versions = incoming.unionByName(existing, allowMissingColumns=True)
    refreshed = warehouse.replace(
        SUBREDDIT, first_per_key(versions, "name", newest_first)
    )

    attributes = F.struct("id", "subscribers", "type")
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(attributes), "kept")
        .otherwise("updated")
    )
    joined = refreshed.join(
        existing.select("name", attributes.alias("old")), "name", "left"
    )
    return joined.select(*SUBREDDIT.columns, action.alias("action"))


@contextmanager
def screened(
    dumps: Dumps,
    tables: Sequence[Table],
    warehouse: Warehouse,
    budget: int = DEFAULT_ERROR_BUDGET,
) -> Iterator[ValidatedBatch]:
    """Parse the tables' source files, check the error budget and quarantine the bad lines.

    The quarantine is written in the background and is complete when the context exits.
    """
    kinds = list(dict.fromkeys(SOURCE_KIND_BY_TABLE[table] for table in tables))
    with (
        meanwhile(dumps.spark, lambda: warn_about_unrecognized_files(dumps)),
        meanwhile(
            dumps.spark, lambda: warehouse.create(REJECTED_LINE)
        ) as create_future,
        take_in(dumps, kinds) as batch,
    ):

        def quarantine_bad_lines() -> None:
            create_future.result()
            if batch.n_bad:
                quarantine(batch.rejected(), warehouse)

        with meanwhile(dumps.spark, quarantine_bad_lines):
            check_run_budget(batch.n_bad, budget)
            yield batch
