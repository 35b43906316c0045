"""Load, validate, search and query a forum archive."""

from __future__ import annotations

import json
import logging
import re
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forumlake.analytics import reading_order
from forumlake.analytics.counts import count_table_rows
from forumlake.ingest import audit, exporter, extracts, loader
from forumlake.ingest.budget import DEFAULT_ERROR_BUDGET, ErrorBudgetExceeded
from forumlake.maintenance import (
    compaction,
    erasure,
    layout,
    planning,
    space,
    statistics,
    upkeep,
)
from forumlake.operators.frames import shuffle_partitions
from forumlake.plans.catalog import all_jobs
from forumlake.quality.foreign_keys import find_foreign_key_violations
from forumlake.search.analysis import english_stop_words, scan_for_terms
from forumlake.search.index import SearchIndex
from forumlake.session import build_session
from forumlake.sources.dumps import Dumps
from forumlake.sources.jdbc import Database
from forumlake.sources.records import KINDS
from forumlake.storage import barring
from forumlake.storage.coverage import StaleIndexError
from forumlake.storage.log import ConcurrentWriteError
from forumlake.storage.warehouse import MissingTableError, Warehouse
from forumlake.streaming.ingest import DumpWatcher
from forumlake.tables import (
    ALL_TABLES,
    COMMENT,
    CORE_TABLES,
    POSTING,
    SUBMISSION,
    Table,
)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_USER_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    ErrorBudgetExceeded,
    FileExistsError,
    planning.MissingStatisticsError,
    MissingTableError,
    StaleIndexError,
)
_KINDS_BY_NAME = {kind.table.name: kind for kind in KINDS}
_TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forumlake").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except _USER_ERRORS as error:
        raise SystemExit(f"forumlake: {error}") from error
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=100)


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new comments, submissions and subreddits from the dumps and report insert counts."""
    warehouse = _open_warehouse(spark, args)
    result = loader.load_folder(
        args.dumps, warehouse, month=args.month, budget=args.budget
    )
    upkeep.refresh_indexes(warehouse)
    return count_table_rows(result.inserted).withColumnRenamed("n", "n_inserted")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new dump files, either once or continuously."""
    watcher = DumpWatcher(spark, args.progress, args.interval)
    stream = watcher.start(
        args.dumps, _open_warehouse(spark, args), args.budget, args.compact_every
    )
    stream.awaitTermination()


def load_database(spark: SparkSession, args: Namespace) -> None:
    """Load the dumps into a database over JDBC. Rejected lines are stored in the warehouse."""
    properties = (
        json.loads(args.properties.read_text("utf-8")) if args.properties else {}
    )
    database = Database(spark, args.url, properties, args.connections)
    dumps = _open_dumps(spark, args)
    warehouse = _open_warehouse(spark, args)
    inserted_counts = loader.load_database(
        dumps, database, warehouse, budget=args.budget
    )
    for table, n_rows in inserted_counts.items():
        print(f"{table.name}: {n_rows} rows inserted")


def export(spark: SparkSession, args: Namespace) -> None:
    """Export dump records of one kind as TSV files."""
    dumps = _open_dumps(spark, args)
    kind = _KINDS_BY_NAME[args.kind]
    exporter.export_tsv(
        dumps, kind, args.tsv, zero_time=args.zero_time, budget=args.budget
    )


def copy_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append one month's new comments via TSV staging files and report the insert count."""
    dumps = Dumps.at(spark, args.dumps)
    warehouse = _open_warehouse(spark, args)
    inserted_df = exporter.copy_month(
        dumps, args.month, warehouse, args.tsv, budget=args.budget
    )
    upkeep.refresh_indexes(warehouse)
    return count_table_rows({COMMENT: inserted_df}).withColumnRenamed("n", "n_inserted")


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the listed subreddits from the dumps and print each output folder."""
    dumps = _open_dumps(spark, args)
    folders = extracts.extract_subreddits(
        dumps, args.subreddits, args.extracts, budget=args.budget
    )
    for subreddit, folder in folders.items():
        print(f"{subreddit}: {folder}")


def repair_times(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing comment timestamps from the dumps and list the repairs."""
    return upkeep.repair_times(_open_dumps(spark, args), _open_warehouse(spark, args))


def dry_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview a load by counting each file's lines by outcome."""
    warehouse = _open_warehouse(spark, args)
    existing_tables = {
        table: (
            warehouse.read(table)
            if warehouse.exists(table)
            else spark.createDataFrame([], table.schema)
        )
        for table in CORE_TABLES
    }
    return audit.count_line_outcomes(
        _open_dumps(spark, args), existing_tables, warehouse
    ).orderBy("file_name")


def refresh_subreddits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update subreddits from their latest submissions and report counts by action."""
    refreshed_df = loader.refresh_subreddits(
        _open_dumps(spark, args), _open_warehouse(spark, args)
    )
    return refreshed_df.groupBy("action").count()


def orphans(spark: SparkSession, args: Namespace) -> DataFrame:
    """List rows that reference a missing submission or subreddit."""
    return find_foreign_key_violations(
        *_read_core_tables(_open_warehouse(spark, args)).values()
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Build or update the search index."""
    warehouse = _open_warehouse(spark, args)
    if warehouse.exists(POSTING) and not args.rebuild:
        SearchIndex(warehouse).update()
    else:
        SearchIndex.build(warehouse.read(COMMENT), english_stop_words(), warehouse)


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch comments that match all search terms, using the index if it exists."""
    warehouse = _open_warehouse(spark, args)
    if warehouse.exists(POSTING):
        return SearchIndex(warehouse).search(args.terms)
    return scan_for_terms(warehouse.read(COMMENT), args.terms, english_stop_words())


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Write clustered copies of comments and submissions for subreddit and author lookups."""
    warehouse = _open_warehouse(spark, args)
    layout.cluster_copies(_read_core_tables(warehouse), warehouse)


def partition(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the comments with a partition for each listed subreddit."""
    warehouse = _open_warehouse(spark, args)
    layout.partition_comments(warehouse.read(COMMENT), args.subreddits, warehouse)


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch rows by subreddit, author or both, using a matching lookup copy if one exists."""
    filter_args = {"subreddit": args.subreddit, "author": args.author}
    filters = {name: value for name, value in filter_args.items() if value is not None}
    if not filters:
        raise SystemExit("forumlake: give --subreddit, --author or both")
    return layout.look_up(
        _open_warehouse(spark, args), _KINDS_BY_NAME[args.kind].table, **filters
    )


def fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch comments or submissions by id, pruning files that cannot contain them."""
    ids_df = spark.createDataFrame(pa.table({"id": args.ids}))
    return _open_warehouse(spark, args).fetch(_KINDS_BY_NAME[args.kind].table, ids_df)


def refresh_indexes(spark: SparkSession, args: Namespace) -> None:
    """Refresh the lookup copies, search index and statistics."""
    upkeep.refresh_indexes(_open_warehouse(spark, args))


def assemble(spark: SparkSession, args: Namespace) -> None:
    """Store every thread in reading order."""
    warehouse = _open_warehouse(spark, args)
    reading_order.store_threads(
        warehouse.read(COMMENT), warehouse.read(SUBMISSION), warehouse
    )


def thread(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch one thread in reading order, as of the last `assemble` run."""
    return reading_order.fetch_thread(_open_warehouse(spark, args), args.submission)


def analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and report query planner statistics. Later loads keep them up to date."""
    warehouse = _open_warehouse(spark, args)
    planning.analyze(warehouse)
    return planning.describe(warehouse)


def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the stored statistics of the core tables without scanning them."""
    return planning.describe(_open_warehouse(spark, args))


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and store exact statistics for every column of the core tables."""
    warehouse = _open_warehouse(spark, args)
    return statistics.store_profiles(_read_core_tables(warehouse), warehouse)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files. Replaced files must be deleted manually; see `unused`."""
    for result in compaction.compact(
        _open_warehouse(spark, args), round(args.target_mb * 2**20)
    ):
        unused_bytes = sum(file.size for file in result.replaced.left)
        counts = f"{result.n_files_before} files before, {result.n_files_after} now"
        print(f"{result.table.name}: {counts}, {unused_bytes} bytes newly unused")


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete authors' rows from all tables. If old files may retain any, list them and fail."""
    result = erasure.erase_authors(_open_warehouse(spark, args), args.authors)
    for table, n_rows in result.n_deleted.items():
        print(f"{table.name}: {n_rows} rows deleted", file=sys.stderr)
    if not result.is_complete:
        print(*(file.path for file in result.left), sep="\n")
        raise SystemExit(
            f"forumlake: remove these {len(result.left)} files to complete the erasure"
        )


def readmit(spark: SparkSession, args: Namespace) -> None:
    """Unblock erased authors so that later loads ingest their rows again."""
    print(
        f"{barring.unblock_authors(_open_warehouse(spark, args), args.authors)} readmitted",
        file=sys.stderr,
    )


def storage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each table's row count and size in bytes."""
    return statistics.storage_report(_open_warehouse(spark, args))


def truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate a table, its copies and its index. Old files must be deleted manually."""
    _open_warehouse(spark, args).truncate(_TABLES_BY_NAME[args.table])


def drop(spark: SparkSession, args: Namespace) -> None:
    """Drop a table, its copies and its index. Old files must be deleted manually."""
    _open_warehouse(spark, args).drop(_TABLES_BY_NAME[args.table])


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of old table versions that are no longer referenced."""
    for folder in _open_warehouse(spark, args).superseded_folders():
        print(folder)


def unused(spark: SparkSession, args: Namespace) -> None:
    """Print the size and path of each unreferenced file without modifying anything."""
    for file in space.unused_files(_open_warehouse(spark, args)):
        print(file.size, file.path, sep="\t")


def abandon(spark: SparkSession, args: Namespace) -> None:
    """Mark a killed application's pending writes as aborted so their files count as unused."""
    _open_warehouse(spark, args).abandon_unfinished()


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query against the warehouse using unqualified table names."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_open_warehouse(spark, args).database)
    try:
        return spark.sql(args.query)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a data folder."""
    return all_jobs()[args.name](spark, args.data)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    buckets = getattr(args, "buckets", None)
    buckets = shuffle_partitions(spark) if buckets is None else buckets
    return Warehouse(spark, args.warehouse, buckets=buckets)


def _open_dumps(spark: SparkSession, args: Namespace) -> Dumps:
    dumps = Dumps.at(spark, args.dumps)
    return dumps.of_month(args.month) if args.month else dumps


def _read_core_tables(warehouse: Warehouse) -> dict[Table, DataFrame]:
    return {table: warehouse.read(table) for table in CORE_TABLES}


def _month(text: str) -> str:
    if not re.fullmatch(r"\d{4}-\d{2}", text):
        raise ArgumentTypeError(f"{text!r} is no month like 2023-01")
    return text


def _build_parser() -> ArgumentParser:
    target_mb = compaction.TARGET_FILE_BYTES >> 20
    argument_specs = {
        "dumps": {
            "help": "a folder of dump files, or a .parquet table of their lines or bytes"
        },
        "warehouse": {"help": "the warehouse's folder"},
        "progress": {"help": "a folder in which to remember the files that are loaded"},
        "tsv": {"help": "a new folder for the tab-separated files"},
        "extracts": {"help": "the folder in which to keep the extracts"},
        "submission": {"help": "the id of the thread's submission"},
        "url": {"help": "the database's JDBC URL"},
        "month": {"type": _month, "help": "the month to copy, as YYYY-MM"},
        "terms": {"help": "one or more words"},
        "subreddits": {
            "nargs": "+",
            "help": "the subreddits that get a partition each",
        },
        "ids": {"nargs": "+", "help": "one or more ids"},
        "authors": {"nargs": "+", "help": "the authors' exact names"},
        "table": {
            "choices": _TABLES_BY_NAME,
            "metavar": "table",
            "help": "one of %(choices)s",
        },
        "query": {"help": "a Spark SQL query"},
        "name": {
            "choices": sorted(all_jobs()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "data": {"help": "a data folder of Parquet tables"},
        "--month": {"type": _month, "help": "take only the files of this YYYY-MM"},
        "--budget": {
            "type": int,
            "default": DEFAULT_ERROR_BUDGET,
            "help": "the most bad lines to skip",
        },
        "--buckets": {"type": int, "help": "key buckets for new tables, or 0 for none"},
        "--interval": {
            "help": "keep running, and look for new files this often, e.g. '1 minute'"
        },
        "--compact-every": {
            "type": int,
            "help": "merge small files after so many batches",
        },
        "--target-mb": {
            "type": float,
            "default": target_mb,
            "help": "the size of a merged file",
        },
        "--properties": {
            "type": Path,
            "help": "a JSON file of JDBC properties, e.g. the login",
        },
        "--connections": {
            "type": int,
            "default": 8,
            "help": "the most connections per table",
        },
        "--kind": {
            "choices": _KINDS_BY_NAME,
            "default": COMMENT.name,
            "help": "which records",
        },
        "--subreddit": {"help": "the subreddit's exact name"},
        "--author": {"help": "the author's exact name"},
        "--zero-time": {
            "action": "store_true",
            "help": "write 0 for every created_utc",
        },
        "--rebuild": {"action": "store_true", "help": "index all comments anew"},
    }
    arguments_by_command: dict[Command, str] = {
        load: "dumps warehouse --month --budget --buckets",
        watch: "dumps warehouse progress --interval --budget --buckets --compact-every",
        load_database: "dumps warehouse url --properties --connections --month --budget",
        export: "dumps tsv --kind --month --zero-time --budget",
        copy_month: "dumps warehouse month tsv --budget --buckets",
        extract: "dumps extracts subreddits --month --budget",
        repair_times: "dumps warehouse --month",
        dry_run: "dumps warehouse --month",
        refresh_subreddits: "dumps warehouse --month",
        orphans: "warehouse",
        index: "warehouse --rebuild",
        search: "warehouse terms",
        cluster: "warehouse",
        partition: "warehouse subreddits",
        lookup: "warehouse --kind --subreddit --author",
        fetch: "warehouse ids --kind",
        refresh_indexes: "warehouse",
        assemble: "warehouse",
        thread: "warehouse submission",
        analyze: "warehouse",
        describe: "warehouse",
        profile: "warehouse",
        compact: "warehouse --target-mb",
        erase: "warehouse authors",
        readmit: "warehouse authors",
        storage: "warehouse",
        truncate: "warehouse table",
        drop: "warehouse table",
        superseded: "warehouse",
        unused: "warehouse",
        abandon: "warehouse",
        sql: "warehouse query",
        job: "name data",
    }
    parser = ArgumentParser(prog="forumlake", description=__doc__)
    parser.add_argument("--output", help="save the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in arguments_by_command.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names.split():
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
