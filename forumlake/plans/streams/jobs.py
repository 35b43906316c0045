"""Streaming jobs that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.maintenance.layout import cluster_copies
from forumlake.plans.workspace import digest, create_warehouse, store_digest
from forumlake.search.index import SearchIndex
from forumlake.session import meanwhile
from forumlake.sources.dumps import Dumps
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.scratch import new_path, temporary_folder
from forumlake.storage.warehouse import Warehouse
from forumlake.streaming.activity import DailyActivity, SubredditTotals
from forumlake.streaming.alerts import SearchAlerts
from forumlake.streaming.ingest import DumpWatcher
from forumlake.streaming.links import CommentLinker
from forumlake.streaming.sessions import AuthorSessions
from forumlake.tables import (
    COMMENT,
    COMMENT_BY_AUTHOR,
    COMMENT_BY_SUBREDDIT,
    CORE_TABLES,
    POSTING,
    SUBMISSION,
    SUBMISSION_BY_AUTHOR,
    SUBMISSION_BY_SUBREDDIT,
)

_STORES = {
    "comment": COMMENT,
    "submission": SUBMISSION,
    "comment_subreddit": COMMENT_BY_SUBREDDIT,
    "comment_author": COMMENT_BY_AUTHOR,
    "comment_both": COMMENT_BY_SUBREDDIT,
    "submission_subreddit": SUBMISSION_BY_SUBREDDIT,
    "submission_author": SUBMISSION_BY_AUTHOR,
    "index": POSTING,
}


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dumps month by month, restarting the stream each time, and return the new rows."""
    data = Snapshot(spark, data_dir)
    months = data.dumps.months()
    warehouse = create_warehouse(data, *CORE_TABLES, n_loads=len(months))
    initial_manifests = {table: warehouse.manifest(table) for table in CORE_TABLES}
    _watch_month_by_month(data, months, warehouse)
    return digest(
        {
            table: warehouse.read_added(table, manifest)
            for table, manifest in initial_manifests.items()
        }
    )


def stream_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dumps, maintaining lookup copies and a search index; return new rows per store.

    The copy sorted by subreddit and then author serves two lookups, so it is reported under both.
    """
    data = Snapshot(spark, data_dir)
    tables = (COMMENT, SUBMISSION)
    months = data.dumps.months()
    warehouse = create_warehouse(data, *tables, n_loads=len(months))
    table_dfs = {table: warehouse.read(table) for table in tables}
    with meanwhile(spark, lambda: cluster_copies(table_dfs, warehouse)):
        SearchIndex.build(table_dfs[COMMENT], data.stop_words(), warehouse)
    initial_manifests = {table: warehouse.manifest(table) for table in _STORES.values()}
    _watch_month_by_month(data, months, warehouse)
    return store_digest(
        {
            name: warehouse.read_added(t, initial_manifests[t])
            for name, t in _STORES.items()
        }
    )


def stream_subreddit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subreddit's running comment count, total score and latest timestamp."""
    job = SubredditTotals(spark, new_path(spark, "stream"))
    job.start(Snapshot(spark, data_dir).stream("forum_comments")).awaitTermination()
    return job.read()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per subreddit and day from raw lines, handling duplicates and late data."""
    job = DailyActivity(spark, new_path(spark, "stream"))
    job.start(Snapshot(spark, data_dir).stream("dump_lines")).awaitTermination()
    return job.read()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and matching incoming comment."""
    data = Snapshot(spark, data_dir)
    job = SearchAlerts(spark, new_path(spark, "stream"))
    query = job.start(
        data.stream("dump_lines"), data.read("saved_searches"), data.stop_words()
    )
    query.awaitTermination()
    return job.read()


def stream_link_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join comments to submissions, buffering each comment until its submission arrives."""
    data = Snapshot(spark, data_dir)
    job = CommentLinker(spark, new_path(spark, "stream"))
    job.start(
        data.stream("forum_comments"), data.stream("forum_submissions")
    ).awaitTermination()
    return job.read()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each author's sessions, merging two when a late comment bridges the gap."""
    job = AuthorSessions(spark, new_path(spark, "stream"))
    job.start(Snapshot(spark, data_dir).stream("forum_comments")).awaitTermination()
    return job.read()


def _watch_month_by_month(
    data: Snapshot, months: list[str], warehouse: Warehouse
) -> None:
    # The lines are only copied here. The watcher repartitions them for parallel parsing.
    lines = data.read("dump_lines")
    dumps = Dumps(lines.select("file_name"), lines.where)
    with temporary_folder(data.spark, "watch") as temp_dir:
        input_path = f"{temp_dir}/inbox.parquet"
        for month in months:
            dumps.of_month(month).lines().write.parquet(
                input_path, "append", compression="zstd"
            )
            DumpWatcher(data.spark, temp_dir).start(
                input_path, warehouse
            ).awaitTermination()
