"""Maintenance jobs for table layouts, statistics and trial copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.times import has_time
from forumlake.ingest.loader import load
from forumlake.maintenance import layout, planning, statistics, trial, upkeep
from forumlake.operators.frames import union_all
from forumlake.plans.defaults import (
    AUTHOR,
    BUSY_SUBREDDIT,
    HIGH_SCORE,
    MIDSIZE_SUBREDDIT,
    NEWS_SUBREDDIT,
    PARTITIONED_SUBREDDITS,
)
from forumlake.plans.workspace import create_warehouse
from forumlake.search.index import SearchIndex
from forumlake.session import create_isolated_session
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, COMMENT_TRIAL, CORE_TABLES, SUBMISSION

_LOOKUPS = {
    "comment_subreddit": (COMMENT, {"subreddit": MIDSIZE_SUBREDDIT}),
    "comment_author": (COMMENT, {"author": AUTHOR}),
    "comment_both": (COMMENT, {"subreddit": BUSY_SUBREDDIT, "author": AUTHOR}),
    "submission_subreddit": (SUBMISSION, {"subreddit": MIDSIZE_SUBREDDIT}),
    "submission_author": (SUBMISSION, {"author": AUTHOR}),
}
_LOOKUP_COLUMNS = ("id", "subreddit", "author", "score")


def partition_by_subreddit(
    spark: SparkSession,
    data_dir: str,
    subreddits: Sequence[str] = PARTITIONED_SUBREDDITS,
) -> DataFrame:
    """Write each listed subreddit's comments to a dedicated partition, and read all rows back."""
    data = Snapshot(spark, data_dir)
    return layout.partition_comments(data.comments, subreddits, create_warehouse(data))


def cluster_for_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write table copies clustered by subreddit and by author, and run five lookups on them."""
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data)
    layout.cluster_copies(data.core_tables, warehouse)
    return union_all(
        _label_lookup_result(name, layout.look_up(warehouse, table, **filters))
        for name, (table, filters) in _LOOKUPS.items()
    )


def lookups_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps, refresh the clustered and partitioned copies, and run six lookups."""
    data = Snapshot(spark, data_dir)
    tables = (COMMENT, SUBMISSION)
    warehouse = create_warehouse(data, *tables)
    layout.cluster_copies({table: warehouse.read(table) for table in tables}, warehouse)
    layout.partition_comments(
        warehouse.read(COMMENT), PARTITIONED_SUBREDDITS, warehouse
    )
    inserted = load(data.dumps, warehouse, tables).inserted
    layout.update_copies(warehouse)

    partition_df = layout.read_subreddit_partition(warehouse, NEWS_SUBREDDIT)
    results = {
        COMMENT: [_label_lookup_result("comment_partition", partition_df)],
        SUBMISSION: [],
    }
    for name, (table, filters) in _LOOKUPS.items():
        results[table].append(
            _label_lookup_result(name, layout.look_up(warehouse, table, **filters))
        )
    flagged_df = union_all(
        union_all(dfs).join(
            inserted[table].select("id", F.lit(True).alias("new")), "id", "left"
        )
        for table, dfs in results.items()
    )
    return flagged_df.select(
        "lookup", *_LOOKUP_COLUMNS, F.isnotnull("new").alias("is_new")
    )


def repair_comment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing timestamps from the dumps and return all comments with a `repaired` flag."""
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data, COMMENT)
    repairs = upkeep.repair_times(data.dumps, warehouse).toDF("id", "found")
    comments = warehouse.read(COMMENT).join(repairs, "id", "left")
    return comments.select(*COMMENT.columns, F.isnotnull("found").alias("repaired"))


def analyze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect planner statistics and compare estimated and actual row counts for eight queries.

    Runs in an isolated session to avoid affecting other jobs' query plans.
    """
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse(
        create_isolated_session(spark), create_warehouse(data, *CORE_TABLES).root
    )
    planning.analyze(warehouse)
    queries = {table.name: warehouse.read(table) for table in CORE_TABLES}
    comments = queries[COMMENT.name]
    queries |= {
        "high_score": comments.where(F.col("score") > HIGH_SCORE),
        "known_time": comments.where(has_time()),
        "comment_authors": comments.select("author").distinct(),
        "comment_subreddits": comments.select("subreddit").distinct(),
        "submission_subreddits": queries[SUBMISSION.name]
        .select("subreddit")
        .distinct(),
    }
    return union_all(
        df.agg(
            F.lit(name).alias("request"),
            F.count("*").alias("n_rows"),
            F.lit(planning.estimate_row_count(df)).cast("long").alias("est_rows"),
        )
        for name, df in queries.items()
    )


def statistics_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the tables, load the dumps, and return the updated statistics for every column.

    The incremental update scans only the new rows. The statistics are then read in a fresh session
    without scanning any table data.
    """
    data = Snapshot(create_isolated_session(spark), data_dir)
    warehouse = create_warehouse(data, *CORE_TABLES)
    planning.analyze(warehouse)
    load(data.dumps, warehouse)
    upkeep.refresh_indexes(warehouse)
    return planning.describe(Warehouse(create_isolated_session(spark), warehouse.root))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store exact statistics for every column of the three core tables."""
    data = Snapshot(spark, data_dir)
    return statistics.store_profiles(data.core_tables, create_warehouse(data))


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tables and a search index, and report row counts and byte sizes, largest first."""
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data, *CORE_TABLES)
    SearchIndex.build(warehouse.read(COMMENT), data.stop_words(), warehouse)
    return statistics.storage_report(warehouse)


def rebuild_trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the trial table, load all comments into it, and read it by name."""
    data = Snapshot(spark, data_dir)
    return trial.rebuild_trial_table(data.comments, create_warehouse(data))


def sample_trial_table(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Replace the trial table with a reproducible random sample of whole threads, and return it."""
    data = Snapshot(spark, data_dir)
    sample = trial.sample_threads(data.comments, fraction, seed)
    return create_warehouse(data).replace(COMMENT_TRIAL, sample)


def _label_lookup_result(lookup_name: str, result_df: DataFrame) -> DataFrame:
    return result_df.select(F.lit(lookup_name).alias("lookup"), *_LOOKUP_COLUMNS)
