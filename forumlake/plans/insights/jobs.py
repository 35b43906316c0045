"""Analytics reports across all subreddits, authors and threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.analytics import (
    authors,
    browse,
    communities,
    overlap,
    reposts,
    sessions,
    threads,
)
from forumlake.sources.snapshot import Snapshot


def subreddit_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subreddit's stored attributes, submissions, comments, commenters and votes."""
    data = Snapshot(spark, data_dir)
    return communities.summarize_subreddits(
        data.comments, data.submissions, data.subreddits
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments, submissions and authors per subreddit and month."""
    data = Snapshot(spark, data_dir)
    return communities.compute_monthly_activity(data.comments, data.submissions)


def top_comments_per_subreddit(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` highest-scoring comments of every subreddit."""
    return browse.get_top_comments_per_subreddit(Snapshot(spark, data_dir).comments, k)


def top_authors_per_subreddit(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return every subreddit's `k` most active commenters and their share of its comments."""
    return communities.get_top_commenters(Snapshot(spark, data_dir).comments, k)


def subreddit_author_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find subreddit pairs that share at least `min_shared` commenters."""
    return overlap.compute_audience_overlap(
        Snapshot(spark, data_dir).comments, min_shared
    )


def top_link_domains(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` most linked domains with their subreddit reach and total score."""
    return communities.get_top_link_domains(Snapshot(spark, data_dir).submissions, k)


def trace_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each link's reposts, with their subreddits, time to repost and performance."""
    return reposts.find_reposts(Snapshot(spark, data_dir).submissions)


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity, votes, primary subreddit and active period."""
    data = Snapshot(spark, data_dir)
    return authors.build_author_profiles(data.comments, data.submissions)


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new commenters."""
    return authors.compute_cohort_retention(Snapshot(spark, data_dir).comments)


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's stored comments, splitting on gaps longer than 30 minutes."""
    return sessions.sessionize(Snapshot(spark, data_dir).comments)


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submission's reported comment count with its stored comments."""
    data = Snapshot(spark, data_dir)
    return threads.summarize_threads(data.comments, data.submissions)
