"""Common ad hoc queries on the stored tables: counts, rankings, filters and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.analytics import browse, counts
from forumlake.plans.defaults import (
    AUTHOR,
    BUSY_SUBREDDIT,
    HIGH_SCORE,
    MIDSIZE_SUBREDDIT,
)
from forumlake.sources.snapshot import Snapshot


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each core table."""
    return counts.count_table_rows(Snapshot(spark, data_dir).core_tables)


def count_in_subreddit(
    spark: SparkSession, data_dir: str, subreddit: str = BUSY_SUBREDDIT
) -> DataFrame:
    """Count the comments in a subreddit."""
    return counts.row_count(
        counts.filter_by_subreddit(Snapshot(spark, data_dir).comments, subreddit)
    )


def count_by_author(
    spark: SparkSession, data_dir: str, author: str = AUTHOR
) -> DataFrame:
    """Count the comments by an author."""
    return counts.row_count(
        counts.filter_by_author(Snapshot(spark, data_dir).comments, author)
    )


def count_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct comment authors."""
    return counts.count_distinct_values(Snapshot(spark, data_dir).comments, "author")


def top_subreddits_by_submissions(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top `k` subreddits by submission count."""
    return counts.get_most_frequent(
        Snapshot(spark, data_dir).submissions, "subreddit", k
    )


def top_subreddits_by_comments(
    spark: SparkSession, data_dir: str, k: int = 1_000
) -> DataFrame:
    """Return the top `k` subreddits by comment count."""
    return counts.get_most_frequent(Snapshot(spark, data_dir).comments, "subreddit", k)


def comments_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment count per subreddit, in descending order."""
    return counts.rank_by_frequency(Snapshot(spark, data_dir).comments, "subreddit")


def top_authors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top `k` authors by comment count."""
    return counts.get_most_frequent(Snapshot(spark, data_dir).comments, "author", k)


def comments_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment count per author, omitting author names."""
    return counts.count_by_value(Snapshot(spark, data_dir).comments, "author").select(
        "n"
    )


def author_comment_activity(
    spark: SparkSession, data_dir: str, author: str = AUTHOR
) -> DataFrame:
    """Return an author's comment count per subreddit, in descending order."""
    return counts.rank_by_frequency(
        counts.filter_by_author(Snapshot(spark, data_dir).comments, author), "subreddit"
    )


def author_submission_activity(
    spark: SparkSession, data_dir: str, author: str = AUTHOR
) -> DataFrame:
    """Return an author's submission count per subreddit."""
    submissions = counts.filter_by_author(Snapshot(spark, data_dir).submissions, author)
    return counts.count_by_value(submissions, "subreddit")


def all_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full comment table."""
    return Snapshot(spark, data_dir).comments


def preview_tables(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return `n` arbitrary rows from each core table as JSON."""
    return browse.preview(Snapshot(spark, data_dir).core_tables, n)


def distinct_authors(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return `n` arbitrary distinct comment authors."""
    return browse.preview_distinct_values(
        Snapshot(spark, data_dir).comments, "author", n
    )


def filter_known_time(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return `n` arbitrary comments with a known timestamp, as a spot check after a load."""
    return browse.preview_posts_with_time(Snapshot(spark, data_dir).comments, n)


def last_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment with the lexicographically greatest id."""
    return browse.get_post_with_max_id(Snapshot(spark, data_dir).comments)


def top_by_score(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` highest-scoring comments."""
    return browse.get_top_posts(Snapshot(spark, data_dir).comments, k)


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments sorted by descending score, with their positions."""
    return browse.rank_by_score(Snapshot(spark, data_dir).comments)


def subreddit_by_score(
    spark: SparkSession, data_dir: str, subreddit: str = MIDSIZE_SUBREDDIT
) -> DataFrame:
    """Return a subreddit's comments sorted by descending score, with their positions."""
    comments = counts.filter_by_subreddit(Snapshot(spark, data_dir).comments, subreddit)
    return browse.rank_by_score(comments)


def filter_high_score(
    spark: SparkSession,
    data_dir: str,
    subreddit: str = BUSY_SUBREDDIT,
    threshold: int = HIGH_SCORE,
) -> DataFrame:
    """Return a subreddit's comments that score above `threshold`."""
    comments = counts.filter_by_subreddit(Snapshot(spark, data_dir).comments, subreddit)
    return browse.filter_above_score(comments, threshold)


def project_high_score(
    spark: SparkSession,
    data_dir: str,
    subreddit: str = BUSY_SUBREDDIT,
    threshold: int = HIGH_SCORE,
) -> DataFrame:
    """Return only the text and score of a subreddit's comments that score above `threshold`."""
    return filter_high_score(spark, data_dir, subreddit, threshold).select(
        "text", "score"
    )
