"""Subreddit metrics: size, monthly activity, top commenters and linked domains.

Distinct author counts use a two-stage aggregation that groups by author first, which distributes
a skewed subreddit across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.posts import has_author, has_subreddit, named_author
from forumlake.functions.times import has_time, month_label, month_number
from forumlake.operators.ranking import top_per_group


def union_posts(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union comments and submissions on their common columns, adding an `is_comment` flag."""
    common_columns = ("subreddit", "author", "score", "created_utc")
    return comments.select(
        *common_columns, F.lit(True).alias("is_comment")
    ).unionByName(submissions.select(*common_columns, F.lit(False).alias("is_comment")))


def summarize_subreddits(
    comments: DataFrame, submissions: DataFrame, subreddits: DataFrame
) -> DataFrame:
    """Return one summary row per subreddit in any input, even if missing from `subreddits`."""
    subreddit_not_null = F.isnotnull("subreddit")
    metadata = subreddits.select(
        F.col("name").alias("subreddit"),
        F.lit(True).alias("is_listed"),
        "subscribers",
        "type",
    )
    submission_counts = submissions.groupBy("subreddit").agg(
        F.count("*").alias("n_submissions")
    )
    comment_stats = comments.groupBy("subreddit").agg(
        F.count("*").alias("n_comments"),
        F.count_distinct(named_author()).alias("n_commenters"),
        F.avg("score").alias("mean_comment_score"),
    )
    return (
        metadata.join(submission_counts.where(subreddit_not_null), "subreddit", "full")
        .join(comment_stats.where(subreddit_not_null), "subreddit", "full")
        .fillna(
            {"is_listed": False, "n_submissions": 0, "n_comments": 0, "n_commenters": 0}
        )
    )


def compute_monthly_activity(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count posts and authors per subreddit and month, with the month-over-month comment change."""
    monthly_counts = (
        union_posts(comments, submissions)
        .where(has_time() & F.isnotnull("subreddit"))
        .groupBy("subreddit", month_number(F.col("created_utc")).alias("month_no"))
        .agg(
            F.count_if("is_comment").alias("n_comments"),
            F.count_if(~F.col("is_comment")).alias("n_submissions"),
            F.count_distinct(named_author()).alias("n_authors"),
        )
    )
    window = Window.partitionBy("subreddit").orderBy("month_no")
    is_consecutive = F.lag("month_no").over(window) == F.col("month_no") - 1
    prev_month_comments = F.when(
        is_consecutive, F.lag("n_comments").over(window)
    ).otherwise(0)
    return monthly_counts.select(
        "subreddit",
        month_label(F.col("month_no")).alias("month"),
        "n_comments",
        "n_submissions",
        "n_authors",
        (F.col("n_comments") - prev_month_comments).alias("comment_change"),
    )


def get_top_commenters(comments: DataFrame, k: int) -> DataFrame:
    """Return each subreddit's `k` most active authors and their share of all its comments."""
    filtered = comments.where(has_subreddit())
    totals = filtered.groupBy("subreddit").agg(F.count("*").alias("n_all"))
    counts = (
        filtered.where(has_author())
        .groupBy("subreddit", "author")
        .agg(F.count("*").alias("n"))
    )
    return (
        top_per_group(counts, "subreddit", [F.desc("n"), "author"], k)
        .join(totals, "subreddit")
        .withColumn("share", F.col("n") / F.col("n_all"))
        .select("subreddit", "position", "author", "n", "share")
    )


def get_top_link_domains(submissions: DataFrame, k: int) -> DataFrame:
    """Return the `k` most linked domains (lowercased), with subreddit count and total score."""
    return (
        submissions.where(~F.col("is_self") & (F.col("domain") != ""))
        .groupBy(F.lower("domain").alias("domain"))
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("subreddit").alias("n_subreddits"),
            F.sum("score").alias("total_score"),
        )
        .orderBy(F.desc("n"), "domain")
        .limit(k)
    )
