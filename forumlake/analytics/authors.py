"""Author activity profiles and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.analytics.communities import union_posts
from forumlake.functions.posts import has_author, has_subreddit
from forumlake.functions.times import has_time, known_time, month_label, month_number


def build_author_profiles(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return each author's post counts, total score, most active subreddit and active period."""
    per_subreddit = (
        union_posts(comments, submissions)
        .where(has_author())
        .groupBy("author", "subreddit")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("is_comment").alias("n_comments"),
            F.sum(F.coalesce("score", F.lit(0))).alias("score"),
            F.min(known_time()).alias("first_utc"),
            F.max(known_time()).alias("last_utc"),
        )
    )
    activity_sort_key = F.when(
        has_subreddit(), F.struct(-F.col("n_posts"), "subreddit")
    )
    return per_subreddit.groupBy("author").agg(
        F.sum("n_comments").alias("n_comments"),
        (F.sum("n_posts") - F.sum("n_comments")).alias("n_submissions"),
        F.sum("score").alias("total_score"),
        F.count_if(has_subreddit()).alias("n_subreddits"),
        F.min(activity_sort_key)["subreddit"].alias("home_subreddit"),
        F.min("first_utc").alias("first_utc"),
        F.max("last_utc").alias("last_utc"),
    )


def compute_cohort_retention(comments: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each author's first comment.

    Both windows have one row per month in each partition, regardless of activity or cohort size.
    """
    active_counts = (
        comments.where(has_author() & has_time())
        .select("author", month_number(F.col("created_utc")).alias("month_no"))
        .distinct()
        .withColumn("cohort", F.min("month_no").over(Window.partitionBy("author")))
        .groupBy("cohort", (F.col("month_no") - F.col("cohort")).alias("months_later"))
        .agg(F.count("*").alias("n_active"))
    )
    # All members are active in the cohort's first month, so the maximum count is the cohort size.
    cohorts = active_counts.withColumn(
        "n_cohort", F.max("n_active").over(Window.partitionBy("cohort"))
    )
    return cohorts.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        "months_later",
        "n_active",
        "n_cohort",
        (F.col("n_active") / F.col("n_cohort")).alias("retention"),
    )
