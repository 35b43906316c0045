"""Thread summaries and reply tree metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import is_top_level, named_author
from forumlake.functions.times import known_time
from forumlake.operators.trees import Forest


def summarize_threads(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Summarize each submission's stored comments and compare them with its reported count."""
    comment_stats = comments.groupBy(F.col("submission_id").alias("id")).agg(
        F.count("*").alias("n_stored"),
        F.count_if(is_top_level()).alias("n_top_level"),
        F.count_distinct(named_author()).alias("n_authors"),
        F.min(known_time()).alias("first_reply_utc"),
    )
    return (
        submissions.join(comment_stats, "id", "left")
        .fillna(0, ["n_stored", "n_top_level", "n_authors"])
        .select(
            F.col("id").alias("submission_id"),
            F.col("num_comments").alias("n_claimed"),
            "n_stored",
            (F.col("num_comments") - F.col("n_stored")).alias("n_missing"),
            "n_top_level",
            "n_authors",
            (F.col("first_reply_utc") - known_time()).alias("first_reply_seconds"),
        )
    )


def build_reply_forest(comments: DataFrame) -> Forest:
    """Build a forest linking each comment to its parent, with top-level comments as roots."""
    nodes = comments.select(
        "id",
        F.col("parent_id").alias("parent"),
        is_top_level().alias("is_root"),
        F.coalesce("score", F.lit(0)).alias("weight"),
        F.xxhash64("submission_id").alias("locality"),
    )
    return Forest(nodes)


def compute_comment_depths(comments: DataFrame) -> DataFrame:
    """Return each comment's root and depth, or nulls if its parent chain is broken or cyclic."""
    return build_reply_forest(comments).depths()


def compute_subtree_sizes(comments: DataFrame) -> DataFrame:
    """Compute subtree metrics for each top-level comment and each of its descendants."""
    subtrees = build_reply_forest(comments).subtrees()
    return subtrees.withColumnsRenamed(
        {"n_children": "n_replies", "weight": "subtree_score"}
    )
