"""Author reply graph: edges, PageRank and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import has_author, is_top_level
from forumlake.functions.times import known_time
from forumlake.operators.components import connected_components
from forumlake.operators.joins import lookup_join
from forumlake.operators.pagerank import page_rank


def build_reply_edges(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the reply count and mean response time for each directed pair of authors."""
    submission_replies = _join_replies_to_parents(
        comments.where(is_top_level()), submissions
    )
    return (
        _join_replies_to_comments(comments)
        .unionByName(submission_replies)
        .groupBy("from_author", "to_author")
        .agg(F.count("*").alias("n_replies"), F.avg("wait").alias("mean_wait_seconds"))
    )


def compute_author_pagerank(comments: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over edges from replier to parent comment author, weighted by count."""
    edges = (
        _join_replies_to_comments(comments).groupBy("from_author", "to_author").count()
    )
    return page_rank(edges.toDF("source", "target", "weight"), iterations).toDF(
        "author", "influence"
    )


def find_mutual_reply_components(comments: DataFrame) -> DataFrame:
    """Find connected components in the graph of authors who have replied to each other."""
    endpoints = ("from_author", "to_author")
    is_forward = F.col("from_author") < F.col("to_author")
    mutual_edges = (
        _join_replies_to_comments(comments)
        .groupBy(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .agg((F.bool_or(is_forward) & F.bool_or(~is_forward)).alias("is_mutual"))
        .where("is_mutual")
    )
    return connected_components(mutual_edges.select("a", "b")).toDF(
        "author", "circle", "n_members"
    )


def _join_replies_to_comments(comments: DataFrame) -> DataFrame:
    return _join_replies_to_parents(comments.where(~is_top_level()), comments)


def _join_replies_to_parents(replies: DataFrame, parents: DataFrame) -> DataFrame:
    """Return `(from_author, to_author, wait)` for each reply, excluding self-replies."""
    parent_lookup = parents.where(has_author()).select(
        F.col("id").alias("parent_id"),
        F.col("author").alias("to_author"),
        known_time().alias("asked_utc"),
    )
    # Keep `id` so otherwise identical replies to a hot parent can hash to different salt buckets.
    valid_replies = replies.where(has_author() & F.isnotnull("parent_id")).select(
        "id",
        "parent_id",
        F.col("author").alias("from_author"),
        known_time().alias("answered_utc"),
    )
    return (
        lookup_join(valid_replies, parent_lookup, "parent_id")
        .where(F.col("from_author") != F.col("to_author"))
        .withColumn("wait", F.col("answered_utc") - F.col("asked_utc"))
        .select("from_author", "to_author", "wait")
    )
