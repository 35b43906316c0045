"""Graph jobs over comment reply trees and the author reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.analytics import reading_order, replies, threads
from forumlake.plans.workspace import create_warehouse
from forumlake.sources.snapshot import Snapshot


def comment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth and top-level ancestor."""
    return threads.compute_comment_depths(Snapshot(spark, data_dir).comments)


def comment_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each comment's reply subtree, including replies at any depth."""
    return threads.compute_subtree_sizes(Snapshot(spark, data_dir).comments)


def author_reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author-to-author reply edges with reply counts and response times."""
    data = Snapshot(spark, data_dir)
    return replies.build_reply_edges(data.comments, data.submissions)


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by PageRank over the reply graph."""
    return replies.compute_author_pagerank(Snapshot(spark, data_dir).comments)


def author_reply_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of authors linked by mutual replies."""
    return replies.find_mutual_reply_components(Snapshot(spark, data_dir).comments)


def assemble_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every thread in depth-first order, with top-ranked replies first."""
    data = Snapshot(spark, data_dir)
    return reading_order.store_threads(
        data.comments, data.submissions, create_warehouse(data)
    )
