"""Exploratory queries: table previews, spot checks and score rankings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import has_time
from forumlake.operators.frames import union_all
from forumlake.operators.ranking import sort_with_position, top_per_group
from forumlake.tables import Table


def score_desc_order(id_column: str = "id") -> list[Column]:
    """Return sort expressions for descending score, with nulls last and ties broken by id."""
    return [F.desc_nulls_last("score"), F.asc(id_column)]


def preview(table_dfs: Mapping[Table, DataFrame], n: int) -> DataFrame:
    """Return `n` arbitrary rows per table, serialized as JSON so they share one schema."""
    return union_all(
        df.limit(n).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            F.to_json(F.struct("*")).alias("row_json"),
        )
        for table, df in table_dfs.items()
    )


def preview_distinct_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return `n` arbitrary distinct values of a column."""
    return df.select(column).distinct().limit(n)


def preview_posts_with_time(posts: DataFrame, n: int) -> DataFrame:
    """Return `n` arbitrary posts with a known timestamp."""
    return posts.where(has_time()).limit(n)


def get_post_with_max_id(posts: DataFrame) -> DataFrame:
    """Return the post with the lexicographically greatest id (`zz` sorts after `100`)."""
    return posts.orderBy(F.desc("id")).limit(1)


def filter_above_score(posts: DataFrame, threshold: int) -> DataFrame:
    return posts.where(F.col("score") > threshold)


def get_top_posts(posts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` posts in descending score order."""
    return posts.orderBy(*score_desc_order()).limit(k)


def rank_by_score(posts: DataFrame) -> DataFrame:
    """Sort all posts by descending score and add their rank as `position`."""
    return sort_with_position(posts, score_desc_order())


def get_top_comments_per_subreddit(comments: DataFrame, k: int) -> DataFrame:
    """Return the `k` highest-scoring comments in each subreddit."""
    top_comments = top_per_group(comments, "subreddit", score_desc_order(), k)
    return top_comments.select("subreddit", "position", "id", "author", "score", "text")
