"""Counts and frequency rankings for any table. Nulls and empty strings form separate groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import union_all
from forumlake.tables import Table


def filter_by_subreddit(posts: DataFrame, subreddit: str) -> DataFrame:
    return posts.where(F.col("subreddit") == subreddit)


def filter_by_author(posts: DataFrame, author: str) -> DataFrame:
    return posts.where(F.col("author") == author)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n"))


def count_table_rows(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return `(table_name, n)` for each table."""
    return union_all(
        row_count(df).select(F.lit(table.name).alias("table_name"), "n")
        for table, df in table_dfs.items()
    )


def count_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the exact count of distinct non-null values in a column."""
    return df.agg(F.count_distinct(column).alias("n"))


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Return `(n, column)` for each value, unordered."""
    return df.groupBy(column).agg(F.count("*").alias("n")).select("n", column)


def rank_by_frequency(df: DataFrame, column: str) -> DataFrame:
    """Return `(n, column)` for each value, most frequent first with ties broken by value."""
    return count_by_value(df, column).orderBy(F.desc("n"), column)


def get_most_frequent(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the `k` most frequent values. Each task keeps its top `k`, avoiding a full sort."""
    return rank_by_frequency(df, column).limit(k)
