"""Approximate aggregations for queries where an exact result would shuffle every distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.times import has_time, month_label, month_number
from forumlake.operators.frames import union_all
from forumlake.operators.sketches import (
    distinct_sketch,
    frequent_values,
    histogram_bounds,
)
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import MONTHLY_AUTHORS


def estimate_distinct_authors(comments: DataFrame) -> DataFrame:
    """Estimate the number of distinct authors, overall and per subreddit."""
    metrics = (
        F.count("*").alias("n_comments"),
        F.hll_sketch_estimate(distinct_sketch("author")).alias("n_authors"),
    )
    overall = comments.agg(
        F.lit("all").alias("scope"), F.lit("").alias("subreddit"), *metrics
    )
    per_subreddit = (
        comments.dropna(subset="subreddit").groupBy("subreddit").agg(*metrics)
    )
    return overall.unionByName(per_subreddit.withColumn("scope", F.lit("subreddit")))


def estimate_histograms(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> DataFrame:
    """Estimate equi-depth histogram bounds for each of the given integer columns."""
    return union_all(
        histogram_bounds(df, name, n_buckets).select(
            F.lit(name).alias("column_name"), "*"
        )
        for name in columns
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Estimate each string column's hot keys: values with relative frequency above `support`."""
    return union_all(
        frequent_values(df, name, support).select(F.lit(name).alias("column_name"), "*")
        for name in columns
    )


def update_monthly_author_sketches(
    new_comments: DataFrame, warehouse: Warehouse
) -> None:
    """Merge comments into the stored monthly author sketches. Pass only comments not yet added."""
    warehouse.create(MONTHLY_AUTHORS)
    merged_sketches = (
        new_comments.where(has_time())
        .groupBy(month_number(F.col("created_utc")).alias("month_no"))
        .agg(
            F.count("*").alias("n_comments"), distinct_sketch("author").alias("authors")
        )
        .unionByName(warehouse.read(MONTHLY_AUTHORS))
        .groupBy("month_no")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            F.hll_union_agg("authors").alias("authors"),
        )
    )
    warehouse.replace(MONTHLY_AUTHORS, merged_sketches)


def estimate_monthly_reach(warehouse: Warehouse) -> DataFrame:
    """Estimate monthly and cumulative distinct authors using only the stored sketches."""
    # The unpartitioned window holds only one row per month.
    cumulative_sketch = F.hll_union_agg("authors").over(Window.orderBy("month_no"))
    return warehouse.read(MONTHLY_AUTHORS).select(
        month_label(F.col("month_no")).alias("month"),
        "n_comments",
        F.hll_sketch_estimate("authors").alias("n_authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_authors_so_far"),
    )


def estimate_reach_between(
    warehouse: Warehouse, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct authors in an inclusive `YYYY-MM` range using only the stored sketches."""
    in_range = month_label(F.col("month_no")).between(first_month, last_month)
    return (
        warehouse.read(MONTHLY_AUTHORS)
        .where(in_range)
        .agg(
            F.coalesce(F.sum("n_comments"), F.lit(0)).alias("n_comments"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors"),
        )
    )
