"""Single-pass, bounded-memory approximate aggregations over the stored comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.analytics import estimates
from forumlake.plans.workspace import create_warehouse
from forumlake.sources.snapshot import Snapshot


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct comment authors, overall and per subreddit."""
    return estimates.estimate_distinct_authors(Snapshot(spark, data_dir).comments)


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly author sketches and estimate monthly and all-time distinct authors from them."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_warehouse(snapshot)
    estimates.update_monthly_author_sketches(snapshot.comments, warehouse)
    return estimates.estimate_monthly_reach(warehouse)


def approx_column_histograms(
    spark: SparkSession, data_dir: str, num_buckets: int = 500
) -> DataFrame:
    """Estimate equi-depth histograms of comment scores and timestamps."""
    comments = Snapshot(spark, data_dir).comments
    return estimates.estimate_histograms(
        comments, ["score", "created_utc"], num_buckets
    )


def approx_common_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Estimate which subreddits and authors account for more than `min_share` of the comments.

    With the default, every value above 0.2% is included and every value below 0.1% is excluded.
    """
    comments = Snapshot(spark, data_dir).comments
    return estimates.estimate_frequent_values(
        comments, ["subreddit", "author"], min_share
    )
