"""Sessionize comments by author, starting a new session when inactivity exceeds a gap.

A span is a partial aggregate of one author's comments known to fall within a single session. It
has the session schema, and spans can be merged into sessions regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.posts import has_author
from forumlake.functions.times import has_time
from forumlake.tables import LONG, STRING, struct_of

DEFAULT_GAP_SECONDS = 1_800
SESSION_SCHEMA = struct_of(
    {
        "author": STRING,
        "start_utc": LONG,
        "end_utc": LONG,
        "n_comments": LONG,
        "total_score": LONG,
    }
)


def sessionize(
    comments: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Return one row per session, excluding comments without a named author or a timestamp."""
    return merge_spans(assign_session_starts(spans(comments, gap_seconds), gap_seconds))


def spans(comments: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate comments into one span per author and tumbling window of `gap_seconds`.

    Aggregation starts before the shuffle and caps each author at one row per window: 17,520 a year
    at the default gap, even for a bot that wrote a third of all comments.
    """
    return (
        comments.where(has_author() & has_time())
        .groupBy("author", F.floor(F.col("created_utc") / gap_seconds).alias("slot"))
        .agg(
            F.min("created_utc").alias("start_utc"),
            F.max("created_utc").alias("end_utc"),
            F.count("*").alias("n_comments"),
            F.sum(F.coalesce("score", F.lit(0))).alias("total_score"),
        )
        .drop("slot")
    )


def assign_session_starts(author_spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add `session_start`, the start time of the session containing each span."""
    window = Window.partitionBy("author").orderBy("start_utc", "end_utc")
    prev_max_end = F.max("end_utc").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("start_utc") - prev_max_end > gap_seconds, F.lit(True)
    )
    return (
        author_spans.withColumn("opening", F.when(is_new_session, F.col("start_utc")))
        .withColumn("session_start", F.max("opening").over(window))
        .drop("opening")
    )


def merge_spans(session_spans: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate spans into sessions using their assigned `session_start`."""
    return (
        session_spans.groupBy("author", "session_start", *extra_group_columns)
        .agg(
            F.max("end_utc").alias("end_utc"),
            F.sum("n_comments").alias("n_comments"),
            F.sum("total_score").alias("total_score"),
        )
        .withColumnRenamed("session_start", "start_utc")
    )
