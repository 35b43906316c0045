"""Detect reposted links and compare each repost with the original submission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import known_time
from forumlake.operators.joins import lookup_join
from forumlake.operators.ranking import with_position_in_group
from forumlake.storage.scratch import materialize

_COMPARISON_COLUMNS = ("id", "subreddit", "time", "score")


def find_reposts(submissions: DataFrame) -> DataFrame:
    """Return every repost of a link, compared with the original submission.

    Links are matched exactly on `url_overridden_by_dest`, falling back to `url`. Each link's
    submissions are ordered by timestamp, with nulls last and ties broken by id; the first is the
    original, at `position` 1. `delay_seconds` is null if either timestamp is unknown, and
    `is_new_subreddit` is true if the repost is the link's first submission in that subreddit.

    Most links are posted only once and are filtered out by hash before any URLs are shuffled.
    Ranking and joins for heavily reposted links are distributed across tasks to handle skew.
    """
    link = F.coalesce(
        *(F.nullif(name, F.lit("")) for name in ("url_overridden_by_dest", "url"))
    )
    posts = submissions.where(~F.col("is_self") & link.isNotNull()).select(
        *("id", "subreddit", "score"),
        link.alias("link"),
        F.xxhash64(link).alias("hash"),
        known_time().alias("time"),
    )
    duplicate_hashes = materialize(
        posts.groupBy("hash").count().where(F.col("count") > 1).drop("count")
    )
    posts = lookup_join(posts, duplicate_hashes, "hash", "left_semi").drop("hash")
    ranked = with_position_in_group(posts, "link", [F.asc_nulls_last("time"), "id"])
    ranked = materialize(ranked).withColumn("venue", F.struct("link", "subreddit"))

    is_original = F.col("position") == 1
    originals = ranked.where(is_original).select(
        "link", F.struct(*_COMPARISON_COLUMNS).alias("original")
    )
    first_positions = ranked.groupBy("venue").agg(F.min("position").alias("arrival"))
    reposts = lookup_join(ranked.where(~is_original), originals, "link")
    return lookup_join(reposts, first_positions, "venue", keys_like=ranked).select(
        *("id", "link", "subreddit", "position"),
        F.col("original.id").alias("original_id"),
        F.col("original.subreddit").alias("original_subreddit"),
        F.try_subtract("time", "original.time").alias("delay_seconds"),
        F.try_subtract("score", "original.score").alias("score_change"),
        (F.col("position") == F.col("arrival")).alias("is_new_subreddit"),
    )
