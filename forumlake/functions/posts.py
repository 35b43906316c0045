"""Predicates and expressions on a post's author, subreddit and parent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELETED_AUTHOR = "[deleted]"


def has_author() -> Column:
    """Match rows whose author is not null, empty or a deleted account."""
    return ~F.col("author").isin("", DELETED_AUTHOR)


def named_author() -> Column:
    """Return the author, or null for a placeholder, so that aggregates skip it."""
    return F.when(has_author(), F.col("author"))


def has_subreddit() -> Column:
    """Match rows whose subreddit is neither null nor empty."""
    return F.col("subreddit") != ""


def is_top_level() -> Column:
    """Return whether a comment replies directly to its submission. Never null."""
    return F.coalesce(F.col("parent_id") == F.col("submission_id"), F.lit(False))
