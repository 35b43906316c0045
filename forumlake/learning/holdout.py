"""Time-based train/test split, so that models are evaluated on a later, unseen period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import has_time


def split_by_time(comments: DataFrame, cutoff_utc: int) -> tuple[DataFrame, DataFrame]:
    """Split comments into those before the cutoff and those at or after it. Drops undated rows."""
    dated = comments.where(has_time())
    is_before_cutoff = F.col("created_utc") < cutoff_utc
    return dated.where(is_before_cutoff), dated.where(~is_before_cutoff)
