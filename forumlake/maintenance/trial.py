"""A disposable copy of the comment table, for testing layouts before use on the main table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT_TRIAL


def rebuild_trial_table(comments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Drop and recreate `comment_trial`, load `comments` into it and return it."""
    warehouse.drop(COMMENT_TRIAL)
    warehouse.create(COMMENT_TRIAL)
    warehouse.append(COMMENT_TRIAL, comments)
    return warehouse.read(COMMENT_TRIAL)


def sample_threads(comments: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample whole threads, each with probability `fraction`.

    Sampling uses a hash of the seed and the thread id. It needs no shuffle, and is unaffected by
    row order or by comments added later.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    scaled_hash = F.xxhash64(F.lit(seed).cast("long"), "submission_id") / 2.0**64 + 0.5
    return comments.where(scaled_hash < fraction)
