"""Keep peak disk usage of a job with several corpus-sized steps near that of its largest step."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.joins import lookup_join

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MOST_BROADCAST_KEYS = 1_000_000

# Per-session stack holding the original config value once for each active override.
_active_overrides: dict[SparkSession, list[str]] = {}
_override_lock = threading.Lock()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes, not at the next garbage collection.

    Intended for steps that write their result to shared storage, so retries never need those files.
    Jobs may overlap: the last one to exit restores the session's original setting.
    """
    with _override_lock:
        saved_values = _active_overrides.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _override_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _active_overrides[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents with the given `doc_id`s. For up to a million IDs, no text is shuffled."""
    return filter_by_keys(docs, ids, "left_semi")


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `rows` with single-column `keys`, broadcasting up to a million keys."""
    (key,) = keys.columns
    if keys.count() <= _MOST_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), key, how)
    return lookup_join(rows, keys.distinct(), key, how)


def prefilter_for_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop rows with no matching join key in `lookup_df`, before the join shuffles their text.

    Up to a million key hashes are broadcast. Above that limit the rows are returned unfiltered, so
    the caller must still perform the join.
    """
    if lookup_df.count() > _MOST_BROADCAST_KEYS:
        return rows
    key_hashes = lookup_df.select(F.xxhash64(key).alias("wanted_hash"))
    return rows.join(
        F.broadcast(key_hashes),
        F.xxhash64(key) == key_hashes["wanted_hash"],
        "left_semi",
    )
