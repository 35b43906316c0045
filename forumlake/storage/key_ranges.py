"""Prune a table's files without opening them, using the min/max key ranges in its commit log.

Each file has one range per key length. IDs are base-36 counters, so the IDs in one load fall into
narrow ranges, even though `zz` and `100` are far apart lexicographically. In a bucketed table a
range also includes its bucket, so a key matches at most one file per load, regardless of ID order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import count_at_most
from forumlake.storage.log import DataFile

# Longer keys are truncated to this length. Prefix collisions only mean that fewer files are pruned.
_KEY_CHARACTERS = 32


def measure(
    df: DataFrame, key: str, n_buckets: int | None
) -> dict[str, list[list[str]]]:
    """Compute the min/max key ranges of each non-empty `_file`, ignoring null keys."""
    min_max_df = df.groupBy(
        "_file", F.least(F.length(key), F.lit(_KEY_CHARACTERS))
    ).agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
    encoded_bounds = (
        _encode_sort_key(F.col(bound), n_buckets) for bound in ("least", "greatest")
    )
    ranges_by_file = defaultdict(list)
    for file, min_key, max_key in min_max_df.select("_file", *encoded_bounds).collect():
        ranges_by_file[file] += [] if min_key is None else [[min_key, max_key]]
    return {file: sorted(ranges) for file, ranges in ranges_by_file.items()}


def prune_files_by_keys(
    files: Sequence[DataFile], keys_df: DataFrame, n_buckets: int | None
) -> tuple[list[DataFile], int]:
    """Return the candidate files for a single-column DataFrame of keys, and its non-null key count.

    Executors bin the keys by range boundary, so only the counts of non-empty bins are collected.
    """
    ranges_by_path = {
        file.path: [(lo, f"{hi}\0") for lo, hi in file.key_ranges or ()]
        for file in files
    }
    bounds = sorted(
        {
            bound
            for ranges in ranges_by_path.values()
            for key_range in ranges
            for bound in key_range
        }
    )
    # The explode stops the sort key from being recomputed at each step of the search.
    sort_key = F.explode(F.array(_encode_sort_key(keys_df[0], n_buckets))).alias("mark")
    bins = (
        keys_df.dropna()
        .select(sort_key)
        .groupBy(count_at_most(bounds, "string", F.col("mark")))
    )
    counts_by_bin = dict(bins.count().collect())
    non_empty_bins = sorted(counts_by_bin)

    def contains_any_key(key_range: tuple[str, str]) -> bool:
        start, end = (
            bisect_right(non_empty_bins, bisect_left(bounds, bound))
            for bound in key_range
        )
        return start < end

    candidates = [
        f
        for f in files
        if f.key_ranges is None or any(map(contains_any_key, ranges_by_path[f.path]))
    ]
    return candidates, sum(counts_by_bin.values())


def _encode_sort_key(key: Column, n_buckets: int | None) -> Column:
    """Encode a key so that keys with the same bucket and length sort together, in key order."""
    bucket = F.pmod(F.hash(key), F.lit(n_buckets or 1))
    prefix = F.left(key, F.lit(_KEY_CHARACTERS))
    return F.when(key.isNotNull(), F.concat_ws(":", bucket, F.length(prefix), prefix))
