"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import fits_broadcast, shuffle_partitions
from forumlake.operators.sketches import frequent_values

_SALT = "_salt"
_MIN_HOT_KEY_SHARE = 0.001
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class Salting:
    """Salts hot join keys to distribute their rows across all tasks."""

    key: str
    hot_hashes: list[int]
    slices: int

    @classmethod
    def measure(cls, df: DataFrame, key: str, num_partitions: int) -> Salting:
        """Detect hot keys, including null, that would fill a large fraction of one partition.

        Scans the key column once and finds fewer than 2,000 hot keys.
        """
        num_salts = num_partitions * _SALTS_PER_PARTITION
        key_hashes = df.select(F.xxhash64(key).alias("hash"))
        hot_keys = frequent_values(
            key_hashes, "hash", max(1 / num_salts, _MIN_HOT_KEY_SHARE)
        ).collect()
        return cls(key, [row.value for row in hot_keys], num_salts)

    @property
    def join_keys(self) -> list[str]:
        return [self.key, _SALT] if self.hot_hashes else [self.key]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each hot-key row. The salt is deterministic across task retries."""
        if not self.hot_hashes:
            return df
        salt = F.pmod(F.hash("*"), F.lit(self.slices))
        return df.withColumn(_SALT, F.when(self._is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if not self.hot_hashes:
            return lookup_df
        max_salt = F.when(self._is_hot(), self.slices - 1).otherwise(0)
        return lookup_df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def _is_hot(self) -> Column:
        return F.xxhash64(self.key).isin(self.hot_hashes)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` if only `keys_df` can be broadcast; otherwise return `df`.

    Spark can't broadcast the left side of an outer or anti join, so without this it would shuffle
    a whole table to look up a handful of keys.
    """
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(keys_df, keys_df.columns, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `key` and use the same key type.

    If either side is within the broadcast threshold, the other one is never shuffled. Otherwise
    both are, with hot keys salted. Keys under 0.1% of the rows are left to adaptive execution.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        keys_like: DataFrame to scan for hot keys instead, if `df` is expensive to compute twice.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    if fits_broadcast(df):
        return df.join(prefilter_by_keys(lookup_df, df.select(key)), key, how)
    num_partitions = shuffle_partitions(df.sparkSession)
    salting = Salting.measure(
        df if keys_like is None else keys_like, key, num_partitions
    )
    joined = salting.scatter(df).join(
        salting.replicate(lookup_df), salting.join_keys, how
    )
    return joined.drop(_SALT)
