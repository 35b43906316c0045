"""Rank rows without moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.frames import array_literal
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import checkpoint, materialize


def row_in_partition() -> Column:
    """Return the 0-based index in the partition: the low 33 bits of `monotonically_increasing_id`."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their 1-based `position`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), every map task keeps
    only its local top `k` per group, so skewed groups are reduced before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def with_running_total(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add `total`, the cumulative sum of `value_col` within each group.

    Group keys must be non-null and the ordering must have no ties. A large group spans many range
    partitions. Each is summed independently and offset by the total of the preceding ones.
    """
    partitioned = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    cumulative_sum = F.sum("_sum").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.sum(value_col).alias("_sum"))
        .select(group_col, "_range", (cumulative_sum - F.col("_sum")).alias("total"))
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    with_offsets = partitioned.join(offsets, [group_col, "_range"])
    return with_offsets.withColumn("total", F.col("total") + local_sum).drop("_range")


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    tie_breakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Materialize the rows and add a consecutive, 1-based `position`. The result is unsorted.

    Args:
        tie_breakers: Trailing sort keys. They are excluded from range partitioning, so large
            values in them aren't sampled to compute partition bounds.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by, *tie_breakers)
        .withColumns({"_range": F.spark_partition_id(), "position": row_in_partition()})
    )
    offset = _range_starts(partitioned, F.col("_range"))
    return partitioned.withColumn("position", offset + F.col("position")).drop("_range")


def with_position_in_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    tie_breakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Add each row's 1-based `position` in its group and the `group_size`.

    Group keys must be non-null. Unlike a window, this spreads a large group over many tasks.
    """
    ranked = with_position(df, [group_col, *order_by], tie_breakers)
    group_stats = ranked.groupBy(group_col).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    joined = lookup_join(ranked, materialize(group_stats), group_col)
    return joined.withColumn("position", F.col("position") - F.col("_first") + 1).drop(
        "_first"
    )


def sort_with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and add a consecutive, 1-based `position`.

    Each task sorts and numbers one range partition; only the partition sizes are collected.
    Partition bounds come from a random sample, so the rows are checkpointed before counting.
    """
    sorted_df = checkpoint(df.orderBy(*order_by))
    offset = _range_starts(sorted_df, F.spark_partition_id())
    return sorted_df.withColumn("position", offset + row_in_partition())


def _range_starts(df: DataFrame, partition_id: Column) -> Column:
    """Return the global position at which each row's range partition starts."""
    sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return F.get(array_literal(list(offsets), "long"), partition_id)
