"""Helpers for combining DataFrames and sizing their partitions."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTES_PER_CORE = 4 << 20
_MIN_PARTITION_BYTES = 256 << 10
_MAX_PARTITION_BYTES = 32 << 20
_BYTES_PER_SPLIT = 64 << 20


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def array_literal(values: list, element_type: str) -> Column:
    """Return an array literal. Unlike `lit`, this avoids a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def count_at_most(sorted_values: list, element_type: str, value: Column) -> Column:
    """Count the entries of an ascending list that are at most `value`, using binary search."""
    entries = array_literal(sorted_values, element_type)
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(entries, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(array_literal(strides, "int"), F.lit(0), advance)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Tell whether rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for a fixed partitioning, which AQE can't adjust."""
    size = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        size // _MAX_PARTITION_BYTES, min(cores, size // _MIN_PARTITION_BYTES), 2
    )


def repartition_if_small(
    rows: DataFrame, key: str, bytes_per_core: int = _BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    An input with at least `bytes_per_core` bytes per core has enough splits, and isn't shuffled.
    """
    if rows.isStreaming:
        return rows
    size = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, size // _MIN_PARTITION_BYTES)
    if n_partitions < 2 or size >= cores * bytes_per_core:
        return rows
    return rows.repartition(n_partitions, key)


def count_merge_groups(rows: DataFrame) -> int:
    """Return the number of intermediate groups for a two-stage aggregation of per-task summaries.

    This is roughly the square root of the task count, so both stages stay small.
    """
    return math.isqrt(min(estimated_bytes(rows) // _BYTES_PER_SPLIT, 1 << 24)) + 1


def merge_group_id(rows: DataFrame) -> Column:
    """Return each row's intermediate merge group, based on its Spark partition id."""
    return F.spark_partition_id() % count_merge_groups(rows)
