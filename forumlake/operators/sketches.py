"""Single-pass, bounded-memory estimates of a column's distribution."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import merge_group_id, count_merge_groups

_COUNTERS_PER_VALUE = 8
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 16_384


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return `(value, n)` for values estimated to occur in over `min_share` of the non-null rows.

    The error in each count is at most `min_share / 2` of the rows.
    """
    max_items = math.ceil(2 / min_share)
    num_counters = max_items * _COUNTERS_PER_VALUE
    summary = _aggregate_column(
        df,
        column,
        n_rows=(F.count("*"), F.sum("n_rows")),
        sketch=(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})"),
        ),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {max_items})")
    return (
        summary.select("n_rows", F.inline(top_items).alias("value", "n"))
        .where(F.col("n") > F.col("n_rows") * min_share)
        .select("value", "n")
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch.

    A sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    # Hash the values first, because the sketch ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)


def histogram_bounds(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Return `(bound_no, bound)`: the equi-depth histogram bounds of an integer column.

    The outer bounds are exact. Inner bounds are values from the column, with a rank error of about
    0.02%. An empty or all-null column has no bounds.
    """
    summary = _aggregate_column(
        df,
        column,
        least=(F.min("value"), F.min("least")),
        greatest=(F.max("value"), F.max("greatest")),
        sketch=(
            F.kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE),
        ),
    )
    ranks = F.expr(
        f"array({', '.join(f'{n / num_buckets}d' for n in range(1, num_buckets))})"
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", ranks.cast("array<double>"))
    bounds = F.concat(F.array("least"), quantiles, F.array("greatest"))
    return summary.dropna(subset="least").select(
        F.posexplode(bounds).alias("bound_no", "bound")
    )


def _aggregate_column(
    df: DataFrame, column: str, **measures: tuple[Column, Column]
) -> DataFrame:
    """Aggregate a column's non-null values into one row, in two stages if there are many tasks.

    Each measure is a pair: a partial aggregate of `value`, and an aggregate that merges partials.
    """
    partial_aggs, merge_aggs = (
        [pair[i].alias(name) for name, pair in measures.items()] for i in (0, 1)
    )
    values = df.select(F.col(column).alias("value")).dropna()
    if count_merge_groups(df) == 1:
        return values.agg(*partial_aggs)
    return (
        values.withColumn("group", merge_group_id(df))
        .groupBy("group")
        .agg(*partial_aggs)
        .agg(*merge_aggs)
    )
