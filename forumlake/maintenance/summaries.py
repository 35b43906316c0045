"""Compute mergeable column summaries for each file, and merge them into table statistics.

Counts and min/max values are exact. Distinct counts use HyperLogLog sketches, with about 2% error,
and numeric distributions use KLL sketches, with about 0.2% rank error.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from forumlake.operators.frames import merge_group_id
from forumlake.tables import BOOLEAN, DOUBLE, LONG, STRING, Table

HISTOGRAM_BUCKETS = 500

_QUANTILE_SKETCH_SIZE = 2_000
# The size in bytes that the planner assumes for each fixed-width type.
_VALUE_BYTES = {LONG: 8, DOUBLE: 8, BOOLEAN: 1}
_COLUMN_STATISTICS_FORMAT = 2


def summarise_files(table: Table, rows: DataFrame) -> DataFrame:
    """Return one `file_summary` row per `_file` and column, computed in a single pass."""
    summaries = ", ".join(_column_summary_sql(name, table) for name in table.columns)
    return (
        rows.groupBy(F.col("_file").alias("file_name"))
        .agg(F.expr(f"array({summaries})").alias("summaries"))
        .select(
            F.lit(table.name).alias("table_name"), "file_name", F.inline("summaries")
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Return one row per table and column, with `n_distinct` and the histogram's `bounds`.

    Aggregates in two stages, so that no single task receives all the summaries of a large table.
    """
    agg_columns = {
        "sum": ("n_rows", "n_null", "n_bytes"),
        "min": ("least", "least_number"),
    }
    agg_columns["max"] = ("greatest", "greatest_number", "most_bytes")
    agg_exprs = [
        *(
            F.expr(f"{func}({name}) AS {name}")
            for func, names in agg_columns.items()
            for name in names
        ),
        F.hll_union_agg("values").alias("values"),
        F.kll_merge_agg_double("numbers", _QUANTILE_SKETCH_SIZE).alias("numbers"),
    ]
    group_keys = ("table_name", "column_name")
    partial_aggs = summaries.groupBy(
        *group_keys, merge_group_id(summaries).alias("group")
    ).agg(*agg_exprs)
    probabilities = ", ".join(
        f"{n / HISTOGRAM_BUCKETS}D" for n in range(HISTOGRAM_BUCKETS + 1)
    )
    quantiles = F.expr(
        f"kll_sketch_get_quantile_double(numbers, array({probabilities}))"
    )
    return (
        partial_aggs.groupBy(*group_keys)
        .agg(*agg_exprs)
        .withColumn("n_distinct", F.hll_sketch_estimate("values"))
        .withColumn("bounds", F.when(F.isnotnull("least_number"), quantiles))
        .drop("values", "numbers")
    )


def to_planner_statistics(
    table: Table, size_bytes: int, summaries: list[Row]
) -> dict[str, Any]:
    """Convert a table's merged summaries to the planner's format. An empty table has none."""
    column_stats = {
        name: {"distinctCount": 0, "nullCount": 0} for name in table.columns
    }
    column_stats |= {
        row.column_name: _column_statistics(table, row) for row in summaries
    }
    return {
        "sizeInBytes": size_bytes,
        "rowCount": summaries[0].n_rows if summaries else 0,
        "colStats": {
            n: c | {"version": _COLUMN_STATISTICS_FORMAT}
            for n, c in column_stats.items()
        },
    }


def _column_summary_sql(name: str, table: Table) -> str:
    """Build the SQL that summarises a column. No text is stored, so erased content can't leak."""
    data_type = table.columns[name]
    column = f"`{name}`"
    long_value = f"bigint({column if data_type in (LONG, BOOLEAN) else 'NULL'})"
    n_bytes = f"bigint({f'octet_length({column})' if data_type == STRING else 'NULL'})"
    finite_value = "double(NULL)"
    quantile_sketch = "binary(NULL)"
    if data_type in (LONG, DOUBLE):
        finite_value = (
            f"if(abs(double({column})) < double('inf'), double({column}), NULL)"
        )
        quantile_sketch = (
            f"kll_sketch_agg_double({finite_value}, {_QUANTILE_SKETCH_SIZE})"
        )
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return f"""struct(
        '{name}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        min({long_value}) AS least, max({long_value}) AS greatest,
        min({finite_value}) AS least_number, max({finite_value}) AS greatest_number,
        sum({n_bytes}) AS n_bytes, max({n_bytes}) AS most_bytes,
        hll_sketch_agg({hashed}) AS values, {quantile_sketch} AS numbers
    )"""


def _column_statistics(table: Table, row: Row) -> dict[str, Any]:
    data_type = table.columns[row.column_name]
    n_values = row.n_rows - row.n_null
    stats = {"distinctCount": min(row.n_distinct, n_values), "nullCount": row.n_null}
    if not n_values:
        return stats
    if data_type == STRING:
        return stats | {
            "avgLen": math.ceil(row.n_bytes / n_values),
            "maxLen": row.most_bytes,
        }
    stats |= dict.fromkeys(["avgLen", "maxLen"], _VALUE_BYTES[data_type])
    if data_type == BOOLEAN:
        return stats | {"min": str(row.least == 1), "max": str(row.greatest == 1)}
    if row.bounds:
        bounds = [row.least_number, *row.bounds[1:-1], row.greatest_number]
        min_value, max_value = (
            (row.least, row.greatest) if data_type == LONG else (bounds[0], bounds[-1])
        )
        histogram = _build_histogram(
            bounds, n_values, row.n_distinct, is_whole=data_type == LONG
        )
        stats |= {"min": str(min_value), "max": str(max_value), "histogram": histogram}
    return stats


def _build_histogram(
    bounds: list[float], n_values: int, n_distinct: int, is_whole: bool
) -> dict:
    """Build an equi-height histogram, allocating the distinct count by each bin's capacity."""
    height = n_values / HISTOGRAM_BUCKETS
    intervals = list(pairwise(bounds))
    capacities = [
        min(hi - lo + 1 if is_whole or lo == hi else height, height)
        for lo, hi in intervals
    ]
    fill_ratio = min(n_distinct / sum(capacities), 1)
    bins = [
        {"lo": lo, "hi": hi, "ndv": max(round(capacity * fill_ratio), 1)}
        for (lo, hi), capacity in zip(intervals, capacities, strict=True)
    ]
    return {"height": height, "bins": bins}
