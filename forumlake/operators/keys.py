"""Key-based deduplication for tables that don't enforce primary keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.joins import prefilter_by_keys


def first_per_key(
    df: DataFrame, key: str | list[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark applies the limit in every map task before the shuffle, so even a heavily skewed key
    sends at most one row per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def exclude_stored_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `existing_df`, reading only its key column."""
    existing_keys = prefilter_by_keys(existing_df.select(key), df.select(key))
    return df.join(existing_keys, key, "left_anti").select(*df.columns)
