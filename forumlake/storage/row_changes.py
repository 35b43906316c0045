"""Copy-on-write updates and deletes: only files that contain affected rows are rewritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import lookup_join
from forumlake.storage.log import DataFile
from forumlake.storage.warehouse import Warehouse, file_name
from forumlake.tables import Table


def update_rows(warehouse: Warehouse, table: Table, updates_df: DataFrame) -> int:
    """Update rows by key with the non-key columns of `updates_df`, and return the number matched.

    `updates_df` must be materialized and have one row per key. Unmatched keys are ignored.
    """
    key = table.key
    columns = [name for name in updates_df.columns if name != table.key]
    if not columns or not set(columns) <= set(table.columns) - {table.partition_by}:
        raise ValueError(
            f"Can't update {', '.join(columns) or 'nothing'} in {table.name}"
        )
    target_df = warehouse.read_around(table, updates_df).select(key, file_name())
    file_groups, n_rows = _find_affected_files(
        warehouse, table, target_df.join(updates_df, key, "left_semi")
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, updates_df.select(key, F.struct(*columns).alias("_new")), key, "left"
        )
        new_values = F.col("_new")
        return joined_df.withColumns(
            {
                name: F.when(new_values.isNull(), F.col(name)).otherwise(
                    new_values[name]
                )
                for name in columns
            }
        )

    if file_groups:
        warehouse.rewrite(
            table,
            file_groups,
            apply_updates,
            changed_keys=updates_df,
            changed_columns=columns,
        )
    return n_rows


def delete_where(warehouse: Warehouse, table: Table, condition: Column) -> int:
    """Delete matching rows and return their count. Rows where the condition is null are kept."""
    matching_df = warehouse.read(table).where(condition)
    file_groups, n_rows = _find_affected_files(
        warehouse, table, matching_df.select(file_name())
    )
    if file_groups:
        deleted_df = warehouse.read_files(
            table, [file for (file,) in file_groups]
        ).where(condition)
        should_keep = ~F.coalesce(condition, F.lit(False))
        warehouse.rewrite(
            table,
            file_groups,
            lambda df: df.where(should_keep),
            changed_keys=deleted_df,
        )
    return n_rows


def delete_from_index(warehouse: Warehouse, index: Table, keys_df: DataFrame) -> int:
    """Delete index or lookup copy rows for the given distinct source keys, and return the count."""
    key = index.index_of.key
    matching_df = lookup_join(
        warehouse.read(index).select(key, file_name()), keys_df, key, "left_semi"
    )
    file_groups, n_rows = _find_affected_files(warehouse, index, matching_df)
    if file_groups:
        warehouse.rewrite(
            index, file_groups, lambda df: lookup_join(df, keys_df, key, "left_anti")
        )
    return n_rows


def _find_affected_files(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> tuple[list[list[DataFile]], int]:
    """Return a single-file rewrite group for each `_file` in `df`, and the total row count."""
    counts_by_file = dict(df.groupBy("_file").count().collect())
    file_groups = [
        [file]
        for file in warehouse.manifest(table).files
        if file.name in counts_by_file
    ]
    return file_groups, sum(counts_by_file.values())
