"""Warehouse housekeeping jobs: file compaction, row erasure and space reclamation."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.maintenance import compaction, erasure, layout, space
from forumlake.operators.frames import estimate_partitions, union_all
from forumlake.plans.defaults import AUTHOR, BOT
from forumlake.plans.workspace import digest, create_warehouse, store_digest
from forumlake.search.index import SearchIndex
from forumlake.session import meanwhile
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.scratch import materialize
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import (
    COMMENT,
    COMMENT_BY_AUTHOR,
    COMMENT_TRIAL,
    CORE_TABLES,
    POSTING,
    SUBMISSION,
    SUBREDDIT,
    Table,
)

_MONTHS = 12
_RECLAIMED_STORES = {
    **{table.name: table for table in CORE_TABLES},
    "lookup": COMMENT_BY_AUTHOR,
    "trial": COMMENT_TRIAL,
}


class _SimulatedInterruption(Exception):
    """Aborts a table replacement after its files are written but before the commit."""


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    terms: str = "garden",
) -> DataFrame:
    """Compact a year's worth of small table and search index files, and return all rows.

    Comment rows also include their lexeme count in the compacted index and whether they match a
    search of that index for `terms`.
    """
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data)
    other_tables = {
        table: _repartition_for_small_files(data.stored(table))
        for table in (SUBMISSION, SUBREDDIT)
    }
    with meanwhile(spark, lambda: warehouse.replace_all(other_tables)):
        # Load in two batches, each of which writes a file to every index shard.
        is_first_batch = F.xxhash64("id") < 0
        first_batch = warehouse.replace(
            COMMENT, _repartition_for_small_files(data.comments.where(is_first_batch))
        )
        index = SearchIndex.build(first_batch, data.stop_words(), warehouse)
        warehouse.append(
            COMMENT, _repartition_for_small_files(data.comments.where(~is_first_batch))
        )
        index.update()
    compaction.compact(warehouse, target_bytes)

    join_key = F.col("id").alias("row_key")
    lexeme_counts = (
        index.postings().groupBy(join_key).agg(F.count("*").alias("n_lexemes"))
    )
    hits = index.search(terms).select(join_key, F.lit(True).alias("is_hit"))
    comments = (
        digest({COMMENT: warehouse.read(COMMENT)})
        .join(lexeme_counts, "row_key", "left")
        .join(hits, "row_key", "left")
        .fillna({"n_lexemes": 0, "is_hit": False})
    )
    return union_all(
        [digest({table: warehouse.read(table) for table in other_tables}), comments]
    )


def erase_authors(
    spark: SparkSession, data_dir: str, authors: Sequence[str] = (AUTHOR, BOT)
) -> DataFrame:
    """Erase authors from the tables, a lookup copy and the search index; return remaining rows."""
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data, COMMENT, SUBMISSION)
    with meanwhile(spark, lambda: _add_author_lookup(warehouse)):
        SearchIndex.build(warehouse.read(COMMENT), data.stop_words(), warehouse)
    erasure.erase_authors(warehouse, authors)
    stores = {"comment": COMMENT, "submission": SUBMISSION}
    stores |= {"lookup": COMMENT_BY_AUTHOR, "index": POSTING}
    return store_digest({name: warehouse.read(table) for name, table in stores.items()})


def reclaim_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, truncate and replace tables, abort one replacement, then delete unreferenced files.

    Returns each store's row counts before and after, the row count across all its remaining files
    on disk, and the bytes freed.
    """
    data = Snapshot(spark, data_dir)
    warehouse = create_warehouse(data)
    warehouse.replace_all(data.core_tables | {COMMENT_TRIAL: data.comments})
    _add_author_lookup(warehouse)
    counts_before = materialize(union_all(_count_store_rows(warehouse, "n_before")))

    def abort_commit() -> None:
        raise _SimulatedInterruption

    warehouse.drop(COMMENT_TRIAL)
    warehouse.truncate(COMMENT)
    warehouse.replace(SUBREDDIT, warehouse.read(SUBREDDIT))
    with suppress(_SimulatedInterruption):
        warehouse.replace(
            SUBMISSION, warehouse.read(SUBMISSION), before_commit=abort_commit
        )
    deleted_files = space.reclaim(warehouse).freed

    disk_stats = [
        _read_all_data_files(warehouse, table).agg(
            F.lit(store).alias("store"),
            F.count("*").alias("n_on_disk"),
            F.lit(
                sum(file.size for file in deleted_files if file.table is table)
            ).alias("bytes_freed"),
        )
        for store, table in _RECLAIMED_STORES.items()
    ]
    metric_columns = ("n_before", "n_after", "n_on_disk", "bytes_freed")
    return (
        union_all(
            [counts_before, *_count_store_rows(warehouse, "n_after"), *disk_stats]
        )
        .groupBy("store")
        .agg(
            (F.count("n_after") > 0).alias("is_present"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns),
        )
    )


def _repartition_for_small_files(df: DataFrame) -> DataFrame:
    return df.repartition(max(_MONTHS, estimate_partitions(df)))


def _add_author_lookup(warehouse: Warehouse) -> None:
    layout.cluster_copies(
        {COMMENT: warehouse.read(COMMENT)}, warehouse, [COMMENT_BY_AUTHOR]
    )


def _count_store_rows(warehouse: Warehouse, count_column: str) -> list[DataFrame]:
    return [
        warehouse.read(table).agg(
            F.lit(store).alias("store"), F.count("*").alias(count_column)
        )
        for store, table in _RECLAIMED_STORES.items()
        if warehouse.exists(table)
    ]


def _read_all_data_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the data files of every version of a table, including unreferenced files."""
    reader = warehouse.spark.read.schema(table.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(f"{warehouse.root}/{table.name}", pathGlobFilter="*.parquet")
