"""Helpers to create an isolated warehouse per job and summarize its contents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
    union_all,
)
from forumlake.sources.snapshot import Snapshot
from forumlake.storage.scratch import new_path
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT, SUBMISSION, SUBREDDIT, Table

_DIGEST_COLUMNS = {
    COMMENT: ("id", "text", "score"),
    SUBMISSION: ("id", "title", "score"),
    SUBREDDIT: ("name", "type", "subscribers"),
}


def create_warehouse(
    data: Snapshot, *tables: Table, n_loads: int = 1, sort_by_key: bool = False
) -> Warehouse:
    """Create a warehouse in the shared directory with copies of the given snapshot tables.

    Bucketing the copies costs one shuffle of full rows but avoids shuffling the stored keys in each
    of the `n_loads` loads. It is enabled only when the savings exceed that cost and the keys are
    too large to broadcast.
    """
    keys = data.comments.select(COMMENT.key)
    reduces_shuffle = n_loads > 1 and n_loads * estimated_bytes(keys) > estimated_bytes(
        data.comments
    )
    should_bucket = reduces_shuffle and not fits_broadcast(keys)
    n_buckets = shuffle_partitions(data.spark) if should_bucket else None
    root = new_path(data.spark, "warehouse")
    warehouse = Warehouse(data.spark, root, buckets=n_buckets, sort_by_key=sort_by_key)
    warehouse.replace_all({table: data.stored(table) for table in tables})
    return warehouse


def digest(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the core tables into a common schema: `(table_name, row_key, content, amount)`.

    The last three columns are id, text and score for comments; id, title and score for submissions;
    and name, type and subscribers for subreddits.
    """
    return union_all(
        df.select(F.lit(table.name), *_DIGEST_COLUMNS[table]).toDF(
            "table_name", "row_key", "content", "amount"
        )
        for table, df in table_dfs.items()
    )


def store_digest(store_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named stores of posts or postings into a common schema: `(store, id, author, amount)`.

    For posts, `amount` is the score. For an index, `author` is null and `amount` is the number of
    postings per id.
    """

    def to_digest_rows(df: DataFrame) -> DataFrame:
        if "lexeme" in df.columns:
            return df.groupBy("id").agg(F.lit(None).cast("string"), F.count("*"))
        return df.select("id", "author", "score")

    return union_all(
        to_digest_rows(df)
        .select(F.lit(store), "*")
        .toDF("store", "id", "author", "amount")
        for store, df in store_dfs.items()
    )
