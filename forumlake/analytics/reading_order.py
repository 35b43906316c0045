"""Sort threads into reading order: depth-first preorder, with siblings by descending score.

A comment's offset from its parent is one plus the total size of its preceding siblings' subtrees.
Its position is the sum of the offsets on its path to the root, so no single task has to traverse
a whole thread, regardless of its width or depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.analytics.browse import score_desc_order
from forumlake.functions.posts import is_top_level
from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.operators.ranking import with_running_total
from forumlake.operators.trees import Forest
from forumlake.storage.scratch import materialize
from forumlake.storage.warehouse import Warehouse
from forumlake.tables import COMMENT_UNPLACED, THREAD_ENTRY


def store_threads(
    comments: DataFrame, submissions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return `thread_entry`, sorted by thread. An orphan thread has a null title.

    Comments with no thread id, or in or below a reply cycle, are written to `comment_unplaced`.
    """
    positions = materialize(compute_thread_positions(comments))
    titles = submissions.select(F.col("id").alias("submission_id"), "title")
    positions_with_titles = lookup_join(positions, titles, "submission_id", "left")
    unplaced_ids = comments.select("id").join(positions, "id", "left_anti")
    warehouse.replace_all(
        {
            THREAD_ENTRY: _sort_by_thread_position(comments, positions_with_titles),
            COMMENT_UNPLACED: comments.join(
                materialize(unplaced_ids), "id", "left_semi"
            ),
        }
    )
    return warehouse.read(THREAD_ENTRY)


def fetch_thread(warehouse: Warehouse, submission_id: str) -> DataFrame:
    """Return one stored thread in order. Predicate pushdown skips unrelated files and pages."""
    entries = warehouse.read(THREAD_ENTRY)
    return entries.where(F.col("submission_id") == submission_id).orderBy("position")


def compute_thread_positions(comments: DataFrame) -> DataFrame:
    """Return `(submission_id, id, position, indent)`.

    A comment whose parent is missing from its thread is treated as a root.
    """
    replies = materialize(_build_reply_nodes(comments))
    forest = _build_forest(replies.withColumn("length", F.lit(1)))
    sizes = forest.subtrees().select("id", (F.col("n_descendants") + 1).alias("size"))
    siblings = with_running_total(
        replies.join(sizes, "id"), "parent", score_desc_order("id"), "size"
    )
    offset = (F.col("total") - F.col("size") + 1).alias("length")
    offset_forest = _build_forest(materialize(siblings.select("id", "parent", offset)))
    distances = offset_forest.distances().dropna().drop("root_id")
    depths = forest.depths().where(F.col("depth") > 0).drop("root_id")
    return distances.join(depths, "id").select(
        F.right(_thread_key(), _thread_id_length()).alias("submission_id"),
        F.substr("id", F.length(_thread_key()) + 2).alias("id"),
        F.col("distance").alias("position"),
        (F.col("depth") - 1).alias("indent"),
    )


def _sort_by_thread_position(comments: DataFrame, positions: DataFrame) -> DataFrame:
    """Attach positions to comments and sort them, shuffling the comment text only once.

    Both inputs are range-partitioned by thread and id, so a large thread still spans many tasks.
    """
    keys = ("submission_id", "id")
    texts = comments.where(F.col("submission_id") != "").select(
        *keys, "author", "score", "text"
    )
    positions = positions.select(
        *keys, F.struct("position", "indent", "title").alias("place")
    )
    return (
        union_all([texts, positions])
        .repartitionByRange(*keys)
        .withColumn("places", F.collect_list("place").over(Window.partitionBy(*keys)))
        .where(F.isnull("place"))
        .select(*texts.columns, F.inline("places"))
        .sortWithinPartitions("submission_id", "position")
    )


def _build_reply_nodes(comments: DataFrame) -> DataFrame:
    """Assign each comment a composite key and link it to its parent, falling back to the thread.

    Thread `abc` has key `3:abc` and its comment `x` has `3:abc/x`, so one column encodes both ids.
    """
    thread_key = F.concat_ws(":", F.length("submission_id"), "submission_id")

    def build_node_key(id_column: str) -> Column:
        return F.concat(thread_key, F.lit("/"), id_column)

    nodes = comments.where(F.col("submission_id") != "").select(
        "score",
        build_node_key("id").alias("id"),
        F.when(~is_top_level(), build_node_key("parent_id")).alias("parent"),
    )
    parent_lookup = nodes.select(
        F.col("id").alias("parent"), F.lit(True).alias("has_parent")
    )
    nested_replies = lookup_join(
        nodes.dropna(subset="parent"), parent_lookup, "parent", "left"
    )
    resolved_parent = F.when(F.col("has_parent"), F.col("parent")).otherwise(
        _thread_key()
    )
    replies = union_all([nested_replies, nodes.where(F.isnull("parent"))])
    return replies.select("id", "score", resolved_parent.alias("parent"))


def _thread_id_length() -> Column:
    return F.substring_index("id", ":", 1).cast("int")


def _thread_key() -> Column:
    """Extract the thread key prefix from a node's composite key."""
    return F.left("id", F.instr("id", ":") + _thread_id_length())


def _build_forest(materialized_replies: DataFrame) -> Forest:
    replies = materialized_replies.select(
        "id", "parent", _thread_key().alias("thread"), "length"
    )
    roots = (
        replies.select("thread")
        .distinct()
        .select("thread", F.lit(None), "thread", F.lit(0))
    )
    nodes = replies.union(roots).withColumnRenamed("thread", "locality")
    nodes = nodes.withColumns(
        {"is_root": F.isnull("parent"), "weight": F.lit(0).cast("long")}
    )
    return Forest(nodes.dropna(subset="id"))
