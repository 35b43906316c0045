"""Depths and subtree totals in a forest of any size and depth.

Joining the whole table once per level, or even once per doubling of the depth, would shuffle it
many times. Instead:

1. Nodes are sorted so that relatives lie together and cut into blocks of bounded size. A large
   tree simply spans many blocks. Each task follows the parent links inside its blocks.
2. What remains are the gateways: nodes with a child in another block. They form a much smaller
   forest, which is solved across the cluster by pointer doubling.
3. The gateways' results are handed back to the blocks.

How nodes fall into blocks affects only the speed, never the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.operators.tree_blocks import (
    ANCHORED_SCHEMA,
    SUBTREE_SCHEMA,
    climb_blocks,
    sum_block,
)
from forumlake.storage.scratch import materialize, materialize_measured

_BLOCK_ROWS = 50_000


class Forest:
    """Nodes linked to their parents. Parents may be null or missing, and links may loop.

    Creating a forest runs the jobs that its two questions share.

    Args:
        nodes: A unique string `id`, `parent`, `is_root` (then `parent` is ignored), an integer
            `weight`, and `locality`: any value that a node usually shares with its parent. An
            integer `length`, by default 1, tells how far each node lies below its parent.
    """

    def __init__(self, nodes: DataFrame, block_rows: int = _BLOCK_ROWS) -> None:
        if "length" not in nodes.columns:
            nodes = nodes.withColumn("length", F.lit(1))
        # Ids count up, so within a large tree this order keeps a reply close to its parent.
        ordered = nodes.orderBy("locality", F.length("id"), "id").drop("locality")
        self._nodes = materialize(
            ordered.mapInArrow(
                partial(climb_blocks, block_rows=block_rows), ANCHORED_SCHEMA
            )
        )
        self._leaving = self._nodes.where(~F.col("rooted") & F.isnotnull("anchor"))
        # Once written, the exits are known to be few, so the nodes aren't shuffled to meet them.
        exits = materialize(
            self._leaving.select(F.col("anchor").alias("id")).distinct()
        )
        self._gateways, counts = materialize_measured(
            self._nodes.dropna(subset="anchor").join(exits, "id", "left_semi"),
            **_progress_metrics(),
        )
        self._rooted_gateways = _resolve_roots(self._gateways, counts)

    def depths(self) -> DataFrame:
        """Return `(id, root_id, depth)` for every node, with nulls where no root is reached."""
        depth = F.col("distance").cast("int").alias("depth")
        return self.distances().select("id", "root_id", depth)

    def distances(self) -> DataFrame:
        """Return the same with a 64-bit `distance`, for links of any length."""
        settled = self._nodes.where(F.col("rooted") | F.isnull("anchor")).select(
            "id", "anchor", F.when(F.col("rooted"), F.col("steps"))
        )
        above = self._rooted_gateways.toDF("anchor", "next", "further")
        leaving = lookup_join(
            self._leaving.select("id", "anchor", "steps"), above, "anchor", "left"
        )
        return settled.union(_advance_anchors(leaving)).toDF(
            "id", "root_id", "distance"
        )

    def subtrees(self) -> DataFrame:
        """Return `(id, n_children, n_descendants, height, weight)` for nodes that reach a root.

        `weight` is the sum over the node and all its descendants.
        """
        rooted_ids = self._rooted_gateways.select("id")
        hanging = lookup_join(
            self._leaving, rooted_ids.toDF("anchor"), "anchor", "left_semi"
        )
        own = (
            self._nodes.where("rooted")
            .unionByName(hanging)
            .select("id", "block", "slot", "up", "weight")
            .withColumns({"n_children": F.lit(0), "size": F.lit(1), "height": F.lit(0)})
        )
        rows = union_all([own, self._below_gateways(rooted_ids)])
        return rows.groupBy("block").applyInArrow(sum_block, SUBTREE_SCHEMA)

    def _below_gateways(self, rooted_ids: DataFrame) -> DataFrame:
        """Total, for each gateway, all that descends from it through children in other blocks."""
        attached = self._leaving.groupBy(F.col("anchor").alias("id")).agg(
            F.count_if(F.col("steps") == 1).alias("n_children"),
            F.count("*").alias("size"),
            F.sum("weight").alias("weight"),
            F.max("steps").alias("height"),
        )
        gateways, counts = materialize_measured(
            self._gateways.join(rooted_ids, "id", "left_semi")
            .withColumn("anchor", F.when(~F.col("rooted"), F.col("anchor")))
            .select("id", "block", "slot", "anchor", "steps")
            .join(attached, "id"),
            n_open=F.count("anchor"),
        )
        totals = _aggregate_subtrees(
            gateways.drop("block", "slot", "n_children"), counts
        )
        return (
            gateways.select("id", "block", "slot", "n_children")
            .join(totals, "id")
            .drop("id")
        )


def _progress_metrics() -> dict[str, Column]:
    return {"n_rooted": F.count_if("rooted"), "n_open": F.count_if(~F.col("rooted"))}


def _resolve_roots(gateways: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Return `(id, anchor, steps)` with the root and depth of each gateway that has a root.

    In a pass, each open gateway takes over its anchor's anchor. As long as any can still reach a
    root, the one nearest to it does, so a pass without news leaves only loops and broken chains.
    """
    latest = gateways.select("id", "anchor", "steps", "rooted")
    finished = [latest.where("rooted")]
    while counts["n_open"] and counts["n_rooted"]:
        climbing = latest.where(~F.col("rooted"))
        above = union_all([climbing, *finished]).toDF(
            "anchor", "next", "further", "rooted"
        )
        jumped = lookup_join(climbing.drop("rooted"), above, "anchor")
        latest, counts = materialize_measured(
            _advance_anchors(jumped, "rooted"), **_progress_metrics()
        )
        finished.append(latest.where("rooted"))
    return union_all(finished).drop("rooted")


def _aggregate_subtrees(gateways: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Add each gateway's `size`, `weight` and `height` to those of all gateways above it.

    In a pass, each gateway hands its totals to its anchor and then takes an anchor twice as many
    gateways away. One that has run out of anchors only receives, so it is summed up at the end.
    """
    totals = (
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("height").alias("height"),
    )
    latest = gateways
    finished = [latest.where(F.isnull("anchor"))]
    while counts["n_open"]:
        sending = latest.dropna(subset="anchor")
        handed_up = sending.select(
            F.col("anchor").alias("id"),
            "size",
            "weight",
            (F.col("height") + F.col("steps")).alias("height"),
        )
        above = sending.select("id", "anchor", "steps").toDF(
            "anchor", "next", "further"
        )
        jumped = _advance_anchors(
            lookup_join(sending, above, "anchor", "left"), "size", "weight", "height"
        )
        latest, counts = materialize_measured(
            union_all([jumped, handed_up])
            .groupBy("id")
            .agg(
                F.max("anchor").alias("anchor"), F.max("steps").alias("steps"), *totals
            ),
            n_open=F.count("anchor"),
        )
        finished.append(latest.where(F.isnull("anchor")))
    return union_all(finished).groupBy("id").agg(*totals)


def _advance_anchors(with_next: DataFrame, *kept: str) -> DataFrame:
    """Move each row's anchor on to `next`, which is `further` steps above the present one."""
    steps = F.col("steps") + F.col("further")
    return with_next.select(
        "id", F.col("next").alias("anchor"), steps.alias("steps"), *kept
    )
