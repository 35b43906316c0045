"""Distributed list ranking: compute prefix sums of item weights along linked lists.

Each pass partitions the items into bounded blocks. A task contracts every contiguous list segment
in its block into one item with the segment's total weight. The first pass partitions by a locality
hint. In later passes each item is partitioned by whichever of its two links has the smaller hash,
and a third of all links are chosen by both endpoints, so the lists shrink by a constant factor
regardless of their order. Sums are then propagated back through the passes, from each segment to
its items.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import shuffle_partitions
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize, materialize_measured

BLOCK_ITEMS = 250_000


def compute_prefix_sums(
    items: DataFrame, weight_cols: Sequence[str], block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return `item` and the exclusive prefix sum of each weight column, under the same name.

    A constant weight of 1 gives the item's zero-based position in its list.

    Args:
        items: Materialized rows with long columns `item`, `next` (null at the tail of a list),
            `home` and the weights. Items with the same `home` start in the same block, and must
            fit within one block.
    """
    schema = ", ".join(f"{name} long" for name in _contracted_columns(weight_cols))

    def contract(block: pa.Table) -> pa.Table:
        return _contract_block(block, weight_cols)

    n_blocks = max(
        items.count() // block_items + 1, shuffle_partitions(items.sparkSession)
    )
    partition_key, passes = F.xxhash64("home"), []
    while True:
        blocks = items.withColumn(
            "block", F.pmod(partition_key, F.lit(n_blocks))
        ).groupBy("block")
        contracted, metrics = materialize_measured(
            blocks.applyInArrow(contract, schema),
            n_stretches=F.count_if(F.col("item") == F.col("head")),
            n_links=F.count("next"),
        )
        passes.append(contracted.select("item", "head", *weight_cols))
        if not metrics["n_links"]:
            break
        items = contracted.where(F.col("item") == F.col("head")).select(
            "item",
            "next",
            *(F.col(f"whole_{name}").alias(name) for name in weight_cols),
        )
        n_blocks = metrics["n_stretches"] // block_items + 1
        seed = F.lit(len(passes))
        partition_key = F.least(
            F.xxhash64(seed, "item"), F.xxhash64(seed, F.coalesce("next", "item"))
        )

    sums = passes.pop().drop("head")
    for local_sums in reversed(passes):
        head_sums = sums.toDF("head", *(f"head_{name}" for name in weight_cols))
        sum_cols = [
            (F.col(name) + F.col(f"head_{name}")).alias(name) for name in weight_cols
        ]
        sums = materialize(
            lookup_join(local_sums, head_sums, "head").select("item", *sum_cols)
        )
    return sums


def _contracted_columns(weight_cols: Sequence[str]) -> list[str]:
    return [
        "item",
        "head",
        "next",
        *weight_cols,
        *(f"whole_{name}" for name in weight_cols),
    ]


def _contract_block(block: pa.Table, weight_cols: Sequence[str]) -> pa.Table:
    """Compute each item's segment `head` and prefix sums within the segment by pointer jumping.

    Each head also gets the segment's total weights, and its `next` is the item after the segment.
    """
    indices = np.arange(len(block))
    successors = pc.index_in(block["next"], block["item"]).fill_null(-1).to_numpy()
    non_tails = indices[successors >= 0]
    tails = indices[successors < 0]
    item_weights = np.column_stack(
        [block[name].to_numpy() for name in weight_cols]
    ).astype(np.int64)

    heads = indices.copy()
    sums = np.zeros_like(item_weights)
    heads[successors[non_tails]], sums[successors[non_tails]] = (
        non_tails,
        item_weights[non_tails],
    )
    is_head = np.bincount(successors[non_tails], minlength=len(block)) == 0
    for _ in range(len(block).bit_length() + 1):
        if is_head[heads].all():
            break
        sums += sums[heads]
        heads = heads[heads]
    else:
        raise ValueError("The items form a cycle, not a list")

    tail_by_head = indices.copy()
    tail_by_head[heads[tails]] = tails
    segment_totals = np.where(is_head[:, None], (sums + item_weights)[tail_by_head], 0)
    next_items = block["next"].take(pa.array(tail_by_head, mask=~is_head))
    columns = [
        block["item"],
        block["item"].take(heads),
        next_items,
        *sums.T,
        *segment_totals.T,
    ]
    return pa.table(columns, _contracted_columns(weight_cols))
