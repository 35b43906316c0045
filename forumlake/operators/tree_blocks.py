"""Executor-side Arrow functions for the tree operators, applied to bounded blocks of nodes.

Within a block, `slot` is a node's index and `up` is its parent's index, or -1 if there is none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from forumlake.operators.blocks import iter_blocks

ANCHORED_SCHEMA = (
    "id string, block long, slot int, up int, weight long, "
    "anchor string, steps long, rooted boolean"
)
SUBTREE_SCHEMA = (
    "id string, n_children long, n_descendants long, height int, weight long"
)


def climb_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks and traverse each node's ancestors within its block.

    `steps` is the distance from a node to its `anchor`. The anchor is the root if the node is
    `rooted`; otherwise it is the first ancestor outside the block, or null if the traversal hits
    a null parent or a cycle.
    """
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, nodes in enumerate(iter_blocks(batches, block_rows), first_block_id):
        yield _resolve_block_anchors(nodes, block_id)


def sum_block(nodes: pa.Table) -> pa.Table:
    """Compute subtree aggregates for each node in a block.

    A row with a null id holds the totals of that slot's descendants via children in other blocks.
    """
    slots = nodes["slot"].to_numpy()
    is_node = nodes["id"].is_valid()
    local_nodes = nodes.filter(is_node)
    local_slots = local_nodes["slot"].to_numpy()

    ancestors = np.full(slots.max() + 1, -1)
    ancestors[local_slots] = local_nodes["up"].to_numpy()
    num_children, size, weight, height = np.zeros((4, len(ancestors)), np.int64)
    for name, totals in (
        ("n_children", num_children),
        ("size", size),
        ("weight", weight),
    ):
        np.add.at(totals, slots, nodes[name].to_numpy())
    np.maximum.at(height, slots, nodes["height"].to_numpy())
    np.add.at(num_children, ancestors[ancestors >= 0], 1)

    # Pointer doubling: each iteration doubles the number of levels a node's totals cover.
    distance = 1
    while len(source_slots := np.flatnonzero(ancestors >= 0)):
        target_slots = ancestors[source_slots]
        np.add.at(size, target_slots, size[source_slots])
        np.add.at(weight, target_slots, weight[source_slots])
        np.maximum.at(height, target_slots, height[source_slots] + distance)
        ancestors[source_slots] = ancestors[target_slots]
        distance *= 2

    return pa.table(
        {
            "id": local_nodes["id"],
            "n_children": num_children[local_slots],
            "n_descendants": size[local_slots] - 1,
            "height": height[local_slots].astype(np.int32),
            "weight": weight[local_slots],
        }
    )


def _resolve_block_anchors(nodes: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
    slots = np.arange(len(nodes), dtype=np.int32)
    is_root = nodes["is_root"].to_numpy(zero_copy_only=False)
    parents = np.where(
        is_root, -1, pc.index_in(nodes["parent"], nodes["id"]).fill_null(-1).to_numpy()
    )

    ancestors = np.where(parents < 0, slots, parents)
    edge_lengths = nodes["length"].to_numpy().astype(np.int64)
    distances = edge_lengths * (parents >= 0)
    for _ in range(len(nodes).bit_length()):
        distances += distances[ancestors]
        ancestors = ancestors[ancestors]

    reaches_root = is_root[ancestors]
    reaches_cycle = parents[ancestors] >= 0
    anchor_ids = pc.if_else(nodes["is_root"], nodes["id"], nodes["parent"])
    return pa.record_batch(
        {
            "id": nodes["id"],
            "block": np.full(len(nodes), block_id),
            "slot": slots,
            "up": parents,
            "weight": nodes["weight"],
            "anchor": anchor_ids.take(pa.array(ancestors, mask=reaches_cycle)),
            "steps": distances + edge_lengths[ancestors] * ~reaches_root,
            "rooted": reaches_root,
        }
    )
