"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, tasks find the components within bounded blocks of edges. A node's leader is the
node with the smallest hash that it is connected to in any block, and the graph is contracted to the
leaders. It shrinks by a constant factor regardless of topology, so even a long chain takes a
logarithmic number of iterations. No task has to collect a node's neighbours or a whole component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.blocks import iter_blocks
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize, materialize_measured

_BLOCK_EDGES = 200_000


def connected_components(
    edges: DataFrame, block_edges: int = _BLOCK_EDGES
) -> DataFrame:
    """Return `(node, component, size)` for each endpoint of the undirected edges `(a, b)`.

    A component is identified by its smallest node.
    """
    members = component_leaders(edges, block_edges)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, "leader").drop("leader")


def component_leaders(edges: DataFrame, block_edges: int = _BLOCK_EDGES) -> DataFrame:
    """Return `(node, leader)`, where the leader is the component's representative node.

    Nodes must be non-null strings, bytes or integers.
    """
    levels: list[DataFrame] = []
    while True:
        edges = materialize(edges)
        # Coalesce to fill the blocks, so that each iteration contracts the graph further.
        coalesced_edges = edges.coalesce(edges.count() // block_edges + 1)
        leaders, metrics = materialize_measured(
            _pick_leaders(coalesced_edges, len(levels), block_edges),
            torn=F.bool_or("torn"),
        )
        levels.append(leaders.drop("torn"))
        if not metrics["torn"]:
            break
        edges = _contract_edges(edges, levels[-1])

    members = levels.pop()
    for level in reversed(levels):
        joined = lookup_join(
            level, members.toDF("leader", "final_leader"), "leader", "left"
        )
        members = materialize(
            joined.select("node", F.coalesce("final_leader", "leader").alias("leader"))
        )
    return members


def _pick_leaders(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    """Return `(node, leader, torn)`, where `torn` flags conflicting leaders across blocks."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = hashed.mapInArrow(
        partial(_find_block_leaders, block_edges=block_edges),
        f"node {node_type}, leader {node_type}, hash long",
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", "hash").alias("leader"),
        (F.min("hash") < F.max("hash")).alias("torn"),
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(edges, leaders.toDF("a", "leader_a"), "a")
    joined = lookup_join(joined, leaders.toDF("b", "leader_b"), "b", keys_like=edges)
    endpoints = ("leader_a", "leader_b")
    return (
        joined.where(F.col("leader_a") != F.col("leader_b"))
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )


def _find_block_leaders(
    batches: Iterable[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    for edges in iter_blocks(batches, block_edges):
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([edges["hash_a"], edges["hash_b"]])

        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        labels = label_components(
            *np.split(np.argsort(hash_order)[codes], 2), len(nodes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(labels),
                "hash": hashes[hash_order][labels],
            }
        )


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a][labels_differ]
        b = labels[b][labels_differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
