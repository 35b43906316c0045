"""Weighted PageRank with a fixed number of iterations.

In each iteration, a node receives rank from its incoming edges plus a uniform base rank that covers
teleportation and dangling nodes. Computing that base directly would need a blocking global
aggregation after every iteration. Because propagation is linear, we instead propagate one unit of
flow per node with no base rank, then derive all base ranks at once from the per-step flow totals.
A node's final rank is the sum of its flows, each scaled by the corresponding base rank.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import estimate_partitions, union_all
from forumlake.operators.joins import Salting, lookup_join
from forumlake.storage.scratch import checkpoint, materialize


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return `(node, rank)` after exactly `iterations` steps. Ranks start uniform and sum to 1.

    Args:
        edges: `(source, target, weight)`, one row per pair of nodes, with positive weights.
    """
    edges = materialize(edges)
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node"), F.lit(0).alias("weight"))
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
        .withColumn("code", F.monotonically_increasing_id())
    )
    flows = _propagate_unit_flows(
        nodes, materialize(_encode_links(edges, nodes, damping)), iterations
    )

    flow_totals = dict(flows.groupBy("step").agg(F.sum("flow")).collect())
    base_rank = F.get(F.lit(_base_ranks_latest_first(flow_totals, iterations)), "step")
    ranks = flows.groupBy("code").agg(F.sum(base_rank * F.col("flow")).alias("rank"))
    return nodes.join(ranks, "code").select("node", "rank")


def _encode_links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return `(code, target_code, share)`, where `share` is the damped, normalized edge weight."""
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("code").alias("target_code")
    )
    encoded = lookup_join(
        lookup_join(edges, sources, "source"), targets, "target", keys_like=edges
    )
    share = damping * F.col("weight") / F.col("out_weight")
    return encoded.select("code", "target_code", share.alias("share"))


def _propagate_unit_flows(
    nodes: DataFrame, links: DataFrame, num_steps: int
) -> DataFrame:
    """Return `(code, step, flow)`: each node's inflow after `step` hops, starting from 1 per node.

    The links are salted, partitioned and sorted once, so each step shuffles only per-node values.
    """
    num_partitions = estimate_partitions(links)
    salting = Salting.measure(links, "code", num_partitions)
    join_keys = salting.join_keys
    links = salting.scatter(links).repartition(num_partitions, *join_keys)
    links = links.sortWithinPartitions(*join_keys).persist(StorageLevel.MEMORY_AND_DISK)

    flows = [nodes.select("code", F.lit(1.0).alias("flow"))]
    try:
        for _ in range(num_steps):
            inflow = (
                links.join(salting.replicate(flows[-1]).hint("merge"), join_keys)
                .groupBy(F.col("target_code").alias("code"))
                .agg(F.sum(F.col("share") * F.col("flow")).alias("flow"))
            )
            flows.append(checkpoint(inflow))
    finally:
        links.unpersist()
    return union_all(
        flow.withColumn("step", F.lit(step)) for step, flow in enumerate(flows)
    )


def _base_ranks_latest_first(
    flow_totals: dict[int, float], iterations: int
) -> list[float]:
    """Compute the base rank that makes each iteration's ranks sum to 1, latest iteration first."""
    num_nodes = flow_totals.get(0, 1.0)
    base_ranks: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            base * flow_totals.get(step, 0.0) for step, base in enumerate(base_ranks, 1)
        )
        base_ranks.insert(0, (1 - propagated) / num_nodes)
    return base_ranks
