"""Topologically sort tool calls, preserving their logged order where possible.

A call's slot is the maximum logged position among the call and its transitive dependencies. Its
depth is the length of its longest dependency path within that slot. Both are computed by graph
contraction: each iteration removes edges to resolved calls and applies pointer jumping to calls
with exactly one pending dependency. A chain therefore takes a logarithmic number of iterations,
and conversations already logged in dependency order take none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize, materialize_measured

CYCLE_DEPTH = float("inf")


def order_calls_by_dependency(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return `(link, call_place, slot, depth, is_dangling)` for each call.

    `slot`, `depth` and `call_place` form the sort key. A call that is part of a cycle, or depends
    on a cycle in its slot, has depth `CYCLE_DEPTH`.

    Args:
        calls: `(link, place)`, where `link` is a struct key whose first field is `conv_id`.
        dependencies: `(link, place, needs)`, with one row per call and link that it depends on.
    """
    edges = lookup_join(
        materialize(dependencies), calls.toDF("needs", "their_place"), "needs", "left"
    )
    edges = materialize(edges.withColumn("conversation", F.struct("link.conv_id")))
    dangling = edges.where(F.isnull("their_place")).select(
        "link", F.lit(True).alias("is_dangling")
    )
    out_of_order_edges = edges.where(F.col("their_place") >= F.col("place"))
    unsorted_convs = out_of_order_edges.select("conversation").distinct()
    edges = lookup_join(
        edges.dropna(subset="their_place"), unsorted_convs, "conversation", "left_semi"
    )
    edges = materialize(edges)

    slots = _propagate_max(
        edges.withColumn("value", F.greatest("place", "their_place")),
        lambda upstream_slot, _: upstream_slot,
        progress="has_risen",
    ).select("link", F.col("value").alias("slot"))
    edge_slots = lookup_join(
        edges.join(slots, "link"), slots.toDF("needs", "theirs"), "needs", "left"
    )
    same_slot_edges = edge_slots.where(
        F.col("slot") == F.coalesce("theirs", "their_place")
    )
    depths = _propagate_max(
        same_slot_edges.withColumn("value", _unit_step()),
        lambda upstream_depth, distance: upstream_depth + distance,
        progress="waits_for_fewer",
    ).select(
        "link",
        F.when(_has_pending_dependencies(), CYCLE_DEPTH)
        .otherwise(F.col("value"))
        .alias("depth"),
    )
    return (
        calls.join(slots, "link", "left")
        .join(depths, "link", "left")
        .join(dangling.distinct(), "link", "left")
        .withColumn("slot", F.coalesce("slot", "place"))
        .withColumnRenamed("place", "call_place")
    )


def _propagate_max(
    edges: DataFrame, candidate_fn: Callable[[Column, Column], Column], progress: str
) -> DataFrame:
    """Update each `link`'s `value` to the maximum propagated along its `needs` paths.

    Returns `(link, value, waits)` for links that have edges. `waits` lists unresolved dependencies
    and is non-empty only when a cycle prevents them from resolving.

    Args:
        candidate_fn: Computes a candidate value from a dependency's value and the distance to it.
        progress: Progress flag column, either `has_risen` or `waits_for_fewer`. Iteration stops
            when no call has the flag set.
    """
    direct_dependency = F.struct("needs", _unit_step().alias("steps"))
    pending = materialize(
        edges.groupBy("link").agg(
            F.max("value").alias("value"),
            F.collect_list(direct_dependency).alias("waits"),
        )
    )
    candidate = candidate_fn(F.col("theirs"), F.col("steps"))
    n_upstream = F.zeroifnull("n_theirs")
    shortcut = F.struct(
        "onward.needs", (F.col("steps") + F.col("onward.steps")).alias("steps")
    )
    next_edge = F.when(n_upstream == 1, shortcut).when(
        n_upstream > 1, F.struct("needs", "steps")
    )
    resolved: list[DataFrame] = []
    while True:
        upstream = union_all([*resolved, pending]).select(
            F.col("link").alias("needs"),
            F.col("value").alias("theirs"),
            F.size("waits").alias("n_theirs"),
            F.get("waits", 0).alias("onward"),
        )
        updated, metrics = materialize_measured(
            lookup_join(
                pending.select("link", "value", F.inline("waits")),
                upstream,
                "needs",
                "left",
            )
            .groupBy("link")
            .agg(
                F.max(F.greatest("value", candidate)).alias("value"),
                F.collect_list(next_edge).alias("waits"),
                F.bool_or(candidate > F.col("value")).alias("has_risen"),
                F.bool_or(n_upstream == 0).alias("waits_for_fewer"),
            ),
            goes_on=F.bool_or(progress) & F.bool_or(_has_pending_dependencies()),
        )
        resolved.append(updated.where(~_has_pending_dependencies()))
        pending = updated.where(_has_pending_dependencies())
        if not metrics["goes_on"]:
            return materialize(
                union_all([*resolved, pending]).select("link", "value", "waits")
            )


def _unit_step() -> Column:
    """Return an edge length of 1 as a float, since distances in a cycle double every iteration."""
    return F.lit(1.0)


def _has_pending_dependencies() -> Column:
    return F.size("waits") > 0
