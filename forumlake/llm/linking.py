"""Verify similarity search candidates and group matching documents into connected components.

Documents with the same digest form a duplicate group, and only one of them is compared. Groups
connected by shared buckets form a neighbourhood. A small neighbourhood is verified as one tile. A
large one is split into blocks, and each pair of blocks is a tile containing only the groups that
share a bucket across the pair. Each candidate pair is thus compared in at most one tile, no tile
exceeds two blocks, and a tile outputs one row per group rather than per pair.

This alone would be quadratic for a large cluster of near-duplicates, so a neighbourhood with many
blocks first has only its adjacent blocks verified. Any resulting component larger than one block is
a large component, identified by the `clan` column. Further links within it can't change the
components, so its members are then only compared with non-members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import row_key
from forumlake.llm.staging import prefilter_for_join
from forumlake.operators.components import component_leaders, label_components
from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import (
    materialize,
    materialize_measured,
    temporary_folder,
)

# Takes a tile's rows and a mask of the pairs to compare, and returns the endpoints of each link.
Verifier = Callable[[list[dict], np.ndarray], tuple[np.ndarray, np.ndarray]]

BLOCK_CLASSES = 500
_BLOCK_BYTES = 4 << 20
# Up to this many blocks, comparing all pairs costs little more than comparing adjacent ones.
_SMALL_BLOCK_COUNT = 4
_ROW_BATCH_SIZE = 256
# Each verification pass handles this fraction of the total text size, subject to the minimum below.
_PASS_CAPACITY_FRACTION = 0.25
_FEWEST_TURN_BYTES = 128 << 20
# Up to this many assignments, texts can be prefiltered before the shuffle. That is worth extra scans.
_ASSIGNMENTS_PER_PASS = 900_000
_MAX_SCANS = 64
_TILE_KEYS = ("neighbourhood", "low_block", "high_block")
_LINK_SCHEMA = pa.schema(
    {"digest": pa.binary(), "root": pa.binary(), "n_links": pa.int64()}
)


def group_exact_duplicates(profiles: DataFrame, *features: str) -> DataFrame:
    """Deduplicate `(row_key, digest, key, n_bytes, *features)` by digest, adding a `copies` count.

    `key` is a 64-bit surrogate for the digest. A key collision only makes two groups candidates.
    """
    return profiles.groupBy("digest", "key", *features).agg(
        F.min("row_key").alias("row_key"),
        F.max("n_bytes").alias("n_bytes"),
        F.count("*").alias("copies"),
    )


def find_linked_components(
    docs: DataFrame,
    groups: DataFrame,
    bucket_members: DataFrame,
    verify: Verifier,
    block_classes: int,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return `(digest, first_row)` per duplicate group, with the minimum row key in its component.

    Args:
        groups: Materialized output of `group_exact_duplicates`. Its columns and `text` are passed
            to `verify`.
        bucket_members: Materialized `(key, bucket, hub)` rows, where `hub` is a representative key
            shared by the whole bucket.
        count_links: Add `n_links`, the number of other documents in the group and in the groups
            that `verify` links it to. This requires comparing pairs within large components too.
    """
    blocks, max_blocks = _assign_blocks(
        _assign_neighbourhoods(groups, bucket_members), block_classes
    )
    blocks = blocks.withColumn("is_split", F.col("n_blocks") > 1)
    link_dfs = []
    if max_blocks > _SMALL_BLOCK_COUNT and not count_links:
        adjacent_tiles = _assign_adjacent_tiles(
            blocks.where(F.col("n_blocks") > _SMALL_BLOCK_COUNT)
        )
        link_dfs.append(_verify_candidates(docs, groups, adjacent_tiles, verify))
        blocks, _ = _assign_blocks(
            _with_large_components(blocks, groups, link_dfs[0], block_classes),
            block_classes,
        )
    link_dfs.append(
        _verify_candidates(
            docs, groups, _assign_tiles(blocks, bucket_members, max_blocks > 1), verify
        )
    )

    links = union_all(link_dfs)
    components = _with_component_representatives(
        groups.select("digest", "row_key", "copies"), links
    )
    if count_links:
        link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        n_links = F.zeroifnull("n_links") + F.col("copies") - 1
        components = components.join(link_counts, "digest", "left").withColumn(
            "n_links", n_links
        )
    components = materialize(components.drop("copies"))
    first_rows = components.groupBy("leader").agg(F.min("row_key").alias("first_row"))
    return materialize(
        lookup_join(components, first_rows, "leader").drop("leader", "row_key")
    )


def _assign_neighbourhoods(groups: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Return `(key, neighbourhood, n_bytes, clan)` for the candidates, with `clan` set to null."""
    edges = bucket_members.select(
        F.col("key").alias("a"), F.col("hub").alias("b")
    ).distinct()
    return materialize(
        component_leaders(edges)
        .toDF("key", "neighbourhood")
        .join(groups.groupBy("key").agg(F.sum("n_bytes").alias("n_bytes")), "key")
        .withColumn("clan", F.lit(None).cast("long"))
    )


def _n_blocks(block_classes: int) -> Column:
    blocks_needed = F.greatest(
        F.count("*") / block_classes, F.sum("n_bytes") / _BLOCK_BYTES
    )
    return F.ceil(blocks_needed).alias("n_blocks")


def _assign_blocks(members: DataFrame, block_classes: int) -> tuple[DataFrame, int]:
    """Hash-partition each large component, and the rest of each neighbourhood, into its own blocks.

    Returns the members with `block` and `n_blocks` added, and the maximum `n_blocks`.
    """
    members = members.withColumn("part", F.coalesce("clan", "neighbourhood"))
    block_counts = members.groupBy("part").agg(_n_blocks(block_classes))
    block = F.pmod(F.xxhash64("key"), F.col("n_blocks")).bitwiseXOR(
        F.zeroifnull("clan")
    )
    blocks, metrics = materialize_measured(
        lookup_join(members, block_counts, "part")
        .withColumn("block", block)
        .drop("part"),
        most=F.zeroifnull(F.max("n_blocks")),
    )
    return blocks, metrics["most"]


def _with_component_representatives(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Add `leader`, the representative digest of each group's connected component."""
    representatives = component_leaders(links.select("digest", "root").toDF("a", "b"))
    joined = groups.join(representatives.toDF("digest", "leader"), "digest", "left")
    return joined.withColumn("leader", F.coalesce("leader", "digest"))


def _with_large_components(
    members: DataFrame, groups: DataFrame, links: DataFrame, block_classes: int
) -> DataFrame:
    """Set `clan` to a component ID for members whose component is larger than one block."""
    member_sizes = members.select("key", "neighbourhood", "is_split").join(
        groups.select("key", "digest", "n_bytes"), "key"
    )
    components = materialize(
        _with_component_representatives(member_sizes, links).drop("digest")
    )
    large_components = (
        components.groupBy("leader")
        .agg(_n_blocks(block_classes))
        .where(F.col("n_blocks") > 1)
        .select("leader", F.xxhash64("leader").alias("clan"))
    )
    return materialize(
        lookup_join(components, large_components, "leader", "left").drop("leader")
    )


def _assign_adjacent_tiles(blocks: DataFrame) -> DataFrame:
    """Assign each block to one tile with the previous block and another with the next block."""
    block = F.col("block")
    return (
        blocks.withColumn("block", F.explode(F.array(block - 1, block)))
        .where(block.between(0, F.col("n_blocks") - 2))
        .select(
            "key",
            "neighbourhood",
            "block",
            *(block.alias(name) for name in _TILE_KEYS[1:]),
        )
    )


def _assign_tiles(
    blocks: DataFrame, bucket_members: DataFrame, any_split: bool
) -> DataFrame:
    """Return each candidate's key and block, once for every tile in which it is compared."""
    unclustered = blocks.where(F.isnull("clan"))
    assignments = unclustered.select(
        "key", "neighbourhood", "block", F.col("block").alias("other")
    )
    if any_split:
        assignments = assignments.unionByName(
            _find_candidate_blocks(blocks.where("is_split"), bucket_members)
        )
    return assignments.select(
        "key",
        "neighbourhood",
        "block",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
    )


def _find_candidate_blocks(blocks: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Pair each group with the other blocks it shares a bucket with, outside its large component.

    A member of a large cluster belongs to dozens of buckets, so these are collected into one row
    for the join. Buckets entirely within one large component or block need no cross-block
    comparison, and are filtered out before joining back to the members.
    """

    def is_outside_component(other: Column) -> Column:
        return F.isnull("clan") | ~other["clan"].eqNullSafe(F.col("clan"))

    member_cols = ("key", "neighbourhood", "block")
    join_key = F.struct("bucket", "clan").alias("origin")
    buckets = bucket_members.groupBy("key").agg(
        F.collect_set("bucket").alias("buckets")
    )
    memberships = materialize(blocks.select(*member_cols, "clan").join(buckets, "key"))
    memberships = memberships.select(
        *member_cols, "clan", F.explode("buckets").alias("bucket")
    )
    candidate_blocks = materialize(
        memberships.groupBy("bucket")
        .agg(F.sort_array(F.collect_set(F.struct("clan", "block"))).alias("holding"))
        .where(F.size("holding") > 1)
        .withColumn("clan", F.explode(F.array_distinct("holding.clan")))
        .select(
            join_key, F.filter("holding", is_outside_component)["block"].alias("blocks")
        )
        .where(F.size("blocks") > 0)
    )
    return (
        lookup_join(
            memberships.select(*member_cols, join_key), candidate_blocks, "origin"
        )
        .select(*member_cols, "blocks")
        .distinct()
        .select(*member_cols, F.explode("blocks").alias("other"))
        .where(F.col("other") != F.col("block"))
        .distinct()
    )


def _verify_candidates(
    docs: DataFrame, groups: DataFrame, seats: DataFrame, verify: Verifier
) -> DataFrame:
    """Return `(digest, root, n_links)` for each group and each tile in which it has links.

    `seats` holds the tile assignments. Each text is replicated to all of its tiles, which can total
    many times the corpus size. Tiles are therefore processed in passes, so that only one pass's
    copies are on disk at a time.
    """
    with temporary_folder(docs.sparkSession, "seats") as temp_dir:
        seats = materialize(seats.join(groups, "key"), f"{temp_dir}/seats")
        n_passes = _count_passes(groups, seats)
        pass_id = F.pmod(F.xxhash64(*_TILE_KEYS), F.lit(n_passes))
        passes = (seats.where(pass_id == i) for i in range(n_passes))
        return union_all(
            materialize(_tile_links(docs, assignments, verify))
            for assignments in passes
        )


def _count_passes(groups: DataFrame, seats: DataFrame) -> int:
    n_bytes = F.zeroifnull(F.sum("n_bytes"))
    n_assignments, assigned_bytes = seats.agg(F.count("*"), n_bytes).first()
    capacity = _FEWEST_TURN_BYTES
    if assigned_bytes > capacity:
        capacity = max(
            capacity, int(groups.agg(n_bytes).first()[0] * _PASS_CAPACITY_FRACTION)
        )
    return (
        max(
            assigned_bytes // capacity,
            min(n_assignments // _ASSIGNMENTS_PER_PASS, _MAX_SCANS - 1),
        )
        + 1
    )


def _tile_links(docs: DataFrame, seats: DataFrame, verify: Verifier) -> DataFrame:
    texts = prefilter_for_join(
        docs.select(row_key().alias("row_key"), "text"), seats, "row_key"
    )
    tiles = seats.join(texts.dropDuplicates(["row_key"]), "row_key").drop("row_key")
    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(
            partial(_verify_tiles, verify), "digest binary, root binary, n_links long"
        )
    )


def _verify_tiles(
    verify: Verifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
        for row in batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
    )
    output_rows: list[dict] = []
    for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
        output_rows += _verify_tile(verify, list(tile))
        if len(output_rows) >= _ROW_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(output_rows, _LINK_SCHEMA)
            output_rows = []
    yield pa.RecordBatch.from_pylist(output_rows, _LINK_SCHEMA)


def _verify_tile(verify: Verifier, tile: list[dict]) -> list[dict]:
    if tile[0]["low_block"] == tile[0]["high_block"]:
        order_keys = np.arange(len(tile))
    else:
        order_keys = np.array([row["block"] for row in tile])
    src, dst = verify(tile, order_keys[:, None] < order_keys)

    copy_counts = np.array([row["copies"] for row in tile])
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copy_counts[dst])
    np.add.at(n_links, dst, copy_counts[src])
    roots = label_components(src, dst, len(tile))
    return [
        {
            "digest": tile[i]["digest"],
            "root": tile[roots[i]]["digest"],
            "n_links": n_links[i],
        }
        for i in np.flatnonzero(n_links)
    ]
