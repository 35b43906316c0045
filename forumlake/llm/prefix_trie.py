"""Build a trie of shared conversation prefixes and compute the savings from deduplicating them.

Subtree sums use the Euler tour technique (Tarjan and Vishkin, 1985). The tour enters and exits each
node once, and a node's subtree is everything between those two arcs. Each arc's successor is
derived from the node's first child and next sibling. List ranking then gives a prefix sum at each
arc, and a subtree sum is the difference of two prefix sums. The number of passes is therefore
independent of the trie's depth, and no task has to collect all of a node's children, a node's
members or a conversation's turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.list_ranking import BLOCK_ITEMS, compute_prefix_sums
from forumlake.llm.staging import prompt_shuffle_cleanup
from forumlake.operators.frames import union_all
from forumlake.operators.joins import lookup_join
from forumlake.operators.ranking import with_position, with_position_in_group
from forumlake.storage.scratch import materialize

_NODE_KEY = ["conv_id", "depth"]
_HASH_HALVES = ("low", "high")
_SUM_COLUMNS = ("position", "n_leaves", "saved_tokens")
# Turn hashing and the first arc contraction work on segments of 2^9 turns of a conversation.
_SEGMENT_BITS = 9
_CONVERSATION_BLOCK_BITS = 6
_RANGE_PREFIX_LENGTH = 32
_MEMBER_CHUNK_BITS = 10
_BATCH_ROWS = 1_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. The root is the empty prefix at depth 0.

    A node's members are the conversations that start with its prefix. A node is keyed by `conv_id`
    (its smallest member id) and `depth`.

    Attributes:
        nodes: `(conv_id, depth)` with `parent_conv_id` (null for the root), `n_convs` (member
            count), `n_children`, and the subtree totals `n_leaves` and `saved_tokens`. Each node
            saves the UTF-8 byte length of its last text times `n_convs - 1`. `enter_position` and
            `exit_position` are its Euler tour positions, which enclose those of its descendants.
        ends: `(member, conv_id, depth)`, mapping each conversation to its terminal node.
        turns: The numbered turns `(conv_id, depth, role, text)`.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        *,
        block_arcs: int = BLOCK_ITEMS,
    ) -> PrefixTrie:
        """Build the trie from `(conv_id, turn, role, text)` rows, ordered by `number_turns`.

        Turns are equal if their roles and full texts match, regardless of length. Prefixes are
        compared by 128-bit hash. If there are no conversations, there is no node, not even a root.

        Args:
            conversations: Additional `conv_id`s. Those without turns belong only to the root.
            block_arcs: Approximate number of arcs that one task ranks at a time.
        """
        with prompt_shuffle_cleanup(turns.sparkSession):
            turns = number_turns(turns)
            prefixes = materialize(_hash_prefixes(turns, conversations))
            nodes = materialize(_linked(_nodes(prefixes)))
            prefix_sums = compute_prefix_sums(
                _build_euler_tour(nodes), _SUM_COLUMNS, block_arcs
            )

        # A node's own weights are on its entry arc, so the prefix sum at its exit includes them.
        subtrees = prefix_sums.groupBy(F.shiftright("item", 1).alias("number")).agg(
            *((F.max(name) - F.min(name)).alias(name) for name in _SUM_COLUMNS[1:]),
            F.min("position").alias("enter_position"),
            F.max("position").alias("exit_position"),
        )
        node_attrs = nodes.select(
            "number", *_NODE_KEY, "parent_conv_id", "n_convs", "n_children"
        )
        terminals = prefixes.where("is_last").select(
            F.col("conv_id").alias("member"), "node"
        )
        ends = lookup_join(terminals, nodes.select("node", *_NODE_KEY), "node").drop(
            "node"
        )
        return cls(
            node_attrs.join(subtrees, "number").drop("number"),
            ends,
            turns.drop("n_turns"),
        )

    def with_texts(self) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn, null for the root."""
        return self.nodes.join(self.turns, _NODE_KEY, "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the digest of the conversation ids ending at each.

        The ids are sorted and comma-separated, as in `1,2,10`. SHA-256 must be computed
        sequentially, so they are concatenated in bounded chunks that are streamed into the hash.
        """
        sorted_ids = F.sort_array(F.collect_list("member")).cast("array<string>")
        chunk = F.shiftright("member", _MEMBER_CHUNK_BITS).alias("chunk")
        digests = (
            self.ends.groupBy(*_NODE_KEY, chunk)
            .agg(F.array_join(sorted_ids, ",").alias("ids"))
            .repartition(*_NODE_KEY)
            .sortWithinPartitions(*_NODE_KEY, "chunk")
            .mapInArrow(_digest_chunks, "conv_id long, depth long, ends_sha256 string")
        )
        empty_digest = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(digests, _NODE_KEY, "left").fillna(empty_digest)


def number_turns(turns: DataFrame) -> DataFrame:
    """Return `(conv_id, depth, role, text, n_turns)`, numbering each conversation's turns from 1.

    Null `turn` values sort first, and ties are broken by role, then text. A null role or text is
    treated as empty. Duplicate rows are kept as separate turns. Rows with a null `conv_id` are
    dropped, and other columns are ignored.
    """
    cleaned = turns.where(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    text_prefix = F.substring("text", 1, _RANGE_PREFIX_LENGTH)
    numbered = with_position_in_group(
        cleaned, "conv_id", ["turn", "role", text_prefix], tie_breakers=["text"]
    )
    return numbered.select(
        "conv_id",
        F.col("position").alias("depth"),
        *("role", "text"),
        F.col("group_size").alias("n_turns"),
    )


def _hash_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return `(conv_id, depth, node, parent, n_bytes, is_last)` for each prefix of a conversation.

    A node's hash is the cumulative XOR of its turn hashes, each of which includes the depth. Long
    conversations can thus be hashed in segments, and XORing out the last turn gives the parent.
    """
    digest = F.sha2(
        F.concat_ws(":", "depth", F.octet_length("role"), "role", "text"), 256
    )
    turn_hashes = materialize(
        turns.withColumn("digest", digest).select(
            *("conv_id", "depth"),
            F.shiftright("depth", _SEGMENT_BITS).alias("stretch"),
            F.octet_length("text").cast("long").alias("n_bytes"),
            (F.col("depth") == F.col("n_turns")).alias("is_last"),
            *(
                F.conv(F.substring("digest", 16 * i + 1, 16), 16, -10)
                .cast("long")
                .alias(half)
                for i, half in enumerate(_HASH_HALVES)
            ),
        )
    )
    conv_window = Window.partitionBy("conv_id").orderBy("stretch")
    carry_rows = (
        turn_hashes.groupBy("conv_id", "stretch")
        .agg(
            F.bool_or("is_last").alias("is_last"),
            *(F.bit_xor(h).alias(h) for h in _HASH_HALVES),
        )
        .where(~F.col("is_last"))
        .select(
            "conv_id",
            (F.col("stretch") + 1).alias("stretch"),
            *(F.bit_xor(half).over(conv_window).alias(half) for half in _HASH_HALVES),
        )
    )
    # A carry row holds the XOR of earlier segments. Its null depth sorts it first in its segment.
    segment_window = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    node_hash = F.struct(
        *(F.bit_xor(half).over(segment_window).alias(half) for half in _HASH_HALVES)
    )
    parent_hash = F.struct(
        *(F.col("node")[h].bitwiseXOR(F.col(h)).alias(h) for h in _HASH_HALVES)
    )
    non_root_prefixes = (
        union_all([turn_hashes, carry_rows])
        .withColumn("node", node_hash)
        .where(F.isnotnull("depth"))
        .select(*_NODE_KEY, "node", parent_hash.alias("parent"), "n_bytes", "is_last")
    )

    conv_id_dfs = [turn_hashes.where(F.col("depth") == 1).select(*_NODE_KEY)]
    if conversations is not None:
        conv_id_dfs.append(conversations.select(F.col("conv_id").cast("long")).dropna())
    zero = F.lit(0).cast("long")
    root_prefixes = (
        union_all(conv_id_dfs)
        .groupBy("conv_id")
        .agg((F.count("depth") == 0).alias("is_last"))
        .withColumns({"depth": zero, "n_bytes": zero})
        .withColumn("node", F.struct(*(zero.alias(half) for half in _HASH_HALVES)))
    )
    return union_all([non_root_prefixes, root_prefixes])


def _nodes(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefixes into nodes and assign each a `number` so that siblings are consecutive."""
    nodes = prefixes.groupBy("node", "parent", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    return with_position(nodes, ["parent", "conv_id"]).withColumnRenamed(
        "position", "number"
    )


def _linked(nodes: DataFrame) -> DataFrame:
    """Add each node's `first_child`, `n_children`, `last_sibling` and parent identifiers."""
    child_stats = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.min("number").alias("first_child"), F.count("*").alias("n_children")
    )
    nodes = materialize(
        nodes.join(child_stats, "node", "left").fillna({"n_children": 0})
    )
    parents = nodes.where(F.col("n_children") > 0).select(
        F.col("node").alias("parent"),
        F.col("number").alias("parent_number"),
        F.col("conv_id").alias("parent_conv_id"),
        (F.col("first_child") + F.col("n_children") - 1).alias("last_sibling"),
    )
    return lookup_join(nodes, parents, "parent", "left")


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return the Euler tour as a linked list. Arc 2n enters node n, and arc 2n + 1 exits it."""

    def make_arc(arc_id: Column, next_arc_id: Column, *weights: Column) -> Column:
        values = (arc_id, next_arc_id, F.lit(1), *weights)
        fields = zip(values, ("item", "next", *_SUM_COLUMNS), strict=True)
        return F.struct(*(value.cast("long").alias(name) for value, name in fields))

    entry_arc = 2 * F.col("number")
    exit_arc = 2 * F.col("number") + 1
    entry_next = F.coalesce(2 * F.col("first_child"), exit_arc)
    has_next_sibling = F.col("number") < F.col("last_sibling")
    exit_next = F.when(has_next_sibling, entry_arc + 2).otherwise(
        2 * F.col("parent_number") + 1
    )
    saved_bytes = (F.col("n_convs") - 1) * F.col("n_bytes")
    locality_key = F.xxhash64(
        F.shiftright("conv_id", _CONVERSATION_BLOCK_BITS),
        F.shiftright("depth", _SEGMENT_BITS),
    )
    arcs = F.array(
        make_arc(entry_arc, entry_next, F.col("n_children") == 0, saved_bytes),
        make_arc(exit_arc, exit_next, F.lit(0), F.lit(0)),
    )
    return nodes.select(locality_key.alias("home"), F.inline(arcs))


def _digest_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest_node(node_key: tuple[int, int], chunks: Iterable[dict]) -> dict:
        digest = hashlib.sha256()
        for i, chunk in enumerate(chunks):
            digest.update(f"{',' if i else ''}{chunk['ids']}".encode())
        return dict(
            zip(_NODE_KEY, node_key, strict=True), ends_sha256=digest.hexdigest()
        )

    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    digests = (digest_node(*group) for group in groupby(chunks, itemgetter(*_NODE_KEY)))
    while rows := list(islice(digests, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows)
