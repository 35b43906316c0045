"""Test the prefix trie against an in-memory reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest

from forumlake.llm import list_ranking
from forumlake.llm.prefix_trie import PrefixTrie
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import assert_rows, row_counts, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = [
    *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children"),
    *("n_leaves", "saved_tokens", "ends_sha256"),
]


def group_sorted_turns(rows) -> dict[int, list[tuple[str, str]]]:
    sort_keys = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            sort_keys[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [key[2:] for key in sorted(keys)]
        for conv_id, keys in sort_keys.items()
    }


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    def add_node(parent: dict | None, text: str) -> dict:
        depth = parent["depth"] + 1 if parent else 0
        nodes.append({"parent": parent, "depth": depth, "text": text})
        return nodes[-1].update(members=[], ends=[], children={}) or nodes[-1]

    nodes: list[dict] = []
    root = add_node(None, "")
    for conv_id, turns in sorted(conversations.items()):
        node = root
        node["members"].append(conv_id)
        for turn in turns:
            if turn not in node["children"]:
                node["children"][turn] = add_node(node, turn[1])
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"].append(str(conv_id))

    rows = []
    for node in reversed(nodes):
        members, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * len(node["text"].encode())
        node["saved"] += sum(child["saved"] for child in children)
        parent_id = node["parent"] and node["parent"]["members"][0]
        stats = (len(members), len(children), node["leaves"], node["saved"])
        digest = sha256(",".join(node["ends"]).encode()).hexdigest()
        rows.append((members[0], node["depth"], parent_id, *stats, digest))
    return rows


def test_ranks_shuffled_linked_lists_in_few_passes_with_small_blocks(
    spark, monkeypatch
):
    rng = random.Random(1)
    ids = rng.sample(range(-5_000, 5_000), 900)
    rows, expected = [], []
    for items in (ids[:800], ids[800:899], ids[899:]):
        weights = [rng.randint(-9, 9) for _ in items]
        rows += zip(
            items, [*items[1:], None], items, [1] * len(items), weights, strict=True
        )
        expected += zip(
            items, range(len(items)), accumulate(weights[:-1], initial=0), strict=True
        )

    passes = []
    original_materialize = list_ranking.materialize_measured
    monkeypatch.setattr(
        list_ranking,
        "materialize_measured",
        lambda *args, **kwargs: passes.append(1)
        or original_materialize(*args, **kwargs),
    )
    items = make_df(
        spark, rows, "item long, next long, home long, one long, weight long"
    )
    assert_rows(
        list_ranking.compute_prefix_sums(items, ["one", "weight"], block_items=100),
        expected,
    )
    assert 3 < len(passes) < 10


@pytest.mark.parametrize("following", [[1], [2, 1], [2, 3, 1]])
def test_cycle_raises_value_error(following):
    cycle = pa.table({"item": sorted(following), "next": following, "one": following})
    with pytest.raises(ValueError, match="cycle"):
        list_ranking._contract_block(cycle, ["one"])


def test_deep_wide_and_skewed_trie_matches_reference(spark, no_broadcast):
    rng = random.Random(2)
    rows = [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["a", "bé"]))
        for conv_id in rng.sample(range(-9_000, 9_000), 150)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [(10_000 + 7 * n, 0, "user", "the same question") for n in range(600)]
    rows += [(20_000 + n, 0, "user", f"question {n}") for n in range(200)]
    rows += [
        (30_000 + n, turn, "user", "on")
        for n in (0, 1)
        for turn in range(1_023 + 90 * n)
    ]
    rng.shuffle(rows)
    nodes = (
        PrefixTrie.build(make_df(spark, rows, TURNS_SCHEMA), block_arcs=150)
        .with_end_digests()
        .collect()
    )
    assert sorted(tuple(node[c] for c in COLUMNS) for node in nodes) == sorted(
        reference_trie(group_sorted_turns(rows))
    )

    spans = {(n.conv_id, n.depth): (n.enter_position, n.exit_position) for n in nodes}
    assert sorted(sum(spans.values(), ())) == list(range(2 * len(nodes)))
    for node in filter(lambda node: node.depth, nodes):
        parent_enter, parent_exit = spans[node.parent_conv_id, node.depth - 1]
        assert parent_enter < node.enter_position < node.exit_position < parent_exit


def test_handles_edge_case_turns_and_empty_conversations(spark):
    rows = [(n % 3, n // 3, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (3, 0, None, None),
        (4, None, "", ""),
        (4, None, "", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [(5, 1, "b", "x"), (5, 1, "a", "y" * 40 + "z"), (5, 1, "a", "y" * 41)]
    rows += [
        (5, None, "z", ""),
        (6, 0, "ab", "c"),
        (7, 0, "a", "bc"),
        (8, 0, "", "é" * 500_000),
    ]
    rows += [(9, 0, "", "é" * 500_000), (10, 0, "", "é" * 499_999 + "e")]
    turns = with_extra_columns(
        make_df(spark, rows, TURNS_SCHEMA), "depth", "node", "position", "_range"
    )
    trie = PrefixTrie.build(
        turns, make_df(spark, [(-1,), (12,), (3,), (None,)], "conv_id long")
    )
    conversations = group_sorted_turns(rows) | {-1: [], 12: []}
    assert_rows(trie.with_end_digests().select(*COLUMNS), reference_trie(conversations))
    assert row_counts(trie.ends, "member", "depth") == {
        (c, len(t)): 1 for c, t in conversations.items()
    }
    for node in trie.with_texts().collect():
        assert (node.role, node.text) == [(None, None), *conversations[node.conv_id]][
            node.depth
        ]


def test_empty_input_returns_no_nodes(spark):
    assert (
        PrefixTrie.build(make_df(spark, [], TURNS_SCHEMA)).with_end_digests().isEmpty()
    )
