"""Tests that compare operators with brute-force implementations on adversarial inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.analytics.overlap import compute_audience_overlap
from forumlake.operators.components import connected_components
from forumlake.operators.joins import lookup_join
from forumlake.operators.keys import first_per_key
from forumlake.operators.pagerank import page_rank
from forumlake.operators.ranking import sort_with_position, top_per_group
from forumlake.operators.trees import Forest
from tests.support import assert_rows, row_counts, make_df, get_executed_plan, settings

FIXED_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    return spark.range(6_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(
    spark, skewed, no_broadcast, how
):
    keys = ["hot", "unused", None, *map(str, range(3_000))]
    lookup_df = make_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, n long"
    )
    with settings(spark, FIXED_PARTITIONS):
        joined_df = lookup_join(skewed, lookup_df, "key", how)
        assert row_counts(joined_df) == row_counts(skewed.join(lookup_df, "key", how))
        partition_sizes = row_counts(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_with_small_left_side_uses_broadcast_join(spark, how):
    small_df = make_df(spark, [(7,), (7,), (-1,), (None,)], "id long")
    joined_df = lookup_join(small_df, spark.range(5_000_000), "id", how)
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert_rows(joined_df, [7, 7, -1, None] if how == "left" else [-1, None])


def test_group_limits_apply_before_shuffle(skewed):
    for limited_df in (
        first_per_key(skewed, "key", ["id"]),
        top_per_group(skewed, "key", ["id"], 10),
    ):
        pre_shuffle_plan = get_executed_plan(limited_df).partition("Exchange")[2]
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_positions_are_consecutive_across_partitions(spark, skewed):
    with settings(spark, FIXED_PARTITIONS):
        ranked_df = sort_with_position(skewed, [F.desc_nulls_last("key"), "id"])
    rows = ranked_df.collect()
    assert ranked_df.rdd.getNumPartitions() == 8
    assert [row.position for row in rows] == list(range(1, 6_001))
    assert rows == sorted(sorted(rows), key=lambda row: row.key or "", reverse=True)


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_forest_results_are_independent_of_block_size(spark, block_rows):
    rng = random.Random(3)
    roots = {"n0", "n1", "deep0"}
    parents = {f"n{n}": f"n{rng.randrange(max(n, 1))}" for n in range(150)}
    parents |= {f"deep{n}": f"deep{n - 1}" for n in range(130)}
    parents |= {f"fan{n}": "deep77" for n in range(100)}
    parents |= {f"loop{n}": f"loop{(n + 1) % 24}" for n in range(30)}
    parents |= {
        "n1": "n5",
        "n9": None,
        "n12": "missing",
        "self": "self",
        "": "n2",
        "under": "",
    }
    weights = {node: rng.randrange(-5, 2**40) for node in parents}

    paths = {}
    for node in parents:
        path = [node]
        while path[-1] in parents and path[-1] not in roots and len(path) < 1_000:
            path.append(parents[path[-1]])
        if path[-1] in roots:
            paths[node] = path
    subtrees = defaultdict(list)
    for node, path in paths.items():
        for depth, ancestor in enumerate(path):
            subtrees[ancestor].append((depth, weights[node]))

    nodes = [(n, parents[n], n in roots, weights[n], rng.randrange(2)) for n in parents]
    schema = "id string, parent string, is_root boolean, weight long, locality int"
    forest = Forest(make_df(spark, nodes, schema), block_rows)
    assert_rows(
        forest.depths(),
        [
            (n, paths[n][-1], len(paths[n]) - 1) if n in paths else (n, None, None)
            for n in parents
        ],
    )
    subtree_columns = {
        node: tuple(zip(*rows, strict=True)) for node, rows in subtrees.items()
    }
    assert_rows(
        forest.subtrees(),
        [
            (node, depths.count(1), len(depths) - 1, max(depths), sum(subtree_weights))
            for node, (depths, subtree_weights) in subtree_columns.items()
        ],
    )


@pytest.mark.parametrize("block_edges", [9, 100_000])
def test_connected_components_handles_chain_star_and_random_edges(spark, block_edges):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(200)]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(110)]
    edges += [("alone", "alone")]
    rng.shuffle(edges)

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    assert_rows(
        connected_components(make_df(spark, edges, "a string, b string"), block_edges),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


@pytest.mark.parametrize("iterations", [0, 4])
def test_page_rank_matches_power_iteration(spark, iterations):
    rng = random.Random(11)
    weights = Counter((rng.randrange(30), rng.randrange(60)) for _ in range(120))
    weights.update((0, target) for target in range(1, 60))
    matrix = np.zeros((60, 60))
    for edge, weight in weights.items():
        matrix[edge] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    expected = np.full(60, 1 / 60)
    for _ in range(iterations):
        expected = 0.15 / 60 + 0.85 * expected @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )

    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks = page_rank(
        make_df(spark, edges, "source long, target long, weight long"), iterations
    )
    assert dict(ranks.collect()) == pytest.approx(dict(enumerate(expected)), rel=1e-12)


@pytest.mark.parametrize(("min_shared", "mask_bits"), [(5, 63), (5, 6), (5, 0), (1, 3)])
def test_audience_overlap_is_exact_with_high_degree_authors(
    spark, min_shared, mask_bits
):
    rng = random.Random(13)
    visits = [
        (f"bot{b}", f"s{n}") for b in range(8) for n in range(200) if rng.random() < 0.7
    ]
    visits += [
        (f"a{rng.randrange(90)}", f"s{int(rng.expovariate(0.1))}") for _ in range(900)
    ]
    audiences = defaultdict(set)
    for author, subreddit in visits:
        audiences[subreddit].add(author)
    expected = [
        (a, b, len(shared), len(shared) / len(audiences[a] | audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
        if len(shared := audiences[a] & audiences[b]) >= min_shared
    ]

    anonymous = [
        (author, f"s{n}") for author in (None, "", "[deleted]") for n in range(9)
    ]
    comments = make_df(
        spark, [*visits, *anonymous, ("bot0", "")], "author string, subreddit string"
    )
    assert_rows(
        compute_audience_overlap(comments, min_shared, mask_bits=mask_bits), expected
    )
