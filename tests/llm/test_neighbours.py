"""Test nearest neighbour search against brute force on random vectors and sample embeddings."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from forumlake.llm import jobs
from forumlake.llm.graph_partition import partition_graph
from forumlake.llm.neighbours import (
    NeighbourIndex,
    build_neighbour_graph,
    compute_recall,
)
from forumlake.llm.router import Router
from tests.llm.corpus import with_extra_columns
from tests.support import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n: int, n_clusters: int, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((n_clusters, dim))
    points = centroids[np.arange(n) % n_clusters] + 0.2 * rng.standard_normal((n, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def cosine(a, b) -> float:
    return (
        math.fsum(x * y for x, y in zip(a, b, strict=True))
        / math.hypot(*a)
        / math.hypot(*b)
    )


def brute_force(vectors: dict[int, list[float]], query_ids, k: int = 5) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-cosine(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        rows += [
            (query_id, rank, n, pytest.approx(-neg_score, abs=1e-14))
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        ]
    return rows


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def pair_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_graph_partitions_are_balanced_and_follow_clusters(spark):
    points = make_clustered_vectors(803, 8).astype(np.float32)
    neighbours = build_neighbour_graph(spark, points, 6)
    assert (
        neighbours == np.sort(np.argsort(points @ points.T)[:, -7:-1])
    ).mean() > 0.999
    partition_ids = partition_graph(neighbours, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {100, 101}
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.1


def test_router_learns_nonlinear_decision_boundary():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3_000, 4)).astype(np.float32)
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    router = Router.fit(points[:2_000], labels[:2_000, None], 2, rng)
    assert (
        router.logits(points[2_000:]).argmax(axis=1) == labels[2_000:]
    ).mean() > 0.95


def test_index_trained_on_clustered_sample_covers_all_rows_and_needs_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(4_000, 50).tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    index = NeighbourIndex.build(vectors_df, sample_rows=1_100)
    assert (index.sizes.sum(), len(index.sizes)) == (4_000, 32)
    assert index.sizes.max() < 3 * index.sizes.mean()
    assert index.probes <= 4
    assert index.recall >= 0.97

    queries = vectors_df.where("vec_id % 100 = 0")
    expected = brute_force(vectors, range(0, 4_000, 100))
    approximate = index.search(queries)
    exact = index.brute_force().search(queries)
    assert collect_sorted(exact) == expected
    assert (
        compute_recall(approximate, exact)
        == pair_recall(collect_sorted(approximate), expected)
        >= 0.9
    )


def test_hot_vector_is_split_across_tiles_and_ties_break_by_lowest_id(
    spark, no_broadcast
):
    points = make_clustered_vectors(600, 6)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    index = NeighbourIndex.build(vectors_df, tile_values=16 * 20).brute_force()
    actual = collect_sorted(index.search(vectors_df.where("vec_id % 10 = 0")))
    assert actual == brute_force(vectors, range(0, 600, 10))
    assert [row[2] for row in actual if row[0] == 30] == [0, 3, 6, 9, 12]


def test_search_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid = {1: [1.0, 0.0], 2: [-3.0, 0.0], 3: [1.0, 1.0], -4: [0.0, 2.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    extreme = {3: [1e300, 1e300], -4: [0.0, 1e-300]}
    rows = [*(valid | extreme).items(), *enumerate(invalid, 10), (None, [1.0, 0.0])]
    rows += [(1, [1.0, 0.0]), (2, [5.0, 5.0])]
    vectors_df = with_extra_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "partition", "score", "rank", "route"
    )
    assert collect_sorted(
        NeighbourIndex.build(vectors_df).search(vectors_df)
    ) == brute_force(valid, valid)


@pytest.mark.parametrize("rows", [[], [(0, [0.0])], [(0, [1.0])]])
def test_fewer_than_two_valid_rows_returns_no_neighbours(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result = NeighbourIndex.build(vectors_df).search(vectors_df)
    assert result.isEmpty()
    assert result.columns == ["query_id", "rank", "vec_id", "score"]


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"], strict=True))
    result = jobs.find_nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = collect_sorted(result)
    expected = brute_force(vectors, [n for n in vectors if n % 50 == 0])
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert pair_recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_saved_index_round_trips_and_upserts_out_of_distribution_rows(spark, tmp_path):
    points = dict(enumerate(make_clustered_vectors(900, 30).tolist()))
    initial = {n: point for n, point in points.items() if n % 30 < 15}
    upserts = {n: point for n, point in points.items() if n % 30 >= 15} | {
        0: points[29]
    }
    index = NeighbourIndex.build(make_df(spark, initial.items(), VECTORS_SCHEMA))
    index.save(str(tmp_path / "index"))
    loaded_index = NeighbourIndex.open(spark, str(tmp_path / "index"))
    queries = make_df(spark, (initial | upserts).items(), VECTORS_SCHEMA).where(
        "vec_id % 7 = 0"
    )
    assert collect_sorted(loaded_index.search(queries)) == collect_sorted(
        index.search(queries)
    )

    updated_index = loaded_index.with_rows(
        make_df(spark, [*upserts.items(), (1, None), (900, [1.0])], VECTORS_SCHEMA)
    )
    assert updated_index.sizes.sum() == 900
    assert {
        row.vec_id: row.embedding for row in updated_index.rows.collect()
    } == initial | upserts
    expected = brute_force(initial | upserts, range(0, 900, 7))
    assert pair_recall(collect_sorted(updated_index.search(queries)), expected) >= 0.9


def test_empty_index_can_be_saved_and_opened(spark, tmp_path):
    NeighbourIndex.build(make_df(spark, [], VECTORS_SCHEMA)).save(
        str(tmp_path / "index")
    )
    loaded_index = NeighbourIndex.open(spark, str(tmp_path / "index"))
    assert loaded_index.search(make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)).isEmpty()
