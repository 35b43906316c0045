"""Test that large connected components are found without comparing all pairs or losing links."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from forumlake.llm import linking
from forumlake.llm.columns import row_key
from forumlake.llm.linking import group_exact_duplicates, find_linked_components
from forumlake.storage.scratch import materialize
from tests.llm.corpus import make_docs_df
from tests.support import row_counts


def test_dense_clusters_in_one_bucket_keep_single_external_links(spark, no_broadcast):
    # A large and a small clique joined by one edge, a two-node tail, a pair and an isolated node.
    n_docs = 825
    similar = np.zeros((n_docs, n_docs), bool)
    similar[:800, :800] = similar[800:820, 800:820] = True
    for a, b in [(417, 811), (33, 820), (820, 821), (822, 823)]:
        similar[a, b] = similar[b, a] = True
    n_comparisons = spark.sparkContext.accumulator(0)

    def verify(
        tile: list[dict], candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_comparisons.add(int(candidate_mask.sum()))
        doc_ids = [int(row["text"]) for row in tile]
        return np.nonzero(candidate_mask & similar[np.ix_(doc_ids, doc_ids)])

    docs = make_docs_df(spark, map(str, range(n_docs)))
    profiles = docs.select(
        row_key().alias("row_key"),
        F.col("text").cast("binary").alias("digest"),
        F.col("doc_id").alias("key"),
        F.octet_length("text").alias("n_bytes"),
    )
    classes = materialize(group_exact_duplicates(profiles))
    bucket_members = classes.selectExpr("key", "0L AS bucket", "0L AS hub")
    components = find_linked_components(
        docs, classes, bucket_members, verify, block_classes=8
    )

    actual = components.select(
        F.col("digest").cast("string").cast("int"), "first_row.doc_id"
    )
    assert row_counts(actual) == Counter(enumerate([*[0] * 822, 822, 822, 824]))
    assert n_comparisons.value < n_docs * (n_docs - 1) / 2 / 8


def test_batched_tiles_compare_each_pair_once(spark, monkeypatch):
    n_docs = 24
    batch_sizes = []
    original_tile_links = linking._tile_links
    n_comparisons = spark.sparkContext.accumulator(0)

    def verify(
        tile: list[dict], candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_comparisons.add(int(candidate_mask.sum()))
        labels = np.array([int(row["text"]) % 12 for row in tile])
        return np.nonzero(candidate_mask & (labels[:, None] == labels))

    def spy_tile_links(docs, assignments, verify):
        batch_sizes.append(assignments.count())
        return original_tile_links(docs, assignments, verify)

    monkeypatch.setattr(linking, "_FEWEST_TURN_BYTES", 60)
    monkeypatch.setattr(linking, "_tile_links", spy_tile_links)
    docs = make_docs_df(spark, map(str, range(n_docs)))
    profiles = docs.select(
        row_key(), F.col("text").cast("binary"), "doc_id", F.length("text")
    )
    classes = materialize(
        group_exact_duplicates(profiles.toDF("row_key", "digest", "key", "n_bytes"))
    )
    bucket_members = classes.selectExpr("key", "0L AS bucket", "0L AS hub")
    components = find_linked_components(
        docs, classes, bucket_members, verify, block_classes=6
    )

    actual = components.select(
        F.col("digest").cast("string").cast("int"), "first_row.doc_id"
    )
    assert row_counts(actual) == Counter((n, n % 12) for n in range(n_docs))
    assert n_comparisons.value == n_docs * (n_docs - 1) / 2
    assert max(batch_sizes) < 0.75 * sum(batch_sizes)
