"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumlake.llm import hashing, sieve, staging
from forumlake.llm.jaccard import drop_near_duplicates, find_jaccard_components
from forumlake.llm.partenum import PartEnum
from forumlake.llm.sieve import find_shared_signatures
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_connected_components,
    random_text,
    split_words,
    with_extra_columns,
    random_words,
)
from tests.support import row_counts, make_df, get_executed_plan


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in split_words(text)]
    ngrams = {
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    }
    return ngrams - {()}


def brute_force(
    texts: list[str | None], width: int = 5, threshold_pct: int = 80
) -> Counter:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = reference_connected_components(len(shingle_sets), edges)
    return Counter(
        (n, len(shingle_sets[n]), component_ids[n], degrees[n])
        for n in range(len(shingle_sets))
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> str:
    edited_words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(edited_words)


def varied_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "A\tb  c\nd",
        "a b c d e",
        "a " * 40,
    ]
    for length in (8, 9, 12, 20, 45, 100, 400):
        base_words = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base_words, rng.randint(0, 1 + length // 30))
            for _ in range(6)
        ]
    cluster_words = random_words(rng, 120)
    texts += [
        apply_random_edits(rng, cluster_words, rng.randint(0, 4)) for _ in range(150)
    ]
    chain_words = random_words(rng, 500)
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 400, 10)]
    prefix_words = random_words(rng, 80)
    texts += [
        " ".join(prefix_words[:length]) for length in (8, 9, 20, 24, 29, 36, 44, 54, 67)
    ]
    shared_passage = " ".join(random_words(rng, 70))
    texts += [
        f"{shared_passage} {random_text(n, rng.randint(5, 40))}" for n in range(40)
    ]
    long_doc_words = random_words(rng, 60_000)
    texts += [
        apply_random_edits(rng, long_doc_words, n_edits) for n_edits in (0, 300, 4000)
    ]
    rng.shuffle(texts)
    return texts


def outcome(result_df) -> Counter:
    return row_counts(result_df, "doc_id", "n_shingles", "component_id", "n_links")


def test_components_and_link_counts_match_brute_force(spark):
    texts = varied_texts()
    assert outcome(find_jaccard_components(make_docs_df(spark, texts))) == brute_force(
        texts
    )


def test_matches_brute_force_with_small_tasks_and_blocks(spark, no_broadcast):
    texts = varied_texts()
    docs_df = make_docs_df(spark, texts).repartition(3)
    result_df = find_jaccard_components(
        docs_df, 3, 0.6, task_shingles=30_000, block_classes=20
    )
    assert outcome(result_df) == brute_force(texts, 3, 60)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text, other_text = random_text(1), random_text(2)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (7, random_text(3)),
    ]
    rows += [(None, other_text), (None, other_text), (-4, None), (-4, None)]
    docs_df = with_extra_columns(
        make_df(spark, rows, DOCS_SCHEMA), "digest", "row_key", "N_LINKS"
    )
    result_df = find_jaccard_components(docs_df)
    assert row_counts(result_df, "doc_id", "component_id", "n_links", "digest") == {
        (None, 7, 3, "digest"): 1,
        (7, 7, 3, "digest"): 2,
        (9, 7, 3, "digest"): 1,
        (7, 7, 0, "digest"): 1,
        (None, None, 1, "digest"): 2,
        (-4, -4, 0, "digest"): 2,
    }
    assert "N_LINKS" not in result_df.columns


@pytest.mark.parametrize("most_keys", [0, 10])
def test_deduplication_keeps_one_row_per_component(
    spark, no_broadcast, monkeypatch, most_keys
):
    monkeypatch.setattr(staging, "_MOST_BROADCAST_KEYS", most_keys)
    text = random_text(1)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (3, None),
        (4, ""),
        (5, ""),
    ]
    docs_df = with_extra_columns(make_df(spark, rows, DOCS_SCHEMA), "row_key")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_counts(deduped_df, "doc_id") == Counter([7, 3, 4, 5])


def test_deduplication_keeps_min_id_of_clusters_spanning_many_blocks(spark):
    texts = varied_texts()
    deduped_df = drop_near_duplicates(make_docs_df(spark, texts), block_classes=8)
    assert "hashpartitioning" not in get_executed_plan(deduped_df)
    assert row_counts(deduped_df, "doc_id") == Counter(
        {component_id for _, _, component_id, _ in brute_force(texts)}
    )


def test_empty_input_has_no_components(spark):
    assert find_jaccard_components(make_docs_df(spark, [])).isEmpty()


@settings(max_examples=400, deadline=None)
@given(
    percent=st.sampled_from([30, 50, 80, 95]),
    union=st.integers(2, 600),
    lopsided=st.floats(0, 1),
    spread_bits=st.sampled_from([40, 60, 64]),
    seed=st.integers(0, 1 << 30),
)
def test_signature_overlap_exceeds_spare_count_at_threshold(
    percent, union, lopsided, spread_bits, seed
):
    # Hashes with fewer bits fall into only a few partitions, which leaves most signatures empty.
    elements = np.random.default_rng(seed).integers(
        1, 1 << spread_bits, union, np.uint64
    )
    n_different = union * (100 - percent) // 100
    n_left_only = int(n_different * lopsided)
    sets = elements[: union - (n_different - n_left_only)], elements[n_left_only:]
    scheme = PartEnum(percent / 100)
    assert not n_different or any(
        len(np.intersect1d(left.signatures, right.signatures))
        > max(left.spare, right.spare)
        for left in scheme.sign(sets[0])
        for right in scheme.sign(sets[1])
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        PartEnum(0)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00 \n\x0c\u00a0", max_size=40), max_size=6))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes_per_text = hashing.token_hashes(
        pa.array(texts, pa.string()), hashing.SPLIT_ON_WHITE_SPACE
    )
    pairs = {
        (word.encode().lower(), int(word_hash))
        for text, hashes in zip(texts, hashes_per_text, strict=True)
        for word, word_hash in zip(split_words(text), hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_relayed_shuffle_finds_same_signatures_with_larger_batches(
    spark, tmp_path, monkeypatch
):
    def compute_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        owners = np.unique(texts.drop_null().cast(pa.int64()).to_numpy())
        signatures = np.concatenate([owners * 0 + 1, owners // 2 + 10, owners + 10_000])
        return hashing.mix64(signatures.astype(np.uint64)), np.tile(owners, 3)

    # Every third text is a duplicate of "1", and the last partition produces no signatures.
    docs_df = make_docs_df(
        spark, [str(n if n % 3 else 1) for n in range(6000)]
    ).coalesce(2)
    docs_df = docs_df.union(make_docs_df(spark, [None]))
    monkeypatch.setattr(sieve, "_BLOCK_BYTES", 100)
    n_direct_rows = sieve._compute_packed_signatures(
        docs_df, compute_signatures, 7
    ).count()
    monkeypatch.setattr(sieve, "_MOST_DIRECT_TASKS", 4)
    monkeypatch.setattr(sieve, "_RELAYED_AT_ONCE", 1000)
    assert (
        sieve._compute_packed_signatures(docs_df, compute_signatures, 7).count()
        < n_direct_rows / 10
    )

    owners = {n for n in range(6000) if n % 3}
    hot_key_rows = [(owner, len(owners), 1) for owner in owners]
    paired_rows = [(owner, 2, owner & ~1) for owner in owners if owner ^ 1 in owners]
    shared_df = find_shared_signatures(
        docs_df, compute_signatures, 7, str(tmp_path / "shared")
    )
    assert row_counts(shared_df, "owner", "n_holders", "first_holder") == Counter(
        hot_key_rows + paired_rows
    )
    assert max(
        row_counts(spark.read.parquet(str(tmp_path / "shared")), "n_holders")
    ) < len(owners)


def test_skewed_signature_is_split_across_tasks_and_counted_exactly(spark, tmp_path):
    def compute_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        owners = np.unique(texts.cast(pa.int64()).to_numpy())
        signatures = np.concatenate([owners * 0 + 1, owners // 2 + 10, owners + 10_000])
        return hashing.mix64(signatures.astype(np.uint64)), np.tile(owners, 3)

    docs_df = make_docs_df(spark, [str(n % 900) for n in range(1200)]).repartition(6)
    shared_df = find_shared_signatures(
        docs_df, compute_signatures, 5, str(tmp_path / "shared")
    )
    hot_key_rows = [(owner, 900, 0) for owner in range(900)]
    paired_rows = [(owner, 2, owner - owner % 2) for owner in range(900)]
    assert row_counts(shared_df, "owner", "n_holders", "first_holder") == Counter(
        hot_key_rows + paired_rows
    )
    assert (
        max(row_counts(spark.read.parquet(str(tmp_path / "shared")), "n_holders")) < 800
    )
