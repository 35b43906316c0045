"""An exact Jaccard self-join on word shingles, with candidates from PartEnum signatures.

1. Group documents with identical shingle sets into equivalence classes.
2. Compute signatures for each set and filter out those that occur in only one set.
3. Prune as many of each set's most frequent signatures as is safe (prefix filtering). Two similar
   sets both retain their rarest shared signature; a set that shares only boilerplate retains none.
4. Verify the pairs that still share a signature exactly, then find the connected components.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm import hashing
from forumlake.llm.columns import stash_input_columns, restore_input_columns, row_key
from forumlake.llm.linking import (
    BLOCK_CLASSES,
    group_exact_duplicates,
    find_linked_components,
)
from forumlake.llm.partenum import PartEnum, BandSignatures
from forumlake.llm.sieve import find_shared_signatures
from forumlake.llm.staging import filter_by_keys, prompt_shuffle_cleanup
from forumlake.operators.frames import repartition_if_small
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import (
    materialize,
    materialize_measured,
    temporary_folder,
)

_MAX_SPARSE_DOC_FREQUENCY = 12
_MATRIX_CELLS = 1 << 21
_PROFILE_SCHEMA = "digest binary, key long, n_shingles long, entries array<struct<owner: long, spare: long>>"


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    task_shingles: int = 2_000_000,
    block_classes: int = BLOCK_CLASSES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `n_links` to each document.

    A document's shingles are its distinct n-grams of `shingle_words` words after ASCII lowercasing.
    A shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is
    at least `threshold`. `component_id` is the minimum `doc_id` in the connected component,
    including the document itself, and `n_links` is the number of other rows directly linked to it.

    Texts that are null or contain no words have no shingles or links. Duplicate rows link to each
    other. Rows with null ids are linked normally, but `component_id` is null only if every id in
    the component is null. Texts are never truncated. Empty input produces empty output, and other
    columns pass through regardless of their names.

    Args:
        count_links: Whether to add `n_links`. Counting is quadratic in the size of a near-duplicate
            cluster, whereas finding the same components without counting is linear.
        task_shingles: Shingles per signature-filtering task. Each needs 50 bytes of memory.
        block_classes: Half the number of distinct texts that one task compares at a time.
    """
    assignments = _assign_components(
        docs,
        shingle_words,
        threshold,
        task_shingles,
        block_classes,
        count_links=count_links,
    )
    keyed_docs = stash_input_columns(docs, row_key=row_key())
    keyed_docs = lookup_join(
        keyed_docs, assignments.distinct(), "row_key", keys_like=assignments
    )
    count_columns = {"n_links": F.col("n_links")} if count_links else {}
    return restore_input_columns(
        keyed_docs,
        "n_shingles",
        component_id=F.col("first_row.doc_id"),
        **count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    task_shingles: int = 2_000_000,
    block_classes: int = BLOCK_CLASSES,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each component from `find_jaccard_components`.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept. Documents without words are dropped only if they are such duplicates.

    Rows to drop are identified by key alone, so the retained texts do not need to be shuffled.
    """
    assignments = _assign_components(
        docs, shingle_words, threshold, task_shingles, block_classes
    )
    duplicate_keys, metrics = materialize_measured(
        assignments.groupBy(
            "row_key", (F.col("row_key") == F.col("first_row")).alias("is_first")
        )
        .count()
        .where(~F.col("is_first") | (F.col("count") > 1)),
        any_repeated=F.bool_or("is_first"),
    )
    keyed_docs = stash_input_columns(docs, row_key=row_key())
    deduplicated = filter_by_keys(
        keyed_docs, duplicate_keys.select("row_key"), "left_anti"
    )
    if metrics["any_repeated"]:
        canonical_copies = filter_by_keys(
            keyed_docs, duplicate_keys.where("is_first").select("row_key"), "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["row_key"])
        )
    return restore_input_columns(deduplicated)


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    task_shingles: int,
    block_classes: int,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return `(row_key, n_shingles, first_row)` per row, plus `n_links` if `count_links` is set."""
    spark = docs.sparkSession
    scheme = PartEnum(threshold)
    docs = repartition_if_small(docs.select("doc_id", "text"), "doc_id")

    @F.arrow_udf(_PROFILE_SCHEMA)
    def profile_texts(texts: pa.Array) -> pa.Array:
        return _build_profiles(scheme, width, texts)

    with prompt_shuffle_cleanup(spark), temporary_folder(
        spark, "signatures"
    ) as temp_dir:
        profiles, metrics = materialize_measured(
            docs.select(
                row_key().alias("row_key"),
                F.octet_length("text").alias("n_bytes"),
                F.inline(F.array(profile_texts("text"))),
            ),
            f"{temp_dir}/profiles",
            n_shingles=F.zeroifnull(F.sum("n_shingles")),
        )
        classes = group_exact_duplicates(
            profiles.where(F.col("n_shingles") > 0), "entries"
        )
        classes = materialize(classes, f"{temp_dir}/classes")
        n_tasks = metrics["n_shingles"] // task_shingles + 1
        shared_signatures = find_shared_signatures(
            docs,
            partial(_compute_signatures, scheme, width),
            n_tasks,
            f"{temp_dir}/shared",
        )
        postings = materialize(
            _select_rarest_signatures(shared_signatures, classes), f"{temp_dir}/holders"
        )
        verify = partial(_find_similar_pairs, scheme, width)
        components = find_linked_components(
            docs,
            classes.drop("entries"),
            postings,
            verify,
            block_classes,
            count_links=count_links,
        )
        count_columns = (
            [F.zeroifnull("n_links").alias("n_links")] if count_links else []
        )
        return materialize(
            lookup_join(profiles, components, "digest", "left").select(
                "row_key",
                "n_shingles",
                F.coalesce("first_row", "row_key").alias("first_row"),
                *count_columns,
            )
        )


def _select_rarest_signatures(
    shared_signatures: DataFrame, classes: DataFrame
) -> DataFrame:
    prune_limits = (
        classes.select(F.inline("entries"))
        .groupBy("owner")
        .agg(F.min("spare").alias("spare"))
    )
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("n_holders"), "signature"
    )
    return (
        shared_signatures.withColumn("place", F.row_number().over(frequency_window))
        .join(prune_limits, "owner")
        .where(F.col("place") > F.col("spare"))
        .select(
            F.shiftright("owner", 1).alias("key"),
            F.col("signature").alias("bucket"),
            F.shiftright("first_holder", 1).alias("hub"),
        )
    )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for words in hashing.token_hashes(texts, hashing.SPLIT_ON_WHITE_SPACE):
        yield hashing.distinct(
            hashing.ngram_hashes(words, min(width, len(words)) or width)
        )


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True) >> 1


def _band_entry_id(digest: bytes, band_entry: BandSignatures) -> int:
    """Return the id of a set's entry in one of its two adjacent bands."""
    return _key(digest) << 1 | band_entry.band & 1


def _build_profiles(scheme: PartEnum, width: int, texts: pa.Array) -> pa.Array:
    entry_type = pa.struct({"owner": pa.int64(), "spare": pa.int64()})
    fields = {"digest": pa.binary(), "key": pa.int64(), "n_shingles": pa.int64()}
    profiles = []
    for shingles in _shingle_sets(texts, width):
        digest = _digest(shingles)
        entries = [
            (_band_entry_id(digest, band_entry), band_entry.spare)
            for band_entry in scheme.sign(shingles)
        ]
        profiles.append((digest, _key(digest), len(shingles), entries))
    return pa.array(profiles, pa.struct(fields | {"entries": pa.list_(entry_type)}))


def _compute_signatures(
    scheme: PartEnum, width: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    sets_by_digest = {
        _digest(shingles): shingles for shingles in _shingle_sets(texts, width)
    }
    signatures = {
        _band_entry_id(digest, band_entry): band_entry.signatures
        for digest, shingles in sets_by_digest.items()
        for band_entry in scheme.sign(shingles)
    }
    entry_ids = np.fromiter(signatures, np.int64).repeat(
        np.fromiter(map(len, signatures.values()), np.int64)
    )
    return np.concatenate([np.empty(0, np.uint64), *signatures.values()]), entry_ids


def _find_similar_pairs(
    scheme: PartEnum, width: int, tile: list[dict], wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sets = list(
        _shingle_sets(pa.array([row["text"] for row in tile], pa.large_string()), width)
    )
    sizes = np.array([len(shingles) for shingles in sets])
    return np.nonzero(
        wanted & scheme.similar(_count_intersections(sets), sizes[:, None] + sizes)
    )


def _count_intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size for each pair of distinct shingle sets.

    Rare shingles increment their pair counts directly. Frequent ones use matrix multiplication.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    starts, counts = hashing.find_runs(shingles[order])
    intersections = np.zeros((len(sets), len(sets)), np.int64)

    for count in range(2, min(len(sets), _MAX_SPARSE_DOC_FREQUENCY) + 1):
        postings = set_ids[starts[counts == count, None] + np.arange(count)]
        pair_indices = postings[:, :, None] * len(sets) + postings[:, None, :]
        np.add.at(intersections.ravel(), pair_indices.ravel(), 1)

    frequent_indices = np.flatnonzero(counts > _MAX_SPARSE_DOC_FREQUENCY)
    batch_size = max(_MATRIX_CELLS // len(sets), 1)
    for offset in range(0, len(frequent_indices), batch_size):
        batch = frequent_indices[offset : offset + batch_size]
        positions = np.repeat(
            starts[batch], counts[batch]
        ) + hashing.positions_within_runs(counts[batch])
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[
            set_ids[positions], np.repeat(np.arange(len(batch)), counts[batch])
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
