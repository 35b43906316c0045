"""Find the few signatures shared by multiple owners, out of roughly one per word in a corpus.

One row per signature would produce shuffle files several times the corpus size. Signatures are
instead packed into one array per destination task, and only shared ones are expanded into rows.
Each signature is truncated to its task ID plus 32 bits. This causes a few false positives, at a
rate independent of corpus size, but no false negatives.

With very many tasks, a block of text would yield almost no signatures per task. A two-stage shuffle
then sends them to one relay per range of tasks, which repacks signatures from many blocks. The
fan-out of each stage is only the square root of the task count, so the arrays stay large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.hashing import positions_within_runs, find_runs, slices
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize

SignatureFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BLOCK_BYTES = 8 << 20
_HOT_SIGNATURE_THRESHOLD = 16
_MOST_DIRECT_TASKS = 16_384
_RELAYED_AT_ONCE = 1 << 20
_RELAY_SCHEMA = (
    "relay int, block long, held array<struct<signature: long, owner: long>>"
)
_PACKED_SCHEMA = "task int, bucket int, remainders array<int>, owners array<long>"
_SHARED_SIGNATURE_SCHEMA = (
    "owner long, signature long, n_holders long, first_holder long"
)


def find_shared_signatures(
    texts: DataFrame, signature_fn: SignatureFunction, n_tasks: int, path: str
) -> DataFrame:
    """Return `(owner, signature, n_holders, first_holder)` for signatures with multiple owners.

    Args:
        signature_fn: Returns the signatures of a block of texts and the owner of each signature.
        n_tasks: Number of tasks to partition signatures across. Each partition is held in memory.
        path: Where to materialize the rows.
    """
    packed = _compute_packed_signatures(
        texts.select("text"), signature_fn, n_tasks
    ).repartitionById(n_tasks, "task")
    shared = materialize(
        packed.mapInArrow(_filter_shared_signatures, _SHARED_SIGNATURE_SCHEMA), path
    )

    hot_pairs = (
        shared.where(F.col("n_holders") >= _HOT_SIGNATURE_THRESHOLD)
        .select("owner", "signature")
        .distinct()
    )
    totals = hot_pairs.groupBy("signature").agg(
        F.count("*").alias("n_holders"), F.min("owner").alias("first_holder")
    )
    recounted = lookup_join(hot_pairs, materialize(totals), "signature")
    return shared.where(F.col("n_holders") < _HOT_SIGNATURE_THRESHOLD).unionByName(
        recounted
    )


def _compute_packed_signatures(
    texts: DataFrame, signature_fn: SignatureFunction, n_tasks: int
) -> DataFrame:
    """Compute signatures and pack them by destination task, either directly or via relays."""
    fan_out = math.isqrt(n_tasks - 1) + 1

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            signature_fn(block)
            for batch in batches
            for block in slices(batch["text"], _BLOCK_BYTES)
        )

    def pack_direct_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pack_for_tasks(*block, n_tasks) for block in compute_signatures(batches)
        )

    def pack_relay_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pack_for_relays(*block, n_tasks, fan_out)
            for block in compute_signatures(batches)
        )

    def repack_for_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(
                batch["held"], _RELAYED_AT_ONCE, batch["held"].value_lengths()
            ):
                signatures, owners = (
                    field.to_numpy() for field in chunk.flatten().flatten()
                )
                yield _pack_for_tasks(
                    *_deduplicate_pairs(signatures.view(np.uint64), owners), n_tasks
                )

    if n_tasks <= _MOST_DIRECT_TASKS:
        return texts.mapInArrow(pack_direct_batches, _PACKED_SCHEMA)
    relay_input = texts.mapInArrow(pack_relay_batches, _RELAY_SCHEMA).repartitionById(
        fan_out * fan_out, "relay"
    )
    # Sort so that hot signatures are salted deterministically if a relay task is retried.
    return relay_input.sortWithinPartitions("block").mapInArrow(
        repack_for_tasks, _PACKED_SCHEMA
    )


def _assign_buckets(signatures: np.ndarray, n_tasks: int) -> np.ndarray:
    return ((signatures >> 32) % n_tasks).view(np.int64)


def _pack_for_relays(
    signatures: np.ndarray, owners: np.ndarray, n_tasks: int, fan_out: int
) -> pa.RecordBatch:
    """Pack a block's signatures by relay. Each range of `fan_out` tasks has `fan_out` relays."""
    block_hash = int(signatures.sum() ^ owners.view(np.uint64).sum()) >> 1
    relays = (
        _assign_buckets(signatures, n_tasks) // fan_out * fan_out + block_hash % fan_out
    )
    order = np.argsort(relays, kind="stable")
    starts = find_runs(relays[order])[0]
    pairs = pa.StructArray.from_arrays(
        [signatures[order].view(np.int64), owners[order]], ["signature", "owner"]
    )
    return pa.record_batch(
        {
            "relay": relays[order[starts]].astype(np.int32),
            "block": np.full(len(starts), block_hash),
            "held": pa.ListArray.from_arrays(
                np.append(starts, len(order)).astype(np.int32), pairs
            ),
        }
    )


def _pack_for_tasks(
    signatures: np.ndarray, owners: np.ndarray, n_tasks: int
) -> pa.RecordBatch:
    """Pack a block's signatures by destination task, salting those that are hot within the block.

    The original and salted tasks each receive enough owners to reach the hot threshold, so both
    detect that the signature is shared and needs a global recount.
    """
    buckets = _assign_buckets(signatures, n_tasks)
    signature_order = np.argsort(signatures)
    counts = find_runs(signatures[signature_order])[1]
    should_salt = np.repeat(counts >= 2 * _HOT_SIGNATURE_THRESHOLD, counts) & (
        positions_within_runs(counts) >= _HOT_SIGNATURE_THRESHOLD
    )
    tasks = buckets.copy()
    tasks[signature_order[should_salt]] += int(signatures.sum()) % n_tasks

    routing_keys = tasks % n_tasks * n_tasks + buckets
    order = np.argsort(routing_keys, kind="stable")
    starts = find_runs(routing_keys[order])[0]
    task, bucket = np.divmod(routing_keys[order[starts]], n_tasks)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.record_batch(
        {
            "task": task.astype(np.int32),
            "bucket": bucket.astype(np.int32),
            "remainders": pa.ListArray.from_arrays(
                offsets, signatures[order].astype(np.int32)
            ),
            "owners": pa.ListArray.from_arrays(offsets, owners[order]),
        }
    )


def _filter_shared_signatures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    signatures, owners = _unpack_signatures(batches)
    order = np.argsort(signatures)
    counts = find_runs(signatures[order])[1]
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    signatures, owners = _deduplicate_pairs(
        signatures[duplicate_indices], owners[duplicate_indices]
    )
    starts, counts = find_runs(signatures)
    columns = {
        "owner": owners,
        "signature": signatures,
        "n_holders": np.repeat(counts, counts),
        "first_holder": np.repeat(owners[starts], counts),
    }
    shared_indices = np.flatnonzero(columns["n_holders"] > 1)
    yield pa.record_batch(columns).take(
        shared_indices[np.argsort(owners[shared_indices])]
    )


def _deduplicate_pairs(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the pairs and drop duplicates caused by identical texts in different blocks."""
    order = np.lexsort((owners, signatures))
    signatures = signatures[order]
    owners = owners[order]
    is_first = np.ones(len(owners), bool)
    is_first[1:] = (signatures[1:] != signatures[:-1]) | (owners[1:] != owners[:-1])
    return signatures[is_first], owners[is_first]


def _unpack_signatures(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    signatures = [np.empty(0, np.int64)]
    owners = [np.empty(0, np.int64)]
    for batch in batches:
        buckets = np.repeat(batch["bucket"].to_numpy(), batch["owners"].value_lengths())
        remainders = batch["remainders"].flatten().to_numpy().view(np.uint32)
        signatures.append(buckets.astype(np.int64) << 32 | remainders)
        owners.append(batch["owners"].flatten().to_numpy())
    return np.concatenate(signatures), np.concatenate(owners)
