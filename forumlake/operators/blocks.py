"""Rebatch a task's Arrow batches into bounded blocks large enough to process efficiently."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa

_MAX_BLOCK_BYTES = 32 << 20


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int, most_bytes: int = _MAX_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in non-empty blocks of at most `max_rows`.

    A block also ends with the row that brings its size to `most_bytes` or more, even mid-batch.
    """
    block: list[pa.RecordBatch] = []
    n_rows = n_bytes = 0
    for batch in batches:
        while len(batch):
            chunk = batch.slice(0, max_rows - n_rows)
            chunk = _slice_to_byte_limit(chunk, most_bytes - n_bytes)
            batch = batch.slice(len(chunk))
            block.append(chunk)
            n_rows += len(chunk)
            n_bytes += chunk.nbytes
            if n_rows == max_rows or n_bytes >= most_bytes:
                yield pa.concat_batches(block)
                block, n_rows, n_bytes = [], 0, 0
    if block:
        yield pa.concat_batches(block)


def _slice_to_byte_limit(batch: pa.RecordBatch, byte_limit: int) -> pa.RecordBatch:
    if batch.nbytes <= byte_limit:
        return batch
    n_below_limit = bisect_left(
        range(1, len(batch)), byte_limit, key=lambda n: batch.slice(0, n).nbytes
    )
    return batch.slice(0, n_below_limit + 1)
