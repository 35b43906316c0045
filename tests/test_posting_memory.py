"""Indexing uses bounded memory regardless of a task's input size."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import pyarrow as pa

from forumlake.operators.blocks import iter_blocks
from forumlake.search import analysis


def test_iter_blocks_splits_batch_at_size_limit():
    texts = ["x" * 5_000, *["y" * 96] * 25]
    blocks = list(
        iter_blocks([pa.record_batch({"text": texts})], 100, most_bytes=1_000)
    )
    assert list(map(len, blocks)) == [1, 10, 10, 5]
    assert pa.concat_batches(blocks)["text"].to_pylist() == texts


def test_building_postings_uses_bounded_memory():
    def measure_peak_memory(n: int) -> int:
        ids = list(map(str, range(n)))
        texts = ["cats run " * 100] * n
        batch = pa.record_batch({"id": ids, "text": texts, "file_tag": [1] * n})
        n_ids = Counter()
        tracemalloc.start()
        try:
            for posting_batch in analysis._build_posting_batches([], [batch]):
                n_ids.update(
                    {
                        row["lexeme"]: len(row["ids"])
                        for row in posting_batch.to_pylist()
                    }
                )
            assert n_ids == {"cat": n, "run": n}
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(24_000) < 1.5 * measure_peak_memory(6_000)
