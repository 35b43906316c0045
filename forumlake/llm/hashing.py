"""Tokenize and hash batches of text within a task, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlake.llm.columns import WHITE_SPACE

_SLICE_BYTES = 256 << 10
# The increment and the two multipliers of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_byte_classes(punctuation: int) -> bytes:
    overrides = dict.fromkeys(WHITE_SPACE, 0) | dict.fromkeys(
        string.punctuation, punctuation
    )
    return bytes(overrides.get(chr(byte), 1) for byte in range(256))


# Tokenization lookup tables. A token is a run of bytes of the same class; class 0 marks delimiters.
SPLIT_ON_WHITE_SPACE = _build_byte_classes(punctuation=1)
DROP_PUNCTUATION = _build_byte_classes(punctuation=0)
SPLIT_PUNCTUATION = _build_byte_classes(punctuation=2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function. Only 0 maps to 0."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def slices(
    values: pa.Array, target_size: int, sizes: pa.Array | None = None
) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of roughly `target_size`.

    A slice may exceed the target by less than the size of its last value. A value's size is its
    length in bytes unless `sizes` is provided.
    """
    sizes = (
        (pc.binary_length(values) if sizes is None else sizes).fill_null(0).to_numpy()
    )
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    for start, length in zip(*find_runs(slice_ids), strict=True):
        yield values.slice(start, length)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def token_hashes(
    texts: pa.Array, byte_classes: bytes, stem_bytes: int | None = None
) -> Iterator[np.ndarray]:
    """Yield 64-bit token hashes for each text after ASCII lowercasing. Null texts have no tokens.

    Args:
        stem_bytes: Truncate each token to this many bytes, as language-independent stemming.
    """
    for batch in slices(texts, _SLICE_BYTES):
        encoded = batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8]).lower()
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        starts, lengths = find_runs(class_ids)
        is_token = class_ids[starts] > 0
        starts = starts[is_token]
        lengths = lengths[is_token].clip(max=stem_bytes)
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        yield from np.split(
            _hash_spans(data, starts, lengths), starts.searchsorted(text_ends[:-1])
        )


def ngram_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` token hashes."""
    n_windows = max(len(tokens) - n + 1, 0)
    hashes = tokens[:n_windows]
    for offset in range(1, n):
        hashes = hashes * STRIDE + tokens[offset : offset + n_windows]
    return mix64(hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than `np.unique` for hashes."""
    values = np.sort(values)
    return values[find_runs(values)[0]]


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks. `data` must have 7 bytes of padding after the last span."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    offsets = positions_within_runs(n_chunks) << 3
    remaining = np.repeat(lengths, n_chunks) - offsets
    chunks = (
        windows[np.repeat(starts, n_chunks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + remaining.astype(np.uint64) * STRIDE)
    return np.add.reduceat(chunk_hashes, np.cumsum(n_chunks) - n_chunks)
