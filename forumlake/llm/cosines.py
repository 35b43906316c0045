"""Exact top-k cosine similarity search over bounded blocks of queries and vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlake.llm.hashing import positions_within_runs, find_runs

MATRIX_CELLS = 1 << 21
# Well above the rounding error of a cosine similarity computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-10


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Return a float64 matrix with each vector scaled by a power of two to a magnitude near 1.

    Scaling preserves cosine similarity exactly and prevents overflow or underflow when squaring.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, n_dims)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _norms(matrix)[:, None]


def find_nearest_rows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and cosine similarity of each query's `k` nearest rows.

    Candidates are selected by matrix multiplication. Its rounding error depends on row position,
    so candidates are rescored pairwise to give identical vectors identical scores. Self-matches
    are excluded, and ties are broken by the smaller id.
    """
    eligible_rows = _limit_duplicate_vectors(ids, vectors, k + 1)
    unit_vectors = normalize_rows(vectors[eligible_rows])
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    batch_size = MATRIX_CELLS // max(len(eligible_rows), 1) + 1
    for start in range(0, len(queries) if len(eligible_rows) else 0, batch_size):
        batch = slice(start, start + batch_size)
        is_not_self = query_ids[batch, None] != ids[eligible_rows]
        approx_scores = np.where(
            is_not_self, normalize_rows(queries[batch]) @ unit_vectors.T, -np.inf
        )
        kth = max(len(eligible_rows) - k, 0)
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
        )
        query_indices, row_indices = np.nonzero(
            is_not_self & (approx_scores >= threshold)
        )
        query_indices = query_indices + start
        row_indices = eligible_rows[row_indices]

        scores = _paired_cosines(queries, query_indices, vectors, row_indices)
        order = np.lexsort((ids[row_indices], -scores, query_indices))
        top_k = order[positions_within_runs(find_runs(query_indices)[1]) < k]
        results.append((query_indices[top_k], row_indices[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices for at most `max_copies` of each distinct vector.

    The rows with the smallest ids are kept because ties are broken by id.
    """
    row_bytes = np.ascontiguousarray(vectors).view(f"V{8 * vectors.shape[1]}").ravel()
    _, group_ids, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    return np.lexsort((ids, group_ids))[positions_within_runs(counts) < max_copies]


def _paired_cosines(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query_indices))
    batch_size = MATRIX_CELLS // vectors.shape[1] + 1
    for start in range(0, len(query_indices), batch_size):
        batch = slice(start, start + batch_size)
        a = queries[query_indices[batch]]
        b = vectors[row_indices[batch]]
        scores[batch] = (a * b).sum(axis=1) / (_norms(a) * _norms(b))
    return scores
