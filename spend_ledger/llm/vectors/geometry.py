"""Vector normalization and cosine similarity helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VALUES_PER_CHUNK = 1 << 18


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into the rows of a double-precision matrix."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pair_cosines(
    unit_vecs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity between rows `left[i]` and `right[i]` of `unit_vecs` for each `i`."""
    cosines = np.empty(len(left), unit_vecs.dtype)
    chunk_size = _VALUES_PER_CHUNK // unit_vecs.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.einsum(
            "pd,pd->p", unit_vecs[left[chunk]], unit_vecs[right[chunk]]
        )
    return cosines


def cosine_at_twice_the_distance(cosine: float) -> float:
    """Return the cosine similarity of unit vectors at twice the Euclidean distance implied by `cosine`."""
    return 1 - 4 * (1 - cosine)
