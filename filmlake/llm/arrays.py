"""NumPy helpers for ragged arrays: variable-length rows stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def element_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every row."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[..., nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], axis=-1)
    return sums


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``max_size``. A larger row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit counters to pseudorandom values with SplitMix64."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    result = np.tanh(np.multiply(values, 0.5, out=out), out=out)
    result += 1
    result *= 0.5
    return result


def approx_exp(values: np.ndarray) -> np.ndarray:
    """Compute ``exp`` for values between -87 and 88, overwriting the input. For float32, the error is up to 3%.

    A float's bit pattern, interpreted as an integer, is nearly linear in its logarithm (Schraudolph, 1999).
    """
    if values.dtype != np.float32:
        return np.exp(values, out=values)
    values *= np.float32(2**23 / np.log(2))
    values += np.float32(2**23 * (127 - 0.0437))
    return values.astype(np.int32).view(np.float32)


def principal_coordinates(vectors: np.ndarray, n_iterations: int = 8) -> np.ndarray:
    """Project the vectors onto their first principal component (up to scale), estimated by power iteration."""
    centred = vectors - vectors.mean(axis=0)
    coordinates = centred @ centred[np.vecdot(centred, centred).argmax()]
    for _ in range(n_iterations):
        coordinates = centred @ (
            coordinates / (np.abs(coordinates).max() or 1) @ centred
        )
    return coordinates


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place.

    On entry and on return, ``roots`` maps each node to the lowest node in its connected component.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
