"""An approximate vector search index that matches on a query's projection onto the indexed vectors.

Similar vectors are clustered into cells. Each cell has one *probe*: the minimum-norm vector whose dot product with
every member is 1 (a memory vector; Iscen et al., 2018). A query's dot product with the probe estimates the fraction of
a member that it contains, plus noise from its other components. One dot product therefore tests a whole cell, and
only cells that reach the threshold are scanned.
"""

from collections.abc import Iterator

import numpy as np

from filmlake.llm.arrays import principal_coordinates

# Ridge regularisation limits the probe's norm when a cell's members are nearly linearly dependent.
_RIDGE = 0.02
_PRODUCTS_PER_STEP = 1 << 20


class LatentIndex:
    """An index of the nonzero rows of ``vectors``, in cells of up to ``cell_size``. A size of 1 gives exact search."""

    def __init__(self, vectors: np.ndarray, cell_size: int):
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._units = vectors / np.maximum(self._lengths, 1e-12)[:, None]
        self._cells = list(
            _cells(self._units, np.flatnonzero(self._lengths), cell_size)
        )
        probes = [
            _compute_probe_vector(self._units[cell], self._lengths[cell])
            for cell in self._cells
        ]
        self._probes = np.array(probes, vectors.dtype)

    def search(
        self, queries: np.ndarray, min_cosine: float, min_projection: float
    ) -> Iterator[tuple]:
        """Yield batches of (query rows, indexed rows, cosine similarities) for pairs that meet both thresholds.

        ``min_projection`` applies to the query's scalar projection onto a vector, divided by that vector's norm. A cell
        is scanned only if its probe score also reaches ``min_projection``.
        """
        norms = np.linalg.norm(queries, axis=1)
        batch_size = max(1, _PRODUCTS_PER_STEP // max(1, len(queries)))
        for start in range(0, len(self._cells), batch_size):
            batch = slice(start, start + batch_size)
            candidates = []
            probe_masks = self._probes[batch] @ queries.T >= min_projection
            for members, query_mask in zip(self._cells[batch], probe_masks):
                rows = np.flatnonzero(query_mask)
                products = queries.take(rows, axis=0) @ self._units[members].T
                hits = np.flatnonzero(
                    products >= min_projection * self._lengths[members]
                )
                candidates.append(
                    (
                        rows[hits // len(members)],
                        members[hits % len(members)],
                        products.ravel()[hits],
                    )
                )
            rows, indexed_rows, products = map(np.concatenate, zip(*candidates))
            cosines = np.minimum(products / norms[rows], 1)
            is_match = cosines >= min_cosine
            yield rows[is_match], indexed_rows[is_match], cosines[is_match]


def _cells(
    unit_vectors: np.ndarray, rows: np.ndarray, cell_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect the rows along their first principal component into cells of at most ``cell_size``."""
    if len(rows) > cell_size:
        sorted_rows = rows[
            np.argsort(principal_coordinates(unit_vectors[rows]), kind="stable")
        ]
        for half in np.split(
            sorted_rows, [-(-len(rows) // cell_size) // 2 * cell_size]
        ):
            yield from _cells(unit_vectors, half, cell_size)
    elif len(rows):
        yield rows


def _compute_probe_vector(unit_vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (
        np.linalg.solve(
            unit_vectors @ unit_vectors.T + _RIDGE * np.eye(len(unit_vectors)),
            (1 + _RIDGE) / norms,
        )
        @ unit_vectors
    )
