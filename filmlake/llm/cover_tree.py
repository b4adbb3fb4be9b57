"""Cover trees over unit vectors, with a dual-tree traversal that finds all pairs meeting a cosine threshold."""

import io
from collections.abc import Iterator

import numpy as np

from filmlake.llm.arrays import element_row_indices, concat_ranges, run_offsets

# Upper bound on the floating-point error of distances derived from cosines. Bounds are widened by this amount.
DISTANCE_TOLERANCE = 1e-6

_BLOCK_SIZE = 512

NodePairs = Iterator[tuple[np.ndarray, np.ndarray]]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree:
    """A metric tree of nested balls whose radii halve at each level.

    Each node holds ``size`` contiguous points starting at index ``first``. That first point is the centre of both
    the node and its first child. A node's children cover its points at half the level's radius, and their centres
    are separated by more than that distance. Single-child levels are skipped. Node 0 is the root, leaves are single
    points, and ``radius`` is the actual maximum distance from a node's centre to its points.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        payload: np.ndarray,
        nodes: np.ndarray,
        radius: np.ndarray,
    ):
        self._stored = (vectors, payload, nodes, radius)
        self.points = unit_vectors(vectors)
        self.payload = payload
        self.radius = radius
        self.first, self.size, self._first_child, self._n_children = nodes.astype(
            np.int64
        ).T

    @classmethod
    def build(cls, vectors: np.ndarray, payload: np.ndarray) -> "CoverTree":
        """Build a tree over ``vectors``, keeping the rows of ``payload`` aligned with the points."""
        points = unit_vectors(vectors)
        order = np.arange(len(vectors))
        nodes, radii = [[0, len(points), 0, 0]], []
        # Build breadth-first: child nodes are appended to the list during iteration.
        for node in nodes:
            first, size = node[:2]
            if size == 1:
                radii.append(0.0)
                continue
            members = order[first : first + size]
            radii.append(
                float(chord_distance((points[members] @ points[members[0]]).min()))
            )
            if radii[-1] < DISTANCE_TOLERANCE or size == 2:
                centres = np.arange(size)
            else:
                centres = _nearest_centres(
                    points[members],
                    2.0 ** (np.ceil(np.log2(radii[-1] - DISTANCE_TOLERANCE / 2)) - 1),
                )
            by_centre = np.lexsort((centres != np.arange(size), centres))
            members[:], offsets = members[by_centre], run_offsets(centres[by_centre])
            node[2:] = len(nodes), len(offsets) - 1
            nodes += (
                [first + start, count, 0, 0]
                for start, count in zip(offsets.tolist(), np.diff(offsets).tolist())
            )
        return cls(
            vectors[order], payload[order], np.array(nodes, np.int32), np.array(radii)
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self._stored)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "CoverTree":
        return cls(*np.load(io.BytesIO(content)).values())

    def children_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
        return concat_ranges(
            self._first_child[nodes], self._n_children[nodes]
        ), element_row_indices(self._n_children[nodes])


def _nearest_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily cover the points with centres more than ``radius`` apart and return each point's nearest centre."""
    min_cosine, centres = 1 - radius**2 / 2, np.zeros(0, np.int64)
    blocks = np.split(
        np.arange(len(points)), range(_BLOCK_SIZE, len(points), _BLOCK_SIZE)
    )
    for block in blocks:
        block = block[(points[block] @ points[centres].T < min_cosine).all(axis=1)]
        covers = np.triu(points[block] @ points[block].T >= min_cosine, 1)
        is_centre = np.ones(len(block), bool)
        for candidate in np.flatnonzero(covers.any(axis=1)):
            if is_centre[candidate]:
                is_centre &= ~covers[candidate]
        centres = np.concatenate([centres, block[is_centre]])
    nearest = np.concatenate(
        [
            centres[(points[block] @ points[centres].T).argmax(axis=1)]
            for block in blocks
        ]
    )
    nearest[centres] = centres
    return nearest


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> NodePairs:
    """Yield batches of node pairs in which every left point meets the cosine threshold with every right point.

    Each pair of points with a cosine similarity of at least ``min_cosine`` belongs to exactly one yielded node pair.
    """
    root = np.zeros(1, np.int64)
    return _compare_nodes(left, right, root, root, np.ones((1, 1), bool), min_cosine)


def _compare_nodes(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    is_candidate: np.ndarray,
    min_cosine: float,
) -> NodePairs:
    """Compare the pairs of ``left_nodes`` and ``right_nodes`` selected by the ``is_candidate`` mask.

    A pair is pruned if its distance bounds rule out any match, and yielded if they guarantee that all points match.
    Otherwise the node with the larger radius is expanded into its children.
    """
    max_distance = chord_distance(min_cosine)
    cosines = (
        left.points[left.first[left_nodes]] @ right.points[right.first[right_nodes]].T
    )
    bounds = (left.radius[left_nodes] + max_distance + DISTANCE_TOLERANCE)[
        :, None
    ] + right.radius[right_nodes]
    bounds *= bounds
    bounds += 2 * cosines
    i, j = np.divmod(np.flatnonzero(is_candidate & (bounds >= 2)), len(right_nodes))
    a = left_nodes[i]
    b = right_nodes[j]
    cosines = cosines[i, j]
    both_leaves = (left.size[a] == 1) & (right.size[b] == 1)
    all_in_range = (
        chord_distance(cosines) + left.radius[a] + right.radius[b]
        <= max_distance - DISTANCE_TOLERANCE
    )
    is_match = np.where(both_leaves, cosines >= min_cosine, all_in_range)
    if is_match.any():
        yield a[is_match], b[is_match]

    unresolved = ~is_match & ~both_leaves
    expand_left = (right.size[b] == 1) | (left.radius[a] > right.radius[b])
    left_mask = unresolved & expand_left
    right_mask = unresolved & ~expand_left
    yield from _descend(left, right, a[left_mask], b[left_mask], min_cosine)
    yield from (
        pair[::-1]
        for pair in _descend(right, left, b[right_mask], a[right_mask], min_cosine)
    )


def _descend(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    min_cosine: float,
) -> NodePairs:
    """Compare the children of each left node with its paired right node, one block of children at a time."""
    if not len(left_nodes):
        return
    (unique_left, i), (unique_right, j) = _factorize_nodes(
        left_nodes
    ), _factorize_nodes(right_nodes)
    is_candidate = np.zeros((len(unique_left), len(unique_right)), bool)
    is_candidate[i, j] = True
    children, parent_indices = left.children_of(unique_left)
    for start in range(0, len(children), _BLOCK_SIZE):
        block = is_candidate[parent_indices[start : start + _BLOCK_SIZE]]
        has_candidate = block.any(axis=0)
        yield from _compare_nodes(
            left,
            right,
            children[start : start + _BLOCK_SIZE],
            unique_right[has_candidate],
            block[:, has_candidate],
            min_cosine,
        )


def _factorize_nodes(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique nodes and the index of each input node in that array."""
    is_present = np.bincount(nodes) > 0
    return np.flatnonzero(is_present), np.cumsum(is_present)[nodes] - 1
