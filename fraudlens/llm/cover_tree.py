"""Cover tree over L2-normalized vectors, with dual-tree traversal for similarity search.

Uses the Euclidean distance between unit vectors, ``sqrt(2 - 2 cos)``, which satisfies the triangle inequality.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fraudlens.llm.arrays import run_offsets

# Pad bounds by far more than rounding error, so borderline pairs are decided by their own cosine similarity.
DISTANCE_TOLERANCE = 1e-6
# Covering radii halve from the sphere's diameter down to 1/64; below that, each point is its own node.
_RADII = [2.0**-level for level in range(7)]


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * cosine, 0))


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree(NamedTuple):
    """A hierarchical partitioning of points. Each node is identified by its centre, which is its first point.

    ``owners[level, point]`` is the node that covers the point, and ``radii[level, node]`` is the
    distance from the node's centre to its farthest point. A centre remains a centre at all deeper levels.
    """

    vectors: np.ndarray
    norms: np.ndarray
    owners: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "CoverTree":
        """Greedily cover each node with children of half its radius, with centres more than one child radius apart."""
        norms = np.linalg.norm(vectors, axis=1)
        points = np.arange(len(vectors))
        unit_vectors = vectors / norms[:, None]
        levels = [np.zeros_like(points)]
        for radius in _RADII:
            points_by_node = np.argsort(levels[-1], kind="stable")
            owners = points.copy()
            offsets = run_offsets(levels[-1][points_by_node])
            for node in np.flatnonzero(np.diff(offsets) > 1):
                uncovered = points_by_node[offsets[node] : offsets[node + 1]]
                while len(uncovered) > 1:
                    centre, candidates = uncovered[0], uncovered[1:]
                    covered = (
                        unit_vectors[candidates] @ unit_vectors[centre]
                        >= 1 - radius**2 / 2
                    )
                    owners[candidates[covered]], uncovered = (
                        centre,
                        candidates[~covered],
                    )
            levels.append(owners)
        radii = np.zeros((len(levels) + 1, len(points)))
        for owners, level_radii in zip(levels, radii):
            np.maximum.at(
                level_radii,
                owners,
                np.linalg.norm(unit_vectors - unit_vectors[owners], axis=1),
            )
        return cls(vectors, norms, np.array([*levels, points], np.int32), radii)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted children of ``nodes`` at ``level``, and the index of each child's parent in ``nodes``."""
        centres = np.flatnonzero(self.owners[level + 1] == self.owners[-1])
        children = centres[np.isin(self.owners[level, centres], nodes)]
        return children, np.searchsorted(nodes, self.owners[level, children])


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield, per level, the node pairs whose point pairs all have a cosine similarity of at least ``threshold``.

    Each matching point pair is covered by exactly one yielded node pair. A node pair is pruned if its lower
    distance bound rules out a match, accepted if its upper bound guarantees one, and expanded otherwise.
    """
    max_distance = cosine_to_distance(threshold)
    leaf_level = len(left.owners) - 1
    a = b = np.zeros(1, np.intp)
    candidates = np.ones((1, 1), bool)
    for level in range(leaf_level + 1):
        cosines = (
            left.vectors[a]
            @ right.vectors[b].T
            / np.outer(left.norms[a], right.norms[b])
        )
        if level == leaf_level:
            matches = candidates & (
                (cosines >= threshold) | (left is right) & (a[:, None] == b)
            )
        else:
            distances = _cosines_to_distances(cosines)
            margins = (
                left.radii[level, a, None] + right.radii[level, b] + DISTANCE_TOLERANCE
            )
            matches = candidates & (distances + margins <= max_distance)
            candidates &= ~matches & (distances - margins <= max_distance)
        rows, columns = np.nonzero(matches)
        yield level, a[rows], b[columns]
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        if level == leaf_level or not len(rows):
            return
        (a, parents_a), (b, parents_b) = left.children(level, a[rows]), right.children(
            level, b[columns]
        )
        candidates = candidates[rows[parents_a]][:, columns[parents_b]]
