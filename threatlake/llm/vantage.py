"""A vantage-point tree that computes upper bounds on inner products.

The inner product is not a metric, but it is the product of two norms and the cosine of an angle, and angles satisfy
the triangle inequality. The tree therefore partitions vectors into bands of similar norm, then recursively bisects each
band by angle to a vantage point. A subtree's norm range and minimum angle to a query bound its inner products.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from threatlake.llm.vectors import normalize_rows

# Maximum ratio of the largest to the smallest norm within one band.
BAND_RATIO = 1.25
# Tolerances that exceed the rounding error of a cosine and of two angles computed from cosines, respectively.
COSINE_SLACK, _ANGLE_SLACK = 1e-11, 1e-6


@dataclass(frozen=True)
class Points:
    """Vectors decomposed into unit vectors (`directions`) and L2 norms (`lengths`)."""

    directions: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Points":
        directions = normalize_rows(vectors)
        return cls(
            directions, np.nan_to_num(np.einsum("ij,ij->i", directions, vectors))
        )

    def __getitem__(self, indices: np.ndarray) -> "Points":
        return Points(self.directions[indices], self.lengths[indices])


@dataclass(frozen=True)
class Node:
    """A leaf holding row indices in `rows`, or an internal node with `near` and `far` children.

    Points at a distance below `radius` belong to `near`. If `vantage` is None, the node splits by norm and the
    larger norms belong to `near`.
    """

    shortest: float
    longest: float
    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    radius: float = 0
    near: "Node | None" = None
    far: "Node | None" = None

    @classmethod
    def over(cls, points: Points, indices: np.ndarray, leaf_size: float) -> "Node":
        subset = points[indices]
        min_norm = subset.lengths.min()
        max_norm = subset.lengths.max()
        if len(indices) <= max(leaf_size, 1):
            return cls(min_norm, max_norm, indices)
        outlier = subset.directions[
            (subset.directions @ subset.directions.mean(axis=0)).argmin()
        ].copy()
        vantage = outlier if max_norm / BAND_RATIO <= min_norm else None
        distances = _distances(subset, vantage)
        near, far = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = (cls.over(points, indices[half], leaf_size) for half in (near, far))
        return cls(min_norm, max_norm, None, vantage, distances[far[0]], *children)

    def branches(
        self, queries: np.ndarray, min_angles: np.ndarray
    ) -> list[tuple["Node", np.ndarray]]:
        """Return both children, each with the queries' angle lower bounds (`min_angles`) tightened for that child."""
        margin = (
            0 if self.vantage is None else _angles(queries, self.vantage) - self.radius
        )
        return [
            (self.near, np.maximum(min_angles, margin)),
            (self.far, np.maximum(min_angles, -margin)),
        ]

    def leaves(
        self, queries: np.ndarray, min_angles: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each leaf in order, lower bounds on the angles from the queries to any point in its region."""
        if self.rows is not None:
            yield min_angles
        else:
            for child, child_min_angles in self.branches(queries, min_angles):
                yield from child.leaves(queries, child_min_angles)

    def deal(self, points: Points, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Route another set of points through the tree, yielding the `indices` assigned to each leaf in order."""
        if self.rows is not None:
            yield indices
        else:
            is_near = _distances(points[indices], self.vantage) < self.radius
            yield from self.near.deal(points, indices[is_near])
            yield from self.far.deal(points, indices[~is_near])


def reach(
    min_angles: np.ndarray, min_norm: float, max_norm: float, factor: float
) -> np.ndarray:
    """Return an upper bound on the inner product with a unit vector, given a norm range and `factor * min_angles`."""
    cosines = np.cos(np.clip(factor * (min_angles - _ANGLE_SLACK), 0, np.pi))
    return np.maximum(cosines * max_norm, cosines * min_norm) + COSINE_SLACK * max_norm


def _angles(directions: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ vantage, -1, 1))


def _distances(points: Points, vantage: np.ndarray | None) -> np.ndarray:
    return -points.lengths if vantage is None else _angles(points.directions, vantage)
