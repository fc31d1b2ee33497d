"""Dual-tree nearest-neighbor assignment of integer points to codebook entries.

One k-d tree indexes the points and another indexes the entries (after Curtin, "A dual-tree algorithm for fast k-means
clustering with large k", 2017). The bounding boxes of two nodes bound the distance between any point in one and any
entry in the other. A node pair is pruned if its lower bound exceeds the upper bound of another pair with the same
point node. A point node with a single remaining candidate is assigned in bulk, and its cached sum is added to that
entry. Exact distances are computed only in leaves with several candidates. All arithmetic uses integers, so ties
are exact.

The traversal is breadth-first and vectorized over all node pairs of a level.
"""

from dataclasses import dataclass

import numpy as np

from threatlake.llm.batches import positions_within_groups

LEAF_SIZE = 16


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth, each with its start offset, point count, bounding box and coordinate sums."""

    starts: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return np.repeat(
            self.starts[nodes], self.sizes[nodes]
        ) + positions_within_groups(self.sizes[nodes])


class KDTree:
    """A k-d tree that splits each node at the median of its widest dimension. A single-point node is its own child.

    `points` holds the input permuted by `order`, so that every node is a contiguous range.
    """

    def __init__(self, points: np.ndarray, leaf_points: int):
        self.points = points
        self.order = np.arange(len(points))
        self.levels = []
        starts = np.zeros(1, np.int64)
        while True:
            sizes = np.diff(starts, append=len(points))
            low, high, sums = (
                ufunc.reduceat(self.points, starts)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            self.levels.append(TreeLevel(starts, sizes, low, high, sums))
            if sizes.max() <= leaf_points:
                break
            node_ids = np.repeat(np.arange(len(starts)), sizes)
            split_coords = self.points[
                np.arange(len(points)), (high - low).argmax(axis=1)[node_ids]
            ]
            split_order = np.argsort(
                node_ids.astype(points.dtype) * (np.ptp(split_coords) + 1)
                + split_coords
            )
            self.points, self.order = self.points[split_order], self.order[split_order]
            starts = np.union1d(starts, starts + sizes // 2)

    def level(self, depth: int) -> TreeLevel:
        """Return the level at `depth`, clamped to the leaf level."""
        return self.levels[min(depth, len(self.levels) - 1)]

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first child and the number of children for each node."""
        parent_level = self.level(depth)
        child_level = self.level(depth + 1)
        first_child = np.searchsorted(child_level.starts, parent_level.starts)
        return (
            first_child[nodes],
            np.diff(first_child, append=len(child_level.starts))[nodes],
        )


@dataclass
class Assignment:
    """The `nearest` entry for each point, and the `counts` and `sums` of the points assigned to each entry.

    `compared` is the number of exact point-to-entry distances that were computed.
    """

    nearest: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    compared: int = 0

    def add(
        self,
        point_indices: np.ndarray,
        entries: np.ndarray,
        sizes: np.ndarray | int,
        sums: np.ndarray,
    ) -> None:
        """Assign each group of points to one entry. `point_indices` lists the groups consecutively."""
        self.nearest[point_indices] = np.repeat(entries, sizes)
        np.add.at(self.counts, entries, sizes)
        np.add.at(self.sums, entries, sums)


def assign(
    points: np.ndarray, entries: np.ndarray, leaf_points: int = LEAF_SIZE
) -> Assignment:
    """Assign each point to its nearest entry by squared Euclidean distance, breaking ties by lowest entry index.

    Both inputs must be integer arrays with at least one row.
    """
    points, entries = cast_overflow_safe(points, entries)
    unique_ids = np.array(
        list({tuple(entries[i]): i for i in reversed(range(len(entries)))}.values())
    )
    point_tree = KDTree(points, leaf_points)
    entry_tree = KDTree(entries[unique_ids], 1)
    entry_ids = unique_ids[entry_tree.order]
    result = Assignment(
        np.zeros(len(points), np.int64),
        np.zeros(len(entries), np.int64),
        np.zeros_like(entries),
    )

    point_nodes = entry_nodes = np.zeros(1, np.int64)
    for depth in range(max(len(point_tree.levels), len(entry_tree.levels))):
        if depth:
            children = point_tree.children(depth - 1, point_nodes), entry_tree.children(
                depth - 1, entry_nodes
            )
            point_nodes, entry_nodes = _expand_child_pairs(*children)
        point_level = point_tree.level(depth)
        entry_level = entry_tree.level(depth)
        point_nodes, entry_nodes = _prune_pairs(
            point_level, point_nodes, entry_level, entry_nodes
        )
        is_resolved = (np.bincount(point_nodes)[point_nodes] == 1) & (
            entry_level.sizes[entry_nodes] == 1
        )
        resolved = point_nodes[is_resolved]
        nearest = entry_ids[entry_level.starts[entry_nodes[is_resolved]]]
        result.add(
            point_tree.order[point_level.members(resolved)],
            nearest,
            point_level.sizes[resolved],
            point_level.sums[resolved],
        )
        point_nodes = point_nodes[~is_resolved]
        entry_nodes = entry_nodes[~is_resolved]
        if not len(point_nodes):
            return result
    _compare_in_leaves(point_tree, point_nodes, entries, entry_ids[entry_nodes], result)
    return result


def cast_overflow_safe(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to int64 if no squared distance between their rows can overflow, otherwise to Python ints."""
    max_abs = max(int(np.abs(values).max()) for values in (points, entries))
    dtype = np.int64 if (2 * max_abs) ** 2 * points.shape[1] < 2**63 else object
    return points.astype(dtype), entries.astype(dtype)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _expand_child_pairs(
    *children: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each node pair into the cross product of its children, sorted by point node."""
    (first_point_node, point_fanout), (first_entry_node, entry_fanout) = children
    pair_ids = np.repeat(np.arange(len(first_point_node)), point_fanout * entry_fanout)
    point_offset, entry_offset = np.divmod(
        positions_within_groups(point_fanout * entry_fanout), entry_fanout[pair_ids]
    )
    point_nodes = first_point_node[pair_ids] + point_offset
    entry_nodes = first_entry_node[pair_ids] + entry_offset
    order = np.argsort(point_nodes, kind="stable")
    return point_nodes[order], entry_nodes[order]


def _prune_pairs(
    point_level: TreeLevel,
    point_nodes: np.ndarray,
    entry_level: TreeLevel,
    entry_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs that may contain the nearest entry of some point, including possible ties."""
    gap_below = entry_level.low[entry_nodes] - point_level.high[point_nodes]
    gap_above = point_level.low[point_nodes] - entry_level.high[entry_nodes]
    lower_bound = squared_norms(np.maximum(np.maximum(gap_below, gap_above), 0))
    upper_bound = squared_norms(np.minimum(gap_below, gap_above))
    is_candidate = lower_bound <= _min_per_node(upper_bound, point_nodes)
    return point_nodes[is_candidate], entry_nodes[is_candidate]


def _firsts(nodes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(nodes, prepend=-1))


def _min_per_node(values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return, for each pair, the minimum value over all pairs with the same node."""
    group_starts = _firsts(nodes)
    return np.repeat(
        np.minimum.reduceat(values, group_starts),
        np.diff(group_starts, append=len(nodes)),
        axis=0,
    )


def _compare_in_leaves(
    tree: KDTree,
    leaves: np.ndarray,
    entries: np.ndarray,
    candidates: np.ndarray,
    result: Assignment,
) -> None:
    """Assign the remaining points by exact distance, with a row per (leaf, entry) pair and a column per leaf point."""
    level = tree.levels[-1]
    group_starts = _firsts(leaves)
    offsets = np.arange(level.sizes.max())
    point_indices = level.starts[leaves, None] + np.minimum(
        offsets, level.sizes[leaves, None] - 1
    )
    distances = squared_norms(tree.points[point_indices] - entries[candidates, None])
    is_nearest = distances == _min_per_node(distances, leaves)
    nearest = np.minimum.reduceat(
        np.where(is_nearest, candidates[:, None], len(entries)), group_starts
    )
    is_valid = offsets < level.sizes[leaves[group_starts], None]
    assigned_indices = point_indices[group_starts][is_valid]
    result.add(
        tree.order[assigned_indices],
        nearest[is_valid],
        1,
        tree.points[assigned_indices],
    )
    result.compared += int(level.sizes[leaves].sum())
