"""Jaccard distances, Voronoi partitioning with overlap windows, and the in-memory region join."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import duplicate_mask

NUM_PIVOTS = 16

# Split a region only if its cells leave at most this fraction of its pairs to compare.
MAX_SPLIT_COST_RATIO = 0.75

# The outer pivot is a virtual point at this distance from every set. This satisfies the triangle
# inequality because no two sets are more than twice this distance apart.
_OUTER_DISTANCE = 0.5

_MAX_LEAF_SETS = 16
_SHINGLES_PER_BATCH = 4096
_EPSILON = 1e-9


class Overlaps(NamedTuple):
    """Pairwise intersection and union sizes of sets."""

    common: np.ndarray
    union: np.ndarray

    def distances(self) -> np.ndarray:
        return 1 - self.common / self.union

    def linked(self, percent: int) -> np.ndarray:
        return 100 * self.common >= percent * self.union


def compute_overlaps(sets: Sequence[np.ndarray], targets: np.ndarray) -> Overlaps:
    """Compute overlaps with one row per set and one column per target. Sets must be non-empty."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    order = order[duplicate_mask(shingles[order])]
    rows = np.repeat(np.arange(len(sets)), sizes)[order]
    shingles = shingles[order]
    columns = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)

    intersections = np.zeros((len(sets), len(targets)), np.int64)
    for offset in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        start, stop = np.searchsorted(columns, [offset, offset + _SHINGLES_PER_BATCH])
        incidence = np.zeros((len(sets), columns[stop - 1] - offset + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop] - offset] = 1
        intersections += (incidence @ incidence[targets].T).astype(np.int64)
    intersections[targets, np.arange(len(targets))] = sizes[targets]
    return Overlaps(intersections, sizes[:, None] + sizes[targets] - intersections)


def cells(distances: np.ndarray, percent: int) -> np.ndarray:
    """Return a set-by-cell membership mask from pivot distances. Cell 0 is the outer cell.

    A set's primary cell is that of its nearest pivot. If a neighbour's nearest pivot has a higher
    index, the triangle inequality puts that pivot at most two radii further away than the set's
    own, or one radius if its own is the outer pivot. The set is replicated to all such cells, so
    any two neighbours are co-located in the higher-indexed of their primary cells.
    """
    radius = 1 - percent / 100
    distances = np.column_stack([np.full(len(distances), _OUTER_DISTANCE), distances])
    nearest = distances.argmin(axis=1, keepdims=True)
    window = distances.min(axis=1, keepdims=True) + np.where(
        nearest == 0, radius, 2 * radius
    )
    return (np.arange(distances.shape[1]) >= nearest) & (distances <= window + _EPSILON)


def find_similar_pairs(
    sets: Sequence[np.ndarray], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices and similarities of all matching pairs. May contain duplicates."""
    pending = [np.arange(len(sets))]
    while pending:
        rows = pending.pop()
        region_sets = [sets[row] for row in rows]
        if len(rows) > _MAX_LEAF_SETS:
            pivots = np.linspace(
                0, len(rows) - 1, min(NUM_PIVOTS, len(rows) // 4), dtype=int
            )
            membership = cells(
                compute_overlaps(region_sets, pivots).distances(), percent
            )
            if (membership.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
                rows
            ) ** 2:
                pending += [rows[cell] for cell in membership.T if cell.any()]
                continue
        overlaps = compute_overlaps(region_sets, np.arange(len(rows)))
        a, b = np.nonzero(np.triu(overlaps.linked(percent), 1))
        yield rows[a], rows[b], overlaps.common[a, b] / overlaps.union[a, b]


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edges ``a``-``b``."""
    labels = np.arange(n_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
