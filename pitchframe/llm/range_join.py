"""Exact two-level range self-join for low-dimensional points with byte coordinates.

Axis-aligned splits partition the space into task-sized regions, and only points near a boundary are
replicated. Within each region, pairs are found with a dual-tree search of a k-d tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

_CELL_BITS = 7
_MAX_SPLITS_PER_AXIS = 16
_PAIRS_PER_LEAF = 1 << 15


def compute_region_boundaries(
    sample: np.ndarray, load_factor: float, radius: float
) -> list[list[int]]:
    """Choose per-axis boundaries from `sample` so each region gets 1/`load_factor` of the points.

    Greedily splits the axis whose next split shrinks its largest region the most. Boundaries stay
    more than `radius` apart, and splitting stops once replication would cancel nearly all the gain.
    """
    axis_splits = [
        list(_iter_quantile_splits(np.sort(values), radius))
        for values in sample.T.astype(int)
    ]
    while load_factor > 1 and (
        splittable_axes := [axis for axis in axis_splits if len(axis) > 1]
    ):
        axis = min(splittable_axes, key=lambda axis: axis[1][0] / axis[0][0])
        load_factor *= axis[1][0] / axis[0][0]
        del axis[0]
    return [axis[0][1] for axis in axis_splits]


def assign_regions(
    points: np.ndarray, boundaries: Sequence[Sequence[int]], radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, regions, axis_masks), with an entry per region where a point may have a match.

    Two points are compared in the lower of their regions along each axis, so a point is also
    replicated to lower regions within `radius`. Each mask has a bit set for every axis on which
    the replica crossed a boundary.
    """
    rows = np.arange(len(points))
    regions, axis_masks, sq_dists = np.zeros((3, len(points)), np.int64)
    for axis, axis_boundaries in enumerate(boundaries):
        values = points[rows, axis].astype(np.int64)
        cells = np.searchsorted(axis_boundaries, values)
        boundary_dists = values - np.array([0, *axis_boundaries])[cells]
        regions = regions << _CELL_BITS | cells
        in_margin = (cells > 0) & (sq_dists + boundary_dists**2 <= radius**2)
        rows = np.append(rows, rows[in_margin])
        regions = np.append(regions, regions[in_margin] - 1)
        axis_masks = np.append(axis_masks, axis_masks[in_margin] | 1 << axis)
        sq_dists = np.append(
            sq_dists, sq_dists[in_margin] + boundary_dists[in_margin] ** 2
        )
    return rows, regions, axis_masks


def find_pairs_within_distance(
    points: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all left/right row pairs within squared distance `max_sq_dist`, in either order.

    If `left_rows` is `right_rows`, each pair of distinct rows is yielded once.
    """
    # All sums are integers far below 2^24, so float32 represents them exactly.
    points = points.astype(np.float32)
    sq_norms = np.einsum("ij,ij->i", points, points)
    for a, b in find_candidate_leaf_pairs(points, left_rows, right_rows, max_sq_dist):
        scores = 2 * points[a] @ points[b].T
        scores -= sq_norms[b]
        i, j = np.divmod(
            np.flatnonzero(scores >= sq_norms[a, None] - max_sq_dist), len(b)
        )
        unique_pairs = i < j if a is b else slice(None)
        yield a[i[unique_pairs]], b[j[unique_pairs]]


def find_candidate_leaf_pairs(
    points: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each pair of k-d tree leaves left after bounding-box pruning."""

    def prune_by_bounding_box(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        coords = by_axis.take(rows, axis=1)
        other_coords = by_axis.take(other_rows, axis=1)
        deltas = coords - coords.clip(
            other_coords.min(axis=1)[:, None], other_coords.max(axis=1)[:, None]
        )
        return rows[np.einsum("ij,ij->j", deltas, deltas) <= max_sq_dist]

    def split_at_median(rows: np.ndarray) -> list[np.ndarray]:
        coords = by_axis.take(rows, axis=1)
        mid = len(rows) // 2
        return np.split(
            rows[np.argpartition(coords[coords.var(axis=1).argmax()], mid)], [mid]
        )

    by_axis = np.ascontiguousarray(points.T)
    stack = [(left_rows, right_rows)]
    while stack:
        a, b = stack.pop()
        if a is not b and len(b) and len(a := prune_by_bounding_box(a, b)):
            b = prune_by_bounding_box(b, a)
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) <= _PAIRS_PER_LEAF:
            yield a, b
        elif a is b:
            low, high = split_at_median(a)
            stack += [(low, low), (high, high), (low, high)]
        else:
            smaller, larger = sorted((a, b), key=len)
            stack += [(smaller, half) for half in split_at_median(larger)]


def _iter_quantile_splits(
    values: np.ndarray, radius: float
) -> Iterator[tuple[float, list[int]]]:
    """Yield (max_fraction, boundaries) for increasingly fine quantile splits of sorted `values`.

    `max_fraction` is the fraction of values in the largest partition, including its margin.
    """
    best_fraction = 1.0
    yield best_fraction, []
    for n_partitions in range(2, _MAX_SPLITS_PER_AXIS + 1):
        boundaries = []
        for quantile in values[
            np.arange(1, n_partitions) * len(values) // n_partitions
        ].tolist():
            boundary = quantile - math.floor(radius / 2)
            if not boundaries or boundary - boundaries[-1] > radius:
                boundaries.append(boundary)
        starts = np.searchsorted(values, [-math.inf, *boundaries], "right")
        ends = np.searchsorted(
            values, np.array([*boundaries, math.inf]) + radius, "right"
        )
        max_fraction = (ends - starts).max() / len(values)
        if max_fraction < 0.9 * best_fraction:
            best_fraction = max_fraction
            yield max_fraction, boundaries
