"""Simplify rings to as few points as a tolerance allows.

The retained points form a shortest path over all valid shortcuts (Imai and Iri, 1988). Shortcuts
are found by intersecting the direction cones of the skipped points, vectorised over all rings in
a batch.
"""

from collections.abc import Iterator

import numpy as np

from mapfolio.kernels.arrays import (
    Outlines,
    cross,
    offsets,
    segment_ids,
    run_start_mask,
)

SHORTCUTS_PER_BLOCK = 200_000


def simplify_outlines(outlines: Outlines, tolerance: float) -> Outlines:
    """Simplify rings within ``tolerance``, keeping endpoints and at least three distinct points."""
    points = outlines.points
    starts = outlines.ring_starts
    keep_mask = _mark_shortest_paths(points, starts[:-1], starts[1:] - 1, tolerance)

    ring_ids = segment_ids(starts)[keep_mask]
    vertices = points[keep_mask]
    order = np.lexsort((vertices, ring_ids))
    distinct_counts = np.bincount(
        ring_ids[order], run_start_mask(ring_ids[order], vertices[order])
    )
    anchors = []
    for collapsed_ring in np.flatnonzero(distinct_counts < 3):
        start, stop = starts[collapsed_ring : collapsed_ring + 2]
        relative = points[start:stop] - points[start]
        farthest = np.argmax(np.abs(relative))
        widest = np.argmax(np.abs(cross(relative[farthest], relative)))
        anchors.append(start + np.sort([0, farthest, widest, len(relative) - 1]))
        keep_mask[start:stop] = False
    if anchors:
        anchors = np.array(anchors)
        keep_mask |= _mark_shortest_paths(
            points, anchors[:, :-1].ravel(), anchors[:, 1:].ravel(), tolerance
        )
    return outlines._replace(
        points=points[keep_mask], ring_starts=offsets(keep_mask)[starts]
    )


def _mark_shortest_paths(points, starts, ends, tolerance: float) -> np.ndarray:
    """Mark the points on a shortest path from each start to its end, using breadth-first search."""
    predecessor = np.full(len(points), -1)
    visited = np.zeros(len(points), dtype=bool)
    frontier, path_end = starts, ends
    while len(frontier):
        reached = []
        for origin, target in _iter_shortcuts(
            points, frontier, path_end, tolerance * (1 - 1e-9)
        ):
            unvisited = ~visited[target]
            np.maximum.at(predecessor, target[unvisited], origin[unvisited])
            reached.append(np.unique(target[unvisited]))
        frontier = np.unique(np.concatenate(reached))
        visited[frontier] = True
        path_end = ends[np.searchsorted(ends, frontier)]
        frontier = frontier[~visited[path_end]]
        path_end = path_end[~visited[path_end]]

    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[starts] = True
    while len(ends):
        keep_mask[ends] = True
        ends = predecessor[ends]
        ends, starts = ends[ends > starts], starts[ends > starts]
    return keep_mask


def _iter_shortcuts(
    points, origin, path_end, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all valid shortcuts from each origin, scanning ahead until its cone is empty."""
    ref_bearing, low, high, max_distance = np.outer(
        [0, -np.pi, np.pi, 0], np.ones(len(origin))
    )[..., None]
    origin, path_end, scanned, window_size = origin[:, None], path_end[:, None], 0, 8
    while len(origin):
        target = np.minimum(
            origin + np.arange(scanned + 1, scanned + window_size + 1), path_end
        )
        offset = points[target] - points[origin]
        distance = np.abs(offset)
        bearing = np.arctan2(offset.imag, offset.real)
        is_far = distance > tolerance
        first_far_bearing = bearing[np.arange(len(origin)), is_far.argmax(axis=1), None]
        ref_bearing = np.where(max_distance > tolerance, ref_bearing, first_far_bearing)
        angle = bearing - ref_bearing
        angle -= 2 * np.pi * np.rint(angle / (2 * np.pi))
        half_angle = np.where(
            is_far, np.arcsin(tolerance / np.maximum(distance, tolerance)), np.inf
        )
        low = np.maximum(low, np.maximum.accumulate(angle - half_angle, axis=1))
        high = np.minimum(high, np.minimum.accumulate(angle + half_angle, axis=1))
        max_distance = np.maximum(max_distance, np.maximum.accumulate(distance, axis=1))
        # The last condition keeps skipped points from lying too far beyond the shortcut's end.
        is_valid = (
            (low <= angle)
            & (angle <= high)
            & (max_distance**2 - distance**2 <= tolerance**2)
        )
        yield origin[is_valid.nonzero()[0], 0], target[is_valid]

        is_active = (low[:, -1] <= high[:, -1]) & (target[:, -1] < path_end[:, 0])
        state = (
            values[is_active, -1:]
            for values in (origin, path_end, ref_bearing, low, high, max_distance)
        )
        origin, path_end, ref_bearing, low, high, max_distance = state
        scanned = scanned + window_size
        window_size = min(4 * window_size, 8 + SHORTCUTS_PER_BLOCK // (len(origin) + 1))
