"""Convert between multipolygons and directed edges, oriented with the interior on their left."""

from typing import NamedTuple

import numpy as np

from mapfolio.kernels.arrays import (
    Outlines,
    split_by_cost,
    cross,
    dot,
    point_in_ring,
    offsets,
    segment_ids,
    make_composite_keys,
    concat_ranges,
    ring_areas,
    run_start_mask,
)

PAIRS_PER_BLOCK = 500_000
# Column width of the spatial index, as a multiple of the mean edge length.
EDGES_PER_COLUMN = 8


class Edges(NamedTuple):
    """Directed edges by owner. A ``head`` starts a chain; other edges continue the previous one."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    head: np.ndarray

    def take(self, index) -> "Edges":
        return Edges(*(values[index] for values in self))


def directed_edges(outlines: Outlines) -> Edges:
    """Return the edges of each row, oriented with the interior on their left."""
    points, ring_starts, polygon_starts, row_starts = outlines
    ring_ids = segment_ids(ring_starts)
    polygon_ids = segment_ids(polygon_starts)
    needs_reversal = (ring_areas(points, ring_starts) > 0) != run_start_mask(
        polygon_ids
    )
    index = np.arange(len(points))
    reversed_index = (ring_starts[:-1] + ring_starts[1:] - 1)[ring_ids] - index
    points = points[np.where(needs_reversal[ring_ids], reversed_index, index)]
    edge_starts = np.flatnonzero(
        (ring_ids[:-1] == ring_ids[1:]) & (points[:-1] != points[1:])
    )
    ring_ids = ring_ids[edge_starts]
    row_ids = segment_ids(row_starts)[polygon_ids]
    edges = Edges(
        row_ids[ring_ids],
        points[edge_starts],
        points[edge_starts + 1],
        run_start_mask(ring_ids),
    )
    # A hole that touches another ring can split the polygon in two once it is clipped.
    has_holes = (np.diff(polygon_starts) > 1)[polygon_ids]
    return split_chains_at_touches(edges, np.flatnonzero(has_holes[ring_ids]))


def split_chains_at_touches(edges: Edges, candidates: np.ndarray) -> Edges:
    """Start a new chain wherever a candidate edge's vertex lies on another with the same owner."""
    if not len(candidates):
        return edges
    edge_ids, vertex_ids = candidates[_find_touching_edges(edges.take(candidates))]
    if not len(edge_ids):
        return edges

    order = np.lexsort(
        (np.abs(edges.start[vertex_ids] - edges.start[edge_ids]), edge_ids)
    )
    edge_ids = edge_ids[order]
    touch_points = edges.start[vertex_ids[order]]
    is_head = edges.head.copy()
    is_head[vertex_ids] = True
    split_edges = Edges(
        np.insert(edges.owner, edge_ids, edges.owner[edge_ids]),
        np.insert(edges.start, edge_ids + 1, touch_points),
        np.insert(edges.end, edge_ids, touch_points),
        np.insert(is_head, edge_ids + 1, True),
    )
    return split_edges.take(split_edges.start != split_edges.end)


def _find_touching_edges(edges: Edges) -> np.ndarray:
    """Return index pairs where the second edge starts on the first, searching by column, then y."""
    owner, start, end, _ = edges
    column_width = EDGES_PER_COLUMN * np.abs(end - start).mean()
    columns = (
        (np.stack([start.real, end.real]) - start.real.min()) // column_width
    ).astype(int)
    columns += owner * (columns.max() + 1)
    vertex_keys = make_composite_keys(columns[0], start.imag)
    order = np.argsort(vertex_keys)
    spans = np.ptp(columns, axis=0) + 1
    query_edges = segment_ids(offsets(spans))
    query_columns = concat_ranges(columns.min(axis=0), spans)
    ymin, ymax = np.sort([start.imag, end.imag], axis=0)[:, query_edges]
    match_starts = np.searchsorted(
        vertex_keys[order], make_composite_keys(query_columns, ymin)
    )
    match_counts = (
        np.searchsorted(
            vertex_keys[order], make_composite_keys(query_columns, ymax), "right"
        )
        - match_starts
    )
    pairs = []
    for block in split_by_cost(match_counts, PAIRS_PER_BLOCK):
        edge_ids = np.repeat(query_edges[block], match_counts[block])
        vertex_ids = order[concat_ranges(match_starts[block], match_counts[block])]
        to_start = start[edge_ids] - start[vertex_ids]
        to_end = end[edge_ids] - start[vertex_ids]
        on_edge = (
            (cross(to_start, to_end) == 0)
            & (dot(to_start, to_end) <= 0)
            & (to_end != 0)
            & (edge_ids != vertex_ids)
        )
        pairs.append(np.stack([edge_ids[on_edge], vertex_ids[on_edge]]))
    return np.concatenate(pairs, axis=1)


def link_tile_edges(
    edges: Edges, starts_in_tile: np.ndarray, within_tile: np.ndarray
) -> Edges:
    """Given all edges that intersect a tile, link those that start in it into chains.

    An edge can continue a chain only if it also ends in the tile (``within_tile``), does not start
    on another edge, and has no edge starting on it. Branches and touches therefore occur only
    between chain heads.
    """
    is_linkable = within_tile.copy()
    is_linkable[_find_touching_edges(edges).ravel()] = False
    order = np.flatnonzero(starts_in_tile)[
        np.lexsort((edges.end[starts_in_tile], edges.start[starts_in_tile]))
    ]
    edges = edges.take(order)
    is_linkable = is_linkable[order]
    index = np.arange(len(order))
    successors = np.minimum(np.searchsorted(edges.start, edges.end), len(index) - 1)
    is_linked = (edges.start[successors] == edges.end) & is_linkable[successors]
    predecessors = index.copy()
    predecessors[successors[is_linked]] = index[is_linked]

    head_ids, _, min_index = _trace_back(predecessors)
    is_cycle_start = (predecessors[head_ids] != head_ids) & (min_index == index)
    head_ids, steps, _ = _trace_back(np.where(is_cycle_start, index, predecessors))
    return edges._replace(head=steps == 0).take(np.lexsort((steps, head_ids)))


def _trace_back(predecessors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each item's root, its distance and the minimum index on the path by pointer jumping."""
    ancestors = predecessors
    min_index = np.arange(len(predecessors))
    steps = (predecessors != min_index).astype(np.int64)
    for _ in range(len(predecessors).bit_length()):
        ancestors, steps, min_index = (
            ancestors[ancestors],
            steps + steps[ancestors],
            np.minimum(min_index, min_index[ancestors]),
        )
    return ancestors, steps, min_index


def polygonize(edges: Edges, owner_count: int) -> Outlines:
    """Build one multipolygon per owner, with simple rings and one polygon per connected interior.

    Where several chains meet, a first traversal follows the interior to separate polygons that only
    touch. A second traversal follows the exterior to separate holes from the rings they touch.
    """
    chain_starts = np.flatnonzero(edges.head)
    sizes = np.diff(chain_starts, append=len(edges.head))
    outgoing = edges.take(chain_starts)
    incoming = edges.take(chain_starts + sizes - 1)
    ring_ids, steps_left, has_branches = _trace_cycles(
        outgoing.owner, outgoing, incoming, hug_exterior=False
    )
    if has_branches:
        ring_ids, steps_left, _ = _trace_cycles(
            ring_ids, outgoing, incoming, hug_exterior=True
        )

    order = np.lexsort((-steps_left, ring_ids, outgoing.owner))
    first_chains = np.flatnonzero(run_start_mask(ring_ids[order]))
    vertices = edges.start[concat_ranges(chain_starts[order], sizes[order])]
    starts = offsets(sizes[order])[np.append(first_chains, len(order))]
    points = np.insert(vertices, starts[1:], vertices[starts[:-1]])
    ring_starts = starts + np.arange(len(starts))
    return assign_holes_to_shells(
        points, ring_starts, outgoing.owner[order[first_chains]], owner_count
    )


def _trace_cycles(
    group_ids: np.ndarray, outgoing: Edges, incoming: Edges, hug_exterior: bool
):
    """Return each chain's cycle ID, its distance to that chain, and whether any node branches.

    A cycle's ID is the lowest chain index in the cycle.
    """
    out_angle = np.angle(outgoing.end - outgoing.start)
    in_angle = np.angle(incoming.start - incoming.end)
    out_order = np.lexsort((out_angle, outgoing.start, group_ids))
    in_order = np.lexsort((in_angle, incoming.end, group_ids))
    node_starts = np.flatnonzero(
        run_start_mask(group_ids[out_order], outgoing.start[out_order])
    )
    degrees = np.diff(node_starts, append=len(group_ids))
    node_start = np.repeat(node_starts, degrees)
    degree = np.repeat(degrees, degrees)
    # Incoming and outgoing chains alternate around a node, so paired ranks differ by at most one.
    shift = int(hug_exterior) - (
        in_angle[in_order[node_start]] < out_angle[out_order[node_start]]
    )
    cycle_ids = np.arange(len(group_ids))
    successors = np.empty_like(cycle_ids)
    successors[in_order] = out_order[
        node_start + (cycle_ids - node_start + shift) % degree
    ]

    steps, stride = np.zeros_like(cycle_ids), 1
    while (found_lower := cycle_ids[successors] < cycle_ids).any():
        steps = np.where(found_lower, steps[successors] + stride, steps)
        cycle_ids = np.minimum(cycle_ids, cycle_ids[successors])
        successors = successors[successors]
        stride = 2 * stride
    return cycle_ids, steps, len(node_starts) < len(group_ids)


def assign_holes_to_shells(points, ring_starts, owner, owner_count: int) -> Outlines:
    """Assign each hole to its smallest enclosing shell and drop zero-area rings."""
    area = ring_areas(points, ring_starts)
    shells = np.flatnonzero(area > 0)
    shells = shells[np.lexsort((area[shells], owner[shells]))]
    row_starts = offsets(np.bincount(owner[shells], minlength=owner_count))
    xy = points.view(np.float64).reshape(-1, 2)
    bbox_min, bbox_max = (
        ufunc.reduceat(xy, ring_starts[:-1]) for ufunc in (np.minimum, np.maximum)
    )

    parent_shell = np.where(area > 0, np.arange(len(area)), -1)
    for hole in np.flatnonzero(area < 0):
        test_point = xy[ring_starts[hole] : ring_starts[hole] + 2].mean(axis=0)
        candidates = shells[row_starts[owner[hole]] : row_starts[owner[hole] + 1]]
        candidates = candidates[
            (
                (bbox_min[candidates] <= test_point)
                & (test_point <= bbox_max[candidates])
            ).all(axis=1)
        ]
        for shell in candidates:
            ring = points[ring_starts[shell] : ring_starts[shell + 1]]
            if shell == candidates[-1] or point_in_ring(
                ring[:-1], ring[1:], complex(*test_point)
            ):
                parent_shell[hole] = shell
                break

    order = np.lexsort((area < 0, parent_shell))[np.count_nonzero(parent_shell < 0) :]
    sizes = np.diff(ring_starts)[order]
    polygon_starts = np.append(np.flatnonzero(area[order] > 0), len(order))
    points = points[concat_ranges(ring_starts[order], sizes)]
    return Outlines(points, offsets(sizes), polygon_starts, row_starts)
