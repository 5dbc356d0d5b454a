"""Slice a batch of valid multipolygons along parallel lines.

Each edge is assigned to the bands it crosses, each band is closed along its two cut lines, and
the rings are rebuilt (based on Weiler and Atherton, 1977). Disjoint parts therefore stay disjoint,
and the cost scales with points plus crossings rather than points times bands.
"""

import numpy as np
import pyarrow as pa

from mapfolio.kernels.arrays import (
    Outlines,
    list_offsets,
    nested,
    offsets,
    segment_ids,
    make_composite_keys,
    to_point_array,
    concat_ranges,
    ring_areas,
)
from mapfolio.kernels.rings import Edges, directed_edges, polygonize

# Vertices within this distance of a cut line are snapped to it. Rounding errors can put decimal
# coordinates just off a line, which would otherwise create a sheet for a nanometre-wide sliver.
ON_LINE_TOLERANCE_M = 1e-8


def slice_multipolygons(
    geoms: pa.Array, cuts: pa.Array, axis: str, with_outlines: bool
) -> pa.Array:
    """Clip each row's geometry to the bands between consecutive ``cuts``, boundaries included."""
    # A 90-degree rotation is exact and makes lines of constant x horizontal.
    rotation, inverse_rotation = (1j, -1j) if axis == "x" else (1, 1)
    outlines = Outlines.from_arrow(geoms)
    edges = directed_edges(outlines._replace(points=outlines.points * rotation))
    return slice_edges(edges, cuts, with_outlines, inverse_rotation)


def slice_edges(
    edges: Edges,
    cuts: pa.Array,
    with_outlines: bool = True,
    inverse_rotation: complex = 1,
) -> pa.Array:
    """Slice along horizontal ``cuts``. Edges outside a row's outermost cut lines may be omitted.

    Cut lines are encoded as ``row + i * height`` and indexed across the whole batch. Each band is
    identified by the index of its lower line.
    """
    cut_starts = list_offsets(cuts)
    lines = make_composite_keys(segment_ids(cut_starts), cuts.flatten().to_numpy())
    # A row's last line does not start a band; anything outside a row's lines maps to such an index.
    is_band = np.diff(lines.real, append=-1) == 0
    output_index = np.cumsum(is_band) - 1
    band_count = np.count_nonzero(is_band)

    clipped, boundary_vertices, touching_edges = _partition_edges_by_band(
        _filter_edges_in_range(edges, lines, cut_starts), lines
    )
    clipped = clipped.take(is_band[clipped.owner])
    closing_edges = _build_closing_edges(clipped, lines.imag)
    ring_edges = Edges(*map(np.concatenate, zip(clipped, closing_edges)))
    outlines = polygonize(
        ring_edges._replace(owner=output_index[ring_edges.owner]), band_count
    )
    outlines = outlines._replace(points=outlines.points * inverse_rotation)

    def group_by_band(contacts: Edges, as_lines: bool) -> pa.Array:
        valid_idx = np.flatnonzero(is_band[contacts.owner])
        band, start, end, _ = contacts.take(
            valid_idx[np.argsort(contacts.owner[valid_idx], kind="stable")]
        )
        points = np.column_stack([start, end]).ravel() if as_lines else start
        line_starts = [2 * np.arange(len(band) + 1)] if as_lines else []
        band_starts = offsets(np.bincount(output_index[band], minlength=band_count))
        return nested(
            to_point_array(points * inverse_rotation), *line_starts, band_starts
        )

    polygons = outlines.to_arrow()
    shape = pa.StructArray.from_arrays(
        [
            polygons if with_outlines else pa.nulls(band_count, polygons.type),
            group_by_band(touching_edges, as_lines=True),
            group_by_band(
                _find_isolated_vertices(
                    boundary_vertices,
                    [clipped, closing_edges, touching_edges],
                    lines.imag,
                ),
                as_lines=False,
            ),
        ],
        ["polygons", "lines", "points"],
    )
    slices = pa.StructArray.from_arrays(
        [shape, _measure_polygons(outlines)], ["shape", "parts"]
    )
    return nested(slices, offsets(np.maximum(np.diff(cut_starts) - 1, 0)))


def _filter_edges_in_range(
    edges: Edges, lines: np.ndarray, cut_starts: np.ndarray
) -> Edges:
    low = lines.imag[cut_starts[edges.owner]]
    high = lines.imag[cut_starts[edges.owner + 1] - 1]
    heights = edges.start.imag, edges.end.imag
    in_range = (np.maximum(*heights) + ON_LINE_TOLERANCE_M >= low) & (
        np.minimum(*heights) - ON_LINE_TOLERANCE_M <= high
    )
    return edges if in_range.all() else edges.take(in_range)


def _locate(
    row: np.ndarray, points: np.ndarray, lines: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Snap points to nearby cut lines and return them with the band below and above each."""
    above = (
        np.searchsorted(
            lines, make_composite_keys(row, points.imag + ON_LINE_TOLERANCE_M), "right"
        )
        - 1
    )
    nearest = lines[above]
    on_line = (
        (above >= 0)
        & (nearest.real == row)
        & (nearest.imag >= points.imag - ON_LINE_TOLERANCE_M)
    )
    return (
        make_composite_keys(points.real, np.where(on_line, nearest.imag, points.imag)),
        above - on_line,
        above,
    )


def _partition_edges_by_band(
    edges: Edges, lines: np.ndarray
) -> tuple[Edges, Edges, Edges]:
    """Return each band's clipped edges, its boundary vertices, and the edges that only touch it."""
    start, below, above = _locate(edges.owner, edges.start, lines)
    end, end_below, end_above = _locate(edges.owner, edges.end, lines)
    head = edges.head
    # A horizontal edge on a cut line belongs to the band on its left, the polygon's interior side.
    is_horizontal = start.imag == end.imag
    is_ascending = np.where(is_horizontal, end.real > start.real, end.imag > start.imag)
    first_band = np.where(is_ascending, above, below)
    band_counts = np.where(
        is_horizontal,
        1,
        np.abs(np.where(is_ascending, end_below, end_above) - first_band) + 1,
    )
    on_line = below != above
    segments = Edges(first_band, start, end, head | on_line).take(
        segment_ids(offsets(band_counts))
    )

    # Each edge now has one copy per band. Clip the copies so that they meet on the cut lines.
    crossing = np.flatnonzero(band_counts > 1)
    edge_idx = np.repeat(crossing, band_counts[crossing] - 1)
    step = concat_ranges(np.ones_like(crossing), band_counts[crossing] - 1)
    segment_idx = offsets(band_counts)[edge_idx] + step
    upward = is_ascending[edge_idx]
    segments.owner[segment_idx] += np.where(upward, step, -step)
    y = lines.imag[segments.owner[segment_idx] + ~upward]
    # Interpolate from the lower endpoint so that the result is independent of ring orientation.
    low = np.where(upward, start[edge_idx], end[edge_idx])
    high = np.where(upward, end[edge_idx], start[edge_idx])
    x = low.real + (y - low.imag) * (high.real - low.real) / (high.imag - low.imag)
    segments.start[segment_idx] = segments.end[segment_idx - 1] = make_composite_keys(
        x, y
    )
    segments.head[segment_idx] = True

    boundary_vertices = (
        Edges(band, start, start, head).take(on_line) for band in (below, above)
    )
    touching_edges = Edges(np.where(is_ascending, below, above), start, end, head).take(
        is_horizontal & on_line
    )
    return (
        segments,
        Edges(*map(np.concatenate, zip(*boundary_vertices))),
        touching_edges,
    )


def _locate_boundary_points(band: np.ndarray, points: np.ndarray, heights: np.ndarray):
    """Return the indices of points on their band's cut lines, and sort keys along those lines."""
    on_upper = points.imag == heights[(band + 1) % max(len(heights), 1)]
    indices = np.flatnonzero(on_upper | (points.imag == heights[band]))
    return indices, make_composite_keys(
        2 * band[indices] + on_upper[indices], points.real[indices]
    )


def _build_closing_edges(clipped: Edges, heights: np.ndarray) -> Edges:
    """Build the edges that close each band, joining the n-th exit on a line to the n-th entry."""
    exits, entries = (
        indices[np.argsort(keys)]
        for indices, keys in (
            _locate_boundary_points(clipped.owner, p, heights)
            for p in (clipped.end, clipped.start)
        )
    )
    start = clipped.end[exits]
    end = clipped.start[entries]
    return Edges(clipped.owner[exits], start, end, np.ones(len(start), bool)).take(
        start != end
    )


def _find_isolated_vertices(
    vertices: Edges, edge_sets: list[Edges], heights: np.ndarray
) -> Edges:
    """Return the distinct vertices on a band's cut lines that lie on no edge in ``edge_sets``."""
    _, keys = _locate_boundary_points(vertices.owner, vertices.start, heights)
    keys, unique_idx = np.unique(keys, return_index=True)
    candidates = (
        edges.take(np.isin(edges.owner, vertices.owner)) for edges in edge_sets
    )
    band, start, end, _ = map(np.concatenate, zip(*candidates))
    end = np.where(start.imag == end.imag, end, start)
    interval_starts = np.sort(
        _locate_boundary_points(band, np.minimum(start, end), heights)[1]
    )
    interval_ends = np.sort(
        _locate_boundary_points(band, np.maximum(start, end), heights)[1]
    )
    is_isolated = np.searchsorted(interval_starts, keys, "right") == np.searchsorted(
        interval_ends, keys
    )
    return vertices.take(unique_idx[is_isolated])


def _measure_polygons(outlines: Outlines) -> pa.Array:
    """Compute the bounding box and area of every polygon, grouped by slice."""
    points, ring_starts, polygon_starts, row_starts = outlines
    point_starts = ring_starts[polygon_starts[:-1]]
    measures = {
        "xmin": np.minimum.reduceat(points.real, point_starts) + 0.0,
        "ymin": np.minimum.reduceat(points.imag, point_starts) + 0.0,
        "xmax": np.maximum.reduceat(points.real, point_starts) + 0.0,
        "ymax": np.maximum.reduceat(points.imag, point_starts) + 0.0,
        "area_m2": np.add.reduceat(
            ring_areas(points, ring_starts), polygon_starts[:-1]
        ),
    }
    return nested(
        pa.StructArray.from_arrays(measures.values(), list(measures)), row_starts
    )
