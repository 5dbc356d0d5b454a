"""Clip a batch of valid multipolygons to many rectangles, preparing each geometry only once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from mapfolio.kernels.arrays import (
    Outlines,
    split_by_cost,
    nested,
    offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from mapfolio.kernels.rings import directed_edges
from mapfolio.kernels.slicing import (
    ON_LINE_TOLERANCE_M,
    slice_edges,
    slice_multipolygons,
)

# Edges are grouped into runs of this size; runs entirely above or below a rectangle are pruned.
EDGES_PER_RUN = 32
RUNS_PER_BLOCK = 4_000


def clip_geometries(
    geoms: pa.Array, geom_indices: np.ndarray, boxes: np.ndarray
) -> Iterator[tuple[slice, pa.Array, pa.Array]]:
    """Yield slices of ``boxes`` with the geometry clipped to each box's strip and to its cell.

    A box is (west, south, east, north), and ``geom_indices`` maps it to its geometry. Cells are
    clipped from the strip's polygons only, so they exclude the strip's lines and points.
    """
    edges = directed_edges(Outlines.from_arrow(geoms))
    run_starts = np.flatnonzero(
        run_start_mask(edges.owner, np.arange(len(edges.owner)) // EDGES_PER_RUN)
    )
    run_sizes = np.diff(run_starts, append=len(edges.owner))
    y_coords = (edges.start.imag, edges.end.imag)
    run_ymin = (
        np.minimum.reduceat(np.minimum(*y_coords), run_starts) - ON_LINE_TOLERANCE_M
    )
    run_ymax = (
        np.maximum.reduceat(np.maximum(*y_coords), run_starts) + ON_LINE_TOLERANCE_M
    )
    first_runs = np.searchsorted(edges.owner[run_starts], geom_indices)
    run_counts = (
        np.searchsorted(edges.owner[run_starts], geom_indices, "right") - first_runs
    )

    for block in split_by_cost(np.maximum(run_counts, 1), RUNS_PER_BLOCK):
        west, south, east, north = boxes[block].T
        run_ids = concat_ranges(first_runs[block], run_counts[block])
        box_ids = segment_ids(offsets(run_counts[block]))
        overlaps = (run_ymax[run_ids] >= south[box_ids]) & (
            run_ymin[run_ids] <= north[box_ids]
        )
        run_ids = run_ids[overlaps]
        box_ids = box_ids[overlaps]
        box_edges = edges.take(
            concat_ranges(run_starts[run_ids], run_sizes[run_ids])
        )._replace(owner=np.repeat(box_ids, run_sizes[run_ids]))
        strips = (
            slice_edges(box_edges, _to_interval_array(south, north))
            .flatten()
            .field("shape")
        )
        cells = slice_multipolygons(
            strips.field("polygons"), _to_interval_array(west, east), "x", True
        )
        yield block, strips, cells.flatten().field("shape")


def _to_interval_array(low: np.ndarray, high: np.ndarray) -> pa.Array:
    return nested(
        pa.array(np.column_stack([low, high]).ravel()), 2 * np.arange(len(low) + 1)
    )
