"""Nested Arrow geometry as flat NumPy arrays. Points are stored as complex numbers, ``x + iy``."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(starts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def concat_ranges(range_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    output_offsets = offsets(sizes)
    return np.arange(output_offsets[-1]) + np.repeat(
        range_starts - output_offsets[:-1], sizes
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices costing about ``budget`` each, to keep temporary arrays small."""
    starts = np.flatnonzero(run_start_mask(offsets(costs)[:-1] // budget)).tolist() or [
        0
    ]
    return map(slice, starts, [*starts[1:], len(costs)])


def make_composite_keys(primary, secondary) -> np.ndarray:
    """Pack keys as complex numbers, which NumPy orders by ``primary``, then ``secondary``."""
    keys = np.empty(len(primary), dtype=np.complex128)
    keys.real, keys.imag = primary, secondary
    return keys


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.imag - a.imag * b.real


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.real + a.imag * b.imag


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return offsets into ``lists.flatten()``, treating null lists as empty."""
    return offsets(lists.value_lengths().fill_null(0).to_numpy())


def nested(values: pa.Array, *levels: np.ndarray) -> pa.Array:
    """Wrap ``values`` in one list level per offset array, innermost first."""
    for starts in levels:
        values = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)
    return values


def to_point_array(points: np.ndarray) -> pa.Array:
    """Convert points to structs. Adding 0.0 normalizes any -0.0 left by a 90-degree rotation."""
    return pa.StructArray.from_arrays(
        [points.real + 0.0, points.imag + 0.0], ["x", "y"]
    )


class Outlines(NamedTuple):
    """A batch of multipolygons, stored as a flat point array with ring, polygon and row offsets."""

    points: np.ndarray
    ring_starts: np.ndarray
    polygon_starts: np.ndarray
    row_starts: np.ndarray

    @classmethod
    def from_arrow(cls, geoms: pa.Array) -> "Outlines":
        polygons = geoms.flatten()
        rings = polygons.flatten()
        x, y = (
            values.to_numpy(zero_copy_only=False)
            for values in rings.flatten().flatten()
        )
        return cls(
            make_composite_keys(x, y),
            list_offsets(rings),
            list_offsets(polygons),
            list_offsets(geoms),
        )

    @classmethod
    def from_lists(cls, geoms: list[list[list[np.ndarray]]]) -> "Outlines":
        """Build a batch from nested rows, polygons and rings, each ring an (n, 2) array of x, y."""
        polygons = [polygon for geom in geoms for polygon in geom]
        rings = [ring for polygon in polygons for ring in polygon]
        points = make_composite_keys(*np.concatenate([np.empty((0, 2)), *rings]).T)
        return cls(
            points,
            *(offsets(list(map(len, level))) for level in (rings, polygons, geoms))
        )

    def to_arrow(self) -> pa.Array:
        points = to_point_array(self.points)
        return nested(points, self.ring_starts, self.polygon_starts, self.row_starts)

    def row_point_starts(self) -> np.ndarray:
        return self.ring_starts[self.polygon_starts[self.row_starts]]


def iter_row_blocks(geoms: pa.Array, points_per_block: int) -> Iterator[slice]:
    """Return row slices of about ``points_per_block`` points, regardless of Spark's batch size."""
    return split_by_cost(
        np.diff(Outlines.from_arrow(geoms).row_point_starts()), points_per_block
    )


def ring_areas(points: np.ndarray, ring_starts: np.ndarray) -> np.ndarray:
    """Return signed areas of closed rings, using each one's first point as origin for precision."""
    translated = points - np.repeat(points[ring_starts[:-1]], np.diff(ring_starts))
    # Give the last ring the same trailing zero term as the others so that rounding is consistent.
    return (
        np.add.reduceat(cross(translated, np.roll(translated, -1)), ring_starts[:-1])
        / 2
    )


def point_in_ring(start: np.ndarray, end: np.ndarray, point) -> np.ndarray:
    """Test whether a ray cast east from ``point`` crosses an odd number of edges (last axis)."""
    ends_above = end.imag > point.imag
    straddles = (start.imag > point.imag) != ends_above
    is_east = (cross(end - start, point - start) > 0) == ends_above
    return np.count_nonzero(straddles & is_east, axis=-1) % 2 == 1
