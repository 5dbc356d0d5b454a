"""Spatial joins implemented as equi-joins on tiles, with exact edge predicates in generated code.

Each point or frame is assigned to one tile. Rings are split into short runs of consecutive edges,
and each run is replicated only to tiles in its y range. This avoids copying or testing a large
outline in full.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import Box
from mapfolio.functions.edges import Edge, clamp, ring_edges
from mapfolio.functions.reuse import built_once
from mapfolio.layout import Layout
from mapfolio.operators.perimeters import with_fields
from mapfolio.operators.skew import fan_out_join

TILE_KEY = ("tile_x", "tile_y")
RING_KEY = ("polygon_no", "ring_no")
EDGES_PER_RUN = 64
# Points or frames per task for one tile. Larger tiles are salted across several tasks.
PROBES_PER_SALT = 2_000
# Search padding in metres, so rounding errors cannot drop a candidate at a tile boundary.
SEARCH_TOLERANCE_M = 0.001

_COORDINATE_COLUMNS = ("xs", "ys")


class Tiling(NamedTuple):
    """A uniform tile grid over the plane, indexed by ``tile_x`` and ``tile_y``."""

    width: Column | float
    height: Column | float

    @classmethod
    def of_frames(cls, layout: Layout, frames_per_side: int = 1) -> "Tiling":
        return cls(
            frames_per_side * layout.frame_width, frames_per_side * layout.frame_height
        )

    @property
    def box(self) -> Box:
        """The bounding box of the row's tile."""
        x, y = map(F.col, TILE_KEY)
        return Box(
            x * self.width, y * self.height, (x + 1) * self.width, (y + 1) * self.height
        )

    def column(self, x: Column) -> Column:
        return F.floor(x / self.width)

    def row(self, y: Column) -> Column:
        return F.floor(y / self.height)

    def at(self, df: DataFrame, x: Column, y: Column) -> DataFrame:
        """Add the key of the tile containing the point ``(x, y)``."""
        return df.withColumns({"tile_x": self.column(x), "tile_y": self.row(y)})

    def rows_over(self, df: DataFrame, box: Box) -> DataFrame:
        tile_rows = F.sequence(self.row(box.ymin), self.row(box.ymax))
        return df.withColumn("tile_y", F.explode(tile_rows))

    def columns_over(self, df: DataFrame, box: Box) -> DataFrame:
        tile_columns = F.sequence(self.column(box.xmin), self.column(box.xmax))
        return df.withColumn("tile_x", F.explode(tile_columns))

    def over(self, df: DataFrame, box: Box) -> DataFrame:
        """Replicate each row for every tile that its box intersects."""
        return self.columns_over(self.rows_over(df, box), box)

    def along(self, df: DataFrame, edge: Edge) -> DataFrame:
        """Replicate each row for every tile that its edge intersects."""
        box = edge.box
        tile_box = self.box.grown(0, SEARCH_TOLERANCE_M)
        ymin, ymax = (clamp(y, box.ymin, box.ymax) for y in tile_box.span("y"))
        end_xs = F.coalesce(edge.x_at(ymin), edge.x0), F.coalesce(
            edge.x_at(ymax), edge.x1
        )
        clipped_box = Box(F.least(*end_xs), ymin, F.greatest(*end_xs), ymax).grown(
            SEARCH_TOLERANCE_M, 0
        )
        return self.columns_over(self.rows_over(df, box), clipped_box)


def explode_rings(outlines: DataFrame) -> DataFrame:
    """Explode ``geom`` to one row per ring: ``polygon_no``, ``ring_no`` (0 = shell), ``ring``."""
    other_cols = outlines.drop("geom").columns
    polygons = outlines.select(
        *other_cols, F.posexplode("geom").alias("polygon_no", "rings")
    )
    return polygons.select(
        *other_cols, "polygon_no", F.posexplode("rings").alias("ring_no", "ring")
    )


def with_ring_orientation(rings: DataFrame) -> DataFrame:
    """Add ``sense``: 1 if the polygon interior is to the left of the ring, -1 if to the right."""
    interior_on_left = (G.signed_ring_area("ring") > 0) == (F.col("ring_no") == 0)
    return rings.withColumn("sense", F.when(interior_on_left, 1).otherwise(-1))


def undirected_edges(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` to one row per edge, normalized so that identical edges compare equal.

    Edges point northward, or east if horizontal. Reversing an edge also negates its ``sense``.
    Zero-length edges are dropped.
    """
    other_cols = rings.drop("ring", "sense").columns
    edge = Edge.named()
    orientation = F.col("sense")
    edges = rings.select(*other_cols, orientation, F.inline(ring_edges("ring"))).filter(
        edge.has_length
    )
    is_normalized = edge.rises
    edge_orientation = (
        F.when(is_normalized, orientation).otherwise(-orientation).alias("sense")
    )
    return edges.select(
        *other_cols, edge_orientation, *edge.turned_unless(is_normalized).aliased()
    )


def explode_edges(outlines: DataFrame) -> DataFrame:
    """Explode ``geom`` to one row per undirected edge of each ring."""
    return undirected_edges(
        with_ring_orientation(explode_rings(outlines)).drop(*RING_KEY)
    )


def explode_ring_runs(outlines: DataFrame) -> DataFrame:
    """Explode each ring to one row per run of up to ``EDGES_PER_RUN`` consecutive edges.

    Coordinates are stored in the ``xs`` and ``ys`` arrays. The bounding box columns of the run and
    its ring are prefixed with ``run_`` and ``ring_``.
    """
    coords, ring_box, run_starts, run_coords, run_box = _run_steps()
    rings = with_fields(with_fields(explode_rings(outlines), coords), ring_box)
    runs = with_fields(with_fields(rings.select("*", run_starts), run_coords), run_box)
    return runs.drop("ring", "_xs", "_ys", "_first")


@built_once
def _run_steps() -> tuple[Column, ...]:
    run_starts = F.sequence(F.lit(1), F.array_size("_xs") - 1, F.lit(EDGES_PER_RUN))
    run_coords = (
        F.slice(f"_{name}", F.col("_first"), EDGES_PER_RUN + 1).alias(name)
        for name in _COORDINATE_COLUMNS
    )
    return (
        F.struct(F.col("ring.x").alias("_xs"), F.col("ring.y").alias("_ys")),
        F.struct(*Box.around_coordinates("_xs", "_ys").aliased("ring_")),
        F.explode(run_starts).alias("_first"),
        F.struct(*run_coords),
        F.struct(*Box.around_coordinates(*_COORDINATE_COLUMNS).aliased("run_")),
    )


def _explode_run_edges(runs: DataFrame) -> DataFrame:
    end_indices = F.explode(F.sequence(F.lit(1), F.array_size("xs") - 1)).alias("_end")
    xs = F.col("xs")
    ys = F.col("ys")
    start = F.col("_end") - 1
    end = F.col("_end")
    edge = Edge(xs[start], ys[start], xs[end], ys[end])
    return runs.select("*", end_indices).select("*", *edge.aliased())


def _run_search_box() -> Box:
    """Return the box where a run affects containment: the run's y range by the ring's x range."""
    run_box = Box.named("run_")
    ring_box = Box.named("ring_")
    return run_box._replace(xmin=ring_box.xmin, xmax=ring_box.xmax)


def points_in_outlines(
    points: DataFrame, outlines: DataFrame, tiling: Tiling, may_overlap: bool = False
) -> DataFrame:
    """Join each distinct row of ``points`` (``x``, ``y``) to every outline that contains it.

    Boundary points count as inside. The result has the columns of both inputs except ``geom``.
    Overlapping outlines can skew a tile just as points can; set ``may_overlap`` to salt them too.
    """
    x = F.col("x")
    y = F.col("y")
    search_box = _run_search_box()
    edge = Edge.named()
    runs = tiling.over(explode_ring_runs(outlines), search_box)
    runs_per_salt = PROBES_PER_SALT if may_overlap else None
    candidates = fan_out_join(
        tiling.at(points, x, y), runs, TILE_KEY, PROBES_PER_SALT, runs_per_salt
    )
    on_boundary = F.bool_or(edge.holds(x, y))
    crossings = F.count_if(edge.passes_east_of(x, y))
    return (
        _explode_run_edges(candidates.filter(search_box.contains(x, y)))
        .filter(y.between(*edge.box.span("y")))
        .groupBy(*TILE_KEY, *points.columns, *outlines.drop("geom").columns)
        .agg((on_boundary | (crossings % 2 == 1)).alias("_inside"))
        .filter("_inside")
        .drop("_inside", *TILE_KEY)
    )


def areas_in_frames(
    frames: DataFrame, outlines: DataFrame, layout: Layout, same: Sequence[str] = ()
) -> DataFrame:
    """Compute the intersection area ``inside_m2`` of each outline with each nearby frame.

    ``frames`` holds the layout's frame bounds in ``frame_xmin`` etc. ``same`` lists additional join
    keys. The result keeps the non-geometry columns of both inputs; disjoint pairs may be omitted.
    """
    tiling = Tiling.of_frames(layout, 3)
    frame = Box.named("frame_")
    dx = layout.frame_width / 2 + SEARCH_TOLERANCE_M
    dy = layout.frame_height / 2 + SEARCH_TOLERANCE_M
    runs = tiling.over(explode_ring_runs(outlines), _run_search_box().grown(dx, dy))
    tiled_frames = tiling.at(frames, frame.centre_x, frame.centre_y)
    candidates = fan_out_join(tiled_frames, runs, [*same, *TILE_KEY], PROBES_PER_SALT)
    keys = [
        *frames.drop(*frame.columns("frame_")).columns,
        *outlines.drop("geom", *same).columns,
    ]
    return sum_intersection_areas(candidates, frame, [*TILE_KEY, *keys]).drop(*TILE_KEY)


def sum_intersection_areas(
    pairs: DataFrame, box: Box, keys: Sequence[str]
) -> DataFrame:
    """Compute ``inside_m2`` per key from rows pairing a box with each ring run in its y range.

    By Green's theorem, each edge contributes the signed area of the part of the box west of it.
    Including the join keys in ``keys`` reuses the join's partitioning and avoids another shuffle.
    """
    edge = Edge.named()
    overlap = _run_search_box().shared(box)
    y_start, y_end = (clamp(y, box.ymin, box.ymax) for y in (edge.y0, edge.y1))
    offsets = [edge.x_at(y) - box.xmin for y in (y_start, y_end)]
    edges = _explode_run_edges(pairs.filter((overlap.width > 0) & (overlap.height > 0)))
    clipped_edges = edges.filter(
        (edge.box.xmax > box.xmin) & (y_start != y_end)
    ).select(
        *keys,
        *RING_KEY,
        (y_end - y_start).alias("rise"),
        F.least(*offsets).alias("near"),
        F.greatest(*offsets).alias("far"),
        box.width.alias("width"),
    )
    min_offset = F.col("near")
    max_offset = F.col("far")
    width = F.col("width")
    x_entry = clamp(min_offset, 0.0, width)
    x_exit = clamp(max_offset, 0.0, width)
    width_integral = (x_exit - x_entry) * (x_exit + x_entry) / 2 + (
        max_offset - x_exit
    ) * width
    mean_width = F.when(x_entry == x_exit, x_entry).otherwise(
        width_integral / (max_offset - min_offset)
    )
    ring_areas = clipped_edges.groupBy(*keys, *RING_KEY).agg(
        F.abs(F.sum(F.col("rise") * mean_width)).alias("m2")
    )
    signed_area = F.when(F.col("ring_no") == 0, F.col("m2")).otherwise(-F.col("m2"))
    return ring_areas.groupBy(*keys).agg(F.sum(signed_area).alias("inside_m2"))
