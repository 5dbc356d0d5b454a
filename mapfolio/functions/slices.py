"""Slice geometries by clipping them to the bands between parallel cut lines.

A slice is ``struct<shape, parts>``. ``shape`` holds the clipped polygons, plus the lines and points
where the geometry only touches the band. ``parts`` holds the bounding box and area of each polygon,
so most jobs do not need to rescan the vertices.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from mapfolio.functions import geometry as G
from mapfolio.functions.bands import Bands, is_oversize
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.reuse import column_or_name
from mapfolio.kernels.arrays import Outlines, split_by_cost, list_offsets, nested
from mapfolio.kernels.slicing import ON_LINE_TOLERANCE_M, slice_multipolygons
from mapfolio.layout import GroundDimensions

PART_TYPE = StructType(
    [StructField(name, DoubleType()) for name in (*BOX_COLUMNS, "area_m2")]
)
SLICE_TYPE = StructType().add("shape", G.SHAPE_TYPE).add("parts", ArrayType(PART_TYPE))

POINTS_PER_BLOCK = 50_000


def slice_geometry(
    geom: Column, lines: Column, axis: str, condition: Column, outlines: bool = True
) -> Column:
    """Return one slice per pair of consecutive ``lines``, which must ascend along ``axis``.

    Only geometries matching ``condition`` are sent to Python; other rows get an empty array. With
    ``outlines=False``, bounding boxes and areas are computed but the polygons are not returned.
    """

    @F.arrow_udf(ArrayType(SLICE_TYPE))
    def slice_between(geoms: pa.Array, cut_lines: pa.Array) -> pa.Array:
        return _slice_in_blocks(geoms, cut_lines, axis, outlines)

    return slice_between(F.when(condition, geom), F.when(condition, lines))


def slice_geometries(
    geoms: Column, lines: Column, axis: str, outlines: bool = True
) -> Column:
    """Like :func:`slice_geometry`, for an array of geometries with one array in ``lines`` each.

    A geometry whose cut lines are null is not sent to Python and gets an empty array.
    """

    @F.arrow_udf(ArrayType(ArrayType(SLICE_TYPE)))
    def slice_each(batch: pa.Array, cut_lines: pa.Array) -> pa.Array:
        return nested(
            _slice_in_blocks(batch.flatten(), cut_lines.flatten(), axis, outlines),
            list_offsets(batch),
        )

    masked_geoms = F.zip_with(
        geoms, lines, lambda geom, geom_lines: F.when(F.isnotnull(geom_lines), geom)
    )
    return slice_each(masked_geoms, lines)


def _slice_in_blocks(
    geoms: pa.Array, cut_lines: pa.Array, axis: str, outlines: bool
) -> pa.Array:
    costs = np.diff(
        Outlines.from_arrow(geoms).row_point_starts() + list_offsets(cut_lines)
    )
    return pa.concat_arrays(
        slice_multipolygons(geoms[rows], cut_lines[rows], axis, outlines)
        for rows in split_by_cost(costs, POINTS_PER_BLOCK)
    )


@column_or_name
def uncut(geom: Column) -> Column:
    """Wrap an entire multipolygon as a single slice."""

    def build_part(rings: Column) -> Column:
        box = Box.around_points(rings[0])
        return F.struct(*box.aliased(), G.polygon_area(rings).alias("area_m2"))

    return F.struct(
        G.as_shape(geom).alias("shape"), F.transform(geom, build_part).alias("parts")
    )


def uncut_from_box(geom: Column, box: Box) -> Column:
    """Like :func:`uncut`, but skip the vertex scan by using ``box`` as the only part, with null area."""
    part = F.struct(*box.aliased(), F.lit(None).cast("double").alias("area_m2"))
    return F.struct(G.as_shape(geom).alias("shape"), F.array(part).alias("parts"))


def slice_box(shape: Column, parts: Column) -> Box:
    """Return a slice's bounding box, including its lines and points, with null bounds if it is empty."""
    return Box.around_boxes(parts).joined(Box.around_points(G.contact_points(shape)))


def sheet_count(geom: Column, box: Box, layout: GroundDimensions) -> Column:
    """Return the number of sheets a geometry splits into, or 0 if its bounding box is null.

    Only horizontal slicing is needed: a polygon is connected, so it has area in exactly the grid
    columns that its bounding box overlaps.
    """

    def count_columns_with_area(parts: Column, strip_box: Column) -> Column:
        columns = Bands.columns(Box.of(strip_box), layout)

        def has_area(column: Column) -> Column:
            west = columns.edge(column - 1) + ON_LINE_TOLERANCE_M
            east = columns.edge(column) - ON_LINE_TOLERANCE_M
            return F.exists(
                parts, lambda part: (part["xmin"] < east) & (part["xmax"] > west)
            )

        return F.array_size(F.filter(columns.numbers(), has_area))

    def count_strip_sheets(strip: Column) -> Column:
        strip_box = F.struct(*slice_box(strip["shape"], strip["parts"]).aliased())
        return G.let(
            strip_box, lambda bounds: count_columns_with_area(strip["parts"], bounds)
        )

    oversize = is_oversize(box, layout)
    strips = slice_geometry(
        geom, Bands.rows(box, layout).lines(), "y", oversize, outlines=False
    )
    count = (
        F.when(oversize, G.total(strips, count_strip_sheets))
        .when(~oversize, 1)
        .otherwise(0)
    )
    return count.cast("long")
