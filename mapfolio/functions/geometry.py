"""Planar geometry on nested arrays, in built-in expressions only.

A point is ``struct<x, y>`` in metres, a line or ring an array of points, a polygon an array of
rings (shell first) and a multipolygon an array of polygons. A *shape* holds what a cut or a
supplier may give: ``struct<polygons, lines, points>``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from mapfolio.functions.boxes import Box
from mapfolio.functions.reuse import column_or_name

# Lambert-93, the planar system in metres that layers use unless a job is told otherwise.
DEFAULT_SRID = 2154

POINT_TYPE = StructType().add("x", DoubleType()).add("y", DoubleType())
LINE_TYPE = ArrayType(POINT_TYPE)
MULTIPOLYGON_TYPE = ArrayType(ArrayType(LINE_TYPE))
SHAPE_TYPE = (
    StructType()
    .add("polygons", MULTIPOLYGON_TYPE)
    .add("lines", ArrayType(LINE_TYPE))
    .add("points", LINE_TYPE)
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(
    items: Column, term: Callable[[Column], Column] = lambda item: item
) -> Column:
    """The sum of ``term`` over an array, as a double."""
    return F.aggregate(items, F.lit(0.0), lambda so_far, item: so_far + term(item))


def distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def point(x, y) -> Column:
    return F.struct(
        F.lit(x).cast("double").alias("x"), F.lit(y).cast("double").alias("y")
    )


def line(*points: Column) -> Column:
    return F.array(*points)


def polygon(shell: Column, *holes: Column) -> Column:
    return F.array(shell, *holes)


def make_multipolygon(*polygons: Column) -> Column:
    """A multipolygon of these polygons."""
    return F.array(*polygons)


def box_to_polygon(box: Box) -> Column:
    """A box as a polygon: south-west, north-west, north-east, south-east and back."""
    west, south, east, north = box
    corners = [
        (west, south),
        (west, north),
        (east, north),
        (east, south),
        (west, south),
    ]
    return polygon(line(*(point(x, y) for x, y in corners)))


def map_rings(geom: Column, change: Callable[[Column], Column]) -> Column:
    """A multipolygon with ``change`` applied to each ring."""
    return F.transform(
        geom, lambda rings: F.transform(rings, lambda ring: change(ring))
    )


def map_points(geom: Column, change: Callable[[Column], Column]) -> Column:
    """A multipolygon with ``change`` applied to each point."""
    return map_rings(
        geom, lambda ring: F.transform(ring, lambda corner: change(corner))
    )


def translate(geom: Column, dx, dy) -> Column:
    """A multipolygon moved ``dx`` metres east and ``dy`` north."""
    return map_points(geom, lambda corner: point(corner["x"] + dx, corner["y"] + dy))


@column_or_name
def vertices(geom: Column) -> Column:
    """All points of a multipolygon, closing points included; null if a polygon or ring is."""
    return F.flatten(F.flatten(geom))


@column_or_name
def ring_count(geom: Column) -> Column:
    return F.array_size(F.flatten(geom))


@column_or_name
def hole_count(geom: Column) -> Column:
    return ring_count(geom) - F.array_size(geom)


@column_or_name
def point_count(geom: Column) -> Column:
    """The entries of all rings. Null geometry, polygons and rings have none."""
    rings = F.array_compact(F.flatten(F.array_compact(geom)))
    return F.coalesce(total(rings, F.array_size), F.lit(0)).cast("long")


def _sum_over_edges(ring: Column, term: Callable[[Column, Column], Column]) -> Column:
    edges = F.array_size(ring) - 1
    return total(F.zip_with(F.slice(ring, 1, edges), F.slice(ring, 2, edges), term))


@column_or_name
def signed_ring_area(ring: Column) -> Column:
    """Positive if the ring runs counter-clockwise. Heights count from its first point."""
    base = 2 * ring[0]["y"]
    return (
        _sum_over_edges(ring, lambda a, b: (a["x"] - b["x"]) * (a["y"] + b["y"] - base))
        / 2
    )


def polygon_area(rings: Column) -> Column:
    """The area of the shell less that of the holes."""

    def share(ring: Column, index: Column) -> Column:
        return F.abs(signed_ring_area(ring)) * F.when(index == 0, 1).otherwise(-1)

    return total(F.transform(rings, share))


@column_or_name
def area(geom: Column) -> Column:
    """Square metres without the holes, whichever way the rings run."""
    return total(geom, polygon_area)


@column_or_name
def outline_length(geom: Column) -> Column:
    """The length of all rings, holes included."""

    def length(a: Column, b: Column) -> Column:
        return distance(a["x"] - b["x"], a["y"] - b["y"])

    return total(F.flatten(geom), lambda ring: _sum_over_edges(ring, length))


def orient_rings(geom: Column, clockwise_shells: bool = False) -> Column:
    """The same points with shells running one way and holes the other."""

    def orient(ring: Column, index: Column) -> Column:
        clockwise = (index == 0) == F.lit(clockwise_shells)
        return F.when((signed_ring_area(ring) < 0) == clockwise, ring).otherwise(
            F.reverse(ring)
        )

    return F.transform(geom, lambda rings: F.transform(rings, orient))


def without_repeats(ring: Column) -> Column:
    """A ring without the points that repeat the one before."""
    return F.filter(
        ring, lambda corner, index: ~corner.eqNullSafe(F.get(ring, index - 1))
    )


def as_shape(geom: Column) -> Column:
    """A multipolygon as a shape without lines or points."""
    return F.struct(geom, F.array(), F.array()).cast(SHAPE_TYPE)


def extract_polygons(shape: Column) -> Column:
    """The parts of a shape that have area, as a multipolygon."""
    return shape["polygons"]


def contact_points(shape: Column) -> Column:
    """The points of a shape's lines, and its lone points."""
    return F.concat(F.flatten(shape["lines"]), shape["points"])


def is_collection(shape: Column) -> Column:
    """Whether a shape mixes polygons, lines and points."""
    return sum(F.sign(F.array_size(shape[field])) for field in SHAPE_TYPE.names) > 1


def geometry_type(shape: Column) -> Column:
    """The Simple Features name of a shape's type; null if it is empty."""
    name = F.when(is_collection(shape), "GeometryCollection")
    for field, single in zip(SHAPE_TYPE.names, ("Polygon", "LineString", "Point")):
        members = F.array_size(shape[field])
        name = name.when(members == 1, single).when(members > 1, f"Multi{single}")
    return name
