"""Edges as column expressions, for spatial joins against points, boxes and other edges."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import Box
from mapfolio.functions.reuse import built_once, column_or_name

EDGE_COLUMNS = ("x0", "y0", "x1", "y1")


@column_or_name
def ring_edges(ring: Column) -> Column:
    """Convert a ring to an array of edge structs."""
    num_edges = F.array_size(ring) - 1
    coords = (
        F.slice(ring[name[0]], int(name[1]) + 1, num_edges).alias(name)
        for name in EDGE_COLUMNS
    )
    return F.arrays_zip(*coords)


def clamp(value: Column, low, high) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


class Edge(NamedTuple):
    """A directed line segment from ``(x0, y0)`` to ``(x1, y1)``."""

    x0: Column
    y0: Column
    x1: Column
    y1: Column

    @classmethod
    @built_once
    def named(cls, prefix: str = "") -> "Edge":
        return cls(*(F.col(prefix + name) for name in EDGE_COLUMNS))

    @classmethod
    def of(cls, struct: Column) -> "Edge":
        return cls(*(struct[name] for name in EDGE_COLUMNS))

    @property
    def box(self) -> Box:
        return Box(self.x0, self.y0, self.x0, self.y0).joined(Box(*self[2:], *self[2:]))

    @property
    def length(self) -> Column:
        return G.distance(self.x1 - self.x0, self.y1 - self.y0)

    @property
    def has_length(self) -> Column:
        return (self.x0 != self.x1) | (self.y0 != self.y1)

    @property
    def rises(self) -> Column:
        """Whether y increases along the edge, or x increases if the edge is horizontal."""
        return (self.y0 < self.y1) | ((self.y0 == self.y1) & (self.x0 < self.x1))

    def turned_unless(self, keep_direction: Column) -> "Edge":
        reversed_coords = (*self[2:], *self[:2])
        return Edge(
            *(
                F.when(keep_direction, coord).otherwise(other)
                for coord, other in zip(self, reversed_coords)
            )
        )

    def side(self, x: Column, y: Column) -> Column:
        """Return the cross product: positive for a point left of the edge, 0 if collinear, else negative."""
        return (self.x1 - self.x0) * (y - self.y0) - (self.y1 - self.y0) * (x - self.x0)

    def holds(self, x: Column, y: Column) -> Column:
        return (self.side(x, y) == 0) & self.box.contains(x, y)

    def passes_east_of(self, x: Column, y: Column) -> Column:
        """Return whether the edge crosses a ray cast east from just above the point."""
        ends_above = self.y1 > y
        side = F.when(ends_above, self.side(x, y)).otherwise(-self.side(x, y))
        return ((self.y0 > y) != ends_above) & (side > 0)

    def x_at(self, y: Column) -> Column:
        return self.x0 + F.try_divide(
            (y - self.y0) * (self.x1 - self.x0), self.y1 - self.y0
        )

    def aliased(self, prefix: str = "") -> list[Column]:
        return [coord.alias(prefix + name) for name, coord in zip(EDGE_COLUMNS, self)]


def contains_point(geom: Column, x: Column, y: Column) -> Column:
    """Return whether a point lies inside a multipolygon or on its boundary."""
    edges = F.flatten(F.transform(F.flatten(geom), ring_edges))

    def is_inside(candidate_edges: Column) -> Column:
        crossings = F.filter(
            candidate_edges, lambda edge: Edge.of(edge).passes_east_of(x, y)
        )
        on_boundary = F.exists(candidate_edges, lambda edge: Edge.of(edge).holds(x, y))
        return on_boundary | (F.array_size(crossings) % 2 == 1)

    return G.let(
        F.filter(edges, lambda edge: y.between(*Edge.of(edge).box.span("y"))), is_inside
    )
