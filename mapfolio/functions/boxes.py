"""Axis-aligned bounding boxes whose bounds are column expressions."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapfolio.functions.reuse import built_once

BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


class Box(NamedTuple):
    """A bounding box in metres. All spatial predicates include the boundary."""

    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    @built_once
    def named(cls, prefix: str = "") -> "Box":
        """Create a box from the columns ``<prefix>xmin`` to ``<prefix>ymax``."""
        return cls(*(F.col(prefix + name) for name in BOX_COLUMNS))

    @classmethod
    def of(cls, struct: Column) -> "Box":
        return cls(*(struct[name] for name in BOX_COLUMNS))

    @classmethod
    def centred(cls, x: Column, y: Column, width, height) -> "Box":
        return cls(x, y, x, y).grown(width / 2, height / 2)

    @classmethod
    def around_coordinates(cls, xs: Column | str, ys: Column | str) -> "Box":
        return cls(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))

    @classmethod
    def around_points(cls, points: Column) -> "Box":
        """Return the bounding box of an array of points, with null bounds if it is empty."""
        return cls.around_coordinates(points["x"], points["y"])

    @classmethod
    def around_boxes(cls, boxes: Column) -> "Box":
        """Return the bounding box of an array of box structs, with null bounds if it is empty."""
        xmins, ymins, xmaxs, ymaxs = cls.of(boxes)
        return cls(
            F.array_min(xmins),
            F.array_min(ymins),
            F.array_max(xmaxs),
            F.array_max(ymaxs),
        )

    @property
    def width(self) -> Column:
        return self.xmax - self.xmin

    @property
    def height(self) -> Column:
        return self.ymax - self.ymin

    @property
    def area(self) -> Column:
        return self.width * self.height

    @property
    def centre_x(self) -> Column:
        return (self.xmin + self.xmax) / 2

    @property
    def centre_y(self) -> Column:
        return (self.ymin + self.ymax) / 2

    @property
    def is_finite(self) -> Column:
        xmin, ymin, xmax, ymax = map(is_finite, self)
        return xmin & ymin & xmax & ymax

    @property
    def curve_position(self) -> Column:
        """The Z-order index of the centre, a sort key that preserves spatial locality."""

        def spread_bits(metres: Column) -> Column:
            return F.conv(F.bin(F.pmod(F.floor(metres), F.lit(1 << 30))), 4, 10).cast(
                "long"
            )

        return spread_bits(self.centre_x) + 2 * spread_bits(self.centre_y)

    def span(self, axis: str) -> tuple[Column, Column]:
        """Return the lower and upper bounds along axis ``"x"`` or ``"y"``."""
        return (self.xmin, self.xmax) if axis == "x" else (self.ymin, self.ymax)

    def grown(self, dx, dy) -> "Box":
        return Box(self.xmin - dx, self.ymin - dy, self.xmax + dx, self.ymax + dy)

    def joined(self, other: "Box") -> "Box":
        """Return the bounding box of both boxes, ignoring null bounds."""
        lower_bounds = map(F.least, self[:2], other[:2])
        return Box(*lower_bounds, *map(F.greatest, self[2:], other[2:]))

    def shared(self, other: "Box") -> "Box":
        """Return the intersection. Its width or height is negative if the boxes are disjoint."""
        lower_bounds = map(F.greatest, self[:2], other[:2])
        return Box(*lower_bounds, *map(F.least, self[2:], other[2:]))

    def meets(self, other: "Box") -> Column:
        overlaps_x = (self.xmin <= other.xmax) & (self.xmax >= other.xmin)
        return overlaps_x & (self.ymin <= other.ymax) & (self.ymax >= other.ymin)

    def contains(self, x: Column, y: Column) -> Column:
        return x.between(self.xmin, self.xmax) & y.between(self.ymin, self.ymax)

    def covers(self, other: "Box") -> Column:
        return self.contains(other.xmin, other.ymin) & self.contains(
            other.xmax, other.ymax
        )

    def over_group(self) -> "Box":
        """Return aggregate expressions for the bounding box of all rows in a group."""
        return Box(
            F.min(self.xmin), F.min(self.ymin), F.max(self.xmax), F.max(self.ymax)
        )

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """Return the bounds keyed by column name, for ``withColumns``."""
        return {prefix + name: bound for name, bound in zip(BOX_COLUMNS, self)}

    def aliased(self, prefix: str = "") -> list[Column]:
        """Return the bounds as aliased columns, for ``select``, ``agg`` and ``struct``."""
        return [bound.alias(name) for name, bound in self.columns(prefix).items()]
