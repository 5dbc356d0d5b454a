"""Cut line positions, defined by equal-width bands centred on a bounding box."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapfolio.functions.boxes import Box
from mapfolio.layout import GroundDimensions


def is_wide(box: Box, layout: GroundDimensions) -> Column:
    """Return whether a box is too wide for one sheet."""
    return box.width > layout.ground_width


def is_oversize(box: Box, layout: GroundDimensions) -> Column:
    """Return whether a box is too large for one sheet. An exact fit is not oversize."""
    return is_wide(box, layout) | (box.height > layout.ground_height)


def band_count(extent: Column, step) -> Column:
    """Return the number of bands needed to cover an extent.

    An extent of exactly k steps gets k + 1 bands, so the outer cut lines never touch the geometry.
    """
    return (F.floor(extent / step) + 1).cast("int")


def needed_scale(box: Box, layout: GroundDimensions) -> Column:
    """Return the scale at which a box exactly fits the layout's map window, excluding the overlap."""
    return F.greatest(
        box.width * 1000 / (layout.width_mm - layout.overlap_mm),
        box.height * 1000 / (layout.height_mm - layout.overlap_mm),
    )


class Bands(NamedTuple):
    """``size`` contiguous bands of ``step`` metres along ``axis``, numbered from 1."""

    axis: str
    centre: Column
    step: Column | float
    size: Column

    @classmethod
    def rows(cls, box: Box, layout: GroundDimensions) -> "Bands":
        """Return a perimeter's grid rows, south to north, or a single row if it fits one sheet."""
        num_rows = F.when(
            is_oversize(box, layout), band_count(box.height, layout.ground_height)
        )
        return cls("y", box.centre_y, layout.ground_height, num_rows.otherwise(1))

    @classmethod
    def columns(cls, box: Box, layout: GroundDimensions) -> "Bands":
        """Return a strip's grid columns, west to east, or a single column if it fits the sheet width."""
        num_columns = F.when(
            is_wide(box, layout), band_count(box.width, layout.ground_width)
        )
        return cls("x", box.centre_x, layout.ground_width, num_columns.otherwise(1))

    def edge(self, band: Column) -> Column:
        """Return a band's upper bound, which exactly equals the next band's lower bound."""
        return self.centre + (band - self.size / 2) * self.step

    def numbers(self) -> Column:
        return F.sequence(F.lit(1), self.size)

    def lines(self, first: Column | None = None, last: Column | None = None) -> Column:
        """Return the cut lines bounding bands ``first`` to ``last`` (all bands by default)."""
        start = F.lit(0) if first is None else first - 1
        bands = F.sequence(start, self.size if last is None else last)
        return F.transform(bands, lambda band: self.edge(band))

    def reach(self, box: Box) -> tuple[Column, Column]:
        """Return the first and last band a box may intersect, widened by a small tolerance."""

        def find_band(position: Column, tolerance: float) -> Column:
            band = (
                F.floor(
                    (position - self.centre) / self.step + self.size / 2 + tolerance
                )
                + 1
            )
            return F.least(F.greatest(band, F.lit(1)), self.size).cast("int")

        low, high = box.span(self.axis)
        return find_band(low, -1e-6), find_band(high, 1e-6)
