"""Page layouts and the ground extent that a map window covers."""

import math
from dataclasses import astuple, dataclass, field, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

LAYOUT_COLUMNS = ("width_mm", "height_mm", "overlap_mm", "map_scale")


class GroundDimensions:
    """Mixin that converts paper millimetres to ground metres, for both scalars and columns."""

    @property
    def ground_width(self):
        """Ground width of one sheet in metres, excluding the overlap."""
        return (self.width_mm - self.overlap_mm) * self.map_scale / 1000

    @property
    def ground_height(self):
        """Ground height of one sheet in metres, excluding the overlap."""
        return (self.height_mm - self.overlap_mm) * self.map_scale / 1000

    @property
    def frame_width(self):
        """Ground width shown on one page in metres, including the overlap."""
        return self.width_mm * self.map_scale / 1000

    @property
    def frame_height(self):
        """Ground height shown on one page in metres, including the overlap."""
        return self.height_mm * self.map_scale / 1000

    @property
    def frame_area(self):
        return self.frame_width * self.frame_height

    @property
    def metres_per_mm(self):
        return self.map_scale / 1000


@dataclass(frozen=True)
class Layout(GroundDimensions):
    """Map window size on paper, minimum overlap between sheets, and scale (25000 is 1:25,000)."""

    width_mm: float
    height_mm: float
    overlap_mm: float
    map_scale: float

    def __post_init__(self):
        if not all(
            value is not None and math.isfinite(value) for value in astuple(self)
        ):
            raise ValueError(f"a layout needs four finite numbers: {self}")
        if self.map_scale <= 0:
            raise ValueError(f"the scale must be positive: {self}")
        if not 0 <= self.overlap_mm < min(self.width_mm, self.height_mm):
            raise ValueError(
                f"the overlap must be at least 0 and less than the window: {self}"
            )

    def at_scale(self, map_scale: float) -> "Layout":
        return replace(self, map_scale=map_scale)

    def turned(self) -> "Layout":
        """Return a copy with width and height swapped."""
        return replace(self, width_mm=self.height_mm, height_mm=self.width_mm)


@dataclass(frozen=True, eq=False)
class RowLayout(GroundDimensions):
    """A per-row layout, read from ``LAYOUT_COLUMNS`` by default."""

    width_mm: Column | float = field(default_factory=partial(F.col, "width_mm"))
    height_mm: Column | float = field(default_factory=partial(F.col, "height_mm"))
    overlap_mm: Column | float = field(default_factory=partial(F.col, "overlap_mm"))
    map_scale: Column | float = field(default_factory=partial(F.col, "map_scale"))

    @property
    def is_valid(self) -> Column:
        """Whether the row's values pass :class:`Layout` validation; never null."""
        width, height, overlap, scale = (
            F.lit(getattr(self, name)) for name in LAYOUT_COLUMNS
        )
        is_finite = F.greatest(width, height, overlap, scale) < math.inf
        valid_overlap = (overlap >= 0) & (overlap < width) & (overlap < height)
        return F.coalesce(is_finite & (scale > 0) & valid_overlap, F.lit(False))


# Default layout: the map window of a landscape A4 sheet at 1:25,000.
A4_LANDSCAPE = Layout(
    width_mm=227.0, height_mm=173.125, overlap_mm=10.0, map_scale=25000.0
)
