"""Cover a geometry with fewer pages than the centred grid by shifting the pages.

Within a band, greedily placing pages end to end from the first uncovered point is optimal. Both
horizontal and vertical bands are tried at several offsets. The centred rows are always among the
trials, so the result is never worse than the default grid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.bands import Bands
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.slices import slice_geometry
from mapfolio.layout import Layout
from mapfolio.operators.sheets import centred_frame
from mapfolio.operators.sizing import with_sheet_total
from mapfolio.operators.skew import first_per_key


def minimize_sheets(
    perimeters: DataFrame, layout: Layout, num_offsets: int = 6
) -> DataFrame:
    """Return one row per page, with the bounding box of its assigned area and its frame.

    ``sheets`` is the perimeter's page count and ``centred_sheets`` that of the default grid.
    """
    box, trial = Box.named(), F.col("trial")
    baseline = with_sheet_total(perimeters, layout, "centred_sheets")
    # Trial 0 is the centred rows, odd trials are shifted rows and even ones shifted columns.
    # A cover of one or two pages is already optimal.
    last_trial = F.when(F.col("centred_sheets") > 2, 2 * num_offsets + 2).otherwise(0)
    trials = baseline.withColumn("trial", F.explode(F.sequence(F.lit(0), last_trial)))
    offset = F.floor((trial - 1) / 2)
    is_vertical = (trial > 0) & (trial % 2 == 0)
    is_horizontal = ~is_vertical & (F.col("centred_sheets") > 1)

    row_lines = _offset_grid_lines(
        box.ymin, box.ymax, layout.ground_height, offset, num_offsets
    )
    row_lines = F.when(trial == 0, Bands.rows(box, layout).lines()).otherwise(row_lines)
    column_lines = _offset_grid_lines(
        box.xmin, box.xmax, layout.ground_width, offset, num_offsets
    )
    pages = (
        F.when(
            is_horizontal,
            _cover_bands(row_lines, "y", is_horizontal, layout.ground_width),
        )
        .when(
            is_vertical,
            _cover_bands(column_lines, "x", is_vertical, layout.ground_height),
        )
        .otherwise(F.array(F.struct(*BOX_COLUMNS)))
    )
    covers = trials.select(
        "perimeter_id", "centred_sheets", trial, pages.alias("pages")
    )
    covers = covers.withColumn("sheets", F.array_size("pages").cast("long"))
    best = first_per_key(covers, ["perimeter_id"], ["sheets", trial])
    page = Box.of(F.col("page"))
    return best.select("*", F.posexplode("pages").alias("place", "page")).select(
        "perimeter_id",
        (F.col("place") + 1).cast("long").alias("num"),
        "sheets",
        "centred_sheets",
        *page.aliased(),
        *centred_frame(page, layout).aliased("frame_"),
    )


def _offset_grid_lines(
    low: Column, high: Column, step: float, offset: Column, num_offsets: int
) -> Column:
    """Return grid lines starting ``offset / num_offsets`` steps below ``low``.

    For the last offset, the lines are aligned to end at ``high`` instead.
    """
    align_end = offset == num_offsets
    start = low - F.when(align_end, 0).otherwise(offset * step / num_offsets)
    count = F.ceil((high - start) / step)

    def line_at(index: Column) -> Column:
        return F.when(align_end, high - (count - index) * step).otherwise(
            start + index * step
        )

    return F.transform(F.sequence(F.lit(0), count), line_at)


def _cover_bands(lines: Column, axis: str, condition: Column, length: float) -> Column:
    """Return the boxes, at most ``length`` long, that cover ``geom`` in each band."""
    low, high = ("xmin", "xmax") if axis == "y" else ("ymin", "ymax")

    def add_starts(starts: Column, span: Column) -> Column:
        first = F.greatest(span[low], F.array_max(starts) + length)
        count = F.ceil((span[high] - first) / length)
        new_starts = F.transform(
            F.sequence(F.lit(0), count - 1), lambda i: first + i * length
        )
        return F.when(count > 0, F.concat(starts, new_starts)).otherwise(starts)

    def build_pages(parts: Column, band: Column) -> Column:
        def page_at(start: Column) -> Column:
            return band.withField(low, start).withField(
                high, F.least(start + length, band[high])
            )

        spans = F.sort_array(
            F.arrays_zip(parts[low].alias(low), parts[high].alias(high))
        )
        return F.transform(
            F.aggregate(spans, F.array().cast("array<double>"), add_starts), page_at
        )

    def cover_strip(strip: Column) -> Column:
        band = F.struct(*Box.around_boxes(strip["parts"]).aliased())
        return G.let(band, lambda band_box: build_pages(strip["parts"], band_box))

    return F.flatten(
        F.transform(
            slice_geometry(F.col("geom"), lines, axis, condition, outlines=False),
            cover_strip,
        )
    )
