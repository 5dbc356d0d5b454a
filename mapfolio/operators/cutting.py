"""Cut perimeters into rows and each row into columns, then number the pieces as sheets.

Rows are centred on the perimeter's bounding box and columns on each strip's own, so sheets are
staggered between rows. Both cuts work row by row without a shuffle, and other columns pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.bands import Bands, is_wide
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.reuse import built_once
from mapfolio.functions.slices import (
    SLICE_TYPE,
    slice_box,
    slice_geometry,
    slice_geometries,
    uncut,
    uncut_from_box,
)
from mapfolio.layout import A4_LANDSCAPE, GroundDimensions
from mapfolio.operators.balancing import in_even_ranges
from mapfolio.operators.numbering import number_sorted_rows, number_rows_per_key
from mapfolio.operators.perimeters import (
    select_perimeters,
    filter_valid_rows,
    with_fields,
)
from mapfolio.runtime import reliable_checkpoint, small_batches

SHEET_ORDER = ("band_row", "band_col")
SHEET_COLUMNS = (
    "perimeter_id",
    "num",
    *SHEET_ORDER,
    *BOX_COLUMNS,
    "area_m2",
    "polygons",
)
GRID_COLUMNS = ("gid", *SHEET_COLUMNS, "srid", "geom")

# Costs are measured in vertices: the approximate cost of a cell, and the minimum work per task.
CELL_WORK = 20
LEAST_TASK_WORK = 50_000
_MAX_WORK = 1e12


def cut_rows(
    perimeters: DataFrame,
    layout: GroundDimensions,
    around: str = "",
    outlines: bool = True,
    areas: bool = True,
) -> DataFrame:
    """Return one strip per perimeter and ``band_row``, with ``shape``, ``parts`` and bounding box.

    Empty strips are included. If a geometry is only one member of its perimeter, ``around`` is the
    prefix of the box columns to centre the rows on; strips are then produced for the rows it spans.
    If ``areas`` is false, single-row geometries skip area computation (see :func:`uncut_from_box`).
    """
    generator, fields = _build_slicer("band_row", layout, around, outlines, areas)
    strips = (
        perimeters.select("*", generator)
        .withColumns(fields)
        .drop("geom", "_step", "_slice")
    )
    return with_slice_box(strips)


def cut_columns(
    strips: DataFrame, layout: GroundDimensions, around: str = "", outlines: bool = True
) -> DataFrame:
    """Return one cell per non-empty strip and ``band_col``, with ``shape`` and ``parts``.

    The bounding box columns still describe the strip. See :func:`cut_rows` for ``around``.
    """
    generator, fields = _build_slicer("band_col", layout, around, outlines)
    non_empty = strips.filter(F.isnotnull("xmin"))
    return non_empty.select("*", generator).withColumns(fields).drop("_step", "_slice")


@built_once
def _build_slicer(
    index: str,
    layout: GroundDimensions,
    around: str,
    outlines: bool,
    areas: bool = True,
):
    """Build a cut's generator expression and output columns. Single-band geometries stay uncut."""
    if index == "band_row":
        bands = Bands.rows(Box.named(around), layout)
        geom = F.col("geom")
        unsliced = uncut("geom") if areas else uncut_from_box(geom, Box.named())
    else:
        bands = Bands.columns(Box.named(around), layout)
        geom = G.extract_polygons(F.col("shape"))
        unsliced = F.struct("shape", "parts")
    first, last = bands.reach(Box.named()) if around else (F.lit(1), bands.size)
    needs_cut = last > first
    sliced = slice_geometry(
        geom, bands.lines(first, last), bands.axis, needs_cut, outlines
    )
    generator = F.posexplode(
        F.when(needs_cut, sliced).otherwise(F.array(unsliced))
    ).alias("_step", "_slice")
    return generator, {
        index: first + F.col("_step"),
        **{f: F.col("_slice")[f] for f in SLICE_TYPE.names},
    }


def split_by_width(
    strips: DataFrame, layout: GroundDimensions
) -> tuple[DataFrame, DataFrame]:
    """Split strips into those that fit one sheet and those that are wider. Drop empty strips."""
    too_wide = is_wide(Box.named(), layout)
    return strips.filter(~too_wide), strips.filter(too_wide)


def with_slice_box(df: DataFrame) -> DataFrame:
    """Set the bounding box columns from ``shape`` and ``parts``, including boundary contacts."""
    return with_fields(df.drop(*BOX_COLUMNS), _slice_box_struct())


@built_once
def _slice_box_struct() -> Column:
    return F.struct(*slice_box(F.col("shape"), F.col("parts")).aliased())


def with_part_totals(df: DataFrame) -> DataFrame:
    """Add ``area_m2`` and the number of ``polygons`` from ``parts``."""
    return df.withColumns(
        {"area_m2": G.total(F.col("parts.area_m2")), "polygons": F.array_size("parts")}
    )


def extract_polygons(cells: DataFrame) -> DataFrame:
    """Extract each cell's polygons as ``geom``, with its bounding box, area and polygon count."""
    box = Box.around_boxes(F.col("parts"))
    geom = G.extract_polygons(F.col("shape"))
    pieces = with_part_totals(cells).withColumns({"geom": geom, **box.columns()})
    return pieces.drop("shape", "parts")


def drop_empty(pieces: DataFrame) -> DataFrame:
    """Remove cells that lie in a hole or between islands, or that the geometry only touches."""
    return pieces.filter(F.col("polygons") > 0)


def cut_sheets(
    perimeters: DataFrame, layout: GroundDimensions, outlines: bool = True
) -> DataFrame:
    """Apply both cuts and return one row per non-empty piece, numbered per geometry as ``num``.

    A geometry stays in one row through both cuts, so a piece's number is its position in the array
    of non-empty pieces. If ``outlines`` is false, ``geom`` is omitted.
    """
    strips, lines, generator, fields = _build_cut_steps(layout, outlines)
    exploded = with_fields(perimeters.select("*", strips).drop("geom"), lines).select(
        "*", generator
    )
    sheets = extract_polygons(
        exploded.withColumns(fields).drop("_strips", "_lines", "_place", "_piece")
    )
    return sheets if outlines else sheets.drop("geom")


@built_once
def _build_cut_steps(layout: GroundDimensions, outlines: bool):
    """Build expressions for strips, wide strips' cut lines, non-empty pieces and output columns."""
    rows = Bands.rows(Box.named(), layout)
    strips = F.col("_strips")
    row_slices = slice_geometry(F.col("geom"), rows.lines(), rows.axis, rows.size > 1)

    def get_column_lines(strip_box: Column) -> Column:
        columns = Bands.columns(Box.of(strip_box), layout)
        return F.when(columns.size > 1, columns.lines())

    def get_strip_box(strip: Column) -> Column:
        return F.struct(*slice_box(strip["shape"], strip["parts"]).aliased())

    def get_cells(strip: Column, sliced: Column) -> Column:
        return F.when(F.array_size(sliced) > 0, sliced).otherwise(F.array(strip))

    def get_pieces(cells: Column, row: Column) -> Column:
        def with_position(cell: Column, column: Column) -> Column:
            position = (
                (index + 1).alias(name)
                for index, name in zip((row, column), SHEET_ORDER)
            )
            return F.struct(
                *position, *(cell[name].alias(name) for name in SLICE_TYPE.names)
            )

        return F.filter(
            F.transform(cells, with_position),
            lambda cell: F.array_size(cell["parts"]) > 0,
        )

    column_slices = slice_geometries(
        G.extract_polygons(strips["shape"]), F.col("_lines"), "x", outlines
    )
    pieces = F.flatten(
        F.transform(F.zip_with(strips, column_slices, get_cells), get_pieces)
    )
    fields = {name: F.col("_piece")[name] for name in (*SHEET_ORDER, *SLICE_TYPE.names)}
    return (
        F.when(rows.size > 1, row_slices)
        .otherwise(F.array(uncut("geom")))
        .alias("_strips"),
        F.struct(
            F.transform(F.transform(strips, get_strip_box), get_column_lines).alias(
                "_lines"
            )
        ),
        F.posexplode(pieces).alias("_place", "_piece"),
        fields | {"num": (F.col("_place") + 1).cast("long")},
    )


def number_sheets(pieces: DataFrame) -> DataFrame:
    """Add ``num``, from south to north and then west to east. The input need not be sorted."""
    return number_rows_per_key(
        reliable_checkpoint(pieces), ["perimeter_id"], SHEET_ORDER, "num"
    )


def sort_grid(sheets: DataFrame) -> DataFrame:
    """Sort sheets by perimeter, then from south to north and from west to east."""
    return sheets.orderBy("perimeter_id", *SHEET_ORDER)


def with_gid(sheets: DataFrame) -> DataFrame:
    """Sort sheets and add ``gid``, a sequential id over the whole grid starting at 1."""
    return number_sorted_rows(sort_grid(sheets), "gid")


@built_once
def cutting_work(layout: GroundDimensions) -> Column:
    """Estimate the cost of cutting ``geom`` from its vertex count and cell count (rows x columns).

    The two costs are additive because all cut lines are applied in one pass over the vertices.
    A geometry without a finite bounding box is never cut and costs one cell.
    """
    points = G.vertices("geom")
    box = Box.around_points(points)
    cell_count = (box.height / layout.ground_height + 1) * (
        box.width / layout.ground_width + 1
    )
    cell_cost = CELL_WORK * F.when(box.is_finite, cell_count).otherwise(1)
    return F.least(
        F.zeroifnull(F.array_size(points)) + cell_cost, F.lit(_MAX_WORK)
    ).cast("long")


def build_grid(
    layer: DataFrame,
    id_column: str = "perimeter_id",
    layout: GroundDimensions = A4_LANDSCAPE,
    where: Column | str | None = None,
    srid: int = G.DEFAULT_SRID,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the numbered sheets for a layer's valid rows, ordered by ``gid``.

    The layer is shuffled once, into sorted id ranges of equal :func:`cutting_work`; a very large
    geometry gets its own task. Cutting preserves that order, so neither ``num`` nor ``gid`` needs
    another shuffle. ``extra_columns`` are copied to each sheet.
    """
    selected = select_perimeters(layer, id_column, where)
    perimeters = selected.select("perimeter_id", "srid", "geom", *extra_columns)
    partitioned = in_even_ranges(
        perimeters, "perimeter_id", cutting_work(layout), LEAST_TASK_WORK
    )
    sheets = cut_sheets(filter_valid_rows(partitioned, srid), layout)
    with small_batches(layer.sparkSession):
        return number_sorted_rows(sheets, "gid").select(*GRID_COLUMNS, *extra_columns)
