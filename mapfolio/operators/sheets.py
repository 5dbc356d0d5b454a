"""Rendering metadata for each sheet of a grid: frame, title, sheet count and locator map.

A *grid* has ``gid``, ``perimeter_id``, ``num`` and ``geom``. It may have been edited by hand, so
sheet numbers can have duplicates or gaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions import naming
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.layout import GroundDimensions
from mapfolio.operators.perimeters import with_bounds
from mapfolio.operators.skew import HotKeys, fan_out_join, salted_join

FRAME_COLUMNS = tuple(f"frame_{name}" for name in BOX_COLUMNS)
# A locator has one row per sheet for each page, so large perimeters are salted at a low threshold.
LOCATOR_PAGES_PER_SALT = 256


def centred_frame(box: Box, layout: GroundDimensions) -> Box:
    """Return the ground extent of a page: the full map window, centred on ``box``."""
    return Box.centred(
        box.centre_x, box.centre_y, layout.frame_width, layout.frame_height
    )


def with_sheet_box(grid: DataFrame) -> DataFrame:
    """Add the bounding box columns unless the grid already has them."""
    return grid if set(BOX_COLUMNS) <= set(grid.columns) else with_bounds(grid)


def with_frames(grid: DataFrame, layout: GroundDimensions) -> DataFrame:
    """Add each sheet's bounding box, and its frame in ``FRAME_COLUMNS``."""
    return with_sheet_box(grid).withColumns(
        centred_frame(Box.named(), layout).columns("frame_")
    )


def sheet_frames(grid: DataFrame, layout: GroundDimensions) -> DataFrame:
    """Add the columns of :func:`with_frames`, plus the frame as a polygon in ``frame``."""
    box, origin = Box.named(), F.lit(0.0)
    map_window = G.box_to_polygon(
        Box.centred(origin, origin, layout.frame_width, layout.frame_height)
    )
    frame = G.translate(G.make_multipolygon(map_window), box.centre_x, box.centre_y)[0]
    return with_frames(grid, layout).withColumn("frame", frame)


def sheet_counts(grid: DataFrame) -> DataFrame:
    """Return each perimeter's maximum ``num`` as ``sheet_count``, the N in "n of N"."""
    return grid.groupBy("perimeter_id").agg(F.max("num").alias("sheet_count"))


def with_layer_attributes(
    grid: DataFrame, layer: DataFrame, id_column: str, *columns: str
) -> DataFrame:
    """Left join ``columns`` from the layer on ``perimeter_id``; unmatched rows get nulls."""
    attributes = layer.select(F.col(id_column).alias("perimeter_id"), *columns)
    return salted_join(grid, attributes, ["perimeter_id"], "left")


def sheet_index(
    grid: DataFrame,
    layer: DataFrame,
    id_column: str,
    name_column: str,
    layout: GroundDimensions,
) -> DataFrame:
    """Return one row per sheet with its sheet count, name, title, export file name and frame."""
    names = layer.select(F.col(id_column).alias("perimeter_id"), name_column)
    attributes = sheet_counts(grid).join(names, "perimeter_id", "left")
    frames = with_frames(grid, layout).select(
        "gid", "perimeter_id", "num", *FRAME_COLUMNS
    )
    pages = salted_join(
        frames, attributes, ["perimeter_id"], hot=HotKeys(grid, ["perimeter_id"])
    )
    metadata_cols = "sheet_count", name_column, "title", "file_name", *FRAME_COLUMNS
    return with_page_names(pages, name_column).select(
        "gid", "perimeter_id", "num", *metadata_cols
    )


def with_page_names(sheets: DataFrame, name_column: str) -> DataFrame:
    """Add ``title`` and ``file_name`` to sheets that have ``name_column`` and ``sheet_count``."""
    num = F.col("num")
    return sheets.withColumns(
        {
            "title": naming.sheet_title(F.col(name_column), num, F.col("sheet_count")),
            "file_name": naming.page_name(F.col("perimeter_id"), num),
        }
    )


def locator_frames(grid: DataFrame, layout: GroundDimensions) -> DataFrame:
    """Pair each page with every sheet frame of its perimeter, flagging its own as ``is_current``.

    N sheets inherently produce N squared rows. The pages of a large perimeter are salted across
    many tasks, each of which streams its output.
    """
    pages = grid.select("gid", "perimeter_id", "num")
    frames = with_frames(grid, layout).withColumnsRenamed(
        {"gid": "other_gid", "num": "other_num"}
    )
    frames = frames.select("perimeter_id", "other_gid", "other_num", *FRAME_COLUMNS)
    is_current = (F.col("gid") == F.col("other_gid")).alias("is_current")
    return fan_out_join(pages, frames, ["perimeter_id"], LOCATOR_PAGES_PER_SALT).select(
        "gid",
        "other_gid",
        "perimeter_id",
        "num",
        "other_num",
        is_current,
        *FRAME_COLUMNS,
    )


def paper_coordinates(grid: DataFrame, layout: GroundDimensions) -> DataFrame:
    """Return each sheet vertex in millimetres from the south-west corner of its map window."""
    frame = Box.named("frame_")
    x = F.col("point.x")
    y = F.col("point.y")
    return (
        with_frames(grid, layout)
        .select("*", F.posexplode("geom").alias("polygon_no", "polygon"))
        .select("*", F.posexplode("polygon").alias("ring_no", "ring"))
        .select("*", F.posexplode("ring").alias("point_no", "point"))
        .select(
            "gid",
            *(
                (F.col(name) + 1).alias(name)
                for name in ("polygon_no", "ring_no", "point_no")
            ),
            ((x - frame.xmin) / layout.metres_per_mm).alias("x_mm"),
            ((y - frame.ymin) / layout.metres_per_mm).alias("y_mm"),
            frame.contains(x, y).alias("on_page"),
        )
    )
