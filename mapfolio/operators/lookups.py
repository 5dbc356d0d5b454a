"""Spatial lookups: the outlines visible in a frame, and the pages that contain a site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.functions.boxes import Box, is_finite
from mapfolio.layout import Layout
from mapfolio.operators.cutting import cut_sheets
from mapfolio.operators.frames import NEGLIGIBLE_M2
from mapfolio.operators.numbering import number_rows_per_key
from mapfolio.operators.sheets import FRAME_COLUMNS, with_frames
from mapfolio.operators.skew import HotKeys, fan_out_join, first_per_key, salted_join
from mapfolio.operators.spatial import (
    PROBES_PER_SALT,
    TILE_KEY,
    Tiling,
    areas_in_frames,
    points_in_outlines,
)
from mapfolio.runtime import reliable_checkpoint, small_batches


def find_visible_outlines(
    grid: DataFrame, outlines: DataFrame, id_column: str, layout: Layout
) -> DataFrame:
    """Join each sheet to the valid outlines in its frame, with their visible area and frame share."""
    frames = with_frames(grid, layout).select("gid", "perimeter_id", *FRAME_COLUMNS)
    intersections = areas_in_frames(
        reliable_checkpoint(frames), outlines.select(id_column, "geom"), layout
    )
    area = F.col("inside_m2")
    return intersections.filter(area > NEGLIGIBLE_M2).select(
        "gid",
        id_column,
        area.alias("visible_m2"),
        (area / layout.frame_area).alias("frame_share"),
        (F.col(id_column) == F.col("perimeter_id")).alias("is_own"),
    )


def find_parent_sheets(
    perimeters: DataFrame, parents: DataFrame, parent_column: str, layout: Layout
) -> DataFrame:
    """Join each perimeter to the pages of its parent's atlas that show it, and flag the best one.

    ``parent_column`` is the join key in both tables. The best page shows the largest area, with
    near ties broken by the lowest page number.
    """
    sheets = cut_sheets(parents, layout, outlines=False)
    frames = with_frames(sheets, layout).select(parent_column, "num", *FRAME_COLUMNS)
    with small_batches(parents.sparkSession):
        frames = reliable_checkpoint(frames)
    outlines = perimeters.select("perimeter_id", parent_column, "geom")
    intersections = areas_in_frames(frames, outlines, layout, same=[parent_column])
    area = F.col("inside_m2")
    perimeter_window = Window.partitionBy("perimeter_id")
    near_best_num = F.when(F.col("most") - area <= NEGLIGIBLE_M2, F.col("num"))
    return (
        intersections.filter(area > NEGLIGIBLE_M2)
        .withColumn("most", F.max(area).over(perimeter_window))
        .select(
            "perimeter_id",
            "num",
            parent_column,
            area.alias("shown_m2"),
            (F.col("num") == F.min(near_best_num).over(perimeter_window)).alias(
                "is_best"
            ),
        )
    )


def _filter_finite_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(is_finite(F.col("x")) & is_finite(F.col("y")))


def assign_sites_to_pages(
    sites: DataFrame, perimeters: DataFrame, grid: DataFrame, layout: Layout
) -> DataFrame:
    """Add each site's perimeter, that perimeter's nearest page by centre, and its page coordinates.

    A site on a border is assigned to the lowest perimeter id. Positions are deduplicated before
    the lookup.
    """
    tiling = Tiling.of_frames(layout, 2)
    frame = Box.named("frame_")
    x = F.col("x")
    y = F.col("y")
    points = _filter_finite_sites(sites).select("x", "y").distinct()
    matches = points_in_outlines(
        points, perimeters.select("perimeter_id", "geom"), tiling
    )
    assigned_points = reliable_checkpoint(
        matches.groupBy(x, y).agg(F.min("perimeter_id").alias("perimeter_id"))
    )

    frames = with_frames(grid, layout).select(
        "perimeter_id", "gid", "num", *FRAME_COLUMNS
    )
    frames = tiling.over(
        first_per_key(frames, ["perimeter_id", *FRAME_COLUMNS], ["gid"]), frame
    )
    join_keys = ["perimeter_id", *TILE_KEY]
    candidates = fan_out_join(
        tiling.at(assigned_points, x, y), frames, join_keys, PROBES_PER_SALT, how="left"
    )
    dx, dy = x - frame.centre_x, y - frame.centre_y
    page = F.struct(
        (dx * dx + dy * dy).alias("off_centre"),
        "gid",
        "num",
        ((x - frame.xmin) / layout.metres_per_mm).alias("x_mm"),
        ((y - frame.ymin) / layout.metres_per_mm).alias("y_mm"),
    )
    nearest_page = F.min(F.when(frame.contains(x, y), page)).alias("page")
    page_lookup = (
        candidates.groupBy(x, y, "perimeter_id").agg(nearest_page).select("*", "page.*")
    )
    return salted_join(
        sites, page_lookup.drop("page", "off_centre"), ["x", "y"], "left"
    )


def theme_sheets(sites: DataFrame, grid: DataFrame, layout: Layout) -> DataFrame:
    """For each theme, select and renumber the sheets whose geometry contains one of its sites."""
    themed_sites = _filter_finite_sites(sites).filter(F.isnotnull("theme"))
    points = themed_sites.groupBy("theme", "x", "y").agg(F.count("*").alias("sites"))
    sheets = grid.select("gid", "perimeter_id", "num", "geom")
    matches = points_in_outlines(
        points, sheets, Tiling.of_frames(layout), may_overlap=True
    )
    atlas_keys = ["theme", "perimeter_id"]
    selected = reliable_checkpoint(
        matches.groupBy(*atlas_keys, "gid", "num").agg(F.sum("sites").alias("sites"))
    )
    hot_keys = HotKeys(selected, atlas_keys)
    numbered = number_rows_per_key(
        selected, atlas_keys, ["num", "gid"], "theme_num", hot_keys
    )
    totals = selected.groupBy(*atlas_keys).agg(F.count("*").alias("theme_sheets"))
    return salted_join(numbered, totals, atlas_keys, hot=hot_keys).select(
        "theme", "gid", "perimeter_id", "sites", "theme_num", "theme_sheets"
    )
