"""Maintain a published grid: audit it, renumber it, and diff it against a recomputed grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions import naming
from mapfolio.functions.bands import is_oversize
from mapfolio.functions.boxes import Box
from mapfolio.layout import Layout
from mapfolio.operators.cutting import cut_sheets
from mapfolio.operators.numbering import number_sorted_rows
from mapfolio.operators.perimeters import with_valid_area
from mapfolio.operators.sheets import with_sheet_box
from mapfolio.operators.skew import first_per_key


def audit_grid(
    grid: DataFrame, layer: DataFrame, id_column: str, layout: Layout
) -> DataFrame:
    """Report each perimeter's export-breaking errors and its ratio of sheet area to total area."""
    per_number = (
        with_sheet_box(grid)
        .groupBy("perimeter_id", "num")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_oversize(Box.named(), layout)).alias("oversize"),
            F.sum(G.area("geom")).alias("sheet_m2"),
        )
    )
    per_perimeter = per_number.groupBy("perimeter_id").agg(
        F.sum("rows").alias("sheets"),
        F.max("num").alias("max_num"),
        (F.max("num") - F.count("*")).alias("missing_nums"),
        F.count_if(F.col("rows") > 1).alias("repeated_nums"),
        F.sum("oversize").alias("oversize_sheets"),
        F.sum("sheet_m2").alias("sheet_m2"),
    )
    layer_areas = with_valid_area(layer).select(
        F.col(id_column).alias("perimeter_id"), "area_m2", F.lit(True).alias("known")
    )
    is_orphan = F.isnull("known")
    max_error_count = F.greatest("missing_nums", "repeated_nums", "oversize_sheets")
    return (
        per_perimeter.join(layer_areas, "perimeter_id", "left")
        .withColumns(
            {
                "orphan": is_orphan,
                "area_ratio": F.try_divide("sheet_m2", "area_m2"),
                "passed": (max_error_count == 0) & ~is_orphan,
            }
        )
        .drop("sheet_m2", "area_m2", "known")
    )


def renumber_grid(grid: DataFrame) -> DataFrame:
    """Drop exact duplicates and add gapless ``new_gid`` and ``new_num``, sorted by ``new_gid``."""
    deduplicated = first_per_key(grid, ["perimeter_id", "num", "geom"], ["gid"])
    ordered = deduplicated.orderBy("perimeter_id", "num", "gid")
    new_num = F.col("new_num")
    return number_sorted_rows(
        ordered, "new_gid", "perimeter_id", "new_num"
    ).withColumns(
        {
            "new_file_name": naming.page_name(F.col("perimeter_id"), new_num),
            "renamed": new_num != F.col("num"),
        }
    )


def diff_editions(
    old_grid: DataFrame, perimeters: DataFrame, layout: Layout
) -> DataFrame:
    """Classify each old or recomputed page as ``added``, ``dropped``, ``moved`` or ``steady``.

    A page has moved if its centre has shifted by more than the margin around a sheet.
    """
    page_keys = ["perimeter_id", "num"]
    box = Box.named()
    old = with_sheet_box(old_grid).select(
        *page_keys,
        F.col("gid").alias("old_gid"),
        G.area("geom").alias("old_area_m2"),
        box.centre_x.alias("old_x"),
        box.centre_y.alias("old_y"),
    )
    new = cut_sheets(perimeters, layout, outlines=False).withColumnRenamed(
        "area_m2", "new_area_m2"
    )
    shift = F.greatest(
        F.abs(box.centre_x - F.col("old_x")), F.abs(box.centre_y - F.col("old_y"))
    )
    status = (
        F.when(F.isnull("old_gid"), "added")
        .when(F.isnull("new_area_m2"), "dropped")
        .when(shift > layout.overlap_mm * layout.metres_per_mm / 2, "moved")
        .otherwise("steady")
    )
    return (
        first_per_key(old, page_keys, ["old_gid"])
        .join(new, page_keys, "full")
        .select(
            *page_keys, status.alias("status"), "old_gid", "old_area_m2", "new_area_m2"
        )
    )
