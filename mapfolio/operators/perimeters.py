"""Select, validate and measure the perimeters of a polygon layer.

A *layer* has an id column, ``srid`` and ``geom``. *Perimeters* are its valid rows with the id
named ``perimeter_id`` and the bounding box in ``xmin``, ``ymin``, ``xmax`` and ``ymax``.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.bands import Bands, band_count, is_oversize
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.encodings import decoded
from mapfolio.functions.reuse import built_once
from mapfolio.layout import GroundDimensions

VALID = "sound"


class LayerError(ValueError):
    """Raised when a whole layer is unusable, as opposed to having some invalid rows."""


def check_schema(layer: DataFrame, id_column: str) -> None:
    """Raise ``LayerError`` unless the layer has a string id, an integer srid and a multipolygon."""
    expected_types = {
        id_column: "string",
        "srid": "int",
        "geom": G.MULTIPOLYGON_TYPE.simpleString(),
    }
    actual_types = dict(layer.dtypes)
    for name, dtype in expected_types.items():
        if actual_types.get(name) != dtype:
            raise LayerError(
                f"column {name} must be {dtype}, but is {actual_types.get(name, 'missing')}"
            )


def check_ids(layer: DataFrame, id_column: str = "perimeter_id") -> None:
    """Reject null or duplicate ids, which would mix up the sheets of different perimeters."""
    counts = layer.groupBy(F.col(id_column).alias("id")).count()
    invalid_ids = counts.filter(F.isnull("id") | (F.col("count") > 1))
    examples = [row.id for row in invalid_ids.orderBy("id").limit(5).collect()]
    if examples:
        raise LayerError(
            f"ids must be unique and not null; found for example {examples}"
        )


def select_perimeters(
    layer: DataFrame, id_column: str, condition: Column | str | None = None
) -> DataFrame:
    """Select the rows that an atlas covers and copy their id to ``perimeter_id``."""
    check_schema(layer, id_column)
    selected = layer if condition is None else layer.filter(condition)
    return selected.withColumn("perimeter_id", F.col(id_column))


def with_srid(df: DataFrame, srid: int = G.DEFAULT_SRID) -> DataFrame:
    """Set the ``srid`` column without reprojecting the geometry."""
    return df.withColumn("srid", F.lit(srid))


def decode_layer(
    df: DataFrame, column: str, encoding: str, srid: int = G.DEFAULT_SRID
) -> DataFrame:
    """Build a layer from a table whose ``column`` holds ``"wkb"`` or ``"geojson"`` in ``srid``.

    Only polygons are kept, so a row that has none or is unreadable ends up as ``no_geometry``.
    """
    geom = decoded(encoding, F.col(column).cast("binary"))["geom"]
    return with_srid(df.select(*df.drop(column).columns, geom.alias("geom")), srid)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Using a generator stops predicate pushdown from copying the expression into later filters.
    """
    return df.select("*", F.inline(F.array(struct)))


def with_bounds(df: DataFrame) -> DataFrame:
    """Add the bounding box of ``geom``."""
    return _with_coordinate_summary(df).drop("_xs", "_ys", "_all_numbers")


def with_status(layer: DataFrame, srid: int = G.DEFAULT_SRID) -> DataFrame:
    """Add the bounding box and ``status``: the first failed validation check, or ``"sound"``."""
    validated = with_fields(
        _with_coordinate_summary(layer.drop("status")), _status_struct(srid)
    )
    return validated.drop("_xs", "_ys", "_all_numbers")


def _with_coordinate_summary(df: DataFrame) -> DataFrame:
    return reduce(with_fields, _coordinate_steps(), df.drop(*BOX_COLUMNS))


@built_once
def _coordinate_steps() -> tuple[Column, Column]:
    """Build two structs: one extracts the coordinate arrays and the next summarises them.

    Both loop in generated code, which avoids evaluating a lambda per point.
    """
    points = G.vertices("geom")
    xs = F.col("_xs")
    ys = F.col("_ys")
    box = Box.around_coordinates(xs, ys)
    # array_contains returns null, not false, if there is no match and the array contains a null.
    nan_or_null = F.array_contains(xs, math.nan) | F.array_contains(ys, math.nan)
    return (
        F.struct(points["x"].alias("_xs"), points["y"].alias("_ys")),
        F.struct(*box.aliased(), nan_or_null.eqNullSafe(False).alias("_all_numbers")),
    )


@built_once
def _status_struct(srid: int) -> Column:
    rings = F.flatten("geom")
    points = G.vertices("geom")
    has_null = points.isNull() | F.exists(
        points, lambda p: p["x"].isNull() | p["y"].isNull()
    )
    has_empty_polygon = F.exists("geom", lambda polygon: F.array_size(polygon) == 0)
    status = (
        F.when(F.zeroifnull(F.array_size("geom")) == 0, "no_geometry")
        .when(~F.col("srid").eqNullSafe(srid), "wrong_srid")
        .when(
            (~F.col("_all_numbers") & has_null) | has_empty_polygon, "missing_element"
        )
        .when(~Box.named().is_finite, "not_finite")
        .when(F.exists(rings, lambda ring: F.array_size(ring) < 4), "short_ring")
        .when(
            F.exists(rings, lambda ring: ring[0] != F.element_at(ring, -1)), "open_ring"
        )
        .otherwise(VALID)
    )
    return F.struct(status.alias("status"))


def filter_valid_rows(layer: DataFrame, srid: int = G.DEFAULT_SRID) -> DataFrame:
    """Return the rows that pass validation, with their bounding box."""
    return with_status(layer, srid).filter(F.col("status") == VALID).drop("status")


def unsound_rows(layer: DataFrame, srid: int = G.DEFAULT_SRID) -> DataFrame:
    """Return the rows that fail validation, with the reason in ``status``."""
    return with_status(layer, srid).filter(F.col("status") != VALID).drop(*BOX_COLUMNS)


def with_valid_area(layer: DataFrame, srid: int = G.DEFAULT_SRID) -> DataFrame:
    """Add ``area_m2``, which is null for invalid rows."""
    area = F.when(F.col("status") == VALID, G.area("geom"))
    return (
        with_status(layer, srid)
        .withColumn("area_m2", area)
        .drop("status", *BOX_COLUMNS)
    )


def split_oversize(
    perimeters: DataFrame, layout: GroundDimensions
) -> tuple[DataFrame, DataFrame]:
    """Split perimeters into those that fit on one sheet and those that must be cut."""
    oversize = is_oversize(Box.named(), layout)
    return perimeters.filter(~oversize), perimeters.filter(oversize)


def with_extents(perimeters: DataFrame, layout: GroundDimensions) -> DataFrame:
    """Add the box centre, oversize flag, grid row count and an upper bound on grid columns."""
    box = Box.named()
    oversize = is_oversize(box, layout)
    return perimeters.withColumns(
        {
            "centre_x": box.centre_x,
            "centre_y": box.centre_y,
            "oversize": oversize,
            "row_count": Bands.rows(box, layout).size,
            "max_cols": F.when(
                oversize, band_count(box.width, layout.ground_width)
            ).otherwise(1),
        }
    )
