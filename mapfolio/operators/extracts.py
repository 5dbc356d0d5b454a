"""Map extracts: outlines clipped to requested rectangles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.slices import (
    POINTS_PER_BLOCK,
    SLICE_TYPE,
    slice_geometry,
    uncut,
)
from mapfolio.kernels.arrays import list_offsets, segment_ids, iter_row_blocks
from mapfolio.kernels.clipping import clip_geometries
from mapfolio.operators.groups import with_measures
from mapfolio.operators.perimeters import with_fields
from mapfolio.operators.skew import nested_join

# Requests per copy of an outline, so that a hot outline is spread across many tasks.
WINDOWS_PER_COPY = 256

_CONTACTS_SCHEMA = StructType([G.SHAPE_TYPE["lines"], G.SHAPE_TYPE["points"]])


def clip_windows(
    windows: DataFrame, perimeters: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per ``window_id``: its ``status`` and, if ``clipped``, its extract and measures.

    Each window references its outline in ``id_column``. The other statuses are ``bad_window``
    (invalid rectangle), ``no_commune``, ``outside`` and ``contact`` (the intersection contains only
    lines or points).
    """
    box = Box(*(bound.cast("double") for bound in Box.named()))
    is_valid = (
        box.is_finite & (box.xmin < box.xmax) & (box.ymin < box.ymax)
    ).eqNullSafe(True)
    rejected = windows.filter(~is_valid).select(
        "window_id", F.lit("bad_window").alias("status")
    )
    perimeter_id = F.col(id_column).alias("perimeter_id")
    requests = windows.filter(is_valid).select(
        perimeter_id, "window_id", *box.aliased()
    )
    outlines = perimeters.select("perimeter_id", "geom")
    grouped = nested_join(
        requests, outlines, ["perimeter_id"], "windows", WINDOWS_PER_COPY
    )
    schema = requests.drop("perimeter_id").schema.toNullable().add("known", "boolean")
    clipped = grouped.mapInArrow(
        _clip_window_batches,
        schema.add("strip", _CONTACTS_SCHEMA).add("cell", G.SHAPE_TYPE),
    )

    polygons = G.extract_polygons(F.col("cell"))
    intersection = _with_horizontal_contacts(clipped.cell, clipped.strip, box)
    has_area = F.array_size(polygons) > 0
    status = (
        F.when(~F.col("known"), "no_commune")
        .when(has_area, "clipped")
        .when(G.geometry_type(intersection).isNull(), "outside")
        .otherwise("contact")
    )
    extract = F.when(has_area, polygons)
    results = clipped.select("window_id", status.alias("status"), extract.alias("geom"))
    return with_measures(results).unionByName(rejected, allowMissingColumns=True)


def _clip_window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clip outlines to their ``windows``, yielding one row per window in batches of bounded size."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_row_blocks(batch["geom"], POINTS_PER_BLOCK)
    )
    for chunk in chunks:
        windows = pa.RecordBatch.from_struct_array(chunk["windows"].flatten())
        outline_indices = segment_ids(list_offsets(chunk["windows"]))
        windows = windows.append_column(
            "known", chunk["geom"].is_valid().take(outline_indices)
        )
        boxes = np.column_stack([windows[name].to_numpy() for name in BOX_COLUMNS])
        for block, strips, cells in clip_geometries(
            chunk["geom"], outline_indices, boxes
        ):
            fields = [strips.field(name) for name in _CONTACTS_SCHEMA.names]
            contacts = pa.StructArray.from_arrays(fields, _CONTACTS_SCHEMA.names)
            yield windows[block].append_column("strip", contacts).append_column(
                "cell", cells
            )


def clip_to_box(df: DataFrame, box: Box) -> DataFrame:
    """Replace ``geom`` with the ``shape`` and ``parts`` within the row's ``box``, boundary included.

    Rows must have their own bounding box columns, so that outlines fully inside or outside ``box``
    are neither clipped nor passed to the clipping step. Polygons disjoint from it are also skipped.
    """
    geom = F.col("geom")
    geom_box = Box.named()
    shape = F.col("shape")
    box_matches = F.filter(geom, lambda rings: Box.around_points(rings[0]).meets(box))
    candidate_polygons = F.when(F.array_size(geom) == 1, geom).otherwise(box_matches)
    candidates = F.when(geom_box.meets(box), candidate_polygons).alias("_near")
    other_cols = df.drop("geom").columns
    geom_or_null = F.when(F.array_size("_near") > 0, F.col("_near")).alias("geom")
    rows = with_fields(df, F.struct(candidates)).select(*other_cols, geom_or_null)

    full_slice = uncut("geom")
    empty_slice = F.struct(G.as_shape(F.array()), F.array()).cast(SLICE_TYPE)
    needs_clip = geom.isNotNull() & ~box.covers(geom_box)
    strips = slice_geometry(geom, F.array(*box.span("y")), "y", needs_clip)
    strip = (
        F.when(needs_clip, strips[0])
        .when(geom.isNotNull(), full_slice)
        .otherwise(empty_slice)
    )

    polygons = G.extract_polygons(shape)
    strip_box = Box.around_boxes(F.col("parts"))
    needs_x_clip = (strip_box.xmin < box.xmin) | (strip_box.xmax > box.xmax)
    cells = slice_geometry(polygons, F.array(*box.span("x")), "x", needs_x_clip)
    unclipped_cell = F.struct(G.as_shape(polygons).alias("shape"), "parts")
    cell = F.when(needs_x_clip, cells[0]).otherwise(unclipped_cell).alias("_cell")
    clipped = _with_horizontal_contacts(F.col("_cell.shape"), shape, box).alias("shape")
    rows = with_fields(with_fields(rows, strip), F.struct(cell))
    return rows.select(*other_cols, clipped, "_cell.parts")


def _with_horizontal_contacts(cell: Column, strip: Column, box: Box) -> Column:
    """Add the strip's contacts (all horizontal) to the cell's shape, clipped to the box's x range."""

    def clip_contact(contact: Column) -> Column:
        overlap = Box.around_points(contact).shared(box)
        return G.line(
            G.point(overlap.xmin, contact[0]["y"]),
            G.point(overlap.xmax, contact[0]["y"]),
        )

    contacts = F.concat(
        strip["lines"], F.transform(strip["points"], lambda point: F.array(point))
    )
    segments = F.transform(contacts, clip_contact)
    lines = F.filter(segments, lambda segment: segment[0]["x"] < segment[1]["x"])
    points = F.flatten(
        F.filter(segments, lambda segment: segment[0]["x"] == segment[1]["x"])
    )
    lines = F.concat(cell["lines"], lines)
    points = F.concat(cell["points"], points)
    polygons = G.extract_polygons(cell)
    vertices = F.concat(F.flatten(lines), G.vertices(polygons))
    isolated_points = F.when(
        F.array_size(points) > 0, F.array_except(points, vertices)
    ).otherwise(points)
    return F.struct(polygons, lines, isolated_points).cast(G.SHAPE_TYPE)
