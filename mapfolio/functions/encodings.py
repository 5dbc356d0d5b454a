"""Encode and decode geometries as WKB and GeoJSON."""

import struct
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.kernels.arrays import Outlines
from mapfolio.kernels.payloads import GEOMETRY_TYPES, decode_payload

GEOJSON_MULTIPOLYGON = (
    "struct<type: string, coordinates: array<array<array<array<double>>>>>"
)


def decoded(encoding: Column | str, payload: Column) -> Column:
    """Decode a ``"wkb"`` or ``"geojson"`` payload of any geometry type.

    Returns a struct with the top-level ``geometry_type``, the polygons at any depth as ``geom``, and
    counts of ``line_strings`` and ``lone_points``. The type is null if the payload cannot be parsed.
    """
    fields = {
        "geometry_type": "string",
        "geom": G.MULTIPOLYGON_TYPE.simpleString(),
        "line_strings": "bigint",
        "lone_points": "bigint",
    }

    @F.arrow_udf(", ".join(map(" ".join, fields.items())))
    def decode(encodings: pa.Array, payloads: pa.Array) -> pa.Array:
        type_names, rows = zip(
            *map(decode_payload, encodings.to_pylist(), payloads.to_pylist())
        )
        polygons = [
            [rings for geom_type, rings in members if geom_type == "Polygon"]
            for members in rows
        ]
        type_counts = [
            Counter(geom_type for geom_type, _ in members) for members in rows
        ]
        count_arrays = (
            pa.array(counts[geom_type] for counts in type_counts)
            for geom_type in ("LineString", "Point")
        )
        values = [
            pa.array(type_names, pa.string()),
            Outlines.from_lists(polygons).to_arrow(),
            *count_arrays,
        ]
        return pa.StructArray.from_arrays(values, list(fields))

    return decode(F.lit(encoding), payload)


def to_wkb(geom: Column, as_polygon: bool = False) -> Column:
    """Encode a valid multipolygon as little-endian 2D WKB.

    With ``as_polygon``, a single-part multipolygon is written as a Polygon.
    """

    def pack_with_header(type_name: str, items: list[bytes]) -> bytes:
        return struct.pack(
            "<BII", 1, GEOMETRY_TYPES.index(type_name) + 1, len(items)
        ) + b"".join(items)

    @F.arrow_udf("binary")
    def encode(geoms: pa.Array) -> pa.Array:
        points, *offset_arrays = Outlines.from_arrow(geoms)
        ring_spans, polygon_spans, row_spans = (
            pairwise(offsets.tolist()) for offsets in offset_arrays
        )
        point_bytes = points.astype("<c16").tobytes()
        rings = [
            struct.pack("<I", end - start) + point_bytes[16 * start : 16 * end]
            for start, end in ring_spans
        ]
        polygons = [
            pack_with_header("Polygon", rings[start:end])
            for start, end in polygon_spans
        ]
        return pa.array(
            (
                polygons[start]
                if as_polygon and end == start + 1
                else pack_with_header("MultiPolygon", polygons[start:end])
            )
            for start, end in row_spans
        )

    return encode(geom)


def to_geojson_geometry(geom: Column) -> Column:
    """Build a struct that ``to_json`` writes as a MultiPolygon with counter-clockwise shells."""
    positions = G.map_points(
        G.orient_rings(geom), lambda point: F.array(point["x"], point["y"])
    )
    return F.struct(F.lit("MultiPolygon").alias("type"), positions.alias("coordinates"))


def from_geojson_geometry(geometry: Column) -> Column:
    """Convert a ``GEOJSON_MULTIPOLYGON`` struct to a multipolygon."""
    return G.map_points(geometry["coordinates"], lambda xy: G.point(xy[0], xy[1]))
