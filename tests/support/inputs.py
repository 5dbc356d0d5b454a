"""Builders for small synthetic test inputs."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapfolio.layout import Layout
from mapfolio.operators.perimeters import select_perimeters, filter_valid_rows
from mapfolio.sources.tables import SCHEMAS
from tests.support.geometry import Jts, write_wkb

# Sheets of 4 by 2 metres in frames of 5 by 3, so that small integer coordinates fall on cut lines.
TINY_LAYOUT = Layout(width_mm=5.0, height_mm=3.0, overlap_mm=1.0, map_scale=1000.0)


def ring(*points: tuple) -> list:
    return [(float(x), float(y)) for x, y in (*points, points[0])]


def block(west: float, south: float, east: float, north: float) -> list:
    return ring((west, south), (east, south), (east, north), (west, north))


def at(minutes: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; missing fields are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_layer_df(
    spark: SparkSession, outlines: dict[str, list], **columns: dict
) -> DataFrame:
    """Create a communes DataFrame from outlines; ``columns`` holds extra values keyed by code."""
    rows = [
        {"commune_code": code, "srid": 2154, "geom": geom}
        | {name: values[code] for name, values in columns.items() if code in values}
        for code, geom in outlines.items()
    ]
    return table(spark, "communes", rows)


def make_perimeters_df(
    spark: SparkSession, outlines: dict[str, list], **columns: dict
) -> DataFrame:
    return filter_valid_rows(
        select_perimeters(make_layer_df(spark, outlines, **columns), "commune_code")
    )


def make_grid_df(spark: SparkSession, sheets: list[tuple]) -> DataFrame:
    """Create a stored grid from ``(perimeter_id, num, bbox)``, assigning gids in order from 1."""
    rows = [
        {"gid": gid, "perimeter_id": code, "num": num, "geom": [[block(*bbox)]]}
        for gid, (code, num, bbox) in enumerate(sheets, 1)
    ]
    return table(spark, "stored_sheets", rows)


def make_delivery_record(
    record_id: int, code: str | None, geom: list, minute: int = 0, **overrides
) -> dict:
    payload_fields = {"payload_format": "wkb", "payload": write_wkb(geom), "srid": 2154}
    timestamps = {"issued_at": at(minute), "received_at": at(99)}
    return (
        {"record_id": record_id, "commune_code": code}
        | payload_fields
        | timestamps
        | overrides
    )


def make_change_record(
    change_id: int, code: str | None, kind: str, minute: int, **overrides
) -> dict:
    geometry_fields = (
        {"srid": 2154, "geom": [[block(0, 0, 6, 6)]]} if kind == "upsert" else {}
    )
    base_fields = {"change_id": change_id, "commune_code": code, "change_kind": kind}
    return (
        base_fields
        | geometry_fields
        | {"effective_at": at(minute), "received_at": at(99)}
        | overrides
    )


def make_listing_record(
    listing_id: int,
    file_name: str,
    content: bytes | None,
    minute: float = 0,
    **overrides,
) -> dict:
    file_fields = {"folder": "/maps", "file_name": file_name, "file_bytes": content}
    timestamps = {"modified_at": at(minute), "listed_at": at(minute)}
    return (
        {"listing_id": listing_id, "size_bytes": len(content or b"")}
        | file_fields
        | timestamps
        | overrides
    )


def make_triangle_tiling(columns: int, rows: int) -> list:
    """Return a tiling of triangles: squares of side 2, each split in four by its diagonals."""
    return [
        [ring((x, y), (x + dx - dy, y + dy + dx), (x + dx + dy, y + dy - dx))]
        for x in range(1, 2 * columns, 2)
        for y in range(1, 2 * rows, 2)
        for dx, dy in ((1, 0), (0, 1), (-1, 0), (0, -1))
    ]


def randomise_rings(geom: list, rng: random.Random) -> list:
    """Randomise ring orientation, start vertex and repeated vertices without changing the shape."""

    def randomise_ring(points: list) -> list:
        start = rng.randrange(len(points) - 1)
        reordered = (points[start:-1] + points[:start])[:: rng.choice((1, -1))]
        return ring(*reordered, *reordered[-1:] * rng.randrange(2))

    return [[randomise_ring(points) for points in polygon] for polygon in geom]


def remove_collinear_vertices(geom: list) -> list:
    """Remove collinear vertices so that other rings touch in the middle of an edge."""

    def simplify_ring(points: list) -> list:
        vertex_triples = zip([points[-2], *points], points, points[1:])
        return ring(
            *(
                (x, y)
                for (prev_x, prev_y), (x, y), (next_x, next_y) in vertex_triples
                if (x - prev_x) * (next_y - y) != (y - prev_y) * (next_x - x)
            )
        )

    return [[simplify_ring(points) for points in polygon] for polygon in geom]


def generate_mosaic_outlines(jts: Jts, count: int, seed: int) -> dict[str, list]:
    """Generate valid outlines with many holes, islands, touching rings and integer coordinates."""
    rng, outlines = random.Random(seed), {}
    for index in range(count):
        tiles = make_triangle_tiling(rng.randint(1, 6), rng.randint(1, 5))
        geom = jts.union(
            rng.sample(tiles, max(1, int(len(tiles) * rng.uniform(0.2, 0.95))))
        )
        geom = remove_collinear_vertices(geom) if index % 2 else geom
        outlines[f"{index:05d}"] = randomise_rings(geom, rng)
    return outlines
