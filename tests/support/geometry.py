"""Reference geometry operations and sheet cutting built on JTS, which ships with Spark.

Outlines are nested lists of ``(x, y)`` tuples.
"""

import math
import struct
from collections.abc import Iterator
from io import BytesIO
from itertools import pairwise

from pyspark.sql import SparkSession

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
W, H = 5425.0, 4078.125
FRAME_W, FRAME_H = 5675.0, 4328.125
TYPE_NAMES = "Point LineString Polygon MultiPoint MultiLineString MultiPolygon GeometryCollection"


def normalise_geometry(geom: list | None) -> list | None:
    """Convert the points of an outline read from a table to ``(x, y)`` tuples."""
    if geom is None or isinstance(geom, tuple):
        return geom and tuple(geom)
    return (
        (geom["x"], geom["y"])
        if isinstance(geom, dict)
        else [normalise_geometry(part) for part in geom]
    )


def get_rings(geom: list) -> list:
    return [ring for polygon in geom for ring in polygon]


def is_well_formed(geom: list | None) -> bool:
    if not geom or not all(geom) or not all(get_rings(geom)):
        return False
    values = [
        value for ring in get_rings(geom) for point in ring for value in point or [None]
    ]
    closed = all(len(ring) >= 4 and ring[0] == ring[-1] for ring in get_rings(geom))
    return closed and all(
        value is not None and math.isfinite(value) for value in values
    )


def compute_bbox(points: list) -> dict:
    xs, ys = zip(*points)
    return dict(zip(BBOX_FIELDS, (min(xs), min(ys), max(xs), max(ys))))


def signed_area(ring: list) -> float:
    x, y = ring[0]
    return (
        sum(
            (x1 - x) * (y2 - y) - (x2 - x) * (y1 - y)
            for (x1, y1), (x2, y2) in pairwise(ring)
        )
        / 2
    )


def compute_measures(geom: list) -> dict:
    rings = get_rings(geom)
    shell_area = sum(abs(signed_area(polygon[0])) for polygon in geom)
    return {
        **compute_bbox([point for ring in rings for point in ring]),
        "area_m2": 2 * shell_area - sum(abs(signed_area(ring)) for ring in rings),
        "outline_m": sum(math.dist(a, b) for ring in rings for a, b in pairwise(ring)),
        "polygons": len(geom),
        "holes": len(rings) - len(geom),
        "rings": len(rings),
        "points": sum(map(len, rings)),
    }


def compute_centred_frame(
    bbox: dict, width: float = FRAME_W, height: float = FRAME_H
) -> tuple:
    x = (bbox["xmin"] + bbox["xmax"]) / 2
    y = (bbox["ymin"] + bbox["ymax"]) / 2
    return x - width / 2, y - height / 2, x + width / 2, y + height / 2


def read_wkb(stream: BytesIO) -> dict:
    """Parse one WKB geometry into a GeoJSON-style dict."""
    byte_order = {b"\0": ">", b"\1": "<"}[stream.read(1)]

    def read_values(fmt: str) -> tuple:
        return struct.unpack(byte_order + fmt, stream.read(struct.calcsize(fmt)))

    (type_code,) = read_values("I")
    type_name = TYPE_NAMES.split()[type_code % 1000 - 1]
    point_format = "ddd" if type_code > 1000 else "dd"

    def read_coords(depth: int) -> list:
        return (
            [read_coords(depth - 1) for _ in range(*read_values("I"))]
            if depth
            else list(read_values(point_format))
        )

    if type_code % 1000 <= 3:
        return {"type": type_name, "coordinates": read_coords(type_code % 1000 - 1)}
    return {
        "type": type_name,
        "geometries": [read_wkb(stream) for _ in range(*read_values("I"))],
    }


def extract_members(geometry: dict, type_name: str) -> list:
    """Recursively collect the coordinates of non-empty, single-part members of the given type."""
    if "geometries" in geometry:
        return [
            member
            for child in geometry["geometries"]
            for member in extract_members(child, type_name)
        ]
    members_by_type = {
        type_name: [geometry["coordinates"]],
        f"Multi{type_name}": geometry["coordinates"],
    }
    return [member for member in members_by_type.get(geometry["type"], []) if member]


def extract_polygons(geometry: dict) -> list:
    polygons = extract_members(geometry, "Polygon")
    return [
        [[tuple(point[:2]) for point in ring] for ring in rings] for rings in polygons
    ]


def write_wkb(geom: list) -> bytes:
    def encode_ring(ring: list) -> bytes:
        return struct.pack(
            f">I{2 * len(ring)}d", len(ring), *(v for point in ring for v in point)
        )

    parts = (
        struct.pack(">BII", 0, 3, len(p)) + b"".join(map(encode_ring, p)) for p in geom
    )
    return struct.pack(">BII", 0, 6, len(geom)) + b"".join(parts)


class Jts:
    def __init__(self, spark: SparkSession):
        package = spark._jvm.org.locationtech.jts
        self.from_wkb = package.io.WKBReader().read
        self._write = package.io.WKBWriter().write
        self._overlay = package.operation.overlayng.OverlayNGRobust.overlay
        self._union = package.operation.overlayng.OverlayNGRobust.union
        self._inscribed = package.algorithm.construct.MaximumInscribedCircle

    def load(self, geom: list):
        return self.from_wkb(write_wkb(geom))

    def point(self, x: float, y: float):
        return self.from_wkb(struct.pack("<BIdd", 1, 1, x, y))

    def unload(self, geometry) -> dict:
        return read_wkb(BytesIO(self._write(geometry)))

    def is_valid(self, geom: list) -> bool:
        return self.load(geom).isValid()

    def union(self, polygons: list) -> list:
        return extract_polygons(self.unload(self._union(self.load(polygons))))

    def area_outside(self, geom: list, cover: list) -> float:
        return self._overlay(
            self.load(geom), self._union(self.load(cover)), 3
        ).getArea()

    def shared_area(self, geom: list, other: list) -> float:
        return self._overlay(self.load(geom), self.load(other), 1).getArea()

    def greatest_clearance(self, geom: list) -> float:
        circles = (self._inscribed(self.load([polygon]), 0.1) for polygon in geom)
        return max(circle.getRadiusLine().getLength() for circle in circles)

    def clip(self, geometry, west: float, south: float, east: float, north: float):
        ring = [
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        ]
        return self._overlay(geometry, self.load([[ring]]), 1)

    def describe(self, geometry) -> dict:
        """Return a geometry's polygons, whether it has lines or points, and its bounding box."""
        shape = self.unload(geometry)
        geom = extract_polygons(shape)
        contact_points = [
            point for line in extract_members(shape, "LineString") for point in line
        ]
        contact_points += [
            point
            for point in extract_members(shape, "Point")
            if not math.isnan(point[0])
        ]
        points = contact_points + [point for ring in get_rings(geom) for point in ring]
        return {
            "geom": geom,
            "contacts": bool(contact_points),
            "box": compute_bbox(points) if points else None,
        }

    def strips(
        self, geom: list, width: float = W, height: float = H
    ) -> Iterator[tuple]:
        """Yield the row number and description of each horizontal strip of an oversize outline."""
        west, south, east, north = (
            compute_measures(geom)[name] for name in BBOX_FIELDS
        )
        if east - west > width or north - south > height:
            geometry = self.load(geom)
            for row, (low, high) in enumerate(
                _compute_centred_intervals(south, north, height), 1
            ):
                yield row, self.describe(
                    self.clip(geometry, west - 5, low, east + 5, high)
                )

    def cut(self, geom: list, width: float = W, height: float = H) -> list[dict]:
        """Split an outline into sheets, using one intersection per row and one per cell."""
        strips = list(self.strips(geom, width, height))
        pieces = [] if strips else [(1, 1, geom)]
        for row, strip in strips:
            if not strip["geom"]:
                continue
            west, south, east, north = strip["box"].values()
            if east - west <= width:
                pieces.append((row, 1, strip["geom"]))
                continue
            for column, (low, high) in enumerate(
                _compute_centred_intervals(west, east, width), 1
            ):
                cell = self.clip(
                    self.load(strip["geom"]), low, south - 5, high, north + 5
                )
                pieces.append((row, column, extract_polygons(self.unload(cell))))
        return [
            {
                "num": num,
                "band_row": row,
                "band_col": column,
                "geom": piece,
                **compute_measures(piece),
            }
            for num, (row, column, piece) in enumerate((p for p in pieces if p[2]), 1)
        ]

    def grid(
        self, outlines: dict[str, list], width: float = W, height: float = H
    ) -> list[dict]:
        sheets = [
            {"perimeter_id": code, **sheet}
            for code, geom in sorted(outlines.items())
            for sheet in self.cut(geom, width, height)
        ]
        return [{"gid": gid, **sheet} for gid, sheet in enumerate(sheets, 1)]


def _compute_centred_intervals(
    low: float, high: float, step: float
) -> list[tuple[float, float]]:
    count = math.floor((high - low) / step) + 1
    return list(
        pairwise((low + high) / 2 + (k - count / 2) * step for k in range(count + 1))
    )
