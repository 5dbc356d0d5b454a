"""Parse a WKB or GeoJSON geometry into non-empty, single-part members with 2D coordinates."""

import json
import struct
from collections.abc import Iterator

import numpy as np

# The Simple Features types; a type's WKB code is its 1-based position in this tuple.
GEOMETRY_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
# Coordinates per point, indexed by the thousands digit of the WKB code: XY, XYZ, XYM, XYZM.
WKB_DIMENSIONS = (2, 3, 3, 4)

GeometryMember = tuple[str, list[np.ndarray]]


def decode_payload(
    encoding: str | None, payload: bytes | None
) -> tuple[str | None, list[GeometryMember]]:
    """Return the top-level type and members, or ``(None, [])`` if not one complete geometry."""
    members = []
    try:
        if encoding == "wkb":
            geom_type, end = _read_wkb(payload, 0, members)
            return (geom_type, members) if end == len(payload) else (None, [])
        if encoding == "geojson":
            geometry = json.loads(payload.decode("utf-8"))
            return geometry["type"], list(_iter_geojson_members(geometry))
    except (
        AttributeError,
        LookupError,
        RecursionError,
        TypeError,
        ValueError,
        struct.error,
    ):
        pass
    return None, []


def _read_wkb(
    data: bytes, offset: int, members: list[GeometryMember]
) -> tuple[str, int]:
    byte_order = "><"[data[offset]]
    dim_code, type_code = divmod(
        struct.unpack_from(f"{byte_order}I", data, offset + 1)[0], 1000
    )
    geom_type, num_dims = (
        dict(enumerate(GEOMETRY_TYPES, 1))[type_code],
        WKB_DIMENSIONS[dim_code],
    )
    offset += 5

    def read_count() -> int:
        nonlocal offset
        offset += 4
        return struct.unpack_from(f"{byte_order}I", data, offset - 4)[0]

    def read_points(count: int) -> np.ndarray:
        nonlocal offset
        values = np.frombuffer(data, f"{byte_order}f8", count * num_dims, offset)
        offset += values.nbytes
        return values.reshape(count, num_dims)[:, :2]

    if geom_type == "Point":
        paths = [point for point in [read_points(1)] if not np.isnan(point).all()]
    elif geom_type == "LineString":
        paths = [line for line in [read_points(read_count())] if len(line)]
    elif geom_type == "Polygon":
        paths = [read_points(read_count()) for _ in range(read_count())]
    else:
        paths = []
        for _ in range(read_count()):
            member_type, offset = _read_wkb(data, offset, members)
            if geom_type not in ("GeometryCollection", f"Multi{member_type}"):
                raise ValueError(f"a {geom_type} cannot hold a {member_type}")
    if paths:
        members.append((geom_type, paths))
    return geom_type, offset


def _iter_geojson_members(geometry: dict) -> Iterator[GeometryMember]:
    geom_type = geometry["type"]
    if geom_type not in GEOMETRY_TYPES:
        raise ValueError(f"{geom_type} is no geometry type")
    if geom_type == "GeometryCollection":
        for child in _require_list(geometry["geometries"]):
            yield from _iter_geojson_members(child)
        return
    member_type = geom_type.removeprefix("Multi")
    coordinates = _require_list(geometry["coordinates"])
    for member in filter(
        _require_list, [coordinates] if member_type == geom_type else coordinates
    ):
        paths = {"Point": [[member]], "LineString": [member], "Polygon": member}[
            member_type
        ]
        yield member_type, [_parse_positions(path) for path in paths]


def _require_list(value: object) -> list:
    if not isinstance(value, list):
        raise ValueError("an array was expected")
    return value


def _parse_positions(positions: object) -> np.ndarray:
    values = np.array([(x, y) for x, y, *_ in _require_list(positions)])
    if values.dtype.kind not in "if" or values.ndim > 2:
        raise ValueError("coordinates must be numbers")
    return values.reshape(-1, 2)
