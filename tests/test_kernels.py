"""The routines that run inside tasks, on their own."""

import json
import math
import random
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from mapfolio.kernels.arrays import Outlines
from mapfolio.kernels.payloads import decode_payload
from mapfolio.kernels.slicing import slice_multipolygons
from mapfolio.kernels.thinning import simplify_outlines
from tests.support import laws
from tests.support.geometry import compute_measures, normalise_geometry, write_wkb
from tests.support.inputs import block, generate_mosaic_outlines, ring
from tests.support.pdf import assemble_pdf, make_stream_object


def batch(geoms: list) -> Outlines:
    return Outlines.from_lists(
        [[list(map(np.array, rings)) for rings in geom] for geom in geoms]
    )


def make_star_ring(radii: list[float]) -> list:
    turns = (2 * math.pi * number / len(radii) for number in range(len(radii)))
    return ring(
        *(
            (7e5 + r * math.cos(t), 6.6e6 + r * math.sin(t))
            for r, t in zip(radii, turns)
        )
    )


def generate_corrupted_copies(data: bytes, count: int) -> Iterator[bytes]:
    """Copies that are corrupted on purpose, each in a few bytes."""
    dice = random.Random(15)
    for _ in range(count):
        copy = bytearray(data)
        for at in dice.sample(range(len(data)), dice.randint(1, 3)):
            copy[at] = dice.choice((dice.choice(data), dice.randrange(256)))
        yield bytes(copy)


@pytest.mark.parametrize(("axis", "middle"), [("x", 7e5), ("y", 6.6e6)])
def test_slices_are_valid_and_keep_the_area(jts, axis, middle):
    dice = random.Random(16)
    for offset in [0, *(dice.random() for _ in range(40))]:
        radii = [dice.uniform(200, 9000) for _ in range(dice.randint(6, 40))]
        geom = [[make_star_ring(radii), make_star_ring([100] * 7)]]
        lines = [middle + (step + offset) * 1500 for step in range(-8, 8)]
        sliced = slice_multipolygons(
            batch([geom]).to_arrow(), pa.array([lines]), axis, True
        )
        pieces = [
            normalise_geometry(band["shape"]["polygons"])
            for band in sliced[0].as_py()
            if band["parts"]
        ]
        assert all(map(jts.is_valid, pieces))
        total = sum(compute_measures(piece)["area_m2"] for piece in pieces)
        assert total == pytest.approx(compute_measures(geom)["area_m2"], rel=1e-9)


@pytest.mark.parametrize("towards", [-math.inf, math.inf])
def test_corners_that_miss_a_line_by_rounding_leave_no_slivers(jts, towards):
    def sliced(lines: list[float]) -> list:
        bands = slice_multipolygons(
            outlines, pa.array([lines] * len(outlines)), "y", True
        ).flatten()
        return [
            normalise_geometry(band["shape"]["polygons"]) for band in bands.to_pylist()
        ]

    mosaic = batch(list(generate_mosaic_outlines(jts, 60, seed=14).values())[::2])
    outlines = mosaic._replace(
        points=mosaic.points * 33.3 + (700000.1 + 6600000.3j)
    ).to_arrow()
    exact = [step * 33.3 + 6600000.3 for step in range(0, 12, 2)]
    pieces = sliced([math.nextafter(line, towards) for line in exact])
    assert list(map(len, pieces)) == list(map(len, sliced(exact)))
    assert all(map(jts.is_valid, pieces))


def test_thinning_is_within_tolerance_and_near_the_fewest_points():
    dice = random.Random(4)
    geoms = [
        [[block(0, 0, 30, 20)]],
        [[block(0, 0, 5000, 10)], [block(0, 50, 900, 990)]],
    ]
    geoms.append([[ring((0, 0), (0, 0), (900, 0), (900, 0), (400, 5), (0, 900))]])
    for size in (40, 150, 600, 3000):
        for count in (7, 30, 120):
            geoms.append(
                [[make_star_ring([size * dice.uniform(0.7, 1) for _ in range(count)])]]
            )
    thinned = simplify_outlines(batch(geoms), 100)
    for geom, thin in zip(geoms, thinned.to_arrow().to_pylist()):
        laws.assert_valid_simplification(geom, thin, 100)
    fewest = sum(
        laws.min_simplified_point_count(shell, 100)
        for geom in geoms
        for (shell,) in geom
    )
    assert fewest <= len(thinned.points) <= 1.03 * fewest


SQUARE = write_wkb([[block(0, 0, 1, 1)]])


# These payloads are damaged on purpose.
@pytest.mark.parametrize(
    ("encoding", "payload"),
    [
        ("wkb", None),
        ("wkb", b""),
        ("wkb", SQUARE[:-1]),
        ("wkb", SQUARE + b"\0"),
        ("wkb", struct.pack("<BII", 1, 6, 1) + struct.pack("<BIdd", 1, 1, 0, 0)),
        ("wkb", struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1)),
        ("WKB", SQUARE),
        (None, SQUARE),
        ("geojson", b"\xff\xfe"),
        ("geojson", b"[1, 2]"),
        ("geojson", b'{"type": "Feature", "coordinates": []}'),
        ("geojson", b'{"type": "Point", "coordinates": [1, 2]} {}'),
        ("geojson", b'{"type": "Point", "coordinates": ["1", "2"]}'),
        ("geojson", b'{"type": "Polygon", "coordinates": [[1, 2]]}'),
        ("geojson", b'{"type": "LineString", "coordinates": [[[1, 2], [3, 4]]]}'),
        ("geojson", b'{"type": "Polygon", "coordinates": null}'),
    ],
)
def test_what_is_not_one_whole_geometry_is_unreadable(encoding, payload):
    assert decode_payload(encoding, payload) == (None, [])


def test_empty_members_and_heights_are_dropped():
    empty_point = struct.pack("<BIdd", 1, 1, math.nan, math.nan)
    high_point = struct.pack(">BIddd", 0, 1001, 1, 2, 3)
    as_wkb = (
        struct.pack("<BII", 1, 7, 3)
        + empty_point
        + struct.pack("<BII", 1, 3, 0)
        + high_point
    )
    members = [("Point", []), ("Polygon", []), ("Point", [1, 2, 3])]
    geometries = [{"coordinates": value, "type": name} for name, value in members]
    as_json = json.dumps(
        {"type": "GeometryCollection", "geometries": geometries}
    ).encode()
    for encoding, payload in (("wkb", as_wkb), ("geojson", as_json)):
        name, [(kind, [point])] = decode_payload(encoding, payload)
        assert (name, kind, point.tolist()) == ("GeometryCollection", "Point", [[1, 2]])


@pytest.mark.parametrize(
    ("encoding", "payload"),
    [
        ("wkb", SQUARE),
        ("geojson", b'{"type":"MultiPolygon","coordinates":[[[[0,1e1],[1,1]]],[]]}'),
    ],
)
def test_no_damaged_payload_raises(encoding, payload):
    outcomes = {
        decode_payload(encoding, copy)[0]
        for copy in generate_corrupted_copies(payload, 5000)
    }
    assert outcomes >= {None, "MultiPolygon"}


# A made-up file with a nested page tree, and with text that looks like PDF syntax but is not.
EDGE_CASE_PDF = assemble_pdf(
    [
        b"<</Type/Pages/Kids[3 0 R 4 0 R]/Count 2/MediaBox[10 20 610 820]/Resources 9 0 R>>",
        b"<</Type/Catalog/Pages 1 0 R>>",
        b"<</Type/Pages/Parent 1 0 R/Kids[5 0 R]/Count 1>>",
        b"<</Type/Page/Parent 1 0 R/MediaBox[0 0 100 50]/Contents 6 0 R/Annots[11 0 R]>>",
        b"<</Type/Page/Parent 3 0 R/Contents 7 0 R>>",
        make_stream_object(zlib.compress(b"second"), b"/Filter[/FlateDecode]"),
        b"<</Length 8 0 R>>\nstream\n(1 0 R endstream %d) Tj\nendstream",
        b"23",
        b"<</XObject<</Upstream 10 0 R>>>>",
        make_stream_object(bytes(range(256)), b"/Subtype/Image"),
        b"<</P 4 0 R/Contents(50% (nested) \\) >> stream)/Id<00ff>/Open false>>",
    ],
    root=2,
)
