"""Edge-case tests for layer validation, import, repair and updates."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from mapfolio.operators.perimeters import (
    LayerError,
    decode_layer,
    select_perimeters,
    with_status,
)
from mapfolio.operators.topology import FAULTS, RING_FAULTS, find_outline_faults
from mapfolio.sources.store import Table
from tests.support import laws
from tests.support.compare import collect_rows
from tests.support.geometry import normalise_geometry
from tests.support.inputs import (
    block,
    make_layer_df,
    generate_mosaic_outlines,
    ring,
    table,
)

SQUARE = block(0, 0, 6, 6)


def test_select_perimeters_rejects_invalid_schema(spark):
    layer_df = make_layer_df(spark, {"a": [[SQUARE]]})
    for invalid_df in (
        layer_df.drop("srid"),
        layer_df.withColumn("geom", F.flatten("geom")),
    ):
        with pytest.raises(LayerError, match="must be"):
            select_perimeters(invalid_df, "commune_code")


def test_decode_layer_accepts_any_table_with_encoded_geometries(spark):
    records = [
        ("a", json.dumps({"type": "Polygon", "coordinates": [SQUARE]})),
        ("b", None),
    ]
    layer_df = decode_layer(
        spark.createDataFrame(records, ["id", "shape"]), "shape", "geojson"
    )
    rows = collect_rows(with_status(select_perimeters(layer_df, "id")))
    actual = [(row["status"], normalise_geometry(row["geom"])) for row in rows]
    assert actual == [("sound", [[SQUARE]]), ("no_geometry", [])]


def generate_random_outlines(count: int, seed: int) -> dict[str, list]:
    """Generate outlines from random triangles and quadrilaterals on a small integer grid."""
    rng = random.Random(seed)

    def random_ring() -> list:
        x = rng.randint(0, 4)
        y = rng.randint(0, 4)
        vertex_count = rng.choice((3, 3, 3, 4))
        return ring(
            *(
                (x + rng.randint(0, 3), y + rng.randint(0, 3))
                for _ in range(vertex_count)
            )
        )

    factories = [
        lambda: [[random_ring()]],
        lambda: [[random_ring()], [random_ring()]],
        lambda: [[SQUARE, random_ring(), random_ring()]],
        lambda: [[SQUARE, block(1, 1, 5, 5)], [random_ring()]],
    ]
    return {f"t{i}": rng.choice(factories)() for i in range(count)}


INVALID_OUTLINES = {
    "flat_ring": [[ring((1, 1), (1, 1), (1, 1))]],
    "self_intersection": [[ring((0, 0), (4, 4), (4, 0), (0, 4))]],
    "crossing_rings": [[block(0, 0, 2, 2)], [block(1, 1, 3, 3)]],
    "overlapping_polygons": [[SQUARE], [block(1, 1, 2, 2)]],
    "misplaced_hole": [[SQUARE, block(7, 7, 8, 8)]],
    "split_interior": [[SQUARE, ring((0, 3), (3, 2), (6, 3), (3, 4))]],
}


def test_validity_matches_jts(spark, jts):
    outlines = (
        INVALID_OUTLINES
        | generate_random_outlines(900, seed=9)
        | generate_mosaic_outlines(jts, 40, seed=10)
    )
    faults = dict(
        find_outline_faults(make_layer_df(spark, outlines), "commune_code").collect()
    )
    assert [faults[name] for name in FAULTS] == list(FAULTS)
    for code, geom in outlines.items():
        fault = faults.get(code)
        actual = {"simple_rings": fault not in RING_FAULTS, "is_valid": fault is None}
        assert actual == laws.expected_validity(jts, geom), geom


def test_faults_are_detected_when_dense_tiles_are_split(spark, jts, small_groups):
    zigzag = [
        point for x in range(60) for point in ((x / 64, 1 / 64), (x / 64 + 1 / 128, 1))
    ]
    distant_points = [(5000, 0), (0, -5000)]
    self_intersecting = [*zigzag[:61], (0.52, 1), *zigzag[62:]]
    outlines = {
        "comb": [[ring(*zigzag, *distant_points)]],
        "crossed": [[ring(*self_intersecting, *distant_points)]],
    }
    outlines["holed"] = [[*outlines["comb"][0], block(1, -3, 2, -2)]]
    outlines["stray"] = [[*outlines["comb"][0], block(1, 2, 2, 3)]]
    faults = dict(
        find_outline_faults(make_layer_df(spark, outlines), "commune_code").collect()
    )
    assert faults == {"crossed": "self_intersection", "stray": "misplaced_hole"}
    assert {
        code for code, geom in outlines.items() if not jts.is_valid(geom)
    } == faults.keys()
