"""Sheet cutting tests: worked examples, and JTS comparisons on outlines that often touch cut lines."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mapfolio import A4_LANDSCAPE, Layout
from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import Box
from mapfolio.operators.cutting import SHEET_COLUMNS, build_grid, cut_sheets
from mapfolio.operators.extracts import clip_to_box, clip_windows
from mapfolio.operators.perimeters import select_perimeters, filter_valid_rows
from mapfolio.operators.sizing import with_sheet_total
from tests.support import laws
from tests.support.compare import assert_rows_match, collect_rows
from tests.support.geometry import BBOX_FIELDS, compute_measures, normalise_geometry
from tests.support.inputs import (
    TINY_LAYOUT,
    block,
    make_layer_df,
    generate_mosaic_outlines,
    make_perimeters_df,
    ring,
    table,
)
from tests.support.tables import grouped


def u_shape(width: int, arm_width: int) -> list:
    inner = [
        (width - arm_width, 7000),
        (width - arm_width, 2000),
        (arm_width, 2000),
        (arm_width, 7000),
    ]
    return [[ring((0, 0), (width, 0), (width, 7000), *inner, (0, 7000))]]


# Each case: outline, expected sheets as "<row><column>", per-sheet or total area in square kilometres.
EXAMPLES = {
    "fits": ([[block(0, 0, 3000, 2000)]], "11", [6]),
    "exact fit": ([[block(0, 0, 5425, 4078.125)]], "11", [22.123828125]),
    "rows only": ([[block(0, 0, 3000, 6000)]], "11 21", [9, 9]),
    "columns only": ([[block(0, 0, 8000, 2000)]], "11 12", [8, 8]),
    "two steps": (
        [[block(0, 0, 3000, 8156.25)]],
        "11 21 31",
        [6.1171875, 12.234375, 6.1171875],
    ),
    "one step, wide": ([[block(0, 0, 8000, 4078.125)]], "11 12 21 22", [8.15625] * 4),
    "columns per strip": (
        [
            [
                ring(
                    (0, 0),
                    (12000, 0),
                    (12000, 2000),
                    (3000, 2000),
                    (3000, 7000),
                    (0, 7000),
                )
            ]
        ],
        "11 12 13 21",
        [11.075, 10.85, 6.575, 10.5],
    ),
    "empty cell": (u_shape(12000, 2000), "11 12 13 21 23", [9.575, 10.85, 9.575, 7, 7]),
    "cell in a hole": (
        [[block(0, 0, 15000, 12000), block(4000, 3000, 11000, 9000)]],
        "11 12 13 21 23 31 32 33",
        138,
    ),
    "empty row": (
        [[block(0, 0, 1000, 1000)], [block(0, 11000, 1000, 12000)]],
        "11 31",
        [1, 1],
    ),
    "slanted": ([[ring((0, 0), (12000, 0), (0, 8000))]], "11 12 13 21 22", 48),
    "edge on a line": (
        [
            [
                ring(
                    (0, 0),
                    (8000, 0),
                    (8000, 3000),
                    (2000, 3000),
                    (2000, 6000),
                    (0, 6000),
                )
            ]
        ],
        "11 12 21",
        [12, 12, 6],
    ),
    "two parts": (u_shape(5000, 1000), "11 21", [13, 7]),
    "kept hole": (
        [[block(0, 0, 8000, 2000), block(1000, 500, 2000, 1500)]],
        "11 12",
        [7, 8],
    ),
    "null": (None, "", []),
    "empty": ([], "", []),
}


@pytest.fixture(scope="module")
def example_grid(spark) -> list[dict]:
    layer_df = make_layer_df(
        spark, {name: geom for name, (geom, *_) in EXAMPLES.items()}
    )
    return collect_rows(build_grid(layer_df, "commune_code"))


@pytest.fixture(scope="module")
def outlines(jts) -> dict:
    return generate_mosaic_outlines(jts, 300, seed=1)


@pytest.fixture(scope="module")
def mosaic_grid(jts, outlines) -> list[dict]:
    return jts.grid(outlines, 4, 2)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(example_grid, name):
    _, cells, areas = EXAMPLES[name]
    sheets = grouped(example_grid, "perimeter_id")[name]
    assert [
        f"{sheet['band_row']}{sheet['band_col']}" for sheet in sheets
    ] == cells.split()
    assert [sheet["num"] for sheet in sheets] == list(range(1, len(sheets) + 1))
    actual = [sheet["area_m2"] / 1e6 for sheet in sheets]
    assert (actual if isinstance(areas, list) else sum(actual)) == pytest.approx(
        areas, rel=1e-12
    )


def test_sheets_are_ordered_by_gid_and_preserve_geometry(example_grid):
    assert [sheet["gid"] for sheet in example_grid] == list(
        range(1, len(example_grid) + 1)
    )
    sheets = grouped(example_grid, "perimeter_id")
    assert list(sheets) == sorted(sheets)
    assert normalise_geometry(sheets["fits"][0]["geom"]) == EXAMPLES["fits"][0]
    assert sheets["two parts"][1]["polygons"] == 2
    assert len(sheets["kept hole"][0]["geom"][0]) == 2


def test_rectilinear_shapes_match_known_totals(spark):
    shapes = [
        [[block(0, 0, 5, 5)]],
        [[ring((0, 0), (5, 0), (5, 1), (1, 1), (1, 5), (0, 5))]],
        [[ring((0, 0), (5, 0), (5, 5), (4, 5), (4, 1), (1, 1), (1, 5), (0, 5))]],
        [[block(0, 0, 5, 5), block(1, 1, 4, 4)]],
        [[block(0, 0, 1, 1)], [block(4, 4, 5, 5)]],
        [[block(0, 0, 1, 1)]],
    ]

    def make_outline(k: int) -> list:
        x = 300_000 + 40_000 * (k % 125)
        y = 6_000_000 + 40_000 * (k // 125)
        x_scale = 175.0 * (1 + k % 31)
        y_scale = 140.625 * (1 + k % 29)
        return [
            [[(x + a * x_scale, y + b * y_scale) for a, b in r] for r in p]
            for p in shapes[k % 6]
        ]

    grid_df = build_grid(
        make_layer_df(spark, {f"{k:05d}": make_outline(k) for k in range(1500)}),
        "commune_code",
    )
    totals = grid_df.agg(
        F.count("*"), F.max("gid"), F.max("num"), F.sum("area_m2")
    ).first()
    assert totals == (9072, 9072, 30, 97_309_037_109.375)


def test_grid_matches_jts_across_partitions_and_arrow_batches(
    spark, jts, outlines, mosaic_grid
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sheets = collect_rows(
        build_grid(make_layer_df(session, outlines), "commune_code", TINY_LAYOUT).drop(
            "srid"
        )
    )
    for sheet in sheets:
        geom = normalise_geometry(sheet.pop("geom"))
        assert jts.is_valid(geom)
        sheet["holes"] = compute_measures(geom)["holes"]
    assert_rows_match(sheets, mosaic_grid)


def test_sheet_counts_match_jts_without_second_cut(spark, outlines, mosaic_grid):
    counts_df = with_sheet_total(make_perimeters_df(spark, outlines), TINY_LAYOUT)
    expected = Counter(sheet["perimeter_id"] for sheet in mosaic_grid)
    assert dict(counts_df.select("perimeter_id", "sheets").collect()) == expected


def test_extracts_match_jts(spark, jts, outlines, small_groups):
    rng = random.Random(2)
    codes = [*outlines, *["00000"] * 150, "unknown", None]
    boxes = [
        (0, 0, 0, 1),
        (2, 0, 1, 1),
        (None, 0, 1, 1),
        (0, 0, math.nan, 1),
        (0, 0, 1, math.inf),
    ]
    for _ in range(1500):
        x, y = rng.randint(-2, 7), rng.randint(-2, 6)
        boxes.append((x, y, x + rng.randint(1, 6), y + rng.randint(1, 6)))
    windows = [
        {
            "window_id": window_id,
            "commune_code": rng.choice(codes),
            **dict(zip(BBOX_FIELDS, box)),
        }
        for window_id, box in enumerate(boxes)
    ]
    expected = [laws.expected_extract(jts, window, outlines) for window in windows]
    assert len({extract["status"] for extract in expected}) == 5
    windows_df = table(spark, "clip_windows", windows)
    extracts = collect_rows(
        clip_windows(windows_df, make_perimeters_df(spark, outlines), "commune_code")
    )
    assert all(
        jts.is_valid(normalise_geometry(geom))
        for row in extracts
        if (geom := row.pop("geom"))
    )
    assert_rows_match(extracts, expected)


def test_many_windows_on_high_vertex_outline_match_jts(spark, jts):
    angles = [math.tau * step / 3000 for step in range(3000)]
    vertices = [
        (100 + 30 * math.sin(9 * a)) * complex(math.cos(a), math.sin(a)) for a in angles
    ]
    outlines = {
        "flower": [
            [ring(*((p.real, p.imag) for p in vertices)), block(-20, -20, 20, 20)]
        ]
    }
    rng, windows = random.Random(4), []
    for window_id in range(300):
        x = rng.randint(-180, 130)
        y = rng.randint(-180, 130)
        side = rng.choice([5, 40, 90, 400])
        box = dict(zip(BBOX_FIELDS, (x, y, x + side, y + side)))
        windows.append({"window_id": window_id, "commune_code": "flower", **box})
    windows_df = table(spark, "clip_windows", windows)
    extracts_df = clip_windows(
        windows_df, make_perimeters_df(spark, outlines), "commune_code"
    ).drop("geom")
    extracts_by_id = {row["window_id"]: row for row in collect_rows(extracts_df)}
    assert len(extracts_by_id) == len(windows)
    expected = [laws.expected_extract(jts, window, outlines) for window in windows[::5]]
    assert_rows_match(
        [extracts_by_id[window["window_id"]] for window in windows[::5]], expected
    )


def test_clip_reports_geometry_type(spark):
    notched = ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 2), (0, 2))
    outlines_by_type = {
        "Polygon": [[block(0, 1, 2, 2)]],
        "LineString": [[block(-5, 0, 9, 1)]],
        "Point": [[block(-1, 0, 0, 1)]],
        "MultiPolygon": [[block(0, 0, 1, 2)], [block(2, 0, 3, 2)]],
        "GeometryCollection": [[notched]],
    }
    clipped_df = clip_to_box(
        make_perimeters_df(spark, outlines_by_type),
        Box(*map(F.lit, (0.0, 1.0, 3.0, 3.0))),
    )
    types_df = clipped_df.select("perimeter_id", G.geometry_type(F.col("shape")))
    assert dict(types_df.collect()) == {name: name for name in outlines_by_type}


def test_cut_sheets_avoids_shuffle_and_pushes_down_filters(spark, target, capsys):
    make_layer_df(spark, {"fits": EXAMPLES["fits"][0]}).write.parquet(target)
    perimeters_df = select_perimeters(
        spark.read.parquet(target), "commune_code", "region_code = '28'"
    )
    cut_sheets(filter_valid_rows(perimeters_df), A4_LANDSCAPE).select(
        *SHEET_COLUMNS
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("slice_between(") == plan.count("slice_each(") == 1
    assert plan.count(") ArrowEvalPython") == 2
    assert "EqualTo(region_code,28)" in plan and "commune_name" not in plan


def test_geometry_expressions(spark):
    box = Box(*map(F.lit, (0, 0, 4, 3)))
    translated = G.translate(G.make_multipolygon(G.box_to_polygon(box)), 10, -1).alias(
        "geom"
    )
    (row,) = collect_rows(
        spark.range(1).select(translated).select("geom", G.area("geom").alias("area"))
    )
    assert normalise_geometry(row["geom"]) == [
        [ring((10, -1), (10, 2), (14, 2), (14, -1))]
    ]
    assert row["area"] == 12


def test_layout_dimensions_are_not_rounded():
    assert (A4_LANDSCAPE.ground_width, A4_LANDSCAPE.ground_height) == (5425, 4078.125)
    assert (A4_LANDSCAPE.frame_width, A4_LANDSCAPE.frame_height) == (5675, 4328.125)
    assert A4_LANDSCAPE.at_scale(2500).ground_width == 542.5


@pytest.mark.parametrize(
    "numbers",
    [(9, 3, 3, 1), (9, 3, -1, 1), (9, 3, 1, 0), (9, None, 1, 1), (math.inf, 3, 1, 1)],
)
def test_invalid_layout_is_rejected(numbers):
    with pytest.raises(ValueError):
        Layout(*numbers)
