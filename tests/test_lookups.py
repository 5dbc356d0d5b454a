"""Compare spatial joins with JTS, including points on boundaries or in holes and a skewed tile."""

import math
import random

import pytest

from mapfolio.operators import binding, lookups
from tests.support.compare import assert_rows_match
from tests.support.geometry import compute_centred_frame, compute_measures
from tests.support.inputs import (
    TINY_LAYOUT,
    block,
    make_grid_df,
    generate_mosaic_outlines,
    make_perimeters_df,
    table,
)

pytestmark = pytest.mark.usefixtures("small_groups")


@pytest.fixture(scope="module")
def outlines(jts) -> dict:
    return generate_mosaic_outlines(jts, 12, seed=17)


@pytest.fixture(scope="module")
def sheets(outlines) -> list[tuple]:
    rng = random.Random(18)
    corners = [(rng.randint(-4, 12), rng.randint(-4, 10)) for _ in range(50)]
    return [
        (rng.choice(list(outlines)[1:]), 1, (x, y, x + 1, y + 1))
        for x, y in corners * 2
    ]


def frame(bbox: tuple) -> tuple:
    return compute_centred_frame(compute_measures([[block(*bbox)]]), 5, 3)


def test_visible_areas_match_jts(spark, jts, outlines, sheets):
    jts_geoms = {code: jts.load(geom) for code, geom in outlines.items()}
    expected = [
        {
            "gid": gid,
            "commune_code": code,
            "visible_m2": area,
            "is_own": code == perimeter_id,
        }
        for gid, (perimeter_id, _, bbox) in enumerate(sheets, 1)
        for code in outlines
        if (area := jts.clip(jts_geoms[code], *frame(bbox)).getArea()) > 1
    ]
    perimeters_df = make_perimeters_df(spark, outlines)
    visible_df = lookups.find_visible_outlines(
        make_grid_df(spark, sheets), perimeters_df, "commune_code", TINY_LAYOUT
    )
    assert_rows_match(visible_df.drop("frame_share"), expected)


def test_sites_are_assigned_to_covering_perimeter_with_lowest_id(
    spark, jts, outlines, sheets
):
    def find_covering_perimeter(x: float | None, y: float) -> str | None:
        if x is None or not math.isfinite(x):
            return None
        point = jts.point(x, y)
        return next(
            (code for code, outline in jts_geoms.items() if outline.covers(point)), None
        )

    jts_geoms = {code: jts.load(geom) for code, geom in sorted(outlines.items())}
    coords = [(x / 2, y / 2) for x in range(-1, 20) for y in range(-1, 14)]
    coords += [
        (None, 1.0),
        (math.nan, 1.0),
        (math.inf, 1.0),
        (-0.0, 0.0),
        *[(1.0, 1.0)] * 150,
    ]
    sites = [
        {"site_id": site_id, "x": x, "y": y} for site_id, (x, y) in enumerate(coords)
    ]
    inputs = table(spark, "theme_sites", sites), make_perimeters_df(spark, outlines)
    index_df = lookups.assign_sites_to_pages(
        *inputs, make_grid_df(spark, sheets), TINY_LAYOUT
    )
    expected = {
        site_id: find_covering_perimeter(*coord) for site_id, coord in enumerate(coords)
    }
    assert sorted(index_df.select("site_id", "perimeter_id").collect()) == list(
        expected.items()
    )


def test_table_of_contents_sort_ignores_case_accents_padding_and_unicode_form(spark):
    names = [None, " Zèbre ", "E\u0301te\u0301", "ÉTÉ", "", "Œuf", "eta"]
    entries = [(None, str(code), name, 2) for code, name in enumerate(names)]
    entries_df = spark.createDataFrame(
        entries, "book string, code string, name string, page_count long"
    )
    contents = (
        binding.table_of_contents(entries_df, "book", "code", "name")
        .orderBy("entry_no")
        .collect()
    )
    assert [row.sort_name for row in contents] == [
        "",
        "eta",
        "ete",
        "ete",
        "zebre",
        "œuf",
        None,
    ]
    assert [(row.first_page, row.last_page) for row in contents[:2]] == [(1, 2), (3, 4)]
