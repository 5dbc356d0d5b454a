"""Tests for sizing jobs on inputs not covered by the standard tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.operators import estimates, sizing
from mapfolio.operators.cover import minimize_sheets
from mapfolio.operators.families import cluster_window_sizes
from mapfolio.operators.perimeters import with_bounds, with_srid
from mapfolio.plans import inputs
from mapfolio.plans.statements import load_sql
from mapfolio.sources.tables import read_table
from tests.support import laws
from tests.support.compare import collect_rows
from tests.support.inputs import (
    TINY_LAYOUT,
    block,
    generate_mosaic_outlines,
    make_perimeters_df,
    table,
)
from tests.support.tables import grouped

VALID_LAYOUTS = [
    {"layout_id": n, **vars(TINY_LAYOUT.at_scale(1000.0 * n))} for n in (1, 2)
]
INVALID_LAYOUTS = [
    VALID_LAYOUTS[0] | {"layout_id": 3, "width_mm": math.nan},
    VALID_LAYOUTS[0] | {"layout_id": 4, "map_scale": math.inf},
    VALID_LAYOUTS[0] | {"layout_id": 5, "overlap_mm": 3.0},
    VALID_LAYOUTS[0] | {"layout_id": 6, "height_mm": None},
]


def test_cross_join_layouts_returns_same_rows_inlined_or_joined(spark):
    perimeters_df = make_perimeters_df(
        spark, dict.fromkeys("ab", [[block(0, 0, 1, 1)]])
    )
    layouts_df = table(spark, "layouts", VALID_LAYOUTS + INVALID_LAYOUTS)
    for max_inline in (1, 2):
        joined_df = sizing.cross_join_layouts(perimeters_df, layouts_df, max_inline)
        actual = sorted(
            joined_df.select("perimeter_id", "layout_id", "map_scale").collect()
        )
        assert actual == [(code, n, 1000 * n) for code in "ab" for n in (1, 2)]


def test_single_page_layouts_keeps_perimeters_when_no_layout_is_valid(spark):
    perimeters_df = make_perimeters_df(spark, {"a": [[block(0, 0, 8, 1)]]})
    result_df = sizing.single_page_layouts(
        perimeters_df, table(spark, "layouts", INVALID_LAYOUTS), TINY_LAYOUT
    )
    assert result_df.collect() == [("a", 0, None, None, 2000)]


@pytest.mark.parametrize("error", [0.1, 0.02])
def test_sample_grows_until_estimate_is_within_error_bound(spark, error, monkeypatch):
    row_id = F.col("id")
    vertices = [
        (0, 0),
        (3 + row_id % 23, row_id % 5),
        (row_id % 7, 5 + row_id % 11),
        (0, 0),
    ]
    triangle = G.make_multipolygon(
        G.polygon(G.line(*(G.point(x, y) for x, y in vertices)))
    )
    columns = {"perimeter_id": row_id.cast("string"), "geom": triangle}
    layer_df = with_srid(
        spark.range(6000).withColumns(columns).filter(G.area("geom") > 0)
    )
    layouts_df = table(spark, "layouts", VALID_LAYOUTS)
    exact_df = sizing.compare_layouts(with_bounds(layer_df), layouts_df)
    exact_totals = dict(exact_df.select("layout_id", "sheets").collect())
    # Underestimate the variance so the initial sample has only about 100 rows and must grow.
    monkeypatch.setattr(
        estimates, "GUESS_SPREAD", 10 * error / estimates.STANDARD_ERRORS
    )
    for row in estimates.estimate_sheet_totals(layer_df, layouts_df, error).collect():
        assert 0 < abs(row.estimated_sheets / exact_totals[row.layout_id] - 1) < error


def test_commune_sample_estimate_is_within_error_bound(spark, data_dir, duck):
    totals_query = duck.sql(load_sql("layout_comparison")).select("layout_id, sheets")
    exact_totals = dict(totals_query.fetchall())
    tables = inputs.layer(spark, data_dir), read_table(spark, data_dir, "layouts")
    rows = estimates.estimate_sheet_totals(*tables, error=0.1).collect()
    assert (
        0
        < max(
            abs(row.estimated_sheets / exact_totals[row.layout_id] - 1) for row in rows
        )
        < 0.1
    )


def test_shifted_pages_cover_every_mosaic(spark, jts):
    outlines = generate_mosaic_outlines(jts, 60, seed=12) | {
        "exact": [[block(0, 0, 8, 4)]]
    }
    covers = grouped(
        collect_rows(minimize_sheets(make_perimeters_df(spark, outlines), TINY_LAYOUT)),
        "perimeter_id",
    )
    for code, geom in outlines.items():
        laws.assert_pages_cover_geometry(jts, covers[code], geom, 4, 2)
    assert (covers["exact"][0]["sheets"], covers["exact"][0]["centred_sheets"]) == (
        4,
        9,
    )


@pytest.mark.parametrize(
    "widths", [[], [5, 5, 5], [1, 2, 2, 900], [*(1 + n / 1e4 for n in range(9)), 1e6]]
)
def test_clustering_handles_few_or_near_identical_sizes(spark, widths):
    widths = random.Random(13).sample(widths, len(widths))
    outlines = {str(i): [[block(0, 0, width, 1)]] for i, width in enumerate(widths)}
    rows = collect_rows(cluster_window_sizes(make_perimeters_df(spark, outlines)))
    assert len(rows) == len(widths)
    if rows:
        laws.assert_valid_clustering(rows)


@pytest.mark.parametrize("pages", [1, 4, 6])
def test_scale_for_page_budget_returns_first_scale_that_fits(spark, jts, pages):
    outlines = generate_mosaic_outlines(jts, 12, 5) | {
        "islands": [[block(x, x % 7, x + 1, x % 7 + 1)] for x in range(0, 40, 5)],
        "exact": [[block(0, 0, 16, 8)]],
    }
    expected = []
    for code, geom in outlines.items():
        scale, page_counts = 750, []
        while not page_counts or page_counts[-1] > pages:
            scale += 250
            page_counts.append(
                len(jts.grid({code: geom}, 4 * scale / 1000, 2 * scale / 1000))
            )
        expected.append((code, scale, page_counts[-1], page_counts[0]))
    result_df = sizing.scale_for_page_budget(
        make_perimeters_df(spark, outlines), TINY_LAYOUT, pages, 250
    )
    assert sorted(result_df.collect()) == sorted(expected)
