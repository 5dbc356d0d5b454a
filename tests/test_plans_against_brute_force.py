"""Check plans with no SQL equivalent against JTS and plain Python reference implementations."""

import statistics
import struct
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from mapfolio.operators.sheets import FRAME_COLUMNS
from mapfolio.plans import grids, layers, pages, sheets, sizing
from mapfolio.plans.statements import load_sql
from tests.support import laws
from tests.support.compare import assert_rows_match
from tests.support.geometry import (
    BBOX_FIELDS,
    H,
    W,
    compute_centred_frame,
    compute_measures,
    extract_members,
    normalise_geometry,
)
from tests.support.pdf import expected_bundles, read_pdf
from tests.support.tables import grouped, is_intact, get_latest_records


def get_regions_by_commune(tables) -> dict:
    return {row["commune_code"]: row["region_code"] for row in tables.rows("communes")}


def count_sheets_per_commune(tables) -> Counter:
    return Counter(sheet["perimeter_id"] for sheet in tables.commune_grid)


@pytest.mark.plan(run=grids.national_grid_build)
def test_national_grid_build(result, tables):
    regions = get_regions_by_commune(tables)
    expected = (
        s | {"region_code": regions[s["perimeter_id"]]} for s in tables.commune_grid
    )
    assert_rows_match(result.rows, expected)


@pytest.mark.plan(run=pages.grouping_atlas_end_to_end)
def test_grouping_atlas_end_to_end(result, tables, jts):
    expected = []
    for code, atlas_sheets in grouped(
        jts.grid(tables.unions("grouping_code")), "perimeter_id"
    ).items():
        path = f"output/{code}Territoire.pdf"
        pdf_pages = read_pdf((result.target / path).read_bytes())
        sorted_sheets = sorted(atlas_sheets, key=lambda sheet: f"{sheet['num']}.")
        for page_no, (sheet, page) in enumerate(
            zip(sorted_sheets, pdf_pages, strict=True), 1
        ):
            title = f"{code} ({sheet['num']}/{len(atlas_sheets)})"
            file_name = f"{code}_{sheet['num']}.pdf"
            assert f"<{title.encode().hex()}> Tj" in page["content"].decode()
            frame = dict(
                zip(FRAME_COLUMNS, compute_centred_frame(sheet, 5675, 4328.125))
            )
            bundle_fields = {
                "bundle_path": path,
                "page_no": page_no,
                "page_count": len(atlas_sheets),
            }
            expected.append(
                sheet | frame | bundle_fields | {"title": title, "file_name": file_name}
            )
    assert_rows_match(result.rows, expected)


def read_stored_sheets(result) -> list[dict]:
    """Read the stored sheets directly from Parquet with PyArrow."""
    columns = [name for name in result.columns if name != "recut"]
    return pq.read_table(result.target / "sheets", columns=columns).to_pylist()


@pytest.mark.plan(run=grids.window_clip)
def test_window_clip(result, tables, jts):
    windows = tables.rows("clip_windows")
    expected = (
        laws.expected_extract(jts, window, tables.communes) for window in windows
    )
    assert_rows_match(result.rows, expected)


def get_latest_accepted_records(tables) -> dict:
    return get_latest_records(
        tables.accepted_records, ["commune_code"], ["issued_at", "record_id"]
    )


@pytest.mark.plan(run=layers.stream_layer_import)
def test_stream_layer_import(result, tables):
    version_counts = Counter(
        record["commune_code"] for record in tables.accepted_records
    )
    expected = (
        record | compute_measures(record["geom"]) | {"versions": version_counts[code]}
        for code, record in get_latest_accepted_records(tables).items()
    )
    assert_rows_match(result.rows, expected)


@pytest.mark.plan(run=layers.delivery_geometry_types)
def test_delivery_geometry_types(result, tables):
    decoded_records = [
        r | {"type": r["geometry"]["type"]} for r in tables.records if r["geometry"]
    ]
    expected = (
        {
            "payload_format": encoding,
            "geometry_type": geom_type,
            "is_collection": geom_type == "GeometryCollection",
            "records": len(records),
            "polygons": sum(len(record["geom"]) for record in records),
            "line_strings": sum(
                len(extract_members(r["geometry"], "LineString")) for r in records
            ),
            "lone_points": sum(
                len(extract_members(r["geometry"], "Point")) for r in records
            ),
            "without_polygon": sum(not record["geom"] for record in records),
        }
        for (encoding, geom_type), records in grouped(
            decoded_records, "payload_format", "type"
        ).items()
    )
    assert_rows_match(result.rows, expected)


@pytest.mark.plan(run=layers.commune_colouring)
def test_commune_colouring(result, tables, duck):
    rows = result.rows
    assert sorted(row["commune_code"] for row in rows) == sorted(tables.communes)
    edges = [row[:2] for row in duck.sql(load_sql("commune_neighbours")).fetchall()]
    laws.assert_valid_colouring(rows, edges, "commune_code")


@pytest.mark.plan(run=sheets.grid_edition_diff)
def test_grid_edition_diff(result, tables):
    old_sheets = grouped(tables.rows("stored_sheets"), "perimeter_id", "num")
    new_sheets = {
        (sheet["perimeter_id"], sheet["num"]): sheet for sheet in tables.commune_grid
    }

    def diff_sheet(key: tuple) -> dict:
        old = min(old_sheets.get(key, []), key=lambda sheet: sheet["gid"], default={})
        old, new = old and old | compute_measures(old["geom"]), new_sheets.get(key, {})
        status = "dropped" if old else "added"
        if old and new:
            moved = any(
                abs(a - b) > 125
                for a, b in zip(
                    compute_centred_frame(old, 0, 0), compute_centred_frame(new, 0, 0)
                )
            )
            status = "moved" if moved else "steady"
        return {
            "perimeter_id": key[0],
            "num": key[1],
            "status": status,
            "old_gid": old.get("gid"),
            "old_area_m2": old.get("area_m2"),
            "new_area_m2": new.get("area_m2"),
        }

    assert_rows_match(result.rows, map(diff_sheet, {*old_sheets, *new_sheets}))


@pytest.mark.plan(run=sheets.sheet_absorption)
def test_sheet_absorption(result, tables):
    expected = laws.expected_absorption(tables.rows("stored_sheets"), W, H)
    assert_rows_match(result.rows, expected)


@pytest.mark.plan(run=sheets.department_sheet_lookup)
def test_department_sheet_lookup(result, tables, jts):
    atlases = grouped(jts.grid(tables.departments, 4 * W, 4 * H), "perimeter_id")
    expected = []
    for commune in tables.sound("communes"):
        outline, bbox, visible_areas = (
            jts.load(commune["geom"]),
            compute_measures(commune["geom"]),
            {},
        )
        for sheet in atlases.get(commune["department_code"], []):
            w, s, e, n = compute_centred_frame(sheet, 22700, 17312.5)
            overlaps_bbox = (
                w < bbox["xmax"]
                and e > bbox["xmin"]
                and s < bbox["ymax"]
                and n > bbox["ymin"]
            )
            if overlaps_bbox and (area := jts.clip(outline, w, s, e, n).getArea()) > 1:
                visible_areas[sheet["num"]] = area
        best_nums = [
            num
            for num, area in visible_areas.items()
            if area >= max(visible_areas.values()) - 1
        ]
        for num, area in visible_areas.items():
            expected.append(
                commune
                | {"num": num, "shown_m2": area, "is_best": num == min(best_nums)}
            )
    assert_rows_match(result.rows, expected)


@pytest.mark.parametrize(
    "order",
    [
        pytest.param("name", marks=pytest.mark.plan(run=pages.bundle_merge)),
        pytest.param(
            "number", marks=pytest.mark.plan(run=pages.bundle_merge_by_number)
        ),
    ],
)
def test_bundle_merge(result, tables, order):
    expected = expected_bundles(tables.pages, order)
    root = result.target / "bundles"
    assert_rows_match(result.rows, expected)
    assert sum(path.is_file() for path in root.rglob("*")) == len(expected)
    for bundle in expected:
        assert (
            read_pdf((root / bundle["bundle_path"][1:]).read_bytes()) == bundle["pages"]
        )


@pytest.mark.plan(run=pages.page_preflight)
def test_page_preflight(result, tables):
    def inspect_file(file: dict) -> dict:
        content = file["file_bytes"]
        if is_intact(content):
            pdf_pages = read_pdf(content)
            return file | {
                "status": "intact",
                "page_count": len(pdf_pages),
                "paper": pdf_pages[0]["paper"],
            }
        status = "cut_off" if content and content.startswith(b"%PDF-") else "not_pdf"
        status = {None: "unread", b"": "empty"}.get(content, status)
        return file | {"status": status, "page_count": None, "paper": None}

    expected = []
    for files in grouped(map(inspect_file, tables.pages), "folder").values():
        most_common_size = min(
            statistics.multimode(f["paper"] for f in files if f["paper"]), default=None
        )
        for file in files:
            file["width_pt"], file["height_pt"] = file["paper"] or (None, None)
            expected.append(
                file
                | {"odd_paper": file["paper"] and file["paper"] != most_common_size}
            )
    assert_rows_match(result.rows, expected)


@pytest.mark.plan(run=sizing.sheet_total_estimate)
def test_sheet_total_estimate(result, duck):
    exact_rows = duck.sql(load_sql("layout_comparison")).to_arrow_table().to_pylist()
    exact_totals = {row["layout_id"]: row["sheets"] for row in exact_rows}
    rows = result.rows
    for row in rows:
        total = exact_totals[row["layout_id"]]
        assert abs(row.pop("estimated_sheets") - total) <= max(0.02 * total, 5)
    assert_rows_match(
        rows, (row | {"fitting": row["single_sheet"]} for row in exact_rows)
    )


@pytest.mark.plan(run=sizing.fewest_sheets_cover)
def test_fewest_sheets_cover(result, tables, jts):
    rows = result.rows
    covers = grouped(rows, "commune_code")
    centred_counts = {
        code: cover[0]["centred_sheets"] for code, cover in covers.items()
    }
    assert centred_counts == count_sheets_per_commune(tables)
    for code, cover in covers.items():
        laws.assert_pages_cover_geometry(jts, cover, tables.communes[code], W, H)
    assert len(rows) < 0.97 * len(tables.commune_grid)


@pytest.mark.plan(run=sizing.extent_quantiles)
def test_extent_quantiles(result, tables):
    def compute_required_scale(commune: dict) -> float:
        west, south, east, north = (
            compute_measures(commune["geom"])[name] for name in BBOX_FIELDS
        )
        return max((east - west) * 1000 / 217, (north - south) * 1000 / 163.125)

    regions = grouped(tables.sound("communes"), "region_code")
    rows = result.rows
    assert len(rows) == len(regions)
    for row in rows:
        scales = sorted(map(compute_required_scale, regions[row["region_code"]]))
        assert (row["commune_count"], row["max_scale"]) == (len(scales), scales[-1])
        for column, quantile in {
            "scale_p50": 0.5,
            "scale_p90": 0.9,
            "scale_p99": 0.99,
        }.items():
            min_rank = max(int(np.floor((quantile - 0.005) * len(scales))), 1)
            assert (
                row[column]
                in scales[min_rank - 1 : int(np.ceil((quantile + 0.005) * len(scales)))]
            )


@pytest.mark.plan(run=sizing.sheet_count_model)
def test_sheet_count_model(result, tables):
    rows = result.rows
    assert {
        row["commune_code"]: row["sheets"] for row in rows
    } == count_sheets_per_commune(tables)
    assert all(
        row["held_out"] == (row["commune_code"][-1] in "0123456") for row in rows
    )
    assert all(1 <= row["predicted"] < np.inf for row in rows)
    train_median = statistics.median(
        row["sheets"] for row in rows if not row["held_out"]
    )
    held_out = [row for row in rows if row["held_out"]]
    total_abs_error = sum(abs(row["predicted"] - row["sheets"]) for row in held_out)
    assert total_abs_error <= 0.25 * sum(
        abs(train_median - row["sheets"]) for row in held_out
    )


@pytest.mark.plan(run=sizing.window_format_clusters)
def test_window_format_clusters(result, tables):
    rows = result.rows
    assert sorted(row["commune_code"] for row in rows) == sorted(tables.communes)
    points = np.log([(row["width_m"], row["height_m"]) for row in rows])
    assert laws.assert_valid_clustering(rows) <= 1.1 * laws.best_k_means_cost(
        points, 6, runs=10
    )
