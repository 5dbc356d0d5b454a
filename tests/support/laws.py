"""Brute-force references for jobs SQL cannot express, and invariant checks for non-unique results."""

import math
from collections import defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from tests.support.geometry import (
    BBOX_FIELDS,
    Jts,
    compute_measures,
    normalise_geometry,
    get_rings,
)
from tests.support.inputs import block
from tests.support.tables import grouped


def expected_strips(
    jts: Jts, outlines: dict, width: float, height: float
) -> list[dict]:
    kinds = {(0, 0): "empty", (0, 1): "contact", (1, 0): "area", (1, 1): "mixed"}
    strips = []
    for code, geom in outlines.items():
        for row, strip in jts.strips(geom, width, height):
            box = strip["box"]
            extent = box["xmax"] - box["xmin"] if box else 0
            is_wide = extent > width
            strips.append(
                {
                    "perimeter_id": code,
                    "band_row": row,
                    "kind": kinds[bool(strip["geom"]), strip["contacts"]],
                    **(box or dict.fromkeys(BBOX_FIELDS)),
                    "area_m2": (
                        compute_measures(strip["geom"])["area_m2"]
                        if strip["geom"]
                        else 0
                    ),
                    "polygons": len(strip["geom"]),
                    "wide": is_wide,
                    "col_count": int(extent // width + 1 if is_wide else bool(box)),
                }
            )
    return strips


def expected_extract(jts: Jts, window: dict, outlines: dict) -> dict:
    base_row = window | dict.fromkeys(
        (*BBOX_FIELDS, "polygons", "holes", "area_m2", "outline_m")
    )
    west, south, east, north = bounds = [window[name] for name in BBOX_FIELDS]
    if (
        None in bounds
        or not all(map(math.isfinite, bounds))
        or west >= east
        or south >= north
    ):
        return base_row | {"status": "bad_window"}
    if window["commune_code"] not in outlines:
        return base_row | {"status": "no_commune"}
    clipped = jts.describe(
        jts.clip(jts.load(outlines[window["commune_code"]]), *bounds)
    )
    if clipped["geom"]:
        return base_row | compute_measures(clipped["geom"]) | {"status": "clipped"}
    return base_row | {"status": "contact" if clipped["contacts"] else "outside"}


def expected_validity(jts: Jts, geom: list) -> dict:
    rings = ([point for point, _ in groupby(ring)] for ring in get_rings(geom))
    all_simple = all(
        len(set(ring)) >= 3 and jts.load([[ring]]).isSimple() for ring in rings
    )
    return {"simple_rings": all_simple, "is_valid": all_simple and jts.is_valid(geom)}


def expected_absorption(sheets: list[dict], width: float, height: float) -> list[dict]:
    """Group sheets greedily, always merging the pair with the smallest combined bbox that fits."""
    rows = []
    for code, perimeter_sheets in grouped(sheets, "perimeter_id").items():
        boxes = {
            sheet["gid"]: [
                compute_measures(sheet["geom"])[name] for name in BBOX_FIELDS
            ]
            for sheet in perimeter_sheets
        }
        members = {gid: [gid] for gid in boxes}

        def find_candidates(pairs, boxes=boxes):
            for a, b in map(sorted, pairs):
                west, south = map(min, boxes[a][:2], boxes[b][:2])
                east, north = map(max, boxes[a][2:], boxes[b][2:])
                if east - west <= width and north - south <= height:
                    yield (east - west) * (north - south), a, b, [
                        west,
                        south,
                        east,
                        north,
                    ]

        candidates = list(find_candidates(combinations(boxes, 2)))
        while candidates:
            _, target_gid, source_gid, boxes[target_gid] = min(candidates)
            members[target_gid] += members.pop(source_gid)
            candidates = [
                candidate
                for candidate in candidates
                if not {target_gid, source_gid} & set(candidate[1:3])
            ]
            candidates += find_candidates(
                (target_gid, other) for other in members if other != target_gid
            )
        for number, (group_gid, gids) in enumerate(sorted(members.items()), 1):
            group = {"group_gid": group_gid, "group_size": len(gids), "new_num": number}
            group |= dict(zip(BBOX_FIELDS, boxes[group_gid]), perimeter_id=code)
            rows += [{"gid": gid, **group} for gid in gids]
    return rows


def assert_valid_colouring(
    rows: list[dict], pairs: list[tuple[str, str]], key: str
) -> None:
    colours = {row[key]: row["tint"] for row in rows}
    neighbour_colours = defaultdict(list)
    for code, neighbour in pairs:
        neighbour_colours[code].append(colours[neighbour])
    for row in rows:
        assert row["neighbours"] == len(neighbour_colours[row[key]])
        assert row["tint"] >= 1 and row["tint"] not in neighbour_colours[row[key]]
        assert set(range(1, row["tint"])) <= set(neighbour_colours[row[key]])


def _distance_from_segment(points: np.ndarray, first: int, last: int) -> float:
    """Return the maximum distance of intermediate points from the ``first``-``last`` segment."""
    relative_points = points[first : last + 1] - points[first]
    segment = points[last] - points[first]
    projections = (
        ((relative_points / segment).real.clip(0, 1) * segment) if segment else 0
    )
    return np.abs(relative_points - projections).max()


def min_simplified_point_count(ring: list, tolerance: float) -> int:
    """Return the minimum point count of a simplified ring by brute force, at least 4 (a triangle)."""
    points = np.array([complex(*point) for point in ring])
    min_counts = [1]
    for last in range(1, len(ring)):
        starts_by_count = sorted(range(last), key=min_counts.__getitem__)
        valid_starts = (
            first
            for first in starts_by_count
            if _distance_from_segment(points, first, last) <= tolerance
        )
        min_counts.append(min_counts[next(valid_starts)] + 1)
    return max(min_counts[-1], 4)


def assert_valid_simplification(
    original: list, simplified: list, tolerance: float
) -> None:
    simplified = normalise_geometry(simplified)
    assert list(map(len, simplified)) == list(map(len, original))
    for before, after in zip(get_rings(original), get_rings(simplified)):
        assert after[0] == before[0] and len(set(after)) >= 3
        points, reachable_indices = np.array([complex(*point) for point in before]), [0]
        for point in after[1:]:
            matching_indices = np.flatnonzero(points == complex(*point))
            reachable_indices = [
                last
                for last in matching_indices
                if any(
                    first < last
                    and _distance_from_segment(points, first, last) <= tolerance
                    for first in reachable_indices
                )
            ]
        assert len(before) - 1 in reachable_indices


def assert_valid_anchor(jts: Jts, row: dict, geom: list, tolerance: float) -> None:
    outline = jts.load(geom)
    anchor = jts.point(row["anchor_x"], row["anchor_y"])
    assert outline.contains(anchor)
    assert row["clearance_m"] == pytest.approx(
        outline.getBoundary().distance(anchor), abs=1e-6
    )
    assert row["clearance_m"] >= jts.greatest_clearance(geom) - tolerance


def assert_pages_cover_geometry(
    jts: Jts, pages: list[dict], geom: list, width: float, height: float
) -> None:
    assert sorted(page["num"] for page in pages) == list(range(1, len(pages) + 1))
    assert pages[0]["sheets"] == len(pages) <= pages[0]["centred_sheets"]
    for page in pages:
        assert page["xmax"] - page["xmin"] <= width + 1e-6
        assert page["ymax"] - page["ymin"] <= height + 1e-6
    page_polygons = [[block(*(page[name] for name in BBOX_FIELDS))] for page in pages]
    assert jts.area_outside(geom, page_polygons) < 1e-4


def assert_valid_clustering(rows: list[dict], max_clusters: int = 6) -> float:
    """Check the invariants of a k-means result and return its sum of squared distances."""
    points = np.log([(row["width_m"], row["height_m"]) for row in rows])
    clusters = sorted(
        {(row["family"], row["family_width_m"], row["family_height_m"]) for row in rows}
    )
    num_clusters = min(max_clusters, len(np.unique(points, axis=0)))
    assert [label for label, *_ in clusters] == list(range(1, num_clusters + 1))
    assert all(a[1:] < b[1:] for a, b in pairwise(clusters))
    centroids = np.log(clusters)[:, 1:]
    labels = np.array([row["family"] - 1 for row in rows])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    for label, centroid in enumerate(centroids):
        assert math.dist(points[labels == label].mean(axis=0), centroid) <= 0.05
    return squared_distances.min(axis=1).sum()


def best_k_means_cost(points: np.ndarray, num_clusters: int, runs: int) -> float:
    costs = []
    for seed in range(runs):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), num_clusters, False
        )
        for _ in range(300):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            new_centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)
