"""Validate outlines against the Simple Features rules and repair invalid ones.

Both operations work on a table of edges. Edges are compared only within the same outline and tile.
Tiles are a few edges wide, so the cost scales linearly with the vertex count and a large outline
is distributed across tasks.
Inputs must have a unique key column and a ``geom`` with closed rings and finite coordinates.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import is_finite
from mapfolio.functions.edges import EDGE_COLUMNS, Edge, ring_edges
from mapfolio.functions.reuse import built_once
from mapfolio.operators.groups import enclosed_by
from mapfolio.operators.perimeters import with_fields
from mapfolio.operators.skew import fan_out_join
from mapfolio.operators.spatial import (
    RING_KEY,
    TILE_KEY,
    Tiling,
    explode_rings,
    undirected_edges,
    with_ring_orientation,
)
from mapfolio.runtime import reliable_checkpoint

# Topology faults in reporting priority order, most basic first.
FAULTS = (
    "flat_ring",
    "self_intersection",
    "crossing_rings",
    "overlapping_polygons",
    "misplaced_hole",
    "split_interior",
)
RING_FAULTS = FAULTS[:2]
# Tile side length, as a multiple of the outline's mean edge length.
EDGES_PER_TILE = 4
# Edges per task for one tile or tile row. Larger groups are salted across several tasks.
EDGES_PER_SALT = 1_000
# Crossing points snap to a grid with this many steps per metre, so coincident ones compare equal.
CROSSING_STEPS_PER_M = 1 << 20

_EDGE_KEY = (*RING_KEY, "edge_no")


def find_outline_faults(outlines: DataFrame, key: str) -> DataFrame:
    """Return one row per invalid outline, with ``fault`` set to its first match in ``FAULTS``."""
    return _analyze_topology(outlines, key, for_repair=False)[0]


def repair_outlines(outlines: DataFrame, key: str) -> DataFrame:
    """Return :func:`find_outline_faults` rows with a repaired ``geom``, null if it has no area.

    Polygon interiors follow the even-odd rule, so both loops of a self-intersecting ring are kept
    and a hole outside its shell becomes a separate polygon. Overlapping polygons are unioned.
    """
    faults, depths = _analyze_topology(outlines, key, for_repair=True)
    orientation = F.sign("left_depth") - F.sign("right_depth")
    repaired = enclosed_by(
        depths.withColumn("sense", orientation).filter(F.col("sense") != 0), [key]
    )
    return faults.join(repaired.filter(F.array_size("geom") > 0), key, "left")


def clean_multipolygon(geom: Column) -> Column:
    """Drop non-finite points, close rings, then drop rings under four points and empty polygons."""

    def close_ring(ring: Column) -> Column:
        is_open = ~F.get(ring, 0).eqNullSafe(F.get(ring, F.array_size(ring) - 1))
        return F.when(is_open, F.array_append(ring, ring[0])).otherwise(ring)

    def drop_non_finite_points(ring: Column) -> Column:
        return F.filter(
            ring, lambda point: is_finite(point["x"]) & is_finite(point["y"])
        )

    def drop_short_rings(rings: Column) -> Column:
        return F.filter(rings, lambda ring: F.array_size(ring) >= 4)

    polygons = F.transform(
        G.map_rings(G.map_rings(geom, drop_non_finite_points), close_ring),
        drop_short_rings,
    )
    return F.filter(polygons, lambda rings: F.array_size(rings) > 0)


def _analyze_topology(
    outlines: DataFrame, key: str, for_repair: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the outline faults and the coverage depths on both sides of each segment.

    A single simple ring is already valid, so depths are computed only for multi-ring outlines and,
    when ``for_repair`` is set, for self-intersecting single-ring outlines.
    """
    rings = _prepare_rings(outlines, key)
    intersections = reliable_checkpoint(
        _find_edge_intersections(_explode_ring_edges(rings), key)
    )
    degenerate_rings = rings.filter(F.col("edge_count") < 3).select(
        key, F.lit("flat_ring").alias("fault")
    )
    edge_fault = F.when(_equi_join_condition(RING_KEY), "self_intersection").when(
        ~F.col("touch"), "crossing_rings"
    )
    faults = degenerate_rings.unionByName(
        intersections.select(key, edge_fault.alias("fault")).filter(
            F.isnotnull("fault")
        )
    )

    candidates = outlines.filter(G.ring_count("geom") > 1)
    if for_repair:
        single_ring_outlines = outlines.filter(G.ring_count("geom") == 1)
        candidates = candidates.unionByName(
            single_ring_outlines.join(intersections, key, "left_semi")
        )
    segments = reliable_checkpoint(
        _split_at_intersections(
            _explode_ring_edges(_prepare_rings(candidates, key)), intersections, key
        )
    )
    depths = _coverage_depths(segments, key)
    depths = reliable_checkpoint(depths) if for_repair else depths
    faults = faults.unionByName(
        _find_nesting_faults(segments, depths, intersections, key)
    )
    priority = F.array_position(F.lit(list(FAULTS)), F.col("fault"))
    return faults.groupBy(key).agg(F.min_by("fault", priority).alias("fault")), depths


def _prepare_rings(outlines: DataFrame, key: str) -> DataFrame:
    """Return rings with repeated points removed, along with their outline's ``tile`` size."""
    prepared = with_fields(outlines.select(key, "geom"), _ring_preparation_struct())
    rings = with_ring_orientation(
        explode_rings(prepared.select(key, "tile", F.col("distinct").alias("geom")))
    )
    return rings.withColumn("edge_count", F.array_size("ring") - 1)


@built_once
def _ring_preparation_struct() -> Column:
    mean_edge_length = (G.outline_length("geom") + 1) / (G.point_count("geom") + 1)
    deduplicated_geom = G.map_rings(F.col("geom"), G.without_repeats)
    return F.struct(
        (EDGES_PER_TILE * mean_edge_length).alias("tile"),
        deduplicated_geom.alias("distinct"),
    )


def _explode_ring_edges(rings: DataFrame) -> DataFrame:
    indexed_edges = F.posexplode(ring_edges("ring")).alias("edge_no", "edge")
    return rings.select("*", indexed_edges).select("*", "edge.*").drop("ring", "edge")


def _tiling() -> Tiling:
    return Tiling(F.col("tile"), F.col("tile"))


@built_once
def _equi_join_condition(names: tuple[str, ...]) -> Column:
    return reduce(and_, (F.col(name) == F.col(f"other_{name}") for name in names))


def _salted_pair_join(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Equi-join with skewed tiles salted, prefixing right-side non-key columns with ``other_``."""
    renames = {name: f"other_{name}" for name in right.columns if name not in join_keys}
    return fan_out_join(
        left, right.withColumnsRenamed(renames), join_keys, EDGES_PER_SALT
    )


def _find_edge_intersections(edges: DataFrame, key: str) -> DataFrame:
    """Find intersecting edge pairs per outline, ignoring the vertex shared by adjacent ring edges.

    Edges either ``cross``, ``touch`` at a single point, or overlap collinearly. A pair appears once
    for each tile that both edges pass through.
    """
    tiled_edges = _tiling().along(edges.drop("sense"), Edge.named())
    is_candidate, intersection_flags, is_nontrivial = _intersection_predicates()
    candidates = _salted_pair_join(tiled_edges, tiled_edges, [key, *TILE_KEY]).filter(
        is_candidate
    )
    return with_fields(candidates, intersection_flags).filter(is_nontrivial)


@built_once
def _intersection_predicates() -> tuple[Column, Column, Column]:
    current = Edge.named()
    other = Edge.named("other_")
    overlap = current.box.shared(other.box)
    index_gap = F.col("other_edge_no") - F.col("edge_no")
    is_earlier_ring = F.array(*RING_KEY) < F.array(
        *(f"other_{name}" for name in RING_KEY)
    )
    is_ordered = F.when(_equi_join_condition(RING_KEY), index_gap > 0).otherwise(
        is_earlier_ring
    )

    edge_endpoint_pairs = [
        (current, other[:2]),
        (current, other[2:]),
        (other, current[:2]),
        (other, current[2:]),
    ]
    sides = [F.sign(edge.side(*endpoint)) for edge, endpoint in edge_endpoint_pairs]
    straddle_sign = F.greatest(sides[0] * sides[1], sides[2] * sides[3])
    is_collinear_overlap = (
        (sides[0] == 0) & (sides[1] == 0) & (overlap.width + overlap.height > 0)
    )
    intersection_flags = F.struct(
        (straddle_sign <= 0).alias("meet"),
        (straddle_sign < 0).alias("cross"),
        ((straddle_sign == 0) & ~is_collinear_overlap).alias("touch"),
    )
    is_adjacent = _equi_join_condition(RING_KEY) & (
        (index_gap == 1) | (index_gap == F.col("edge_count") - 1)
    )
    return (
        is_ordered & (overlap.width >= 0) & (overlap.height >= 0),
        intersection_flags,
        F.col("meet") & ~(is_adjacent & F.col("touch")),
    )


def _split_at_intersections(
    edges: DataFrame, intersections: DataFrame, key: str
) -> DataFrame:
    """Split edges at intersections into segments that point northward, or east if horizontal."""
    current = Edge.named()
    other = Edge.named("other_")
    start_side = other.side(current.x0, current.y0)
    end_side = other.side(current.x1, current.y1)

    def interpolate_crossing(start: Column, end: Column) -> Column:
        coord = start + F.try_divide((end - start) * start_side, start_side - end_side)
        return F.rint(coord * CROSSING_STEPS_PER_M) / CROSSING_STEPS_PER_M

    def make_split_point(
        prefix: str, coords: tuple[Column, Column], condition: Column
    ) -> Column:
        edge_id = (F.col(prefix + name).alias(name) for name in _EDGE_KEY)
        return F.when(condition, F.struct(*edge_id, G.point(*coords).alias("stop")))

    crossing_point = interpolate_crossing(current.x0, current.x1), interpolate_crossing(
        current.y0, current.y1
    )
    split_exprs = [
        make_split_point(prefix, crossing_point, F.col("cross"))
        for prefix in ("", "other_")
    ]
    for prefix, edge, paired_edge in (("", current, other), ("other_", other, current)):
        split_exprs += [
            make_split_point(prefix, end, edge.holds(*end))
            for end in (paired_edge[:2], paired_edge[2:])
        ]
    split_points = intersections.select(
        key, F.inline(F.array_compact(F.array(*split_exprs)))
    )
    split_points = split_points.groupBy(key, *_EDGE_KEY).agg(
        F.collect_set("stop").alias("stops")
    )

    def key_by_distance(point: Column) -> Column:
        return F.struct(
            G.distance(point["x"] - current.x0, point["y"] - current.y0),
            point.alias("at"),
        )

    sorted_points = F.sort_array(
        F.transform(F.coalesce("stops", F.array()), key_by_distance)
    )["at"]
    path = F.concat(
        F.array(G.point(*current[:2])), sorted_points, F.array(G.point(*current[2:]))
    )
    edges_with_splits = edges.join(
        split_points.hint("merge"), [key, *_EDGE_KEY], "left"
    )
    return undirected_edges(
        edges_with_splits.select(key, "tile", "polygon_no", "sense", path.alias("ring"))
    )


def _coverage_depths(segments: DataFrame, key: str) -> DataFrame:
    """Count the polygons covering the left and right side of each distinct segment.

    Ray casting from the midpoint gives the coverage east of the segment, or north if it is
    horizontal. On the opposite side, coverage flips for each polygon whose boundary includes the
    segment an odd number of times.
    """
    tiling = _tiling()
    current = Edge.named()
    other = Edge.named("other_")
    x = current.box.centre_x
    y = current.box.centre_y
    segment_key = [key, *EDGE_COLUMNS]
    tile_row = tiling.row(y).alias("tile_y")
    probes = segments.groupBy(*segment_key, tile_row).agg(F.sum("sense").alias("sense"))
    is_same_segment = _equi_join_condition(EDGE_COLUMNS)
    is_horizontal = current.y0 == current.y1
    return (
        _salted_pair_join(
            probes, tiling.rows_over(segments, current.box), [key, "tile_y"]
        )
        .filter(
            y.between(*other.box.span("y"))
            & (is_same_segment | other.passes_east_of(x, y))
        )
        .groupBy(*probes.columns, "other_polygon_no")
        .agg(
            (F.count_if(~is_same_segment) % 2).alias("ray_side"),
            (F.count("*") % 2).alias("far_side"),
        )
        .groupBy(*probes.columns)
        .agg(
            F.when(is_horizontal, F.sum("ray_side"))
            .otherwise(F.sum("far_side"))
            .alias("left_depth"),
            F.when(is_horizontal, F.sum("far_side"))
            .otherwise(F.sum("ray_side"))
            .alias("right_depth"),
        )
    )


def _find_nesting_faults(
    segments: DataFrame, depths: DataFrame, intersections: DataFrame, key: str
) -> DataFrame:
    """Find faults that can occur even when all rings are simple and at most touch each other.

    Each segment must have exactly one polygon on the interior side given by its ring's orientation
    and none on the other. Each polygon's segments must also reassemble into a single polygon.
    """
    left_depth = F.col("left_depth")
    right_depth = F.col("right_depth")
    fault = F.when(left_depth + right_depth > 1, "overlapping_polygons").otherwise(
        "misplaced_hole"
    )
    invalid_segments = depths.filter(
        (left_depth + right_depth > 1) | (left_depth - right_depth != F.col("sense"))
    )
    split_interiors = (
        enclosed_by(segments.join(intersections, key, "left_semi"), [key, "polygon_no"])
        .filter(F.array_size("geom") > 1)
        .select(key, F.lit("split_interior").alias("fault"))
    )
    return invalid_segments.select(key, fault.alias("fault")).unionByName(
        split_interiors
    )
