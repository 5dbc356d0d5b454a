"""Intersection areas between outlines, summed over edge pairs without clipping.

On a horizontal scanline, each outline is a set of intervals. The intersection length of two such
sets is minus half the signed sum of the distances between their endpoints: positive for endpoints
of the same kind (both western or both eastern) and negative otherwise. Integrating from south to
north gives the intersection area, so only edges with overlapping y ranges need to be joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.edges import EDGE_COLUMNS, Edge, clamp
from mapfolio.layout import A4_LANDSCAPE
from mapfolio.operators.frames import BOXES_PER_LANE, NEGLIGIBLE_M2
from mapfolio.operators.perimeters import with_fields
from mapfolio.operators.skew import fan_out_join
from mapfolio.operators.spatial import TILE_KEY, Tiling, explode_edges
from mapfolio.runtime import reliable_checkpoint

PAIR_KEY = ("perimeter_id", "other_perimeter_id")
POINTS_PER_SLAB = 32
# Each pair gets its own copy of both outlines, so outlines with many neighbours are salted early.
PAIRS_PER_SALT = 64


def find_overlaps(
    perimeters: DataFrame, is_suspect: Column, *extra_cols: str
) -> DataFrame:
    """Return each pair of overlapping perimeters where at least one satisfies ``is_suspect``.

    The lower id comes first. Each row has ``overlap_m2`` plus the ``area_m2`` and ``extra_cols`` of
    both perimeters, with the second perimeter's columns prefixed by ``other_``.
    """
    attribute_cols = "perimeter_id", "area_m2", *extra_cols
    measures = {
        "area_m2": G.area("geom"),
        "points": G.point_count("geom"),
        "suspect": is_suspect,
    }
    outlines = reliable_checkpoint(perimeters.withColumns(measures))
    pairs = reliable_checkpoint(
        _candidate_pairs(
            outlines.select(*attribute_cols, "points", "suspect", *BOX_COLUMNS)
        )
    )
    edges, other_edges = (
        _edges_by_slab(pairs, outlines, id_column) for id_column in PAIR_KEY
    )
    other_edges = other_edges.select(
        *PAIR_KEY, "slab", *_alias_as_other("sense", *EDGE_COLUMNS)
    )
    edge_pairs = edges.join(other_edges.hint("merge"), [*PAIR_KEY, "slab"])
    overlap_areas = (
        _with_area_contributions(edge_pairs)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("share").alias("overlap_m2"))
    )
    overlaps = pairs.join(
        overlap_areas.filter(F.col("overlap_m2") > NEGLIGIBLE_M2), list(PAIR_KEY)
    )
    return overlaps.select(
        *attribute_cols, *(f"other_{name}" for name in attribute_cols), "overlap_m2"
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _candidate_pairs(boxes: DataFrame) -> DataFrame:
    """Return pairs whose bounding boxes overlap, with the overlap's y range and a slab count."""
    tiling = Tiling.of_frames(A4_LANDSCAPE, 2)
    box = Box.named()
    tiled = tiling.over(boxes, box)
    overlap = box.shared(Box.named("other_"))
    other_tiled = tiled.select(*TILE_KEY, *_alias_as_other(*boxes.columns))
    x, y = map(F.col, TILE_KEY)
    is_reference_tile = (tiling.column(overlap.xmin) == x) & (
        tiling.row(overlap.ymin) == y
    )
    num_slabs = F.ceil((F.col("points") + F.col("other_points")) / POINTS_PER_SLAB)
    return (
        fan_out_join(tiled, other_tiled, TILE_KEY, BOXES_PER_LANE)
        .filter("perimeter_id < other_perimeter_id AND (suspect OR other_suspect)")
        .filter((overlap.width > 0) & (overlap.height > 0) & is_reference_tile)
        .withColumns({"south": overlap.ymin, "north": overlap.ymax, "slabs": num_slabs})
    )


def _edges_by_slab(pairs: DataFrame, outlines: DataFrame, id_column: str) -> DataFrame:
    """Return the edges of each pair's ``id_column`` outline, once per horizontal slab they cross."""
    geoms = outlines.select(F.col("perimeter_id").alias(id_column), "geom")
    pair_ranges = pairs.select(*PAIR_KEY, "south", "north", "slabs")
    edges = explode_edges(fan_out_join(pair_ranges, geoms, [id_column], PAIRS_PER_SALT))
    south, north, num_slabs, slab = map(F.col, ("south", "north", "slabs", "slab"))
    edge = Edge.named()
    slab_height = (north - south) / num_slabs
    first_slab, last_slab = (
        clamp(F.floor((y - south) / slab_height), 0, num_slabs - 1)
        for y in (edge.y0, edge.y1)
    )
    return (
        edges.filter((edge.y0 < edge.y1) & (edge.y0 < north) & (edge.y1 > south))
        .withColumn("slab", F.explode(F.sequence(first_slab, last_slab)))
        .withColumns(
            {
                "south": south + slab * slab_height,
                "north": south + (slab + 1) * slab_height,
            }
        )
    )


def _with_area_contributions(edge_pairs: DataFrame) -> DataFrame:
    """Add ``share``, each edge pair's signed contribution to the intersection area within its slab."""
    edge = Edge.named()
    other_edge = Edge.named("other_")
    ymin = F.greatest("south", edge.y0, other_edge.y0)
    ymax = F.least("north", edge.y1, other_edge.y1)
    x_offsets = (
        (edge.x_at(y) - other_edge.x_at(y)).alias(name)
        for name, y in (("a", ymin), ("b", ymax))
    )
    a, b = F.col("a"), F.col("b")
    crossing_term = (a * a + b * b) / (F.abs(a) + F.abs(b))
    mean_distance = F.when(a * b < 0, crossing_term).otherwise(F.abs(a + b)) / 2
    contribution = (
        -F.col("sense") * F.col("other_sense") * mean_distance * (ymax - ymin) / 2
    )
    return with_fields(edge_pairs.filter(ymin < ymax), F.struct(*x_offsets)).withColumn(
        "share", contribution
    )
