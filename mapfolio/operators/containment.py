"""Aggregate over the frames that cover a box when there are too many pairs to materialize.

All frames have the same size, so when sorted by position, those covering a box form one contiguous
rank range along x and one along y. Each axis is split into *slabs* with equally many ranks. A box
is compared directly only with frames in its own slab and in the boundary slabs of its ranges.
Interior slabs use totals pre-aggregated over aligned *blocks* of 1, 2, 4, ... slabs. N boxes thus
produce about N (log N)^2 rows regardless of density, and the result is exact because coordinates
are only ever compared.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions.boxes import Box
from mapfolio.operators.numbering import with_running_totals
from mapfolio.operators.skew import fan_out_join, salted_join, repartition_by_hash
from mapfolio.operators.spatial import PROBES_PER_SALT
from mapfolio.runtime import reliable_checkpoint, max_group_rows

_BLOCK_COLUMNS = ("x_block", "y_block")
_POSITION_COLUMNS = tuple(
    f"{axis}_{suffix}" for axis in "xy" for suffix in ("place", "first", "end")
)
# Block ids are encoded as index * _MAX_LEVELS + level.
_MAX_LEVELS = 64


def covering_totals(
    boxes: DataFrame, key: str, frame: Box, aggs: Sequence[Column]
) -> DataFrame:
    """Compute partial ``aggs`` over a perimeter's other rows whose ``frame`` covers a row's box.

    ``key`` must be unique in ``boxes``. Each key gets a few partial aggregate rows, which together
    include every covering row exactly once.
    """
    slab_size = F.lit(isqrt(max_group_rows(boxes.sparkSession)))
    slabs = F.struct(
        *(
            F.call_function("div", F.col(name), slab_size).alias(name)
            for name in _POSITION_COLUMNS
        )
    )
    ranked = boxes.join(_places(boxes, key, frame), key).withColumn("slabs", slabs)
    ranked = reliable_checkpoint(repartition_by_hash(ranked, key))
    return _interior_totals(ranked, key, aggs).unionByName(
        _boundary_totals(ranked, key, aggs)
    )


def _interior_totals(ranked: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate over slabs strictly inside both of a row's ranges, excluding its own x slab."""
    x, x_first, x_end, y, y_first, y_end = (
        F.col("slabs")[name] for name in _POSITION_COLUMNS
    )
    levels = range(ranked.agg(F.zeroifnull(F.max(x)) + 1).first()[0].bit_length())

    def explode_blocks(x_blocks: Column, y_blocks: Column) -> DataFrame:
        exploded = ranked.withColumns(dict(zip(_BLOCK_COLUMNS, (x_blocks, y_blocks))))
        for block_column in _BLOCK_COLUMNS:
            exploded = exploded.withColumn(block_column, F.explode(block_column))
        return exploded

    members = explode_blocks(_ancestor_blocks(x, levels), _ancestor_blocks(y, levels))
    block_totals = members.groupBy("perimeter_id", *_BLOCK_COLUMNS).agg(*aggs)
    west = _decompose_range(x_first + 1, F.least(x_end, x), levels)
    east = _decompose_range(F.greatest(x_first, x) + 1, x_end, levels)
    y_blocks = _decompose_range(y_first + 1, y_end, levels)
    probes = explode_blocks(F.concat(west, east), y_blocks).select(
        key, "perimeter_id", *_BLOCK_COLUMNS
    )
    # Force a sort-merge join: Spark estimates the block totals to be no larger than the boxes,
    # and might broadcast them.
    joined = salted_join(
        probes, block_totals.hint("merge"), ["perimeter_id", *_BLOCK_COLUMNS]
    )
    return joined.drop("perimeter_id", *_BLOCK_COLUMNS)


def _boundary_totals(ranked: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate over covering frames in the slabs (at most five) that the block totals exclude."""

    def explode_slabs(*names: str) -> DataFrame:
        slabs = (
            F.struct(F.lit(name[0]).alias("axis"), F.col("slabs")[name].alias("slab"))
            for name in names
        )
        return ranked.select("*", F.inline(F.array_distinct(F.array(*slabs))))

    join_keys = ["perimeter_id", "axis", "slab"]
    probe = F.col("own")
    x_boundary = ("x_place", "x_first", "x_end")
    probes = explode_slabs(*x_boundary, "y_first", "y_end")
    probes = probes.select(
        *join_keys, F.struct(key, *_POSITION_COLUMNS, "slabs").alias("own")
    )
    in_x, in_y = (
        F.col(f"{axis}_place").between(probe[f"{axis}_first"], probe[f"{axis}_end"] - 1)
        for axis in "xy"
    )
    matched_on_x = F.col("slabs.x_place").isin(
        *(probe["slabs"][name] for name in x_boundary)
    )
    return (
        fan_out_join(
            probes, explode_slabs("x_place", "y_place"), join_keys, PROBES_PER_SALT
        )
        .filter(
            in_x
            & in_y
            & (F.col(key) != probe[key])
            & ((F.col("axis") == "x") | ~matched_on_x)
        )
        .groupBy(probe[key].alias(key))
        .agg(*aggs)
    )


def _places(boxes: DataFrame, key: str, frame: Box) -> DataFrame:
    """Compute each row's frame rank (``place``) and covering range (``first``, ``end``) per axis.

    Ranks are zero-based. The range starts after the frames that end before the box's upper edge,
    and ends with the last frame that starts at or before its lower edge.
    """
    events = []
    for axis in "xy":
        (low, high), (frame_low, frame_high) = Box.named().span(axis), frame.span(axis)
        # Each scan lists its two edge types in tie-breaking order.
        scans = {
            "low": ((frame_low, 1, f"{axis}_place"), (low, 0, f"{axis}_end")),
            "high": ((high, 0, f"{axis}_first"), (frame_high, 1, "")),
        }
        for side, edges in scans.items():
            for tiebreak, (edge, weight, name) in enumerate(edges):
                sort_key = (
                    edge.alias("at"),
                    F.lit(tiebreak).alias("turn"),
                    frame_high.alias("to"),
                )
                literals = {"scan": f"{axis}_{side}", "weight": weight, "name": name}
                fields = (
                    F.lit(value).alias(field) for field, value in literals.items()
                )
                events.append(F.struct(F.struct(*sort_key).alias("edge"), *fields))
    rows = reliable_checkpoint(
        boxes.select("perimeter_id", key, F.inline(F.array(*events)))
    )
    weight = F.col("weight")
    counted = with_running_totals(
        rows, ["perimeter_id", "scan"], ["edge", key], {"frames": weight}
    )
    rank = F.col("frames") - weight
    pivot_aggs = (
        F.max(F.when(F.col("name") == name, rank)).alias(name)
        for name in _POSITION_COLUMNS
    )
    return counted.groupBy(key).agg(*pivot_aggs)


def _ancestor_blocks(slab: Column, levels: range) -> Column:
    """Return the id of the block containing ``slab`` at each level."""
    return F.array(
        *(F.shiftright(slab, level) * _MAX_LEVELS + level for level in levels)
    )


def _decompose_range(start: Column, end: Column, levels: range) -> Column:
    """Decompose the slab range ``[start, end)`` into the fewest aligned blocks."""

    def blocks_at_level(level: Column) -> Column:
        low = -F.call_function("shiftright", -start, level)
        high = F.call_function("shiftright", end, level)
        return F.array(
            F.when((low < high) & (low % 2 == 1), low * _MAX_LEVELS + level),
            F.when((low < high) & (high % 2 == 1), (high - 1) * _MAX_LEVELS + level),
        )

    return F.array_compact(F.flatten(F.transform(F.lit(list(levels)), blocks_at_level)))
