"""Reduce the page count by merging sheets of a perimeter that fit on one page together.

The algorithm is greedy: of all *merge candidates* (pairs of groups that fit on one page), merge the
one with the smallest combined bounding box, break ties by lowest ids, and repeat. A merge never
improves a candidate, so mutual nearest neighbours can be merged independently of other merges.

Normally a task receives only the bounding boxes of a perimeter and runs the nearest-neighbour chain
algorithm, without materializing candidates. Only a perimeter too large for one task has its
candidates materialized and spatially partitioned into batches. A group is then paused when a
candidate in another batch might rank first, and the remaining groups go to the next iteration.
"""

import heapq
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mapfolio.functions.bands import is_oversize
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.kernels.arrays import list_offsets
from mapfolio.layout import Layout
from mapfolio.operators.frames import nearby_boxes
from mapfolio.operators.numbering import number_sorted_rows, number_rows_per_key
from mapfolio.operators.sheets import with_sheet_box
from mapfolio.operators.skew import (
    apply_label_mappings,
    salted_join,
    split_by_key_count,
    repartition_by_hash,
)
from mapfolio.runtime import reliable_checkpoint, max_group_rows

_RANK_COLUMNS = ("area", "gid", "other_gid")
_PAIR_BOX_COLUMNS = (*BOX_COLUMNS, *(f"other_{name}" for name in BOX_COLUMNS))
_MERGES_TYPE = pa.list_(pa.struct({"old": pa.int64(), "new": pa.int64()}))


def merge_sheets(grid: DataFrame, layout: Layout) -> DataFrame:
    """Return each sheet with its merged group's lowest gid, size, new number and bounding box."""
    sheets = reliable_checkpoint(
        with_sheet_box(grid).select("gid", "perimeter_id", *BOX_COLUMNS)
    )
    members, groups = _merge_identical_boxes(sheets, layout)
    batch_size = max_group_rows(grid.sparkSession)
    unskewed, groups = split_by_key_count(groups, ["perimeter_id"], batch_size)
    mappings = [reliable_checkpoint(_nn_chain_merges(unskewed, layout))]
    while groups is not None:
        candidates = reliable_checkpoint(_offers(groups, layout))
        small, large = split_by_key_count(candidates, ["perimeter_id"], batch_size)
        batched = small.withColumns(
            {"batch": F.lit(0), "pauses": F.lit(None).cast("long")}
        )
        if large is not None:
            batched = batched.unionByName(_batch_merge_candidates(large, batch_size))
        mappings.append(reliable_checkpoint(_merge_within_batches(batched, layout)))
        groups = None if large is None else _remaining_groups(large, mappings[-1])

    members = reliable_checkpoint(apply_label_mappings(members, "group_gid", mappings))
    merged = members.groupBy("perimeter_id", "group_gid").agg(
        F.count("*").alias("group_size"), *Box.named().over_group().aliased()
    )
    merged = number_rows_per_key(merged, ["perimeter_id"], ["group_gid"], "new_num")
    return salted_join(
        members.select("gid", "group_gid"), merged, ["group_gid"]
    ).select("gid", "perimeter_id", "group_gid", "group_size", "new_num", *BOX_COLUMNS)


def _merge_identical_boxes(
    sheets: DataFrame, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Pre-merge identical boxes; return the sheets with an initial ``group_gid`` and the groups."""
    box_keys = ["perimeter_id", *BOX_COLUMNS]
    mergeable = sheets.where(~is_oversize(Box.named(), layout))
    groups = reliable_checkpoint(
        mergeable.groupBy(*box_keys).agg(F.min("gid").alias("gid"))
    )
    members = salted_join(
        sheets, groups.withColumnRenamed("gid", "group_gid"), box_keys, "left"
    )
    return members.withColumn("group_gid", F.coalesce("group_gid", "gid")), groups


def _nn_chain_merges(groups: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``old`` and ``new`` id of each merged group, for perimeters that fit one task."""
    page_size = np.array([[layout.ground_width], [layout.ground_height]])

    @F.arrow_udf(from_arrow_type(_MERGES_TYPE))
    def nn_chain_udf(perimeters: pa.Array) -> pa.Array:
        gids, *bounds = (field.to_numpy() for field in perimeters.flatten().flatten())
        boxes = np.stack(bounds)
        spans = pairwise(list_offsets(perimeters))
        return pa.array(
            [_run_nn_chain(gids[a:b], boxes[:, a:b], page_size) for a, b in spans],
            _MERGES_TYPE,
        )

    group_list = F.sort_array(F.collect_list(F.struct("gid", *BOX_COLUMNS))).alias(
        "groups"
    )
    perimeters = (
        repartition_by_hash(groups, "perimeter_id")
        .groupBy("perimeter_id")
        .agg(group_list)
    )
    return perimeters.where(F.size("groups") > 1).select(
        F.inline(nn_chain_udf("groups"))
    )


def _run_nn_chain(
    gids: np.ndarray, boxes: np.ndarray, page_size: np.ndarray
) -> list[tuple[int, int]]:
    """Run the nearest-neighbour chain on groups sorted by id, one per column of ``boxes``."""
    mins, maxs = boxes[:2], boxes[2:]
    root = np.arange(len(gids))
    active = np.ones(len(gids), bool)
    chain = []
    while active.any():
        chain = chain or [active.argmax()]
        last = chain[-1]
        sides = np.maximum(maxs, maxs[:, [last]]) - np.minimum(mins, mins[:, [last]])
        areas = np.where(
            active & (sides <= page_size).all(axis=0), sides[0] * sides[1], np.inf
        )
        areas[last] = np.inf
        nearest = areas.argmin()
        if areas[nearest] == np.inf:
            active[chain.pop()] = False
        elif chain[-2:-1] == [nearest]:
            target, source = sorted((chain.pop(), chain.pop()))
            mins[:, target] = np.minimum(mins[:, target], mins[:, source])
            maxs[:, target] = np.maximum(maxs[:, target], maxs[:, source])
            root[root == source], active[source] = target, False
        else:
            chain.append(nearest)
    return [
        (old, new) for old, new in zip(gids.tolist(), gids[root].tolist()) if old != new
    ]


def _offers(groups: DataFrame, layout: Layout) -> DataFrame:
    merged_box = Box.named().joined(Box.named("other_"))
    is_candidate = (F.col("gid") < F.col("other_gid")) & ~is_oversize(
        merged_box, layout
    )
    return (
        nearby_boxes(groups, layout)
        .where(is_candidate)
        .withColumn("area", merged_box.area)
    )


def _batch_merge_candidates(candidates: DataFrame, batch_size: int) -> DataFrame:
    """Batch candidates, adding a ``pauses`` marker at each group's best out-of-batch candidate."""
    ranked = number_sorted_rows(
        candidates.orderBy("perimeter_id", Box.named().curve_position), "batch"
    )
    batched = ranked.withColumn("batch", F.ceil(F.col("batch") / batch_size))
    best = (
        batched.withColumn("pauses", F.explode(F.array("gid", "other_gid")))
        .groupBy("perimeter_id", "batch", "pauses")
        .agg(F.min(F.struct(*_RANK_COLUMNS)).alias("best"))
    )
    window = Window.partitionBy("pauses").orderBy("best")
    second_best = F.when(F.row_number().over(window) == 1, F.lead("best").over(window))
    best_external = best.withColumn(
        "best", second_best.otherwise(F.first("best").over(window))
    )
    pause_markers = (
        best_external.where(F.isnotnull("best")).select("*", "best.*").drop("best")
    )
    return batched.unionByName(pause_markers, allowMissingColumns=True)


def _remaining_groups(candidates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the next iteration's groups. Those with no candidate never merge and are dropped."""
    left, right = (
        F.struct(F.col(f"{prefix}gid").alias("gid"), *Box.named(prefix).aliased())
        for prefix in ("", "other_")
    )
    groups = candidates.select(
        "perimeter_id", F.inline(F.array(left, right))
    ).distinct()
    regrouped = apply_label_mappings(groups, "gid", [mapping]).groupBy(
        "perimeter_id", "gid"
    )
    return reliable_checkpoint(regrouped.agg(*Box.named().over_group().aliased()))


def _merge_within_batches(batched: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``old`` and ``new`` id of each group that is merged within its batch."""
    page_size = layout.ground_width, layout.ground_height

    @F.arrow_udf(from_arrow_type(_MERGES_TYPE))
    def greedy_merge_udf(batches: pa.Array) -> pa.Array:
        rows = list(zip(*(field.to_pylist() for field in batches.flatten().flatten())))
        merges = [
            _greedy_merge(rows[a:b], *page_size)
            for a, b in pairwise(list_offsets(batches))
        ]
        return pa.array(merges, _MERGES_TYPE)

    candidate_list = F.collect_list(
        F.struct(*_RANK_COLUMNS, "pauses", *_PAIR_BOX_COLUMNS)
    ).alias("offers")
    batches = batched.groupBy("perimeter_id", "batch").agg(candidate_list)
    return batches.select(F.inline(greedy_merge_udf("offers")))


def _greedy_merge(
    rows: list[tuple], width: float, height: float
) -> list[tuple[int, int]]:
    boxes = {}
    neighbours = defaultdict(set)
    parent = {}
    paused = set()
    heap = []
    for area, a, b, pause_gid, *bounds in rows:
        heapq.heappush(heap, (area, a, b, () if pause_gid is None else (pause_gid,)))
        if pause_gid is None:
            boxes[a], boxes[b] = bounds[:4], bounds[4:]
            neighbours[a].add(b)
            neighbours[b].add(a)

    def find_root(group: int) -> int:
        while group in parent:
            parent[group] = parent.get(parent[group], parent[group])
            group = parent[group]
        return group

    def merge_boxes(a: int, b: int) -> tuple[float, ...]:
        return *map(min, boxes[a][:2], boxes[b][:2]), *map(
            max, boxes[a][2:], boxes[b][2:]
        )

    def merged_area(a: int, b: int) -> float | None:
        xmin, ymin, xmax, ymax = merge_boxes(a, b)
        fits_page = xmax - xmin <= width and ymax - ymin <= height
        return (xmax - xmin) * (ymax - ymin) if fits_page else None

    while heap:
        area, a, b, pause_gids = heapq.heappop(heap)
        if pause_gids:
            paused.update(map(find_root, pause_gids))
        elif a in parent or b in parent or merged_area(a, b) != area:
            continue
        elif a in paused or b in paused:
            paused.update((a, b))
        else:
            boxes[a], parent[b] = merge_boxes(a, b), a
            adjacent = set(map(find_root, neighbours[a] | neighbours.pop(b))) - {a}
            neighbours[a] = {
                other for other in adjacent if merged_area(a, other) is not None
            }
            for other in neighbours[a]:
                heapq.heappush(
                    heap, (merged_area(a, other), min(a, other), max(a, other), ())
                )
    return [(group, find_root(group)) for group in parent]
