"""Tests for workload-balanced range partitioning and for numbering rows without rereading them."""

import math
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from mapfolio.kernels.arrays import offsets, ring_areas
from mapfolio.operators import cutting
from mapfolio.operators.numbering import number_sorted_rows
from tests.support.compare import collect_rows
from tests.support.inputs import (
    TINY_LAYOUT,
    block,
    make_layer_df,
    make_perimeters_df,
    ring,
)


def make_workload_df(spark, num_rows: int, work_col):
    return spark.range(num_rows).select(
        F.format_string("%05d", "id").alias("key"), work_col.alias("work")
    )


def test_cutting_work_counts_points_and_cells(spark):
    outlines = {
        "three by four": [[block(0, 0, 8, 6)]],
        "vast": [[block(-1e308, 0, 1e308, 6)]],
        "not a number": [[block(0, 0, math.nan, 6)]],
        "empty": [],
        "null": None,
    }
    result_df = make_layer_df(spark, outlines).select(
        "commune_code", cutting.cutting_work(TINY_LAYOUT)
    )
    cell_work = cutting.CELL_WORK
    expected = [5 + 12 * cell_work, 10**12, 5 + cell_work, cell_work, cell_work]
    assert dict(result_df.collect()) == dict(zip(outlines, expected))


def test_large_outlines_use_separate_partitions_without_changing_numbering(
    spark, monkeypatch
):
    monkeypatch.setattr(cutting, "LEAST_TASK_WORK", 100)
    angles = [2 * math.pi * step / 3000 for step in range(3000)]
    disc = [[ring(*((30 * math.cos(angle), 30 * math.sin(angle)) for angle in angles))]]
    large_outlines = dict.fromkeys(("100", "101", "102"), disc)
    outlines = {
        f"{n:03d}": [[block(0, 0, 1 + n % 6, 1)]] for n in range(400)
    } | large_outlines
    grid_df = cutting.build_grid(
        make_layer_df(spark, outlines), "commune_code", TINY_LAYOUT
    )
    rows = collect_rows(grid_df.withColumn("task", F.spark_partition_id()))
    partition_ids = {row["perimeter_id"]: row.pop("task") for row in rows}
    assert len({partition_ids[code] for code in large_outlines}) == 3
    assert all(
        Counter(partition_ids.values())[partition_ids[code]] < 5
        for code in large_outlines
    )

    baseline_rows = collect_rows(
        cutting.cut_sheets(make_perimeters_df(spark, outlines), TINY_LAYOUT)
    )
    baseline_rows.sort(
        key=lambda row: (row["perimeter_id"], row["band_row"], row["band_col"])
    )
    expected = [row | {"gid": gid} for gid, row in enumerate(baseline_rows, 1)]
    assert rows == [
        {name: row[name] for name in cutting.GRID_COLUMNS} for row in expected
    ]


@pytest.mark.parametrize("in_key", [(), ("key", "in_key")])
def test_numbering_triggers_only_the_write_job(spark, in_key):
    session = spark.newSession()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    ids = [n for n in range(600) if n // 50 not in (0, 4, 5, 11)]
    df = session.range(0, 600, 1, 12).filter(F.col("id").isin(ids))
    df = df.withColumn("key", F.nullif(F.floor(F.col("id") / 170), F.lit(0)))
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    numbered_df = number_sorted_rows(df, "overall", *in_key)
    sc.setLocalProperty("spark.jobGroup.id", None)
    actual = numbered_df.collect()
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1
    assert [(row.overall, row.id) for row in actual] == list(enumerate(ids, 1))
    if in_key:
        expected = [sum(m // 170 == n // 170 for m in ids if m <= n) for n in ids]
        assert [row.in_key for row in actual] == expected
    for empty_df in (df.limit(0), df.filter("id < 0").orderBy("id")):
        assert number_sorted_rows(empty_df, "overall", *in_key).collect() == []


def test_ring_areas_are_bitwise_identical_regardless_of_batching():
    rng = np.random.default_rng(1)
    rings = [rng.random(size) + 1j * rng.random(size) for size in range(3, 200)]
    rings = [np.append(points, points[0]) for points in rings]
    batched_areas = ring_areas(
        np.concatenate(rings), offsets([len(points) for points in rings])
    )
    assert batched_areas.tolist() == [
        ring_areas(points, offsets([len(points)]))[0] for points in rings
    ]
