"""Build the national grid region by region so that an interrupted run can resume.

Each region is one partition (``part``), or several if it has many points or sheets. A task cuts one
partition and commits a single file without waiting for the job commit, so a partition is either
complete or absent and the output directories track progress. ``gid`` depends on all regions, so it
is stored in a separate small table, which is written last and identifies the version readers see.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.functions.geometry import DEFAULT_SRID, MULTIPOLYGON_TYPE
from mapfolio.functions.naming import encode_path_segment
from mapfolio.jobs.resuming import content_summary, stage, compute_version_hash
from mapfolio.kernels.arrays import offsets
from mapfolio.layout import A4_LANDSCAPE, Layout
from mapfolio.operators.cutting import GRID_COLUMNS, cut_sheets, cutting_work
from mapfolio.operators.numbering import number_sorted_rows
from mapfolio.operators.perimeters import (
    check_ids,
    select_perimeters,
    filter_valid_rows,
    unsound_rows,
)
from mapfolio.operators.skew import lookup_join
from mapfolio.runtime import run_concurrently, max_group_rows
from mapfolio.sources.store import Table, is_directory

_SHEETS_SCHEMA = (
    f"region_code string, perimeter_id string, srid int, geom {MULTIPOLYGON_TYPE.simpleString()}, "
    "num bigint, band_row int, band_col int, xmin double, ymin double, xmax double, ymax double, "
    "area_m2 double, polygons int, region string, part int"
)
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "maxRecordsPerFile": 0,
}
# Estimated cost of cutting a typical outline. A partition is sized for max_group_rows of these.
_TYPICAL_WORKLOAD = 100


def store_national_grid(
    layer: DataFrame,
    id_column: str,
    target: str,
    layout: Layout = A4_LANDSCAPE,
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Write sheets for the regions missing from ``target`` and return the full stored grid.

    A different layer or layout starts a new version, which becomes current only once complete.
    """
    spark = layer.sparkSession
    perimeters = select_perimeters(layer, id_column)
    outlines = perimeters.select("region_code", "perimeter_id", "srid", "geom")
    keyed_outlines = outlines.withColumn(
        "region", encode_path_segment(F.col("region_code"))
    )
    num_partitions = F.ceil(
        F.sum(cutting_work(layout)) / (max_group_rows(spark) * _TYPICAL_WORKLOAD)
    )
    region_stats = keyed_outlines.groupBy("region").agg(
        num_partitions.alias("parts"), *content_summary(keyed_outlines)
    )
    _, summary = run_concurrently(
        spark,
        lambda: check_ids(perimeters),
        lambda: region_stats.toArrow().sort_by("region"),
    )
    version = compute_version_hash(summary.to_pylist(), layout, srid)
    folder = f"{target}/sheets/{version}"
    regions = summary.select(["region", "parts"])
    run_concurrently(
        spark,
        lambda: _write_missing_partitions(
            keyed_outlines, regions, folder, layout, srid
        ),
        lambda: stage(
            spark, f"{target}/set_aside", lambda: unsound_rows(outlines, srid), version
        ),
    )
    sheets = _read_sheets(spark, folder)
    gid_offsets = stage(
        spark, f"{target}/numbering", lambda: _compute_gid_offsets(sheets), version
    )
    return _with_gid(sheets, gid_offsets)


def read_region(spark: SparkSession, target: str, region_code: str | None) -> DataFrame:
    """Read one region's sheets from a completed grid, pruning the partitions of other regions."""
    numbering = Table(spark, f"{target}/numbering")
    sheets = _read_sheets(spark, f"{target}/sheets/{numbering.settings()['version']}")
    in_region = F.col("region") == encode_path_segment(
        F.lit(region_code).cast("string")
    )
    return _with_gid(sheets.filter(in_region), numbering.read())


def read_rejected_rows(spark: SparkSession, target: str) -> DataFrame:
    """Read the layer's invalid rows, with the rejection reason in ``status``."""
    return Table(spark, f"{target}/set_aside").read()


def _write_missing_partitions(
    keyed_outlines: DataFrame, regions: pa.Table, folder: str, layout: Layout, srid: int
) -> None:
    spark = keyed_outlines.sparkSession
    partition_offsets = offsets(regions["parts"].to_numpy())
    plan = spark.createDataFrame(
        regions.append_column("first", pa.array(partition_offsets[:-1]))
    )
    partition_id = (
        F.col("first") + F.pmod(F.xxhash64("perimeter_id"), F.col("parts"))
    ).cast("int")
    pending = keyed_outlines.join(plan, "region").select(
        *keyed_outlines.columns, partition_id.alias("part")
    )
    if is_directory(spark, folder):
        committed = _read_sheets(spark, folder).select("part").distinct()
        pending = lookup_join(pending, committed, ["part"], "left_anti")
    partitioned = pending.repartitionById(max(int(partition_offsets[-1]), 1), "part")
    sheets = cut_sheets(filter_valid_rows(partitioned, srid), layout)
    sorted_sheets = sheets.sortWithinPartitions("region", "part", "perimeter_id", "num")
    sorted_sheets.write.options(**_TASK_COMMIT_OPTIONS).parquet(
        folder, "append", ["region", "part"]
    )


def _read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHEETS_SCHEMA).parquet(folder)


def _compute_gid_offsets(sheets: DataFrame) -> DataFrame:
    sorted_keys = sheets.select("region", "perimeter_id", "num").orderBy(
        "perimeter_id", "num"
    )
    return (
        number_sorted_rows(sorted_keys, "first_gid")
        .filter(F.col("num") == 1)
        .drop("num")
    )


def _with_gid(sheets: DataFrame, gid_offsets: DataFrame) -> DataFrame:
    joined = sheets.join(gid_offsets, ["region", "perimeter_id"])
    gid = F.col("first_gid") + F.col("num") - 1
    return joined.select(gid.alias("gid"), "region_code", *GRID_COLUMNS[1:])
