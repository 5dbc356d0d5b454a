"""Plans that validate exported pages, monitor export progress and merge pages into bundles."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.jobs.atlas import make_atlas, make_group_atlas
from mapfolio.jobs.bundles import merge_bundles, merge_log, read_by_content
from mapfolio.operators import pages
from mapfolio.runtime import reliable_checkpoint, new_run_dir
from mapfolio.sources.store import overwrite_table
from mapfolio.sources.tables import (
    read_layer,
    read_repartitioned,
    read_table,
    table_path,
)
from mapfolio.streaming import exports
from mapfolio.streaming.runner import stream_table

FILES_PER_PART = 50
GROUPING_ID_LENGTH = 9
REFRESH_DATES = (datetime(2024, 4, 1, tzinfo=timezone.utc),)


def _read_file_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_files")


def _folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_folders")


def _read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.get_current_pages(
        _read_file_log(spark, data_dir), _folders(spark, data_dir)
    )


def _read_expected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    grid, communes = (
        read_table(spark, data_dir, name) for name in ("stored_sheets", "communes")
    )
    return pages.expected_pages(grid, communes, _folders(spark, data_dir))


def atlas_end_to_end(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline: generate sheets, render titled pages and build one PDF per commune."""
    communes = read_layer(spark, table_path(data_dir, "communes"))
    target = target or new_run_dir(spark, "atlas")
    return make_atlas(communes, "commune_code", "commune_name", target)


def grouping_atlas_end_to_end(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline for federations of communes and list every merged page."""
    communes = read_repartitioned(spark, data_dir, "communes")
    target = target or new_run_dir(spark, "grouping-atlas")
    return make_group_atlas(
        communes, "commune_code", "grouping_code", target, GROUPING_ID_LENGTH
    )


def folder_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the perimeters that have pages in each export folder."""
    return pages.page_perimeters(
        pages.files_to_pages(_read_file_log(spark, data_dir), _folders(spark, data_dir))
    )


def bundle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each bundle's name and ordered pages, using only file names."""
    return pages.bundle_manifest(_read_current_pages(spark, data_dir))


def bundle_merge(
    spark: SparkSession, data_dir: str, target: str | None = None, order: str = "name"
) -> DataFrame:
    """Merge each perimeter's pages into one PDF in its folder's ``output``.

    Pages are ordered by file name by default.
    """
    target = target or new_run_dir(spark, "merge")
    file_log = _read_file_log(spark, data_dir)
    folders = _folders(spark, data_dir)
    return merge_log(file_log, folders, f"{target}/bundles", target, order)


def bundle_merge_by_number(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each perimeter's pages in numeric order, so that sheet 2 comes before sheet 10."""
    return bundle_merge(spark, data_dir, target, order="number")


def bundle_merge_in_parts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge pages in numeric order into parts of up to 50 files each, to limit PDF size."""
    target = target or new_run_dir(spark, "merge")
    with read_by_content(
        pages.files_to_pages(_read_file_log(spark, data_dir), _folders(spark, data_dir))
    ) as tasks:
        parts = pages.split_bundles(
            _read_current_pages(spark, data_dir), FILES_PER_PART, "number"
        )
        return merge_bundles(parts, f"{target}/bundles", target, "number", tasks=tasks)


def page_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that would be out of numeric order if merged by file name."""
    return pages.flag_misordered_pages(_read_current_pages(spark, data_dir))


def bundle_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles whose fixed-length key combines distinct IDs or truncates an ID."""
    return pages.find_key_collisions(_read_current_pages(spark, data_dir))


def page_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile exported pages against the grid and write the list of pages to re-export."""
    file_log = _read_file_log(spark, data_dir)
    folders = _folders(spark, data_dir)
    reconciled = reliable_checkpoint(
        pages.reconcile_pages(file_log, folders, _read_expected_pages(spark, data_dir))
    )
    pages_to_reexport = reconciled.filter(F.col("status").isin("missing", "damaged"))
    overwrite_table(pages_to_reexport, target or new_run_dir(spark, "export-again"))
    return reconciled


def page_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page file's integrity, page count and paper size before merging."""
    return pages.preflight_pages(
        read_repartitioned(spark, data_dir, "page_files"), _folders(spark, data_dir)
    )


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page files with identical content, such as accidental copies and blank renders."""
    return pages.find_duplicate_pages(
        _read_file_log(spark, data_dir), _folders(spark, data_dir)
    )


def stream_bundle_ready(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor incoming pages and report each commune as ready once all its sheets have arrived."""
    target = target or new_run_dir(spark, "ready")
    file_log = stream_table(spark, data_dir, "page_files")
    exports.start_readiness_stream(
        file_log, _read_expected_pages(spark, data_dir), target
    ).awaitTermination()
    return exports.read_readiness(spark, target)


def stream_export_progress(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track hourly export metrics per folder: page, byte, fault and perimeter counts."""
    target = target or new_run_dir(spark, "progress")
    exports.start_progress_stream(
        stream_table(spark, data_dir, "page_files"), target
    ).awaitTermination()
    return exports.read_progress(spark, target)


def stream_export_runs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each folder's file stream into export runs to determine when merging can start."""
    target = target or new_run_dir(spark, "runs")
    exports.start_runs_stream(
        stream_table(spark, data_dir, "page_files"), target
    ).awaitTermination()
    return exports.read_runs(spark, target)
