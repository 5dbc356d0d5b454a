"""Plans that describe, render, export, validate and index grid sheets for printing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.naming import DEFAULT_ID_LENGTH
from mapfolio.layout import A4_LANDSCAPE, Layout
from mapfolio.operators import binding, editions, lookups, sheets
from mapfolio.operators.absorption import merge_sheets
from mapfolio.operators.perimeters import filter_valid_rows, with_bounds
from mapfolio.plans.inputs import rename_id_to_commune_code, layer, read_valid_communes
from mapfolio.runtime import new_run_dir
from mapfolio.sources.store import publish_parquet, overwrite_table
from mapfolio.sources.tables import read_repartitioned, read_table

DEPARTMENT_LAYOUT = A4_LANDSCAPE.at_scale(100_000)
NAMING_RULES = {}


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_sheets")


def sheet_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layout: Layout = A4_LANDSCAPE,
) -> DataFrame:
    """Write each page's title, "n of N" count, map extent and file name for a renderer."""
    grid = _read_grid(spark, data_dir)
    communes = read_table(spark, data_dir, "communes")
    index = sheets.sheet_index(grid, communes, "commune_code", "commune_name", layout)
    return publish_parquet(index, target or new_run_dir(spark, "index"))


def sheet_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the frames in each page's locator inset, flagging the page's own frame."""
    return sheets.locator_frames(_read_grid(spark, data_dir), A4_LANDSCAPE)


def sheet_paper_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sheet's outline from map coordinates (m) to page coordinates (mm)."""
    return sheets.paper_coordinates(_read_grid(spark, data_dir), A4_LANDSCAPE)


def stored_grid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each perimeter has consecutive numbering, no oversize sheets and a known commune."""
    communes = read_repartitioned(spark, data_dir, "communes")
    return editions.audit_grid(
        _read_grid(spark, data_dir), communes, "commune_code", A4_LANDSCAPE
    )


def grid_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages would be added, removed or moved by regenerating the grid."""
    communes = read_valid_communes(spark, data_dir)
    return editions.diff_editions(_read_grid(spark, data_dir), communes, A4_LANDSCAPE)


def sheet_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the page count by merging each perimeter's sheets until no pair fits on one page."""
    return merge_sheets(_read_grid(spark, data_dir), A4_LANDSCAPE)


def sheet_visible_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all communes visible on each page, so that neighbours can be drawn and labelled."""
    communes = read_valid_communes(spark, data_dir)
    return lookups.find_visible_outlines(
        _read_grid(spark, data_dir), communes, "commune_code", A4_LANDSCAPE
    )


def department_sheet_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commune's pages in its 1:100,000 department atlas and identify the best match."""
    communes = read_valid_communes(spark, data_dir)
    departments = filter_valid_rows(layer(spark, data_dir, "departments"))
    parent_sheets = lookups.find_parent_sheets(
        communes, departments, "department_code", DEPARTMENT_LAYOUT
    )
    return rename_id_to_commune_code(parent_sheets)


def site_sheet_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the atlas index with each site's commune, page number and position on the page."""
    sites = read_table(spark, data_dir, "theme_sites").select("site_id", "x", "y")
    communes = read_valid_communes(spark, data_dir)
    grid = _read_grid(spark, data_dir)
    index = rename_id_to_commune_code(
        lookups.assign_sites_to_pages(sites, communes, grid, A4_LANDSCAPE)
    )
    return index.select("site_id", "commune_code", "gid", "num", "x_mm", "y_mm")


def theme_sheet_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each theme, select the sheets that contain its sites and renumber them."""
    sites = read_table(spark, data_dir, "theme_sites")
    return lookups.theme_sheets(sites, _read_grid(spark, data_dir), A4_LANDSCAPE)


def _read_toc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    communes = read_table(spark, data_dir, "communes")
    commune_names = communes.select("commune_code", "region_code", "commune_name")
    return binding.with_page_counts(
        commune_names, "commune_code", _read_grid(spark, data_dir)
    )


def atlas_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each region's table of contents, listing communes alphabetically with page ranges."""
    entries = _read_toc_entries(spark, data_dir)
    contents = binding.table_of_contents(
        entries, "region_code", "commune_code", "commune_name"
    )
    page_cols = ("page_count", "first_page", "last_page")
    return contents.select(
        "commune_code", "region_code", "sort_name", "entry_no", *page_cols
    )


def volume_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each region's atlas into volumes of at most 200 pages without splitting a commune."""
    volumes = binding.pack_volumes(
        _read_toc_entries(spark, data_dir), "region_code", "commune_code"
    )
    return volumes.withColumnRenamed("entry_count", "commune_count")
