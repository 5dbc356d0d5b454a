"""Grid generation plans: grids per perimeter type, individual cutting stages and map extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import BOX_COLUMNS
from mapfolio.functions.naming import page_name
from mapfolio.jobs.map_layers import (
    OVERVIEW_LAYOUT,
    publish_map_layers,
    read_published_extents,
)
from mapfolio.jobs.national import store_national_grid
from mapfolio.jobs.resuming import stage
from mapfolio.layout import A4_LANDSCAPE, Layout
from mapfolio.operators.cutting import GRID_COLUMNS, SHEET_COLUMNS, SHEET_ORDER
from mapfolio.operators.extracts import clip_windows
from mapfolio.operators.perimeters import (
    select_perimeters,
    filter_valid_rows,
    with_extents,
    with_srid,
)
from mapfolio.plans.inputs import read_layers, read_valid_communes
from mapfolio.runtime import reliable_checkpoint, run_concurrently, new_run_dir
from mapfolio.sources.store import publish_parquet, overwrite_table
from mapfolio.sources.tables import (
    read_layer,
    read_repartitioned,
    read_table,
    table_path,
)
from mapfolio.streaming.layers import start_grid_update_stream
from mapfolio.streaming.runner import stream_table


def national_grid_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the grid for all communes region by region, so an interrupted run can resume."""
    communes = read_layer(spark, table_path(data_dir, "communes"))
    grid = store_national_grid(
        communes, "commune_code", target or new_run_dir(spark, "national")
    )
    return grid.select("gid", "region_code", *SHEET_COLUMNS)


def map_layers_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str = "default",
) -> DataFrame:
    """Publish perimeters, federation and overview grids and the index, and return their extents."""
    target = target or new_run_dir(spark, "map-layers")
    deliveries = read_table(spark, data_dir, "feature_deliveries")
    grid = read_table(spark, data_dir, "stored_sheets")
    publish_map_layers(
        deliveries,
        read_repartitioned(spark, data_dir, "communes"),
        grid,
        schema,
        target,
    )
    return reliable_checkpoint(read_published_extents(spark, schema, target))


def _read_member_communes(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    communes = read_repartitioned(spark, data_dir, "communes")
    return filter_valid_rows(select_perimeters(communes, code, F.isnotnull(code)))


def perimeter_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's bounding box and centre, and flag those too large for one page."""
    extents = with_extents(read_valid_communes(spark, data_dir), A4_LANDSCAPE)
    return extents.select(
        "perimeter_id",
        *BOX_COLUMNS,
        "centre_x",
        "centre_y",
        "oversize",
        "row_count",
        "max_cols"
    )


def window_clip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clip each requested commune to its clip window and write the extracts."""
    windows = read_table(spark, data_dir, "clip_windows")
    extracts = clip_windows(
        windows, read_valid_communes(spark, data_dir), "commune_code"
    )
    stored_extracts = overwrite_table(
        with_srid(extracts), target or new_run_dir(spark, "extracts")
    )
    return stored_extracts.select(
        "window_id", "status", "polygons", "holes", "area_m2", "outline_m", *BOX_COLUMNS
    )
