"""Explicit schemas and readers for a map book's input tables."""

from pyspark.sql import DataFrame, SparkSession

from mapfolio.functions.geometry import MULTIPOLYGON_TYPE

_GEOM_DDL = f"geom {MULTIPOLYGON_TYPE.simpleString()}"

# The first column of each table is its key.
SCHEMAS = {
    "communes": "commune_code string, commune_name string, region_code string, "
    f"department_code string, grouping_code string, srid int, {_GEOM_DDL}",
    "departments": "department_code string, department_name string, region_code string, "
    f"srid int, {_GEOM_DDL}",
    "feature_deliveries": "record_id bigint, commune_code string, commune_name string, "
    "region_code string, srid int, payload_format string, payload binary, "
    "issued_at timestamp, received_at timestamp",
    "commune_changes": "change_id bigint, commune_code string, change_kind string, "
    f"commune_name string, region_code string, srid int, {_GEOM_DDL}, "
    "effective_at timestamp, received_at timestamp",
    "stored_sheets": f"gid bigint, perimeter_id string, num bigint, {_GEOM_DDL}",
    "layouts": "layout_id bigint, layout_name string, width_mm double, height_mm double, "
    "overlap_mm double, map_scale double",
    "atlas_orders": "order_id bigint, layer_name string, filter_column string, "
    "filter_value string, layout_id bigint",
    "clip_windows": "window_id bigint, commune_code string, "
    "xmin double, ymin double, xmax double, ymax double",
    "theme_sites": "site_id bigint, site_name string, theme string, x double, y double",
    "export_folders": "folder string, theme string, id_length int, region_code string",
    "page_files": "listing_id bigint, folder string, file_name string, size_bytes bigint, "
    "modified_at timestamp, listed_at timestamp, file_bytes binary",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning by key if cores would be idle."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def read_layer(spark: SparkSession, source: str) -> DataFrame:
    """Read a polygon layer from Parquet if ``source`` contains a slash, else from the catalog."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)
