"""Plans that import, validate and update source layers, and derive datasets from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.edges import contains_point
from mapfolio.layout import A4_LANDSCAPE
from mapfolio.operators import deliveries, neighbours
from mapfolio.operators.overlaps import find_overlaps
from mapfolio.operators.perimeters import (
    select_perimeters,
    filter_valid_rows,
    with_fields,
    with_valid_area,
    with_srid,
)
from mapfolio.plans.inputs import (
    LAYER_ID_COLUMNS,
    rename_id_to_commune_code,
    read_valid_communes,
)
from mapfolio.runtime import run_concurrently, new_run_dir
from mapfolio.sources.store import overwrite_table
from mapfolio.sources.tables import (
    read_layer,
    read_repartitioned,
    read_table,
    table_path,
)
from mapfolio.streaming.layers import start_import_stream, read_imported_layer
from mapfolio.streaming.runner import stream_table

# Maximum deviation of a simplified outline from the original, in metres.
SIMPLIFY_TOLERANCE_M = 100.0


def stream_layer_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update a layer from the stream of feature deliveries."""
    target = target or new_run_dir(spark, "kept-layer")
    geom = F.col("geom")
    records = stream_table(spark, data_dir, "feature_deliveries")
    start_import_stream(records, target).awaitTermination()
    return read_imported_layer(spark, target).select(
        "commune_code",
        "record_id",
        "issued_at",
        "commune_name",
        "region_code",
        F.array_size(geom).alias("polygons"),
        G.point_count("geom").alias("points"),
        *Box.around_points(G.vertices("geom")).aliased(),
        "versions",
    )


def delivery_geometry_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered geometries by type and report what filtering to polygons would drop."""
    records = deliveries.deduplicate_records(
        read_table(spark, data_dir, "feature_deliveries")
    )
    return deliveries.geometry_type_counts(records)


def commune_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List adjacent communes and their shared border length, for cross-referencing bundles."""
    borders = neighbours.shared_borders(
        read_valid_communes(spark, data_dir), "region_code"
    )
    return neighbours.symmetrize_pairs(borders).select(
        F.col("a.perimeter_id").alias("commune_code"),
        F.col("b.perimeter_id").alias("neighbour_code"),
        "border_m",
        (F.col("a.region_code") == F.col("b.region_code"))
        .eqNullSafe(True)
        .alias("same_region"),
    )


def region_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of communes per region, as each needs its own overview map."""
    return rename_id_to_commune_code(
        neighbours.connected_components(
            read_valid_communes(spark, data_dir), "region_code"
        )
    )


def commune_colouring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fill colours from a small palette so that adjacent communes never share a colour."""
    return rename_id_to_commune_code(
        neighbours.assign_colours(read_valid_communes(spark, data_dir))
    )
