"""Publish the layers that GIS tools load alongside the grid, with fixed table names and paths."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.layout import A4_LANDSCAPE, Layout
from mapfolio.operators import deliveries as records
from mapfolio.operators.cutting import SHEET_COLUMNS
from mapfolio.operators.groups import merged_sheets
from mapfolio.operators.perimeters import (
    VALID,
    check_schema,
    select_perimeters,
    with_bounds,
    with_srid,
    with_status,
)
from mapfolio.operators.sheets import sheet_index
from mapfolio.runtime import reliable_checkpoint, run_concurrently
from mapfolio.sources.catalog import publish_table, table_name
from mapfolio.sources.store import overwrite_table

MAP_LAYERS = ("perimeters", "grouping_grid", "overview_grid", "sheet_index")
OVERVIEW_LAYOUT = A4_LANDSCAPE.at_scale(250_000)


def publish_layers(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    schema: str,
    target: str,
) -> None:
    """Build layers concurrently and publish each as ``<schema>.<name>`` at ``<target>/<name>``."""

    def publish(name: str) -> None:
        publish_table(builders[name](), schema, name, f"{target}/{name}")

    run_concurrently(spark, *(partial(publish, name) for name in builders))


def publish_map_layers(
    deliveries: DataFrame,
    communes: DataFrame,
    grid: DataFrame,
    schema: str,
    target: str,
    layout: Layout = A4_LANDSCAPE,
    overview_layout: Layout = OVERVIEW_LAYOUT,
    srid: int = G.DEFAULT_SRID,
) -> None:
    """Overwrite the ``MAP_LAYERS`` tables, each with ``perimeter_id``, ``srid`` and ``geom``.

    The layers are the outlines built from the deliveries, the federation and region sheets, and the
    grid's sheet index with each page's frame as its geometry. Under ``target``, rejected records
    are written to ``quarantine`` and invalid communes to ``set_aside``.
    """
    spark = communes.sparkSession
    is_valid = F.col("status") == VALID
    check_schema(communes, "grouping_code")
    # Both grids scan the outlines several times, so checkpoint to decode and validate only once.
    validated_communes = reliable_checkpoint(with_status(communes, srid))
    invalid_communes = validated_communes.filter(~is_valid).drop(*BOX_COLUMNS)

    def build_perimeters() -> DataFrame:
        validated_records = reliable_checkpoint(
            records.validate_records(records.deduplicate_records(deliveries), srid)
        )
        overwrite_table(
            records.rejected_records(validated_records), f"{target}/quarantine"
        )
        return records.build_delivered_layer(validated_records).withColumnRenamed(
            "commune_code", "perimeter_id"
        )

    def build_group_grid(group_column: str, group_layout: Layout) -> DataFrame:
        members = select_perimeters(
            validated_communes, group_column, is_valid & F.isnotnull(group_column)
        )
        sheets = with_srid(merged_sheets(members, group_layout), srid)
        return sheets.select(*SHEET_COLUMNS, "srid", "geom")

    def build_sheet_index() -> DataFrame:
        index = sheet_index(grid, communes, "commune_code", "commune_name", layout)
        return with_srid(index, srid).withColumn(
            "geom", G.make_multipolygon(G.box_to_polygon(Box.named("frame_")))
        )

    grid_builders = partial(build_group_grid, "grouping_code", layout), partial(
        build_group_grid, "region_code", overview_layout
    )
    builders = dict(
        zip(MAP_LAYERS, (build_perimeters, *grid_builders, build_sheet_index))
    )
    run_concurrently(
        spark,
        lambda: publish_layers(spark, builders, schema, target),
        lambda: overwrite_table(invalid_communes, f"{target}/set_aside"),
    )


def read_published_extents(spark: SparkSession, schema: str, target: str) -> DataFrame:
    """Return row counts and bounding boxes per layer and perimeter, read by name and by path."""

    def tag_source(name: str, read_by: str, df: DataFrame) -> DataFrame:
        source_columns = F.lit(name).alias("layer_name"), F.lit(read_by).alias(
            "read_by"
        )
        num = F.col("num") if "num" in df.columns else F.lit(None).cast("long")
        return df.select(*source_columns, "perimeter_id", num.alias("num"), "geom")

    layer_dfs = [
        tag_source(name, "name", spark.table(table_name(schema, name)))
        for name in MAP_LAYERS
    ]
    layer_dfs += [
        tag_source(n, "folder", spark.read.parquet(f"{target}/{n}")) for n in MAP_LAYERS
    ]
    features = with_bounds(reduce(DataFrame.unionByName, layer_dfs))
    return features.groupBy("layer_name", "read_by", "perimeter_id").agg(
        F.count("*").alias("features"),
        F.max("num").alias("max_num"),
        *Box.named().over_group().aliased(),
    )
