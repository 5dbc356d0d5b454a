"""Read and write newline-delimited GeoJSON features with Spark's JSON data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.functions.encodings import (
    GEOJSON_MULTIPOLYGON,
    from_geojson_geometry,
    to_geojson_geometry,
)


def write_features(df: DataFrame, path: str) -> None:
    """Write ``geom`` as the geometry, in unrounded metres, and the other columns as properties."""
    features_df = df.select(
        F.lit("Feature").alias("type"),
        F.struct(*df.drop("geom").columns).alias("properties"),
        to_geojson_geometry(F.col("geom")).alias("geometry"),
    )
    features_df.write.json(path, encoding="UTF-8", ignoreNullFields=False)


def read_features(
    spark: SparkSession, path: str, properties_struct_ddl: str
) -> DataFrame:
    """Read MultiPolygon features as property columns, ``geometry_type`` and ``geom``."""
    schema = f"properties {properties_struct_ddl}, geometry {GEOJSON_MULTIPOLYGON}"
    geometry = F.col("geometry")
    return spark.read.json(path, schema, mode="FAILFAST").select(
        "properties.*",
        geometry["type"].alias("geometry_type"),
        from_geojson_geometry(geometry).alias("geom"),
    )
