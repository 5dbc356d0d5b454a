"""Helpers that read and prepare the standard input tables for the plans."""

from pyspark.sql import DataFrame, SparkSession

from mapfolio.operators.perimeters import select_perimeters, filter_valid_rows
from mapfolio.sources.tables import read_repartitioned

# Maps each polygon layer to its ID column.
LAYER_ID_COLUMNS = {"communes": "commune_code", "departments": "department_code"}


def layer(spark: SparkSession, data_dir: str, name: str = "communes") -> DataFrame:
    """Read all rows of a layer and copy its ID column to ``perimeter_id``."""
    return select_perimeters(
        read_repartitioned(spark, data_dir, name), LAYER_ID_COLUMNS[name]
    )


def read_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: layer(spark, data_dir, name) for name in LAYER_ID_COLUMNS}


def read_valid_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read communes as perimeters, keeping only those valid for grid generation."""
    return filter_valid_rows(layer(spark, data_dir))


def rename_id_to_commune_code(df: DataFrame) -> DataFrame:
    """Rename ``perimeter_id`` to ``commune_code`` in a commune-level result."""
    return df.withColumnRenamed("perimeter_id", "commune_code")
