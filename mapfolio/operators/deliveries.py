"""Ingest supplier geometries: decode and validate each record, and keep the latest per code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.boxes import BOX_COLUMNS
from mapfolio.functions.encodings import decoded
from mapfolio.operators.perimeters import VALID, with_fields, with_status
from mapfolio.operators.skew import first_per_key, salted_join

ACCEPTED = "accepted"
RECORD_COLUMNS = (
    "commune_code",
    "commune_name",
    "region_code",
    "srid",
    "record_id",
    "issued_at",
)


def deduplicate_records(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, keeping the earliest received row."""
    return first_per_key(deliveries, ["record_id"], ["received_at"])


def decode_payloads(records: DataFrame) -> DataFrame:
    """Decode each payload and add the resulting fields as columns."""
    return with_fields(records, decoded(F.col("payload_format"), F.col("payload")))


def validate_records(records: DataFrame, srid: int = G.DEFAULT_SRID) -> DataFrame:
    """Add ``geom``, its bounding box, and ``status``: ``accepted`` or the first rejection reason.

    Only rejected records keep their ``payload``.
    """
    status = (
        F.when(F.zeroifnull(F.length("commune_code")) == 0, "no_code")
        .when(F.isnull("geometry_type"), "unreadable")
        .when(~F.col("srid").eqNullSafe(srid), "wrong_srid")
        .when(F.array_size("geom") == 0, "no_polygon")
        .when(F.col("status") != VALID, "bad_ring")
        .otherwise(ACCEPTED)
    )
    validated = with_status(decode_payloads(records), srid).withColumn("status", status)
    return validated.withColumn("payload", F.when(~is_accepted(), F.col("payload")))


def is_accepted() -> Column:
    return F.col("status") == ACCEPTED


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw columns and the rejection ``reason``."""
    raw_columns = (*RECORD_COLUMNS, "received_at", "payload_format", "payload")
    return validated.filter(~is_accepted()).select(
        *raw_columns, F.col("status").alias("reason")
    )


def get_latest_per_code(records: DataFrame) -> DataFrame:
    """Return each code's latest record by issue time, not arrival; the highest id breaks ties."""
    return first_per_key(
        records, ["commune_code"], [F.desc("issued_at"), F.desc("record_id")]
    )


def build_delivered_layer(validated: DataFrame) -> DataFrame:
    """Build a layer from the latest accepted record for each code."""
    return get_latest_per_code(
        validated.filter(is_accepted()).select(*RECORD_COLUMNS, "geom")
    )


def import_report(validated: DataFrame) -> DataFrame:
    """Report each record's import status, marking accepted ones as ``loaded`` or ``superseded``."""
    geom = F.col("geom")
    version = F.struct("issued_at", "record_id")
    metrics = {
        "polygons": F.array_size(geom),
        "rings": G.ring_count("geom"),
        "points": G.point_count("geom"),
        **{name: F.col(name) for name in BOX_COLUMNS},
    }
    record_metrics = validated.select(
        "record_id",
        "commune_code",
        "issued_at",
        "status",
        *(F.when(is_accepted(), value).alias(name) for name, value in metrics.items()),
    )
    latest = (
        validated.filter(is_accepted())
        .groupBy("commune_code")
        .agg(F.max(version).alias("newest"))
    )
    load_status = F.when(version == F.col("newest"), "loaded").when(
        is_accepted(), "superseded"
    )
    return salted_join(record_metrics, latest, ["commune_code"], "left").select(
        "record_id",
        "commune_code",
        load_status.otherwise(F.col("status")).alias("status"),
        *metrics,
    )


def geometry_type_counts(records: DataFrame) -> DataFrame:
    """Count decodable records and their member geometries by format and top-level geometry type."""
    polygon_count = F.array_size("geom")
    is_collection = (F.col("geometry_type") == "GeometryCollection").alias(
        "is_collection"
    )
    return (
        decode_payloads(records)
        .filter(F.isnotnull("geometry_type"))
        .groupBy("payload_format", "geometry_type", is_collection)
        .agg(
            F.count("*").alias("records"),
            F.sum(polygon_count).alias("polygons"),
            F.sum("line_strings").alias("line_strings"),
            F.sum("lone_points").alias("lone_points"),
            F.count_if(polygon_count == 0).alias("without_polygon"),
        )
    )
