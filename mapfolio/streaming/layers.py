"""Incrementally update a layer and a grid from streams of deliveries and boundary changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mapfolio.functions.geometry import DEFAULT_SRID
from mapfolio.jobs.grids import has_grid, refresh_grid, store_grid
from mapfolio.jobs.layers import quarantine_changes
from mapfolio.layout import A4_LANDSCAPE, Layout
from mapfolio.operators import deliveries as records
from mapfolio.runtime import run_concurrently
from mapfolio.sources.store import Table
from mapfolio.streaming.runner import (
    deduplicate_stream,
    start_stream,
    union_with_stored_rows,
)


def _layer_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/layer", keys=["commune_code"])


def read_imported_layer(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest accepted record per commune code, with the accepted count in ``versions``."""
    return _layer_table(spark, target).read()


def start_import_stream(
    deliveries_df: DataFrame,
    target: str,
    srid: int = DEFAULT_SRID,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert accepted records into ``layer`` and append rejects to ``quarantine``, exactly once."""
    spark = deliveries_df.sparkSession
    layer = _layer_table(spark, target)
    quarantine = Table(spark, f"{target}/quarantine")

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        accepted_df = validated_df.filter(records.is_accepted()).select(
            *records.RECORD_COLUMNS, "geom", F.lit(1).cast("long").alias("versions")
        )
        candidates_df = union_with_stored_rows(accepted_df, layer, batch_id)
        counts_df = candidates_df.groupBy("commune_code").agg(
            F.sum("versions").alias("versions")
        )
        latest_df = records.get_latest_per_code(candidates_df.drop("versions")).join(
            counts_df, "commune_code"
        )
        run_concurrently(
            spark,
            lambda: layer.update(latest_df, batch_id),
            lambda: quarantine.update(records.rejected_records(validated_df), batch_id),
        )

    deduped_df = deduplicate_stream(deliveries_df, ["record_id"])
    return start_stream(
        records.validate_records(deduped_df, srid),
        target,
        process_batch,
        trigger_interval,
    )


def start_grid_update_stream(
    layer: DataFrame,
    changes_df: DataFrame,
    target: str,
    layout: Layout = A4_LANDSCAPE,
    srid: int = DEFAULT_SRID,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a change stream to the grid at ``target``, building it from ``layer`` if missing.

    The grid records the last change applied to each perimeter, so the stream is stateless.
    """
    spark = layer.sparkSession
    if not has_grid(spark, target):
        store_grid(layer, "commune_code", target, layout, srid=srid)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda: refresh_grid(batch_df, target),
            lambda: quarantine_changes(batch_df, target, srid),
        )

    return start_stream(changes_df, target, process_batch, trigger_interval)
