"""Run streaming queries whose micro-batches update stored tables exactly once.

These jobs set no watermark because late rows must never be dropped. State therefore grows with the
number of distinct IDs, and is kept in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mapfolio.runtime import session_defaults, task_count
from mapfolio.sources.store import Table, is_directory, scratch_table
from mapfolio.sources.tables import SCHEMAS, table_path

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    path = table_path(data_dir, table_name)
    if not is_directory(spark, path):
        # The file source needs a directory or a glob, so turn a single file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` over the lifetime of the stream.

    Streaming deduplication has no partial aggregation and would send every duplicate of a key to
    one task, so each Arrow batch is deduplicated locally before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def start_stream(
    df: DataFrame,
    target: str,
    batch_fn: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch of new or updated rows and its batch ID.

    The query is checkpointed under ``target``. The last batch may be replayed after a restart, so
    ``batch_fn`` should use the batch ID as its revision number and read only earlier revisions.
    Without a ``trigger_interval`` (e.g. ``"1 minute"``), it processes the available data and stops.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so state is updated only once, even if the batch is read repeatedly.
        with scratch_table(batch_df, "intake") as materialized_df:
            batch_fn(materialized_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    state_settings = {
        "spark.sql.shuffle.partitions": str(task_count(spark)),
        f"{_STATE_STORE_PREFIX}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # The query copies the session config on start, so it is safe to restore afterwards.
    with session_defaults(spark, state_settings):
        return writer.option("checkpointLocation", f"{target}/progress").start()


def union_with_stored_rows(
    batch_df: DataFrame, table: Table, batch_id: int
) -> DataFrame:
    """Union the batch with the table's rows for the same keys, as stored before ``batch_id``."""
    stored_df = table.read_before(batch_id)
    if stored_df is None:
        return batch_df
    return batch_df.unionByName(
        stored_df.join(batch_df.select(*table.keys).distinct(), table.keys)
    )
