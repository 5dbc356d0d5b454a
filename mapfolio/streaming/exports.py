"""Monitor running exports from the stream of file listings of the export folders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mapfolio.functions import naming
from mapfolio.functions.documents import is_intact
from mapfolio.jobs.resuming import stage
from mapfolio.operators.pages import BUNDLE_KEY, FILE_KEY
from mapfolio.sources.store import Table, scratch_table
from mapfolio.streaming.runner import (
    deduplicate_stream,
    start_stream,
    union_with_stored_rows,
)

HOUR_SECONDS = 3600
# A file that is listed more than this long after it was written counts as late.
LATE_AFTER_SECONDS = HOUR_SECONDS
# Session gap: a longer interval between consecutive files in a folder starts a new export run.
RUN_GAP_SECONDS = 600

_HOUR_KEY = ("folder", "hour_start")
_MICROS_PER_SECOND = 1_000_000


def _progress_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/hours", keys=_HOUR_KEY)


def read_progress(spark: SparkSession, target: str) -> DataFrame:
    """Read the hourly metrics that :func:`start_progress_stream` writes to ``target``."""
    return _progress_table(spark, target).read()


def start_progress_stream(
    log: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates export metrics per folder and UTC hour of modification.

    The metrics are page count, total bytes, damaged and late page counts, and distinct perimeters.
    """
    file_name = F.col("file_name")
    hour = F.floor(F.unix_seconds("modified_at") / HOUR_SECONDS)
    delay_micros = F.unix_micros("listed_at") - F.unix_micros("modified_at")
    listings = log.filter(naming.is_page_name(file_name)).select(
        "listing_id",
        "folder",
        F.timestamp_seconds(hour * HOUR_SECONDS).alias("hour_start"),
        "size_bytes",
        (~is_intact(F.col("file_bytes"))).alias("damaged"),
        (delay_micros > LATE_AFTER_SECONDS * _MICROS_PER_SECOND).alias("late"),
        naming.full_id(file_name).alias("full_id"),
    )
    # Streaming does not support distinct counts, so explode each listing into a file row and a
    # perimeter row, then deduplicate so that each counts once per folder and hour.
    dedup_keys = F.array(
        F.struct(
            F.col("listing_id").alias("seen"),
            F.lit(None).cast("string").alias("reached"),
        ),
        F.struct(
            F.lit(None).cast("long").alias("seen"), F.col("full_id").alias("reached")
        ),
    )
    is_file_row = F.isnotnull("seen")
    hourly_metrics = (
        deduplicate_stream(
            listings.select("*", F.inline(dedup_keys)), [*_HOUR_KEY, "seen", "reached"]
        )
        .groupBy(*_HOUR_KEY)
        .agg(
            F.count("seen").alias("exports"),
            F.sum(F.when(is_file_row, F.col("size_bytes"))).alias("total_bytes"),
            F.count_if(is_file_row & F.col("damaged")).alias("damaged"),
            F.count_if(is_file_row & F.col("late")).alias("late"),
            F.count("reached").alias("perimeters"),
        )
    )
    return start_stream(
        hourly_metrics, target, _progress_table(log.sparkSession, target).update, every
    )


def _run_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/runs", keys=["folder"])


def read_runs(spark: SparkSession, target: str) -> DataFrame:
    """Read the runs that :func:`start_runs_stream` writes to ``target``, including ongoing runs."""
    return _run_table(spark, target).read()


def start_runs_stream(
    log: DataFrame,
    target: str,
    gap_seconds: int = RUN_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that sessionizes each folder's files into export runs.

    A late file may extend a run or merge two runs. Files are pre-aggregated into time buckets of
    ``gap_seconds``, which cannot span two runs, so even the busiest folder sorts only one row per
    bucket.
    """
    runs_table = _run_table(log.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = F.floor(F.unix_seconds("modified_at") / gap_seconds).alias("slot")
        bucket_totals = batch_df.groupBy("folder", time_bucket).agg(
            F.min("modified_at").alias("run_start"),
            F.max("modified_at").alias("run_end"),
            F.count("*").alias("exports"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        partial_runs = union_with_stored_rows(
            bucket_totals.drop("slot"), runs_table, batch_id
        )
        runs_table.update(_sessionize_runs(partial_runs, gap_seconds), batch_id)

    pages = log.filter(naming.is_page_name(F.col("file_name")))
    listings = pages.select("listing_id", "folder", "modified_at", "size_bytes")
    return start_stream(
        deduplicate_stream(listings, ["listing_id"]), target, process_batch, every
    )


def _sessionize_runs(partial_runs: DataFrame, gap_seconds: int) -> DataFrame:
    window = Window.partitionBy("folder").orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("run_start") - F.unix_micros(max_previous_end)
    return (
        partial_runs.withColumn("opens", idle_micros > gap_seconds * _MICROS_PER_SECOND)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("folder", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("exports").alias("exports"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("run")
    )


def _readiness_table(spark: SparkSession, target: str) -> Table:
    return Table(spark, f"{target}/readiness", keys=BUNDLE_KEY)


def read_readiness(spark: SparkSession, target: str) -> DataFrame:
    """Read the bundle states that :func:`start_readiness_stream` writes to ``target``.

    Only bundles that have received at least one page are included.
    """
    return _readiness_table(spark, target).read()


def start_readiness_stream(
    log: DataFrame, expected: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``readiness`` and adds one ``notices`` row per completed bundle.

    ``expected`` lists the pages to wait for; it is stored on the first start. A page counts as
    arrived once it has been listed intact, regardless of later changes to the file.
    """
    spark = log.sparkSession
    expected_pages = stage(
        spark, f"{target}/expected", lambda: expected.select(*FILE_KEY, "perimeter_id")
    )
    arrivals = Table(spark, f"{target}/arrivals", keys=FILE_KEY)
    readiness = _readiness_table(spark, target)
    notices = Table(spark, f"{target}/notices")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.join(expected_pages, list(FILE_KEY))
        arrivals.update(updates, batch_id)
        pages = expected_pages.unionByName(arrivals.read(), allowMissingColumns=True)
        affected_pages = pages.join(
            updates.select(*BUNDLE_KEY).distinct(), list(BUNDLE_KEY), "left_semi"
        )
        with scratch_table(_bundle_states(affected_pages), "states") as states:
            readiness.update(states, batch_id)
            ready_bundles = states.filter("ready").select(*BUNDLE_KEY, "ready_at")
            if (existing_notices := notices.read_before(batch_id)) is not None:
                ready_bundles = ready_bundles.join(
                    existing_notices, list(BUNDLE_KEY), "left_anti"
                )
            notices.update(ready_bundles, batch_id)

    intact_pages = log.filter(
        naming.is_page_name(F.col("file_name")) & is_intact(F.col("file_bytes"))
    )
    first_seen = intact_pages.groupBy(*FILE_KEY).agg(
        F.min("listed_at").alias("arrived_at")
    )
    return start_stream(first_seen, target, process_batch, every)


def _bundle_states(pages: DataFrame) -> DataFrame:
    """Compute each bundle's readiness from its expected and arrived page counts.

    ``pages`` has one row per expected page, plus a second row once that page has arrived.
    """
    expected_count = F.count_if(F.isnull("arrived_at"))
    arrived_count = F.count("arrived_at")
    return pages.groupBy(*BUNDLE_KEY).agg(
        expected_count.alias("expected"),
        arrived_count.alias("arrived"),
        (arrived_count == expected_count).alias("ready"),
        F.when(arrived_count == expected_count, F.max("arrived_at")).alias("ready_at"),
    )
