"""Jobs that build bundles from exported pages: folder scan, merge and incremental refresh."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions.documents import is_intact
from mapfolio.operators.pages import (
    BUNDLE_KEY,
    files_to_pages,
    get_latest_files,
    split_bundles,
    match_pages,
    page_sort_keys,
)
from mapfolio.operators.skew import LANES, HotKeys, repartition_by_hash
from mapfolio.runtime import (
    reliable_checkpoint,
    run_concurrently,
    session_defaults,
    task_count_for_size,
)
from mapfolio.sources.binding import BUNDLE_KEYS, long_bundles, with_bundle_path
from mapfolio.sources.bundles import (
    file_binder,
    folder_binder,
    stamped_pages,
    write_bundles,
)
from mapfolio.sources.files import (
    Destination,
    archive_files,
    list_pages,
    read_pages,
    staged,
    with_sizes,
)
from mapfolio.sources.listing import Pager
from mapfolio.sources.store import Table, qualify_path, overwrite_table

# Target bytes of page files sorted per task, and the estimated size of a row's other columns.
BYTES_PER_TASK, ROW_BYTES = 64 << 20, 256
# Partition counts for file scans and for the shuffles that Spark inserts itself.
_PARTITION_COUNT_CONFIGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# Target size, in compressed bytes, when AQE coalesces the partitions of those shuffles.
_ADVISORY_SIZE_CONFIG = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Assumed ratio of raw page size to compressed shuffle size.
_COMPRESSION_RATIO = 64


def scan_folders(
    folders: DataFrame, root: str, target: str, pager: Pager | None = None
) -> DataFrame:
    """Load the page files of the listed folders under ``root`` into the ``pages`` table."""
    return overwrite_table(read_pages(folders, root, pager), f"{target}/pages")


def merge_bundles(
    pages: DataFrame,
    root: str,
    metadata_dir: str,
    order: str = "name",
    strict: bool = True,
    hot_keys: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Write each perimeter's bundle under ``root`` and return one row per bundle.

    The ``report`` table and the ``skipped`` files with their reasons are saved in ``metadata_dir``.
    Bundles in the previous report that no longer have pages are archived to ``withdrawn`` there.
    Each bundle in ``hot_keys``, as returned by :func:`long_bundles`, is split across many tasks.

    If ``tasks`` is omitted, an extra pass over the pages estimates it from their size. If the pages
    come from a shuffle, pass the count that :func:`read_by_content` yields for its input instead.
    """
    with staged(pages.sparkSession, root) as destination, read_by_content(
        pages, tasks
    ) as tasks:
        report = write_bundles(
            pages, destination, hot_keys, tasks, order=order, strict=strict
        )
        return _store_report(report, root, metadata_dir)


def merge_log(
    log: DataFrame,
    folders: DataFrame,
    root: str,
    metadata_dir: str,
    order: str = "name",
) -> DataFrame:
    """Like :func:`merge_bundles`, but take the pages of the listed folders from a file log."""
    page_versions = files_to_pages(log, folders)
    with staged(log.sparkSession, root) as destination, read_by_content(
        page_versions
    ) as tasks:
        return _store_report(
            write_logged_bundles(page_versions, destination, order, tasks=tasks),
            root,
            metadata_dir,
        )


def _estimate_task_count(pages: DataFrame) -> int:
    row_size = F.zeroifnull(F.octet_length("file_bytes")).cast("long") + ROW_BYTES
    total_bytes = pages.agg(F.sum(row_size)).first()[0] or 0
    return task_count_for_size(pages.sparkSession, total_bytes, BYTES_PER_TASK)


@contextmanager
def read_by_content(files: DataFrame, tasks: int | None = None) -> Iterator[int]:
    """Yield a task count based on content size, and apply it to reads inside the block.

    Spark sizes scan and shuffle partitions by compressed bytes, and a task that sorts or writes to
    many partitions buffers its whole input. Pages compress so well that this can be gigabytes.
    """
    spark = files.sparkSession
    tasks = tasks or _estimate_task_count(files)
    configs = dict.fromkeys(_PARTITION_COUNT_CONFIGS, tasks)
    configs[_ADVISORY_SIZE_CONFIG] = BYTES_PER_TASK // _COMPRESSION_RATIO
    with session_defaults(
        spark, configs if tasks > spark.sparkContext.defaultParallelism else {}
    ):
        yield tasks


def write_logged_bundles(
    page_versions: DataFrame,
    destination: Destination,
    order: str = "name",
    stamp: Column | str = "",
    tasks: int | None = None,
) -> DataFrame:
    """Write bundles from the latest version of each page, shuffling the content once, by bundle.

    Only skewed bundles are shuffled twice: to deduplicate their pages across all tasks, then to
    redistribute them. ``tasks`` scales with content size to bound the data sorted per task.
    """
    binder = file_binder(destination, order, stamp)
    hot_keys = long_bundles(page_versions)

    def write_with_single_shuffle(df: DataFrame) -> DataFrame:
        partitioned = repartition_by_hash(
            df, *BUNDLE_KEY, tasks=tasks or _estimate_task_count(df)
        )
        return binder.bind_whole(
            _get_latest_pages_sorted(partitioned, order), gathered=True, in_order=True
        )

    if not hot_keys:
        return write_with_single_shuffle(page_versions)
    tagged = hot_keys.tag(page_versions)
    is_skewed = F.isnotnull(LANES)
    skewed_pages = tagged.filter(is_skewed)
    manifest = binder.stage_segments(
        get_latest_files(skewed_pages), _estimate_task_count(skewed_pages)
    )
    return binder.join_segments(manifest).unionByName(
        write_with_single_shuffle(tagged.filter(~is_skewed))
    )


def _get_latest_pages_sorted(partitioned: DataFrame, order: str) -> DataFrame:
    """Return the latest pages, sorted by bundle and ``order``, from input partitioned by bundle."""
    *numeric_keys, name_key = page_sort_keys(order)
    # Precompute the keys once per page; the sort would otherwise evaluate them in every comparison.
    sort_columns = {f"_order_{i}": key for i, key in enumerate(numeric_keys)}
    pages = get_latest_files(
        partitioned.withColumns(sort_columns), *BUNDLE_KEY, *sort_columns
    )
    # Deduplication already sorts the pages, so Spark eliminates this redundant sort.
    return pages.sortWithinPartitions(*BUNDLE_KEY, *sort_columns, name_key).drop(
        *sort_columns
    )


def _store_report(report: DataFrame, root: str, metadata_dir: str) -> DataFrame:
    report_table = Table(report.sparkSession, f"{metadata_dir}/report")
    is_written = F.isnotnull("page_count")
    previous, report = report_table.read_before(None), reliable_checkpoint(
        report.drop("titles")
    )
    if previous is not None:
        removed = previous.filter(is_written).join(
            report.filter(is_written), "bundle_path", "left_anti"
        )
        withdraw(removed.select("bundle_path"), root, metadata_dir)
    skipped_files = report.select(*BUNDLE_KEY, F.inline("skipped_files"))
    stored, _ = run_concurrently(
        report.sparkSession,
        lambda: report_table.replace(report),
        lambda: overwrite_table(skipped_files, f"{metadata_dir}/skipped"),
    )
    skipped_count = F.array_size("skipped_files").cast("long").alias("skipped")
    return stored.filter(is_written).select(
        *BUNDLE_KEYS, "files", skipped_count, "page_count", "content_md5"
    )


def withdraw(paths: DataFrame, root: str, metadata_dir: str) -> None:
    """Move the files in ``paths`` (one column) from ``root`` to ``<metadata_dir>/withdrawn``."""
    archive_files(paths, root, f"{metadata_dir}/withdrawn/{uuid.uuid4().hex}")


def merge_folders(
    folders: DataFrame,
    root: str,
    metadata_dir: str,
    order: str = "name",
    max_files_per_part: int | None = None,
    pager: Pager | None = None,
) -> DataFrame:
    """Merge the page files of each listed folder under ``root`` into its ``output``.

    Only names and sizes are shuffled; see :func:`folder_binder`. A bundle that exceeds
    ``max_files_per_part`` is split into several files; see :func:`split_bundles`. Pass a ``pager``
    to paginate the listing of large folders.
    """
    pages = reliable_checkpoint(list_pages(folders, root, pager))
    hot_keys = None
    if max_files_per_part is not None:
        pages = split_bundles(
            reliable_checkpoint(with_sizes(pages, root)), max_files_per_part, order
        )
    elif hot_keys := long_bundles(pages):
        pages = reliable_checkpoint(with_sizes(pages, root))
    with staged(folders.sparkSession, root) as destination:
        return _store_report(
            folder_binder(destination, order).bind(pages, hot_keys), root, metadata_dir
        )


def refresh_bundles(
    log: DataFrame,
    folders: DataFrame,
    root: str,
    metadata_dir: str,
    order: str = "name",
) -> DataFrame:
    """Sync the bundles under ``root`` with a log of page files and return each one's ``action``.

    The ``ledger`` table in ``metadata_dir`` stores each bundle's input digest, which is also
    embedded in the file. Bundles are marked ``open`` in the ledger before they are modified, so a
    rerun finds everything an interrupted run left pending and writes only the files that lack the
    expected digest. Bundles that no longer have pages are archived to ``<metadata_dir>/withdrawn``.
    """
    spark, keys = log.sparkSession, list(BUNDLE_KEYS)
    ledger = Table(spark, f"{metadata_dir}/ledger", keys)
    page_versions = files_to_pages(
        log.withColumn("intact", is_intact(F.col("file_bytes"))), folders
    )
    plan = reliable_checkpoint(
        _plan_refresh(ledger.read_before(None), _summarize_inputs(page_versions, order))
    )
    pending = plan.filter("open OR action <> 'kept'")
    if not ledger.exists() or not pending.isEmpty():
        ledger.update(pending.select(*keys, "before.*", F.lit(True).alias("open")))
        withdraw(
            pending.filter(F.isnull("input")).select("bundle_path"), root, metadata_dir
        )
        ledger.update(
            _execute_refresh(pending, page_versions, qualify_path(spark, root), order)
        )

    result = plan.join(ledger.read().select(*keys, "page_count"), keys)
    return result.filter(F.isnotnull("action")).select(
        *BUNDLE_KEY,
        "action",
        F.zeroifnull("before.files").alias("files_before"),
        F.zeroifnull("files").alias("files_after"),
        F.zeroifnull("page_count").alias("page_count"),
    )


def _summarize_inputs(page_versions: DataFrame, order: str) -> DataFrame:
    """Return each bundle's file count and an order-independent digest of its listing IDs."""
    id_hash = F.md5(F.col("listing_id").cast("string"))
    hash_halves = (
        F.conv(F.substring(id_hash, start, 15), 16, 10).cast("long")
        for start in (1, 16)
    )
    digest = F.concat_ws(
        "-", F.lit(order), *(F.hex(F.bit_xor(half)) for half in hash_halves)
    )
    bundles = with_bundle_path(
        get_latest_files(page_versions).filter("intact")
    ).groupBy(*BUNDLE_KEYS)
    return bundles.agg(digest.alias("input"), F.count("*").alias("files"))


def _plan_refresh(ledger: DataFrame | None, expected: DataFrame) -> DataFrame:
    """Diff the expected bundles against the ledger, adding ``action`` and the ``before`` entry."""
    if ledger is None:
        defaults = {"page_count": F.lit(None).cast("long"), "open": F.lit(False)}
        ledger = expected.limit(0).withColumns(defaults)
    before = F.struct("input", "files", "page_count").alias("before")
    old_digest = F.col("before.input")
    new_digest = F.col("input")
    action = (
        F.when(old_digest == new_digest, "kept")
        .when(old_digest != new_digest, "rewritten")
        .when(new_digest.isNotNull(), "created")
        .when(old_digest.isNotNull(), "removed")
    )
    joined = expected.join(
        ledger.select(*BUNDLE_KEYS, before, "open"), list(BUNDLE_KEYS), "full"
    )
    return joined.withColumn("action", action)


def _execute_refresh(
    pending: DataFrame, page_versions: DataFrame, root: str, order: str
) -> DataFrame:
    """Write the pending bundles that are missing or stale, and return the new ledger entries."""
    keys, digest = list(BUNDLE_KEYS), F.col("input")
    stored_page_count = stamped_pages(root, F.col("bundle_path"), digest).alias(
        "page_count"
    )
    file_state = reliable_checkpoint(
        pending.filter(digest.isNotNull()).select(*keys, digest, stored_page_count)
    )
    missing = file_state.filter(F.isnull("page_count")).select(*BUNDLE_KEY, digest)
    pages_to_write = match_pages(page_versions, missing)
    with staged(pending.sparkSession, root) as destination, read_by_content(
        pages_to_write
    ) as tasks:
        written = write_logged_bundles(
            pages_to_write, destination, order, digest, tasks
        )
        page_counts = file_state.unionByName(written, allowMissingColumns=True).select(
            *keys, "page_count"
        )
        entries = pending.join(
            reliable_checkpoint(page_counts.filter(F.isnotnull("page_count"))),
            keys,
            "left",
        )
    return entries.select(
        *keys, digest, "files", "page_count", F.lit(False).alias("open")
    )
