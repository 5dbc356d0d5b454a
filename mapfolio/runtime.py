"""Spark session utilities: shared working directory, partition sizing and concurrent actions."""

import json
import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
GROUP_ROWS_SETTING = "spark.mapfolio.groupRows"
DEFAULT_GROUP_ROWS = 50_000
# Python workers need many times a batch's size in memory, and the default batch limit is 64 MB.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}

_folder_lock = threading.Lock()
_batch_lock = threading.Lock()
_batch_users, _batch_settings = Counter(), {}


def session_builder(app_name: str = "mapfolio") -> SparkSession.Builder:
    """Return a builder with the recommended config. The jobs also run on any other session."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``SMALL_BATCH_CONFIG``, unless the session sets its own Arrow batch size.

    Contexts may overlap across threads. The config is restored when the last one exits.
    """
    with _batch_lock:
        if not _batch_users[spark]:
            _batch_settings[spark] = ExitStack()
            _batch_settings[spark].enter_context(
                session_defaults(spark, SMALL_BATCH_CONFIG)
            )
        _batch_users[spark] += 1
    try:
        yield
    finally:
        with _batch_lock:
            _batch_users[spark] -= 1
            if not _batch_users[spark]:
                del _batch_users[spark]
                _batch_settings.pop(spark).close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured = spark.conf.get(CHECKPOINT_SETTING, None)
        current = sc.getCheckpointDir()
        if configured and f"{urlsplit(configured).path.rstrip('/')}/" not in (
            current or ""
        ):
            sc.setCheckpointDir(configured)
        elif not current:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="mapfolio-"))
        return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return a checkpoint of ``df`` and small aggregates observed during the write, as JSON values.

    Metrics are collected in the final stage, where Spark counts each partition once despite
    retries. They are read from the completed query, as ``Observation`` would wait for a listener.
    """
    name = f"checkpoint-{uuid.uuid4().hex}"
    observed = df.observe(
        name, *(expr.alias(alias) for alias, expr in aggregates.items())
    )
    result = reliable_checkpoint(observed)
    return result, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(name).json()
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, where data size does not predict cost."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def task_count_for_size(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return :func:`task_count`, increased if needed to keep tasks within ``max_per_task``."""
    return max(task_count(spark), math.ceil(total_size / max_per_task))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
