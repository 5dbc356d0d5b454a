"""Resume interrupted runs by reusing completed stages if the input and settings are unchanged."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.sources.store import Table


def content_summary(source: DataFrame) -> tuple[Column, Column]:
    """Return aggregates for the row count and an order-independent ``digest`` of all values."""
    columns = [source[name] for name in source.columns]
    row_hash = F.xxhash64(F.struct(*columns), *(column.isNull() for column in columns))
    return F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias(
        "digest"
    )


def compute_version_hash(*components: object) -> str:
    """Return a short hash of the given summaries and settings."""
    return hashlib.sha256(repr(components).encode()).hexdigest()[:24]


def compute_run_version(source: DataFrame, *settings: object) -> str:
    """Return a hash of the data in ``source`` and the settings, independent of row order.

    This costs one scan but, unlike file names or timestamps, works for any kind of source.
    """
    return compute_version_hash(
        *source.agg(*content_summary(source)).first(), *settings
    )


def stage(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    version: str | None = None,
) -> DataFrame:
    """Return the table at ``path``, computing and saving it unless it is already at ``version``."""
    table = Table(spark, path)
    if table.exists() and table.settings().get("version") == version:
        return table.read()
    return table.replace(compute(), {"version": version})
