"""Joins and per-key deduplication for skewed data, where one key holds a large share of the rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.runtime import reliable_checkpoint, max_group_rows, task_count

# Keys outside the most frequent few thousand hold too small a share of rows to cause stragglers.
MAX_HOT_KEYS = 4096
# Salted keys are hash partitioned, so many salts per task are needed to balance the load.
SALTS_PER_TASK = 16

LANES, LANE = "_lanes", "_lane"
_KEY_HASH = "_key_hash"


def repartition_by_hash(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Hash partition rows across all tasks before work that is expensive for its input size."""
    return df.repartition(tasks or task_count(df.sparkSession), *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark keeps one row per key and task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


class HotKeys:
    """The keys of ``df`` with more than ``threshold`` rows, detected by one count of key hashes."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], threshold: int | None = None
    ):
        spark = df.sparkSession
        threshold = min(threshold or max_group_rows(spark), max_group_rows(spark))
        self._hash = F.xxhash64(*keys).alias(_KEY_HASH)
        max_salts = F.lit(SALTS_PER_TASK * task_count(spark))
        num_salts = F.least(F.ceil(F.col("count") / threshold), max_salts).cast("int")
        hot_key_counts = (
            df.groupBy(self._hash).count().filter(F.col("count") > threshold)
        )
        top_keys = hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
        self._found = top_keys.select(_KEY_HASH, num_salts.alias(LANES)).collect()

    def __bool__(self) -> bool:
        return bool(self._found)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``LANES``: the number of salts for the row's key, or null if the key is not hot."""
        hot_key_table = pa.Table.from_pylist([row.asDict() for row in self._found])
        salt_counts = F.broadcast(df.sparkSession.createDataFrame(hot_key_table))
        return (
            df.select("*", self._hash)
            .join(salt_counts, _KEY_HASH, "left")
            .drop(_KEY_HASH)
        )


def _salt_hot_keys(hot: HotKeys, skewed: DataFrame, other: DataFrame, salt_col: str):
    """Salt the hot keys of ``skewed`` and replicate the matching ``other`` rows for each salt."""
    num_salts = F.coalesce(LANES, F.lit(1))
    # The salt depends only on the row's values, so it is deterministic across task retries.
    salted = hot.tag(skewed).withColumn(
        salt_col, F.pmod(F.hash(*skewed.columns), num_salts)
    )
    replicated = hot.tag(other).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop(LANES), replicated.drop(LANES)


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting the hot keys of ``skewed`` across tasks.

    Adaptive execution cannot split a join with an aggregate, and only detects skew in bytes. Pass
    ``hot`` if the hot keys are known, or cheaper to detect in a table upstream of ``skewed``.
    """
    hot = HotKeys(skewed, keys) if hot is None else hot
    if not hot:
        return skewed.join(other, list(keys), how)
    skewed, other = _salt_hot_keys(hot, skewed, other, "_lane")
    return skewed.join(other, [*keys, "_lane"], how).drop("_lane")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_threshold: int | HotKeys,
    right_threshold: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join whose output is much larger than its inputs.

    Input sizes do not predict the cost, so neither side is broadcast and partitions are not
    coalesced. ``left_threshold`` is the target number of left rows per key and task, or the keys
    known to exceed it. Pass ``right_threshold`` for an inner join whose right side can be skewed too.
    """
    left_hot = (
        left_threshold
        if isinstance(left_threshold, HotKeys)
        else HotKeys(left, keys, left_threshold)
    )
    right_hot = right_threshold and HotKeys(right, keys, right_threshold)
    salt_cols = []
    if left_hot:
        salt_cols.append("_left_lane")
        left, right = _salt_hot_keys(left_hot, left, right, salt_cols[-1])
    if right_hot:
        salt_cols.append("_right_lane")
        right, left = _salt_hot_keys(right_hot, right, left, salt_cols[-1])
    join_keys = [*keys, *salt_cols]
    return (
        repartition_by_hash(left, *join_keys)
        .join(repartition_by_hash(right, *join_keys).hint("merge"), join_keys, how)
        .drop(*salt_cols)
    )


def nested_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    output_col: str,
    batch_size: int,
) -> DataFrame:
    """Left join in batches, so up to ``batch_size`` narrow rows share one copy of a wide match.

    The non-key columns of ``skewed`` are collected into an array of structs in ``output_col``.
    """
    row_struct = F.struct(*skewed.drop(*keys).columns)
    join_keys = list(keys)
    if hot := HotKeys(skewed, keys, batch_size):
        join_keys.append("_lane")
        skewed, other = _salt_hot_keys(hot, skewed, other, "_lane")
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(row_struct))
    numbered = repartition_by_hash(skewed, *join_keys).withColumn(
        "_list", F.ceil(row_number / batch_size)
    )
    batches = numbered.groupBy(*join_keys, "_list").agg(
        F.collect_list(row_struct).alias(output_col)
    )
    return batches.join(
        repartition_by_hash(other, *join_keys).hint("merge"), join_keys, "left"
    ).drop("_lane", "_list")


def partitioned_fan_out_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    tasks: int | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return the result of an inner :func:`fan_out_join` and its partitioning columns.

    An aggregation whose keys include these runs in the join's stage, so the output is not shuffled.
    """
    join_keys = [*keys, LANE] if hot else list(keys)
    if hot:
        skewed, other = _salt_hot_keys(hot, skewed, other, LANE)
    skewed, other = (
        repartition_by_hash(side, *join_keys, tasks=tasks) for side in (skewed, other)
    )
    return skewed.join(other.hint("merge"), join_keys), join_keys


def copartition_union(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    tasks: int | None = None,
) -> DataFrame:
    """Union both inputs, placing rows with the same key and salt (``LANE``) in one partition.

    The ``other`` rows of a hot key are replicated once per salt rather than once per matching row.
    """
    if hot:
        skewed, other = _salt_hot_keys(hot, skewed, other, LANE)
    combined = skewed.unionByName(other, allowMissingColumns=True)
    if hot:
        return repartition_by_hash(combined, *keys, LANE, tasks=tasks)
    return repartition_by_hash(combined, *keys, tasks=tasks).withColumn(LANE, F.lit(0))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table to wide rows: broadcast if its row count allows, else salted."""
    lookup = reliable_checkpoint(lookup)
    if lookup.count() <= max_group_rows(lookup.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def split_by_key_count(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into keys with at most ``max_rows`` rows and the rest (``None`` if empty)."""
    hot_keys = df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    if hot_keys.isEmpty():
        return df, None
    tagged = lookup_join(df, hot_keys.withColumn("_crowded", F.lit(True)), keys, "left")
    small_groups = tagged.filter(F.isnull("_crowded"))
    large_groups = tagged.filter("_crowded")
    return small_groups.drop("_crowded"), large_groups.drop("_crowded")


def apply_label_mappings(
    df: DataFrame, column: str, mappings: Sequence[DataFrame]
) -> DataFrame:
    """Apply a sequence of ``old`` to ``new`` mapping tables to the labels in ``column``.

    The mappings are composed from the last, which is the smallest, so ``df`` is joined only once.
    """

    def apply_mapping(
        source: DataFrame, label_col: str, mapping: DataFrame
    ) -> DataFrame:
        lookup = mapping.select(
            F.col("old").alias(label_col), F.col("new").alias("_new")
        )
        # Mappings are produced by UDFs, whose output size Spark cannot estimate.
        joined = salted_join(source, lookup.hint("merge"), [label_col], "left")
        return joined.withColumn(label_col, F.coalesce("_new", label_col)).drop("_new")

    *earlier_mappings, composed = (mapping.filter("old <> new") for mapping in mappings)
    for mapping in reversed(earlier_mappings):
        unmatched = composed.join(mapping, "old", "left_anti")
        composed = reliable_checkpoint(
            apply_mapping(mapping, "new", composed).unionByName(unmatched)
        )
    return apply_mapping(df, column, composed)
