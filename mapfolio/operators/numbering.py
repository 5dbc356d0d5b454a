"""Consecutive row numbers and running totals that never send a whole table or hot key to one task."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import concat_ranges, run_start_mask
from mapfolio.operators.skew import LANES, HotKeys
from mapfolio.runtime import reliable_checkpoint, checkpoint_with_metrics, task_count

RANGE_ID = "_stretch"
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
_MAX_PARTITIONS = 1 << (63 - _ROW_INDEX_BITS)
_RUN_POSITION = "_in_run"


def _position_in_run(key: str) -> Column:
    """Return each row's 1-based position (``place``) among consecutive rows with the same key.

    The ``ends`` field flags the last row of each task. For presorted rows this replaces a window
    function, which would shuffle and sort them again.
    """

    @F.arrow_udf("place bigint, ends boolean")
    def compute_run_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_position = None, 0
        for batch, next_batch in pairwise(chain(batches, [None])):
            is_run_start = run_start_mask(
                batch.dictionary_encode("encode").indices.to_numpy()
            )
            run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(batch))
            start_positions = np.ones_like(run_lengths)
            start_positions[0] += last_position if batch[0].as_py() == last_key else 0
            positions = concat_ranges(start_positions, run_lengths)
            is_last_row = np.zeros(len(batch), bool)
            last_key, last_position, is_last_row[-1] = (
                batch[-1].as_py(),
                positions[-1],
                next_batch is None,
            )
            yield pa.StructArray.from_arrays(
                [positions, is_last_row], ["place", "ends"]
            )

    # The result depends on adjacent rows, so filters must not be pushed down below the UDF.
    return compute_run_positions.asNondeterministic()(key)


def number_sorted_rows(
    sorted_df: DataFrame,
    output_col: str,
    key: str | None = None,
    per_key_col: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers to rows sorted within and across partitions, without a shuffle.

    If ``key`` names the leading sort column, also number each key's rows in ``per_key_col``. Rows
    are numbered within their partition and then offset by the row counts of earlier partitions.
    The counts are collected as metrics while checkpointing, which avoids an extra scan.
    """
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    local_position = F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1) + 1
    # With a bin available for every partition, the histogram gives exact row counts.
    metric_exprs = {"sizes": F.histogram_numeric(partition_id, F.lit(_MAX_PARTITIONS))}
    if key:
        sorted_df = sorted_df.withColumn(_RUN_POSITION, _position_in_run(key))
        sorted_df = sorted_df.withColumn(per_key_col, F.col(_RUN_POSITION)["place"])
        boundary_row = F.struct(
            partition_id.alias("x"),
            F.col(key).alias("key"),
            F.col(per_key_col).alias("n"),
        )
        metric_exprs["firsts"] = F.collect_list(
            F.when(local_position == 1, boundary_row)
        )
        metric_exprs["lasts"] = F.collect_list(
            F.when(F.col(_RUN_POSITION)["ends"], boundary_row)
        )
    tagged = sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    tagged, metrics = checkpoint_with_metrics(tagged, **metric_exprs)
    partition_sizes = {
        bucket["x"]: int(bucket["y"]) for bucket in metrics["sizes"] or ()
    }
    first_rows, last_rows = (
        {row["x"]: row for row in metrics.get(name, ())} for name in ("firsts", "lasts")
    )

    num_partitions = max(partition_sizes, default=-1) + 1
    row_offsets = [0] * num_partitions
    run_offsets = [0] * num_partitions
    total_rows, run_key, run_length = 0, None, 0
    for index, size in sorted(partition_sizes.items()):
        row_offsets[index], total_rows = total_rows, total_rows + size
        if key:
            run_offsets[index] = (
                run_length if first_rows[index]["key"] == run_key else 0
            )
            run_key = last_rows[index]["key"]
            last_position = last_rows[index]["n"]
            run_length = last_position + (
                run_offsets[index] if last_position == size else 0
            )

    def get_partition_offset(offsets: list[int]) -> Column:
        return F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]

    row_numbers = {output_col: local_position + get_partition_offset(row_offsets)}
    if key:
        in_first_run = F.col(per_key_col) == local_position
        run_offset = F.when(in_first_run, get_partition_offset(run_offsets)).otherwise(
            0
        )
        row_numbers[per_key_col] = F.col(per_key_col) + run_offset
    return tagged.withColumns(row_numbers).drop(_RUN_POSITION)


def with_range_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition id as ``RANGE_ID``.

    The checkpoint pins the range bounds, which Spark would otherwise resample for each consumer.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *order_by)
    return reliable_checkpoint(partitioned.withColumn(RANGE_ID, F.spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a running total per key for each named weight, including the current row.

    ``order_by`` must have no ties. Regular keys use a window function. Hot keys are
    range-partitioned, and each range is summed separately and offset by the total of the preceding
    ranges. ``df`` is read more than once, so checkpoint it if it is expensive to compute. Pass
    ``hot_keys`` if they are already known.
    """
    hot_keys = HotKeys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return _window_running_totals(df, keys, order_by, weights)
    tagged = hot_keys.tag(df)
    regular_rows = tagged.filter(F.isnull(LANES)).drop(LANES)
    hot_rows = with_range_id(
        tagged.filter(F.isnotnull(LANES)).drop(LANES), [*keys, *order_by]
    )
    hot_rows = hot_rows.withColumn("_key", F.struct(*keys))

    preceding_ranges = (
        Window.partitionBy("_key")
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = hot_rows.groupBy("_key", RANGE_ID).agg(
        *(F.sum(w).alias(n) for n, w in weights.items())
    )
    offsets = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(name)
            for name in weights
        )
    )
    # Small enough to broadcast: at most one row per hot key plus one per range.
    range_offsets = F.broadcast(
        range_totals.select("_key", RANGE_ID, offsets.alias("_before"))
    )
    hot_totals = (
        _window_running_totals(hot_rows, [RANGE_ID, *keys], order_by, weights)
        .join(range_offsets, ["_key", RANGE_ID])
        .withColumns({name: F.col(name) + F.col("_before")[name] for name in weights})
        .drop("_key", RANGE_ID, "_before")
    )
    return _window_running_totals(regular_rows, keys, order_by, weights).unionByName(
        hot_totals
    )


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Number the rows of each key from 1; see :func:`with_running_totals`."""
    return with_running_totals(df, keys, order_by, {output_col: F.lit(1)}, hot_keys)


def _window_running_totals(
    df: DataFrame, keys, order_by, weights: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(weight).over(window) for name, weight in weights.items()}
    )
