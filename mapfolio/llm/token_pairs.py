"""Count aligned token pairs across two vocabularies and score each document's links by frequency.

A corpus has about one link for every two bytes, far too many to shuffle, so both the aggregation
and the lookup are done map-side.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import nested, segment_ids
from mapfolio.llm.alignment import ALIGNMENT_COLUMNS, Alignments, map_alignments
from mapfolio.llm.batches import find_key_runs
from mapfolio.llm.merge_path import linked_token_indices
from mapfolio.runtime import reliable_checkpoint

# Maximum number of pairs to broadcast, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

_PAIR_COLUMNS = ["a_id", "b_id"]
_ID_BITS = 32
_SUPPORT_SCHEMA = (
    "struct<n_best: long, count_sum: long, "
    "rare: array<struct<a_id: long, b_id: long, links: long>>>"
)


def count_token_pairs(alignments: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each (``a_id``, ``b_id``) pair is linked.

    A pair is ``best`` if it has the highest count for its ``a_id``, including ties. Duplicate rows
    count as separate documents. Each task shuffles a pair only once, regardless of its frequency.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in Alignments.in_slices(*batch.columns):
                pairs, _, _ = _count_pairs_per_row(rows)
                run_starts, doc_counts = find_key_runs(pairs)
                yield pa.record_batch(
                    [*_unpack_pair_ids(pairs[run_starts]), doc_counts],
                    [*_PAIR_COLUMNS, "documents"],
                )

    schema = "a_id long, b_id long, documents long"
    partial_counts = alignments.select(*ALIGNMENT_COLUMNS).mapInArrow(
        count_pairs, schema
    )
    counts = partial_counts.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("documents").alias("documents")
    )
    # Window partitions are bounded: each a_id has at most one row per b_id.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return counts.withColumn("best", F.col("documents") == max_count)


def compute_link_support(
    alignments: DataFrame,
    counts: DataFrame,
    *columns: Column | str,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each alignment's ``columns``, with ``n_best`` and ``count_sum`` over its links.

    ``n_best`` counts the links whose pair is ``best`` in ``counts``, and ``count_sum`` sums
    ``documents`` over all links. Pairs missing from ``counts`` contribute zero. Up to
    ``broadcast_pairs`` of the most frequent pairs are broadcast. The rest use a sort-merge join,
    and are rare enough not to be hot keys.
    """
    counts = reliable_checkpoint(counts)
    is_frequent = F.col("documents") >= (
        threshold := _find_frequency_threshold(counts, broadcast_pairs)
    )
    support = _frequent_pair_support(counts.filter(is_frequent)).alias("support")
    passthrough = F.struct(*columns).alias("kept")
    scored = alignments.select(passthrough, support).select("kept", "support.*")
    if threshold == 1:
        return scored.select("kept.*", "n_best", "count_sum")

    scored = reliable_checkpoint(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    rare_pairs = scored.select("row", F.inline("rare")).join(
        counts.filter(~is_frequent).hint("merge"), _PAIR_COLUMNS
    )
    rare_support = rare_pairs.groupBy("row").agg(
        F.sum(F.col("links") * F.col("best").cast("long")).alias("more_best"),
        F.sum(F.col("links") * F.col("documents")).alias("more_count"),
    )
    return scored.join(rare_support.hint("merge"), "row", "left").select(
        "kept.*",
        (F.col("n_best") + F.zeroifnull("more_best")).alias("n_best"),
        (F.col("count_sum") + F.zeroifnull("more_count")).alias("count_sum"),
    )


def _find_frequency_threshold(counts: DataFrame, capacity: int) -> int:
    """Return the smallest power-of-two ``documents`` threshold at most ``capacity`` pairs reach."""
    bits = F.length(F.bin("documents")).alias("bits")
    for bit_length, n_pairs in sorted(
        counts.groupBy(bits).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_pairs) < 0:
            return 1 << bit_length
    return 1


def _frequent_pair_support(counts: DataFrame) -> Column:
    """Compute ``n_best`` and ``count_sum`` by broadcast lookup; unmatched pairs go in ``rare``."""
    pair_key = (F.shiftleft("a_id", _ID_BITS) + F.col("b_id")).alias("pair")
    lookup = counts.select(pair_key, "documents", "best").toArrow().sort_by("pair")
    broadcast = counts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in lookup]
    )

    def look_up_pairs(rows: Alignments) -> pa.Array:
        (keys, doc_counts, is_best), (pairs, row_ids, link_counts) = (
            broadcast.value,
            _count_pairs_per_row(rows),
        )
        positions = np.searchsorted(keys, pairs)
        matched = positions < len(keys)
        matched[matched] = keys[positions[matched]] == pairs[matched]
        sums = np.zeros((2, len(rows.link_bounds) - 1), np.int64)
        for total, weights in zip(sums, (is_best, doc_counts)):
            np.add.at(
                total,
                row_ids[matched],
                link_counts[matched] * weights[positions[matched]],
            )

        rare_idx = np.flatnonzero(~matched)
        rare_idx = rare_idx[np.argsort(row_ids[rare_idx])]
        rare_pairs = pa.StructArray.from_arrays(
            [*_unpack_pair_ids(pairs[rare_idx]), link_counts[rare_idx]],
            [*_PAIR_COLUMNS, "links"],
        )
        bounds = np.searchsorted(row_ids[rare_idx], np.arange(len(rows.link_bounds)))
        field_names = ["n_best", "count_sum", "rare"]
        return pa.StructArray.from_arrays(
            [*sums, nested(rare_pairs, bounds)], field_names
        )

    return map_alignments(look_up_pairs, _SUPPORT_SCHEMA)


def _count_pairs_per_row(rows: Alignments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed pair, row index and link count of each (pair, row), sorted by pair."""
    a_idx, b_idx = linked_token_indices(rows.moves)
    b_bits = int(rows.b_ids.max(initial=0)).bit_length()
    row_bits = len(rows.link_bounds).bit_length()
    packed_pairs = rows.a_ids[a_idx].astype(np.int64) << b_bits | rows.b_ids[b_idx]
    keys = np.sort(packed_pairs << row_bits | segment_ids(rows.link_bounds))
    run_starts, link_counts = find_key_runs(keys)
    packed_pairs, row_ids = _split_bits(keys[run_starts], row_bits)
    a_ids, b_ids = _split_bits(packed_pairs, b_bits)
    return a_ids << _ID_BITS | b_ids, row_ids, link_counts


def _unpack_pair_ids(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _split_bits(pairs, _ID_BITS)


def _split_bits(values: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return values >> low_bits, values & (1 << low_bits) - 1
