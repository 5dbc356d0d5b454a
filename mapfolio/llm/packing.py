"""Pack documents into training sequences using shortest-pack-first histogram packing.

Implements Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan
is built from a length histogram whose size is bounded by the sequence length, so planning cost is
independent of corpus size. Each piece joins to the plan on its length and rank within that length.
"""

import heapq
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import concat_ranges
from mapfolio.llm.batches import binary_column, split_batches
from mapfolio.llm.corpus import doc_id, text_or_empty
from mapfolio.llm.tokenizing import TOKEN_DTYPE, pack_ids, make_encoder_loader
from mapfolio.operators.skew import SALTS_PER_TASK
from mapfolio.runtime import reliable_checkpoint, max_group_rows, task_count

SEQUENCE_LENGTH = 1024


class PackAssignment(NamedTuple):
    """Maps ``count`` equal-length pieces, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of up to ``max_length`` ids.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and binary
    ``ids``. A null or empty text produces a single piece containing only ``eos_id``.
    """
    load_encoder = make_encoder_loader(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, bounds = load_encoder().encode(batch["text"], eos_id)
            token_counts = np.diff(bounds)
            piece_counts = -(-token_counts // max_length)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
            )
            piece_bounds = np.append(bounds[row_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": np.diff(piece_bounds),
                    "doc_tokens": token_counts[row_indices],
                    "ids": binary_column(ids, piece_bounds),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_and_split, schema)


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackAssignment]:
    """Assign pieces, longest first, to the shortest packs with room, opening new packs as needed.

    Packs with the same pattern of lengths share a heap entry: (used tokens, first id, pack count).
    """
    if not all(length and 0 < length <= max_length for length in histogram):
        raise ValueError(f"every piece must have 1 to {max_length} ids")
    pack_heap: list[tuple[int, int, int]] = []
    assignments, next_id = [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        assigned = 0
        while assigned < total:
            if pack_heap and pack_heap[0][0] + length <= max_length:
                used, first_id, num_packs = heapq.heappop(pack_heap)
            else:
                used = 0
                first_id = next_id
                num_packs = -(-(total - assigned) // (max_length // length))
                next_id += num_packs
            count = min(num_packs, total - assigned)
            assignments.append(PackAssignment(length, assigned, count, first_id, used))
            heapq.heappush(pack_heap, (used + length, first_id, count))
            if count < num_packs:
                heapq.heappush(pack_heap, (used, first_id + count, num_packs - count))
            assigned += count
    return assignments


def pack_pieces(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` based on its ``length``.

    Pieces in a sequence are contiguous, and duplicate rows get separate positions. Other columns
    pass through and break ties, so packing is deterministic for a given input and configuration.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, so the output can be repacked.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    pieces = reliable_checkpoint(
        pieces.select("length", F.struct("*").alias("piece"), row_id)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    # Each length adds at most a few patterns, so the plan size is bounded by the sequence length.
    assignments = np.array(shortest_pack_first(histogram, max_length), np.int64)
    columns = list(assignments.reshape(-1, len(PackAssignment._fields)).T)
    plan = pieces.sparkSession.createDataFrame(
        pa.table(columns, PackAssignment._fields)
    ).alias("plan")
    rank_offset = F.col("rank") - F.col("first_rank")
    join_condition = (
        F.col("piece.length") == F.col("plan.length")
    ) & rank_offset.between(0, F.col("count") - 1)
    assigned = _rank_within_length(pieces, histogram).join(
        F.broadcast(plan), join_condition
    )
    piece = F.col("piece").withField(
        "sequence_id", F.col("first_sequence") + rank_offset
    )
    return assigned.select(
        piece.withField("offset", F.col("offset")).alias("row")
    ).select("row.*")


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to rank them in parallel."""
    salted, salt_counts = _salt_pieces(pieces, histogram)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    # Small enough to broadcast: at most a few salts per task, plus one per length.
    salt_offsets = salt_counts.select(
        "length", "lane", (running_total - F.col("count")).alias("before")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("piece")) - 1
    )
    return salted.join(F.broadcast(salt_offsets), ["length", "lane"]).select(
        "piece", (F.col("before") + local_rank).alias("rank")
    )


def _salt_pieces(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the pieces with a salt column, ``lane``, and the row ``count`` per length and salt.

    Salts by content hash, falling back to the ``row`` id if duplicates would make a group too large.
    """
    spark = pieces.sparkSession
    rows_per_salt = ceil(sum(histogram.values()) / (SALTS_PER_TASK * task_count(spark)))
    lengths = range(max(histogram, default=-1) + 1)
    salts_per_length = [
        ceil(histogram.get(length, 1) / rows_per_salt) for length in lengths
    ]
    num_salts = F.get(
        F.from_json(F.lit(str(salts_per_length)), "array<int>"),
        F.col("length").cast("int"),
    )
    salted_by_content, salted_by_row = (
        pieces.withColumn("lane", F.pmod(F.xxhash64(name), num_salts))
        for name in ("piece", "row")
    )
    salt_counts = reliable_checkpoint(
        salted_by_content.groupBy("length", "lane").count()
    )
    if salt_counts.filter(
        F.col("count") > 2 * rows_per_salt + max_group_rows(spark)
    ).isEmpty():
        return salted_by_content, salt_counts
    return salted_by_row, salted_by_row.groupBy("length", "lane").count()


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets``, ``ids``.

    ``ids`` is padded to ``max_length``, unless ``n_tokens`` is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        max_length
    )
    padded_bytes = (padded_length * TOKEN_DTYPE.itemsize).cast("int")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.rpad(concatenated_ids, padded_bytes, F.lit(pack_ids([pad_id]))).alias(
                "ids"
            ),
        )
    )
