"""Suffix-array deduplication: remove passages that already appear in an earlier document.

A *window* is a substring of the minimum length. A single task cannot index the whole corpus, but it
is sufficient to send all equal windows to the same small suffix array.

1. Partition documents into *blocks* of a few megabytes. This is the only shuffle of full texts.
2. Compute minimizer statistics for each block. Equal windows have equal minimizers.
3. Assign a *route* (shuffle key) to minimizers shared by multiple documents. Windows without a
   route cannot be duplicates.
4. Extract each block's *segments*: runs of windows with the same route. Among identical segments,
   only the earliest document's keeps its text, since the others are complete duplicates.
5. Index the segments a few routes at a time. Backward extension on their Burrows-Wheeler transform
   groups equal windows, and those outside a group's earliest document are marked as duplicates.
6. Shuffle the duplicate spans back to their blocks and remove them.

Hashes only decide where bytes are compared, so collisions affect performance but not correctness.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import offsets, concat_ranges
from mapfolio.llm.batches import (
    binary_column,
    flatten_column,
    mixed,
    row_sizes,
    find_key_runs,
    split_by_size,
    rebatch_by_key,
)
from mapfolio.llm.bwt import NO_DOCUMENT_ID, find_repeated_windows
from mapfolio.llm.corpus import dealt, doc_id, text_or_empty
from mapfolio.llm.minimizers import MinimizerRuns, find_minimizer_runs
from mapfolio.operators.skew import repartition_by_hash
from mapfolio.runtime import task_count

MIN_LENGTH = 50
BLOCK_BYTES = 4 << 20

_MIN_BLOCK_BYTES = 1 << 16
_ROW_BYTES = 64
_BLOCKS_PER_BUCKET = 2
_INDEX_BYTES = 1 << 16
# Routes change at least this often within a text, so long duplicates are indexed in chunks.
_ZONE_BYTES = 1 << 16
_RARE_COUNT_THRESHOLD = 8
_UNSHARED, _BY_WINDOW = 0, 1

# Per-block minimizer statistics: occurrence count, coarse offset within its first document, and
# document count (capped at 2).
_STATS_DTYPE = np.dtype([("uses", "<u2"), ("zone", "u1"), ("documents", "u1")])
_MAX_USE_COUNT = np.iinfo(np.uint16).max

# Binary columns hold packed arrays. Spans are (start, end) offsets into a block's concatenated text.
_STATS_SCHEMA = "bucket long, block long, marks binary, tallies binary"
_ROUTES_SCHEMA = "block long, bucket long, routes binary"
_SEGMENTS_SCHEMA = "route long, text binary, doc_id long, block long, spans binary"
_SPANS_SCHEMA = "block long, spans binary"


def find_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Text is processed as UTF-8 bytes, with null treated as empty. A byte is removed if it is part of
    a ``min_length``-byte substring that also occurs in the original text of a document with a
    smaller id. Repeats within a document, or among documents with the same id, are preserved. Spans
    are the maximal removed ranges, in order, from ``start`` (inclusive) to ``end`` (exclusive).

    Null ids are treated as the maximum int64. A text needs tens of times its size in memory.
    """
    deduplicated = _deduplicate_passages(
        docs.select(doc_id(), "text"), min_length, block_bytes, False
    )
    return deduplicated.select("rest.doc_id", "n_bytes", "spans", "kept")


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return all rows of ``docs`` with the spans from :func:`find_repeated_passages` removed.

    Spans are expanded to UTF-8 character boundaries. Null texts and fully duplicated texts become
    empty strings.
    """
    deduplicated = _deduplicate_passages(docs, min_length, block_bytes, True)
    output_row = F.col("rest").withField("text", F.col("kept").cast("string"))
    return deduplicated.select(output_row.alias("row")).select("row.*")


def _deduplicate_passages(
    docs: DataFrame, length: int, block_bytes: int, align_to_chars: bool
) -> DataFrame:
    if length < 1:
        raise ValueError("the minimum length must be at least one byte")
    passthrough = F.struct("*").withField("text", F.lit("")).alias("rest")
    passthrough_schema = docs.select(passthrough).schema.toNullable()
    passthrough = passthrough.cast(passthrough_schema["rest"].dataType).alias("rest")
    rows = docs.select(
        doc_id(), text_or_empty().cast("binary").alias("text"), passthrough
    )
    row_hash = F.xxhash64("doc_id", "text")
    row_size = F.length("text") + _ROW_BYTES
    group_sizes = rows.groupBy(row_hash).agg(
        F.sum(row_size).alias("bytes"), F.max(row_size).alias("first")
    )
    total_bytes, max_dup_bytes = group_sizes.agg(
        F.sum("bytes"), F.max(group_sizes.bytes - group_sizes["first"])
    ).first()
    total_bytes = total_bytes or 1
    max_dup_bytes = max_dup_bytes or 0
    min_blocks = min(
        task_count(docs.sparkSession), ceil(total_bytes / _MIN_BLOCK_BYTES)
    )
    num_blocks = max(ceil(total_bytes / block_bytes), min_blocks)
    num_buckets = ceil(num_blocks / _BLOCKS_PER_BUCKET)
    # Limit the segments of any one route to about half a block.
    hot_threshold = min(
        max(total_bytes // num_blocks // (3 * length), _RARE_COUNT_THRESHOLD),
        _MAX_USE_COUNT - 1,
    )

    # Spark shuffles the texts once and reuses the exchange in all three steps.
    blocks = repartition_by_hash(
        dealt(rows, "block", num_blocks, row_hash, max_dup_bytes > block_bytes), "block"
    )

    def compute_stats(block_rows: pa.Table) -> pa.Table:
        return _DocumentBlock(block_rows).tallies(length, num_buckets)

    def assign_bucket_routes(stats: pa.Table) -> pa.Table:
        return _assign_routes(stats, hot_threshold)

    def extract_segments(block_rows: pa.Table, routes: pa.Table) -> pa.Table:
        return _DocumentBlock(block_rows).stretches(routes, length, num_buckets)

    def remove_spans(block_rows: pa.Table, spans: pa.Table) -> pa.Table:
        return _DocumentBlock(block_rows).without(spans, align_to_chars)

    def cogroup_with_blocks(other: DataFrame):
        return blocks.groupBy(F.col("block")).cogroup(other.groupBy(F.col("block")))

    stats = blocks.groupBy(F.col("block")).applyInArrow(compute_stats, _STATS_SCHEMA)
    routes = (
        repartition_by_hash(stats, "bucket")
        .groupBy("bucket")
        .applyInArrow(assign_bucket_routes, _ROUTES_SCHEMA)
    )
    segments = _deduplicate_segments(
        cogroup_with_blocks(routes).applyInArrow(extract_segments, _SEGMENTS_SCHEMA)
    )
    spans = segments.mapInArrow(
        partial(_find_repeats_in_batches, length=length), _SPANS_SCHEMA
    )
    result_schema = (
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    return cogroup_with_blocks(spans).applyInArrow(
        remove_spans, f"{passthrough_schema.toDDL()}, {result_schema}"
    )


def _assign_routes(bucket_stats: pa.Table, hot_threshold: int) -> pa.Table:
    """Map each block's list of minimizers in one bucket to a matching list of routes.

    Rare minimizers are routed by location. Adjacent minimizers in a duplicated passage share the
    same locations, so the passage stays in one segment. Frequent minimizers get their own route.
    For hot minimizers, each window is routed by its content to spread the load over all routes.
    """
    minimizers, bounds = flatten_column(bucket_stats["marks"], np.uint32)
    order = np.argsort(minimizers)
    stats = flatten_column(bucket_stats["tallies"], _STATS_DTYPE)[0][order]
    block_ids = np.repeat(bucket_stats["block"].to_numpy(), np.diff(bounds))[order]
    group_starts, group_sizes = find_key_runs(minimizers[order])
    counts = np.add.reduceat(stats["uses"], group_starts, dtype=np.int64)
    location_hashes = np.add.reduceat(
        mixed((block_ids + 1) << 8 | stats["zone"]) * stats["uses"], group_starts
    )
    group_routes = np.where(
        counts <= _RARE_COUNT_THRESHOLD,
        location_hashes.astype(np.uint32),
        minimizers[order[group_starts]],
    )
    group_routes = np.where(
        counts > hot_threshold, _BY_WINDOW, np.maximum(group_routes, _BY_WINDOW + 1)
    )
    group_routes[
        np.add.reduceat(stats["documents"], group_starts, dtype=np.int64) < 2
    ] = _UNSHARED
    routes = np.empty(len(minimizers), np.uint32)
    routes[order] = np.repeat(group_routes, group_sizes)
    return bucket_stats.select(["block", "bucket"]).append_column(
        "routes", binary_column(routes, bounds)
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Sort segments by route and null out the text of those duplicated from an earlier document."""
    content_hash = F.xxhash64(F.coalesce("text", "spans"))
    route = F.when(F.col("route") == _BY_WINDOW, content_hash).otherwise(F.col("route"))
    is_first_doc = F.col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("route", "text")
    )
    routed = repartition_by_hash(segments.withColumn("route", route), "route")
    return routed.withColumn(
        "text", F.when(is_first_doc, F.col("text"))
    ).sortWithinPartitions("route")


def _find_repeats_in_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "route"):
        yield batch.filter(batch["text"].is_null()).select(["block", "spans"])
        batch = batch.filter(batch["text"].is_valid())
        route_bounds = offsets(find_key_runs(batch["route"].to_numpy())[1])
        for chunk in split_by_size(
            np.diff(offsets(row_sizes(batch["text"]))[route_bounds]), _INDEX_BYTES
        ):
            yield _find_repeats_in_segments(
                batch[route_bounds[chunk.start] : route_bounds[chunk.stop]], length
            )


def _find_repeats_in_segments(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Index a batch of segments and map their duplicate spans back to every source location."""
    data, bounds = flatten_column(segments["text"])
    window_starts = np.flatnonzero(
        find_repeated_windows(data, bounds, segments["doc_id"].to_numpy(), length)
    )
    rows, starts, ends = _merge_spans(window_starts, window_starts + length, bounds)
    source_spans, span_bounds = flatten_column(segments["spans"], np.int64)
    span_counts = np.diff(span_bounds)[rows] // 2
    deltas = np.stack([starts - bounds[rows], ends - bounds[rows + 1]], axis=1)
    spans = source_spans.reshape(-1, 2)[
        concat_ranges(span_bounds[rows] // 2, span_counts)
    ] + deltas.repeat(span_counts, 0)
    packed_spans = binary_column(spans, 2 * offsets(span_counts))
    return pa.record_batch(
        {"block": segments["block"].take(rows), "spans": packed_spans}
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Return row indices, starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = np.searchsorted(bounds, starts, "right") - 1
    group_starts, group_sizes = find_key_runs(
        rows, np.cumsum(starts > np.roll(max_ends, 1))
    )
    return (
        rows[group_starts],
        starts[group_starts],
        max_ends[group_starts + group_sizes - 1],
    )


class _DocumentBlock:
    """A block's documents, concatenated in a deterministic order so offsets match across steps."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = self.rows["doc_id"].fill_null(NO_DOCUMENT_ID).to_numpy()
        self.data, self.bounds = flatten_column(self.rows["text"])

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _runs(self, length: int, num_buckets: int) -> MinimizerRuns:
        """Return minimizer runs with the bucket id in the upper 32 bits of each hash."""
        runs = find_minimizer_runs(self.data, self.bounds, length)
        bucket = (runs.marks >> 32) * np.uint64(num_buckets) >> 32
        return runs._replace(marks=bucket << 32 | runs.marks & 0xFFFFFFFF)

    def tallies(self, length: int, num_buckets: int) -> pa.Table:
        """Return the block's sorted distinct minimizers and their statistics, one row per bucket."""
        runs = self._runs(length, num_buckets)
        order = np.argsort(runs.marks)
        group_starts, _ = find_key_runs(runs.marks[order])
        minimizers = runs.marks[order[group_starts]]
        first_runs = np.minimum.reduceat(order, group_starts)
        rows = self._rows_at(runs.starts)
        stats = np.empty(len(group_starts), _STATS_DTYPE)
        counts = np.add.reduceat(1 + runs.windows[order] // length, group_starts)
        stats["uses"] = np.minimum(counts, _MAX_USE_COUNT)
        stats["zone"] = (
            (runs.starts - self.bounds[rows])[first_runs] // _ZONE_BYTES % 256
        )
        stats["documents"] = 1 + (
            rows[first_runs] != rows[np.maximum.reduceat(order, group_starts)]
        )
        bucket_starts, bucket_sizes = find_key_runs(minimizers >> 32)
        return pa.table(
            {
                "bucket": (minimizers[bucket_starts] >> 32).astype(np.int64),
                "block": np.full(len(bucket_starts), self.number),
                "marks": binary_column(
                    minimizers.astype(np.uint32), offsets(bucket_sizes)
                ),
                "tallies": binary_column(stats, offsets(bucket_sizes)),
            }
        )

    def stretches(
        self, route_table: pa.Table, length: int, num_buckets: int
    ) -> pa.Table:
        """Extract the segments to index, using the routes assigned to this block's minimizers."""
        starts, window_counts, minimizers = self._runs(length, num_buckets)
        routes, _ = flatten_column(route_table.sort_by("bucket")["routes"], np.uint32)
        routes = routes[np.unique(minimizers, return_inverse=True)[1]].astype(np.int64)
        group_starts, _ = find_key_runs(
            routes, self._rows_at(starts), np.cumsum(routes == _BY_WINDOW)
        )
        is_shared = routes[group_starts] != _UNSHARED
        window_counts = np.add.reduceat(window_counts, group_starts)[is_shared]
        starts, routes = (
            starts[group_starts[is_shared]],
            routes[group_starts[is_shared]],
        )
        segment_counts = np.where(routes == _BY_WINDOW, window_counts, 1)
        sizes = window_counts // segment_counts + length - 1
        return pa.concat_tables(
            self._distinct(
                np.repeat(routes[chunk], segment_counts[chunk]),
                concat_ranges(starts[chunk], segment_counts[chunk]),
                np.repeat(sizes[chunk], segment_counts[chunk]),
            )
            for chunk in list(split_by_size(segment_counts * sizes)) or [slice(0)]
        )

    def _distinct(
        self, routes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.Table:
        """Return one row per distinct segment text, with its spans in the earliest document.

        Spans in later documents go in a final row with null text. A single window cannot be a
        partial duplicate, so its overlapping spans (e.g. in periodic text) are merged.
        """
        ends = starts + sizes
        doc_ids = self.ids[self._rows_at(starts)]
        texts = binary_column(self.data[concat_ranges(starts, sizes)], offsets(sizes))
        text_codes = pc.dictionary_encode(texts).indices.to_numpy()
        order = np.argsort(text_codes, kind="stable")
        unique_idx = order[find_key_runs(text_codes[order])[0]]
        is_duplicate = doc_ids > doc_ids[unique_idx][text_codes]
        source_idx = order[~is_duplicate[order]]
        is_new_span = (starts[source_idx] >= np.roll(ends[source_idx], 1)) | (
            routes[source_idx] != _BY_WINDOW
        )
        group_starts, group_sizes = find_key_runs(
            text_codes[source_idx], np.cumsum(is_new_span)
        )
        source_spans = (
            starts[source_idx[group_starts]],
            ends[source_idx[group_starts + group_sizes - 1]],
        )
        _, *duplicate_spans = _merge_spans(
            starts[is_duplicate], ends[is_duplicate], self.bounds
        )
        spans = np.concatenate(
            [np.stack(source_spans, axis=1), np.stack(duplicate_spans, axis=1)]
        )
        span_counts = np.append(
            np.bincount(text_codes[source_idx[group_starts]]), len(duplicate_spans[0])
        )
        columns = {
            "route": np.append(routes[unique_idx], _BY_WINDOW),
            "text": pa.concat_arrays(
                [texts.take(unique_idx), pa.nulls(1, pa.binary())]
            ),
            "doc_id": np.append(doc_ids[unique_idx], NO_DOCUMENT_ID),
            "block": np.full(len(span_counts), self.number),
            "spans": binary_column(spans, 2 * offsets(span_counts)),
        }
        return pa.table(columns).filter(span_counts > 0)

    def without(self, duplicate_spans: pa.Table, align_to_chars: bool) -> pa.Table:
        """Return each document with its merged duplicate spans and the remaining bytes."""
        starts, ends = (
            flatten_column(duplicate_spans["spans"], np.int64)[0].reshape(-1, 2).T
        )
        if align_to_chars:
            is_continuation = np.append(self.data & 0xC0 == 0x80, False)
            is_continuation[self.bounds] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        rows, starts, ends = _merge_spans(starts, ends, self.bounds)
        split_points = np.concatenate(
            [[0], np.stack([starts, ends], 1).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
        )
        span_offsets = np.searchsorted(rows, np.arange(len(self.bounds)))
        relative_spans = [starts - self.bounds[rows], ends - self.bounds[rows]]
        spans = pa.StructArray.from_arrays(relative_spans, ["start", "end"])
        kept_bounds = self.bounds - offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "rest": self.rows["rest"],
                "n_bytes": np.diff(self.bounds),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": binary_column(self.data[keep_mask], kept_bounds),
            }
        )
