"""Exact top-k inner-product search with vector-approximation files (VA-files, Weber et al., 1998).

Vectors are partitioned into *files*. Each file quantizes every dimension into cells and stores a
one-byte code per component alongside the exact vectors. Scanning the codes bounds every score.
Exact vectors are then read in descending order of upper bound until no unread vector could enter
the top k. With the negated score as the distance, this is ascending order of lower bound.

Each task searches one *shard* of files (the ``shelf`` column) for one block of queries, keeping a
running top k across files to prune progressively more vectors. Nothing is broadcast, and only k
result rows per query and shard are shuffled.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import list_offsets
from mapfolio.llm.batches import split_by_size
from mapfolio.llm.corpus import dealt
from mapfolio.operators.skew import repartition_by_hash
from mapfolio.runtime import task_count

# Sizes in vector components. A task holds one block of queries and one shard of files.
FILE_COMPONENTS = 1 << 18
QUERY_COMPONENTS = 1 << 20
FILES_PER_SHARD = 32
QUANTIZATION_CELLS = 64

_MIN_FILE_SIZE = 256
_INT64_MAX = np.iinfo(np.int64).max
_NO_SCORE = -_INT64_MAX - 1
# Bounds are doubles, so each term is widened by this relative margin, well above rounding error.
_TOLERANCE = 1e-9
_FILE_SCHEMA = (
    "file long, ids binary, marks binary, cells binary, item_size int, vectors binary"
)
_HIT_SCHEMA = "block long, place long, query_id long, vec_id long, score long"


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    file_components: int = FILE_COMPONENTS,
    query_components: int = QUERY_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need ``vec_id`` and an integer array ``vector``; rows where either is null are
    dropped. A query never matches its own id, ties are broken by the smaller id, and duplicate rows
    count separately. Short vectors are zero-padded. Scores saturate at the 64-bit limits.
    """
    queries = _select_valid_vectors(queries)
    vectors = _select_valid_vectors(vectors)
    num_tasks = task_count(vectors.sparkSession)
    row_hash = F.xxhash64("vec_id", "vector")
    num_queries, query_dim, max_query_duplicates = _vector_stats(queries, row_hash)
    num_vectors, dim, max_duplicates = _vector_stats(vectors, row_hash)
    num_files = max(
        ceil(num_vectors * dim / file_components),
        min(num_tasks, num_vectors // _MIN_FILE_SIZE),
        1,
    )
    num_blocks = max(ceil(num_queries * query_dim / query_components), 1)
    num_shards = max(
        ceil(num_files / FILES_PER_SHARD), min(num_files, ceil(num_tasks / num_blocks))
    )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    bucketed = dealt(
        vectors, "file", num_files, row_hash, max_duplicates * dim > file_components
    )
    va_files = (
        repartition_by_hash(bucketed, "file")
        .groupBy("file")
        .applyInArrow(approximate, _FILE_SCHEMA)
    )
    shards = va_files.withColumn("shelf", F.col("file") % num_shards).withColumn(
        "block", explode_range(num_blocks)
    )
    has_query_skew = max_query_duplicates * query_dim > query_components
    query_blocks = dealt(
        queries, "block", num_blocks, row_hash, has_query_skew
    ).withColumn("shelf", explode_range(num_shards))
    keys = "block", "shelf"
    cogrouped = (
        repartition_by_hash(query_blocks, *keys)
        .groupBy(*keys)
        .cogroup(shards.groupBy(*keys))
    )
    rank_window = Window.partitionBy("block", "place").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = cogrouped.applyInArrow(search, _HIT_SCHEMA).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _vector_stats(rows: DataFrame, content: Column) -> tuple[int, int, int]:
    """Return the row count, the maximum dimension, and the maximum duplicates of any row."""
    dim = F.max(F.size("vector")).alias("width")
    groups = rows.groupBy(content).agg(F.count("*").alias("copies"), dim)
    count, max_dim, max_copies = groups.agg(
        F.sum("copies"), F.max("width"), F.max("copies")
    ).first()
    return count or 0, max_dim or 1, (max_copies or 1) - 1


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix


def approximate(rows: pa.Table) -> pa.Table:
    """Build one VA-file. The cell edges (``marks``) are quantiles, which keeps cells balanced."""
    matrix = _matrix(rows["vector"])
    marks = np.sort(matrix, axis=0)[
        np.linspace(0, len(matrix) - 1, QUANTIZATION_CELLS + 1).astype(int)
    ]
    cells = [
        np.searchsorted(edges[1:-1], col, "right")
        for edges, col in zip(marks.T, matrix.T)
    ]
    min_dtype = np.min_scalar_type(min(matrix.min(), ~matrix.max(), -1))
    return pa.table(
        {
            "file": rows["file"][:1],
            "ids": [rows["vec_id"].to_numpy().tobytes()],
            "marks": [marks.astype(np.float64).tobytes()],
            "cells": [np.stack(cells, axis=1).astype(np.uint8).tobytes()],
            "item_size": pa.array([min_dtype.itemsize], pa.int32()),
            "vectors": [matrix.astype(min_dtype).tobytes()],
        }
    )


class ApproximationFile:
    """A searchable VA-file, deserialized from a row produced by :func:`approximate`."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        shape = len(self.ids), -1
        marks = np.frombuffer(row["marks"], np.float64).reshape(
            QUANTIZATION_CELLS + 1, -1
        )
        cells = np.frombuffer(row["cells"], np.uint8).reshape(shape)
        low, high = (
            np.take_along_axis(edges, cells, 0) for edges in (marks, marks[1:])
        )
        self._centres = (low + high) / 2
        self._radii = (high - low) / 2 + _TOLERANCE * np.maximum(abs(low), abs(high))
        self._vectors = np.frombuffer(row["vectors"], f"i{row['item_size']}").reshape(
            shape
        )

    def improve(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        top_ids: np.ndarray,
    ) -> int:
        """Update the top-k ``scores`` and ``top_ids`` in place; return the count of vectors read."""
        k, dim = scores.shape[1], self._vectors.shape[1]
        queries = np.pad(
            queries[:, :dim], [(0, 0), (0, max(dim - queries.shape[1], 0))]
        )
        approx = queries @ self._centres.T
        margin = abs(queries.astype(float)) @ self._radii.T
        upper, lower = (
            np.clip(approx + sign * margin, -_INT64_MAX, _INT64_MAX) for sign in (1, -1)
        )
        is_self_match = query_ids[:, None] == self.ids
        upper[is_self_match] = lower[is_self_match] = -np.inf
        threshold = np.partition(np.hstack([lower, scores]), -k, axis=1)[:, -k]
        num_candidates = (upper >= threshold[:, None]).sum(axis=1).max()
        order = np.argpartition(-upper, max(num_candidates - 1, 0), axis=1)[
            :, :num_candidates
        ]
        order = np.take_along_axis(
            order, np.argsort(-np.take_along_axis(upper, order, 1)), 1
        )

        active, num_read = np.arange(len(queries)), 0
        for start in range(0, num_candidates, k):
            active = active[upper[active, order[active, start]] >= scores[active, -1]]
            if not len(active):
                break
            candidates = order[active, start : start + k]
            exact_scores = _exact_inner_products(
                queries[active], self._vectors[candidates]
            )
            exact_scores[is_self_match[active[:, None], candidates]] = _NO_SCORE
            all_scores = np.hstack([scores[active], exact_scores])
            all_ids = np.hstack([top_ids[active], self.ids[candidates]])
            top_k = np.lexsort([all_ids, ~all_scores])[:, :k]
            scores[active] = np.take_along_axis(all_scores, top_k, 1)
            top_ids[active] = np.take_along_axis(all_ids, top_k, 1)
            num_read += candidates.size
        return num_read


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Score each query against its candidate ``vectors``, using Python ints if int64 may overflow."""
    upper_bound = (
        abs(queries.astype(float)).sum(axis=1).max() * abs(vectors.astype(float)).max()
    )
    if upper_bound < _INT64_MAX / 2:
        return np.einsum("qd,qvd->qv", queries, vectors)
    scores = (queries.astype(object)[:, None] * vectors.astype(object)).sum(axis=2)
    return np.clip(scores, -_INT64_MAX, _INT64_MAX).astype(np.int64)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    queries = _matrix(block["vector"])
    # Queries are identified by position in the block, so the order must match across shards.
    order = np.lexsort([*queries.T, query_ids])
    query_ids = query_ids[order]
    queries = queries[order]
    scores = np.full((len(block), k), _NO_SCORE)
    top_ids = np.zeros((len(block), k), np.int64)
    for file_index in range(len(shard)):
        va_file = ApproximationFile(shard.slice(file_index, 1).to_pylist()[0])
        for chunk in split_by_size(
            np.full(len(block), len(va_file.ids)), FILE_COMPONENTS
        ):
            va_file.improve(
                query_ids[chunk], queries[chunk], scores[chunk], top_ids[chunk]
            )
    positions, ranks = np.nonzero(scores != _NO_SCORE)
    return pa.table(
        {
            "block": block["block"].take(positions),
            "place": positions,
            "query_id": query_ids[positions],
            "vec_id": top_ids[positions, ranks],
            "score": scores[positions, ranks],
        }
    )
