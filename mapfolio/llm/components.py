"""Connected components for graphs whose edges may not fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.operators.skew import apply_label_mappings
from mapfolio.runtime import reliable_checkpoint, max_group_rows


def build_star_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest that links each node directly to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_child], "b": nodes[root[is_child]]})


def label_components(df: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the label of its connected component.

    ``edges`` has the long columns ``a`` and ``b``. The graph is shrunk by local contraction (Łącki,
    Mirrokni and Włodarczyk, 2018), which merges each node into its lowest-ranked neighbour under a
    random ordering, until the remaining edge count is small enough for a single task.
    """
    max_edges = max_group_rows(edges.sparkSession)
    mappings = []
    edges = reliable_checkpoint(edges)
    while edges.count() > max_edges:
        mapping = reliable_checkpoint(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = apply_label_mappings(
            apply_label_mappings(edges, "a", [mapping]), "b", [mapping]
        ).filter("a <> b")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = reliable_checkpoint(contracted.select(*endpoints).distinct())
    final_mapping = (
        edges.coalesce(1)
        .mapInArrow(_solve_components_locally, "a long, b long")
        .toDF("old", "new")
    )
    return apply_label_mappings(df, column, [*mappings, final_mapping])


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def with_rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    min_neighbours = symmetric_edges.groupBy("a").agg(
        F.min(with_rank("b")).alias("first")
    )
    return min_neighbours.select("a", F.least("first", with_rank("a"))["node"]).toDF(
        "old", "new"
    )


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        yield build_star_forest(edges["a"].to_numpy(), edges["b"].to_numpy())
