"""The perimeter adjacency graph: shared borders, connected components and graph colouring.

Perimeters must not overlap, and a shared border must have the same vertices in both perimeters.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.edges import EDGE_COLUMNS, Edge
from mapfolio.operators.numbering import number_sorted_rows
from mapfolio.operators.skew import (
    apply_label_mappings,
    salted_join,
    split_by_key_count,
)
from mapfolio.operators.spatial import explode_edges
from mapfolio.runtime import reliable_checkpoint, run_concurrently, max_group_rows

# Perimeters that one task colours sequentially. It affects the result, so it is not configurable.
COLOURING_BATCH_SIZE = 4096


def shared_borders(perimeters: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per adjacent pair: structs ``a`` and ``b`` (id, attributes), and ``border_m``."""
    owner = F.struct("perimeter_id", *attributes).alias("a")
    edges = explode_edges(perimeters.select(owner, "geom"))
    # An edge belongs to at most two perimeters, so the window partitions stay small.
    next_owner = F.lead("a").over(
        Window.partitionBy(*EDGE_COLUMNS).orderBy("a.perimeter_id")
    )
    shared_edges = edges.withColumn("b", next_owner).filter(
        "a.perimeter_id <> b.perimeter_id"
    )
    return shared_edges.groupBy("a", "b").agg(
        F.sum(Edge.named().length).alias("border_m")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row twice: unchanged, and with ``a`` and ``b`` swapped."""
    a, b = F.col("a"), F.col("b")
    directions = F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")))
    return pairs.select(*pairs.drop("a", "b").columns, F.inline(directions))


def connected_components(perimeters: DataFrame, scope: str) -> DataFrame:
    """Return each perimeter with the code, size and bounding box of its connected component (block).

    Neighbours are linked if they have the same ``scope`` value. A component's code is its lowest id.
    """
    a, b = F.col("a"), F.col("b")
    borders = shared_borders(perimeters.filter(F.isnotnull(scope)), scope)
    links = borders.filter(a[scope] == b[scope]).select(
        a[scope].alias("scope"),
        a["perimeter_id"].alias("a"),
        b["perimeter_id"].alias("b"),
    )
    nodes = perimeters.select("perimeter_id", scope, *BOX_COLUMNS)
    links, nodes = run_concurrently(
        perimeters.sparkSession,
        lambda: reliable_checkpoint(links),
        lambda: reliable_checkpoint(nodes),
    )
    nodes = nodes.withColumn("block", F.col("perimeter_id"))
    nodes = reliable_checkpoint(
        apply_label_mappings(nodes, "block", _component_label_mappings(links))
    )
    components = nodes.groupBy("block").agg(
        F.min("perimeter_id").alias("block_code"),
        F.count("*").alias("block_size"),
        *Box.named().over_group().aliased(),
    )
    return salted_join(nodes.drop(*BOX_COLUMNS), components, ["block"]).drop("block")


def _component_label_mappings(links: DataFrame) -> list[DataFrame]:
    """Return label mappings that, applied in order, give connected nodes the same label.

    A scope with too many links for one task is first reduced by local contraction (Łącki, Mirrokni
    and Włodarczyk, 2018): every node maps to the node with the lowest random rank among itself and
    its neighbours.
    """
    max_rows = max_group_rows(links.sparkSession)
    mappings = []
    small_scopes = []
    while links is not None:
        small_scope_links, links = split_by_key_count(links, ["scope"], max_rows)
        small_scopes.append(small_scope_links)
        if links is not None:
            mapping = reliable_checkpoint(
                _min_neighbour_mapping(links, seed=len(mappings))
            )
            mappings.append(mapping)
            contracted = apply_label_mappings(
                apply_label_mappings(links, "a", [mapping]), "b", [mapping]
            ).filter("a <> b")
            endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            links = reliable_checkpoint(
                contracted.select("scope", *endpoints).distinct()
            )
    by_scope = reduce(DataFrame.unionByName, small_scopes).groupBy("scope")
    return [
        *mappings,
        by_scope.applyInArrow(_label_components, "old string, new string"),
    ]


def _min_neighbour_mapping(links: DataFrame, seed: int) -> DataFrame:
    def with_rank(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("node")
        )

    min_neighbours = (
        symmetrize_pairs(links).groupBy("a").agg(F.min(with_rank("b")).alias("first"))
    )
    return min_neighbours.select("a", F.least("first", with_rank("a"))["node"]).toDF(
        "old", "new"
    )


def _label_components(links: pa.Table) -> pa.Table:
    endpoints = pa.chunked_array(links["a"].chunks + links["b"].chunks).combine_chunks()
    endpoints = endpoints.dictionary_encode()
    a, b = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {"old": endpoints.dictionary, "new": endpoints.dictionary.take(root)}
    )


def assign_colours(
    perimeters: DataFrame, batch_size: int = COLOURING_BATCH_SIZE
) -> DataFrame:
    """Return each perimeter's ``neighbours`` count and lowest available colour, as ``tint``.

    Perimeters are batched by proximity and the batches are greedily coloured in parallel. A
    perimeter with an uncoloured neighbour in a higher-priority batch is deferred to the next pass,
    so each pass leaves only perimeters on batch boundaries.
    """
    adjacency = symmetrize_pairs(shared_borders(perimeters)).select(
        "a.perimeter_id", F.col("b.perimeter_id").alias("neighbour")
    )
    nodes = perimeters.select(
        "perimeter_id", Box.named().curve_position.alias("position")
    )
    adjacency, nodes = run_concurrently(
        perimeters.sparkSession,
        lambda: reliable_checkpoint(adjacency),
        lambda: reliable_checkpoint(nodes),
    )
    degrees = adjacency.groupBy("perimeter_id").agg(F.count("*").alias("neighbours"))
    pending = nodes.join(degrees, "perimeter_id", "left_semi")
    coloured = nodes.select("perimeter_id", F.lit(1).alias("tint")).limit(0)
    while not pending.isEmpty():
        pass_result = reliable_checkpoint(
            _run_colouring_pass(pending, coloured, adjacency, batch_size)
        )
        coloured = coloured.unionByName(
            pass_result.filter(F.isnotnull("tint")).drop("position")
        )
        pending = pass_result.filter(F.isnull("tint")).drop("tint")
    return (
        nodes.join(degrees, "perimeter_id", "left")
        .join(coloured, "perimeter_id", "left")
        .select("perimeter_id", "neighbours", "tint")
        .fillna({"neighbours": 0, "tint": 1})
    )


def _run_colouring_pass(
    pending: DataFrame, coloured: DataFrame, adjacency: DataFrame, batch_size: int
) -> DataFrame:
    """Return the pending perimeters with a ``tint``, which is null for those deferred to a later pass."""
    ranked = number_sorted_rows(pending.orderBy("position", "perimeter_id"), "batch")
    # Hash the batch numbers to randomize priority, which avoids long dependency chains.
    batched = ranked.withColumn(
        "batch", F.xxhash64(F.ceil(F.col("batch") / batch_size))
    )
    neighbours = batched.select("perimeter_id", F.col("batch").alias("other_batch"))
    neighbours = neighbours.unionByName(coloured, True).withColumnRenamed(
        "perimeter_id", "neighbour"
    )
    batch = F.col("batch")
    other_batch = F.col("other_batch")
    # A perimeter has no more neighbours than its outline has edges, which bounds these lists.
    neighbourhoods = (
        adjacency.join(batched, "perimeter_id")
        .join(neighbours, "neighbour")
        .groupBy("batch", "perimeter_id", "position")
        .agg(
            F.collect_set("tint").alias("taken"),
            F.collect_list(F.when(other_batch == batch, F.col("neighbour"))).alias(
                "peers"
            ),
            F.bool_or(other_batch < batch).alias("waits"),
        )
    )
    return neighbourhoods.groupBy("batch").applyInArrow(
        _greedy_colour_batch, "perimeter_id string, position bigint, tint int"
    )


def _greedy_colour_batch(batch: pa.Table) -> pa.Table:
    batch = batch.sort_by([("position", "ascending"), ("perimeter_id", "ascending")])
    colour_by_id = {}
    for row in batch.to_pylist():
        used_colours = {*row["taken"], *map(colour_by_id.get, row["peers"])}
        lowest_available = next(
            colour for colour in count(1) if colour not in used_colours
        )
        colour_by_id[row["perimeter_id"]] = None if row["waits"] else lowest_available
    colours = pa.array(colour_by_id.values(), pa.int32())
    return batch.select(["perimeter_id", "position"]).append_column("tint", colours)
