"""Near-duplicate detection: SimHash fingerprints, joined at the anchor points of a covering code.

The join follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014). It is exact and shuffles only distinct 64-bit fingerprints.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mapfolio.llm.batches import (
    find_key_runs,
    sliced_udf,
    split_by_size,
    rebatch_by_key,
)
from mapfolio.llm.components import label_components, build_star_forest
from mapfolio.llm.corpus import select_rows_by_key, row_key, text_or_empty
from mapfolio.llm.covering import CoveringCode, hamming_ball, select_covering_code
from mapfolio.operators.skew import lookup_join, salted_join, repartition_by_hash
from mapfolio.runtime import reliable_checkpoint, max_group_rows

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Long texts are hashed in chunks of about this many bytes, each ending on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    consecutive words is joined by spaces and hashed with XXH64. A shorter text forms a single
    shingle. Null text or text without words has fingerprint zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text or b"", shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return sliced_udf(simhash, "long")(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if not n_shingles:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "big")


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    code: CoveringCode | None = None,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Each task reduces its matching pairs to a spanning forest. If ``code`` is omitted, a covering
    code is selected based on the fingerprint count to keep the groups small.
    """
    max_rows = max_group_rows(fingerprints.sparkSession)
    code = code or select_covering_code(
        fingerprints.count(), max_distance, max_rows // 2
    )
    replicas = _salt_hot_anchors(
        code.replicate(fingerprints, "fingerprint", max_distance), code, max_distance
    )
    groups = replicas.select(
        F.xxhash64("anchor", "lane").alias("group"), "fingerprint", "home"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            if pairs := list(_find_close_pairs(batch, max_distance)):
                yield build_star_forest(*np.concatenate(pairs, axis=1))

    sorted_groups = repartition_by_hash(groups, "group").sortWithinPartitions("group")
    return sorted_groups.mapInArrow(find_edges, "a long, b long")


def _salt_hot_anchors(
    replicas: DataFrame, code: CoveringCode, max_distance: int
) -> DataFrame:
    """Add a salt column, ``lane``, to split anchors skewed by large clusters of similar texts.

    Any two close fingerprints share a midpoint in Hamming space, and few fingerprints lie that near
    any one midpoint. Each fingerprint is therefore replicated to the salt buckets of its candidate
    midpoints, which keeps the buckets balanced.
    """
    max_rows = max_group_rows(replicas.sparkSession)
    half_distance = (max_distance + 1) // 2
    masks = hamming_ball(FINGERPRINT_BITS, half_distance).tolist()
    hot_anchors = reliable_checkpoint(
        replicas.groupBy("anchor").count().filter(F.col("count") > max_rows)
    )
    if hot_anchors.isEmpty():
        return replicas.withColumn("lane", F.lit(0))

    def is_near_anchor(point: Column) -> Column:
        differing_bits = code.covered_bits(point).bitwiseXOR(F.col("anchor"))
        return F.bit_count(differing_bits) <= code.radius + half_distance

    mask_array = F.from_json(F.lit(str(masks)), "array<bigint>")
    midpoints = F.transform(
        mask_array, lambda mask: mask.bitwiseXOR(F.col("fingerprint"))
    )
    n_salts = F.ceil(F.col("count") * len(masks) / max_rows)
    salts = F.transform(
        F.filter(midpoints, is_near_anchor),
        lambda point: F.pmod(F.xxhash64(point), n_salts),
    )
    hot_anchor_salts = F.when(F.isnotnull("count"), F.array_distinct(salts))
    return lookup_join(replicas, hot_anchors, ["anchor"], "left").withColumn(
        "lane", F.explode_outer(hot_anchor_salts)
    )


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance``, comparing each ``home`` fingerprint with its group."""
    fingerprints = batch["fingerprint"].to_numpy()
    is_home = batch["home"].to_numpy(zero_copy_only=False)
    starts, sizes = find_key_runs(batch["group"].to_numpy())
    has_candidates = (sizes > 1) & np.logical_or.reduceat(is_home, starts)
    for start, end in zip(starts[has_candidates], (starts + sizes)[has_candidates]):
        group = fingerprints[start:end]
        probes = group[is_home[start:end]]
        for chunk in split_by_size(np.full(len(probes), len(group))):
            probe_idx, match_idx = np.nonzero(
                np.bitwise_count(_apart(probes[chunk], group)) <= max_distance
            )
            pairs = np.stack([probes[chunk][probe_idx], group[match_idx]])
            yield pairs[:, pairs[0] < pairs[1]]


def _apart(probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return (probes[:, None] ^ candidates).view(np.uint64)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``fingerprint`` and each fingerprint's cluster key, ``first``."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = reliable_checkpoint(docs.select(row_key(), fingerprint_col))
    distinct = reliable_checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = link_similar_fingerprints(distinct.select("fingerprint"), max_distance)
    nodes = distinct.withColumn("label", F.col("fingerprint"))
    components = reliable_checkpoint(label_components(nodes, "label", edges))
    min_keys = components.groupBy("label").agg(F.min("key").alias("first"))
    return fingerprints, salted_join(
        components.drop("key"), min_keys.hint("merge"), ["label"]
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest id, which is null only if all its ids are.
    Texts without words have fingerprint zero and are linked like any other.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return salted_join(fingerprints, clusters.hint("merge"), ["fingerprint"]).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, choosing the smallest id."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return select_rows_by_key(
        docs, clusters.select(F.col("first").alias("key")).distinct()
    )
