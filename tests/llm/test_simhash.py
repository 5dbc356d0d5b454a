import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapfolio.llm import plans
from mapfolio.llm.components import label_components
from mapfolio.llm.covering import (
    GOLAY_23,
    HAMMING_31,
    HAMMING_63,
    hamming_ball,
    select_covering_code,
)
from mapfolio.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    find_connected_components,
    id_order,
    preserves_other_columns,
    simhash,
)

CODES = [GOLAY_23, HAMMING_31, HAMMING_63]


def expected(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    result = []
    for component in find_connected_components((value for _, value in fingerprints), 2):
        members = [row for row in fingerprints if row[1] in component]
        min_id = min((doc_id for doc_id, _ in members), key=id_order)
        result += [(doc_id, value, min_id) for doc_id, value in members]
    return result


def make_clustered_fingerprints(
    num_clusters: int, variants_per_cluster: int
) -> list[int]:
    rng, fingerprints = random.Random(7), set()
    for _ in range(num_clusters):
        cluster = [rng.getrandbits(64)]
        for _ in range(variants_per_cluster):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(cluster)
    return sorted(fingerprints)


def assert_components_match(
    spark, fingerprints: list[int], distance: int, code
) -> None:
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in link_similar_fingerprints(df, distance, code).distinct().collect():
        merged = components[a % 2**64] | components[b % 2**64]
        components.update(dict.fromkeys(merged, merged))
    assert set(components.values()) == find_connected_components(fingerprints, distance)


@pytest.mark.parametrize("code", CODES)
def test_codes_are_perfect(code):
    syndromes = code.syndromes(hamming_ball(code.length, code.radius))
    assert sorted(syndromes) == list(range(1 << code.check_bits))


def test_selects_codes_with_more_anchors_for_larger_corpora():
    assert [
        select_covering_code(corpus_size, 2, 25_000)
        for corpus_size in (10**6, 10**9, 10**12)
    ] == CODES


@pytest.mark.parametrize(
    ("code", "distance"), [*((code, 2) for code in CODES), (GOLAY_23, 3)]
)
def test_anchor_bucketing_matches_all_pairs_comparison(spark, code, distance):
    assert_components_match(spark, make_clustered_fingerprints(20, 15), distance, code)


@pytest.mark.parametrize("distance", [1, 2])
def test_splitting_skewed_anchor_buckets_preserves_components(
    spark, small_groups, distance
):
    assert_components_match(
        spark, make_clustered_fingerprints(1, 150), distance, GOLAY_23
    )


def test_labels_components_when_edges_exceed_task_limit(spark, small_groups):
    nodes = spark.range(45).withColumn("label", F.col("id"))
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 2).alias("b"))
    components = (
        label_components(nodes, "label", edges)
        .groupBy("label")
        .agg(F.collect_set("id"))
    )
    actual = sorted(sorted(members) for _, members in components.collect())
    assert actual == [list(range(0, 42, 2)), list(range(1, 42, 2)), [42], [43], [44]]


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(
        (doc_id, value % 2**64, min_id) for doc_id, value, min_id in actual
    ) == to_multiset(expected(rows))


def test_deduplication_keeps_one_row_per_component(spark):
    rows = make_edge_case_rows(2000)
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).checkpoint()
    min_ids = {value: min_id for _, value, min_id in expected(rows)}
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (min_ids[min(component)],)
        for component in find_connected_components(min_ids, 2)
    )
    assert preserves_other_columns(deduplicated_df)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, data_dir, stored_documents):
    expected_rows = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in expected(stored_documents)
    ]
    assert to_multiset(plans.simhash_near_dedup(spark, data_dir)) == to_multiset(
        expected_rows
    )
