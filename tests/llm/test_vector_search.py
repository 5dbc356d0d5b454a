import random

import numpy as np
import pyarrow as pa
import pytest

from mapfolio.llm import plans, vector_search
from mapfolio.llm.vector_search import (
    ApproximationFile,
    approximate,
    quantize_embedding,
    top_inner_products,
)
from tests.llm.support import to_multiset

INT64_MAX = 2**63 - 1


def assert_matches_brute_force(
    spark, queries: list, rows: list, k: int, **size_limits
) -> None:
    def make_df(records: list):
        schema = "vec_id long, vector array<long>, score int, block int"
        return spark.createDataFrame([(*row, 0, 0) for row in records], schema)

    expected = []
    for query_id, query in (row for row in queries if None not in row):
        candidates = (row for row in rows if None not in row and row[0] != query_id)
        products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-max(-INT64_MAX, min(score, INT64_MAX)), vec_id)
            for score, vec_id in products
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    assert to_multiset(
        top_inner_products(make_df(queries), make_df(rows), k, **size_limits)
    ) == to_multiset(expected)


def test_ties_and_duplicate_vectors_across_files_and_blocks(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choices(range(-3, 4), k=4) if n % 3 else [2, 2, 0, 1])
        for n in range(600)
    ]
    assert_matches_brute_force(
        spark, rows[::7], rows, 5, file_components=60, query_components=100
    )


def test_duplicate_rows_do_not_skew_files_or_blocks(spark, monkeypatch):
    def partition_spy(df, name, *args):
        partitioned_df = original_partitioner(df, name, *args)
        max_sizes[name] = max(to_multiset(partitioned_df.select(name)).values())
        return partitioned_df

    original_partitioner = vector_search.dealt
    max_sizes = {}
    monkeypatch.setattr(vector_search, "dealt", partition_spy)
    rows = [(n, [n % 7, -n % 5]) for n in range(100)] + [(3, [4, 4])] * 200
    assert_matches_brute_force(
        spark, rows[::2], rows, 4, file_components=40, query_components=40
    )
    assert max_sizes["file"] < 50 and max_sizes["block"] < 50


def test_edge_case_rows(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, None),
        (None, [9, 9]),
        (4, [0, 0, 0]),
        (5, [2**60 + 1, -(2**59)]),
        (6, [INT64_MAX, INT64_MAX]),
        (7, [-INT64_MAX - 1, 5]),
    ]
    assert_matches_brute_force(spark, rows, rows, 10)


@pytest.mark.parametrize(
    ("queries", "rows"), [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_empty_tables(spark, queries, rows):
    assert_matches_brute_force(spark, queries, rows, 3)


def test_approximation_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(0).integers(-300, 300, (4000, 32))
    table = pa.table(
        {"file": [0] * 4000, "vec_id": range(4000), "vector": vectors.tolist()}
    )
    file = ApproximationFile(approximate(table).to_pylist()[0])
    scores = np.full((20, 10), -INT64_MAX - 1)
    top_ids = np.zeros((20, 10), np.int64)
    num_reads = file.improve(np.full(20, -1), vectors[:20], scores, top_ids)
    assert scores.tolist() == (-np.sort(-vectors[:20] @ vectors.T))[:, :10].tolist()
    assert num_reads < 0.02 * 20 * 4000


def test_quantizes_only_finite_vectors(spark):
    embeddings = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    actual = df.select(quantize_embedding(df.embedding, 1024)).collect()
    assert [row[0] for row in actual] == [[512, -2], [], None, None, None, None]


def test_plan_matches_reference_sql(spark, data_dir, corpus_duck):
    result = plans.exact_top_k(spark, data_dir)
    expected = corpus_duck.sql(plans.EXACT_TOP_K_SQL)
    assert result.columns == expected.columns and to_multiset(result) == to_multiset(
        expected.fetchall()
    )
