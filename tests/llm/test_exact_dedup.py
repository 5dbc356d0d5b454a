from hashlib import sha256

import pytest

from mapfolio.llm import plans
from mapfolio.llm.exact_dedup import (
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    id_order,
    preserves_other_columns,
    normalise,
    generate_text,
)


def expected(rows: list[tuple]) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        ids_by_text.setdefault(normalise(text), []).append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_edge_cases_with_and_without_hash_collisions(spark, hash_bits):
    reordered = [
        (50, "a.b.c."),
        (51, "b.a.c."),
        (52, "a.b.c."),
        (53, "a.b.c. "),
        (54, "a.a.b.c."),
    ]
    rows = make_edge_case_rows() + reordered
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows), 1, hash_bits)
    ) == to_multiset(expected(rows))


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [
        generate_text(1, 5000),
        "A new start. " + generate_text(1, 5000),
        "x\N{LINE SEPARATOR}" * 1000,
    ]
    chunked = (
        chunk_documents(documents(spark, enumerate(texts))).orderBy("key").collect()
    )
    assert ["".join(row.chunks) for row in chunked] == texts
    assert len(chunked[0].chunks) > 10 and set(chunked[0].chunks[1:]) <= set(
        chunked[1].chunks
    )


def test_handles_skewed_duplicate_group(spark, small_groups):
    rows = [(n, generate_text(n if n % 3 else 0, 30)) for n in range(150, 0, -1)]
    assert to_multiset(find_exact_duplicates(documents(spark, rows))) == to_multiset(
        expected(rows)
    )


def test_retained_rows_are_unchanged(spark):
    rows = make_edge_case_rows(2000)
    deduped_df = drop_exact_duplicates(documents(spark, rows)).checkpoint()
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected(rows) if row[3]
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) <= to_multiset(
        rows
    ) and preserves_other_columns(deduped_df)


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_plan_matches_reference_sql(spark, data_dir, corpus_duck):
    result_df = plans.exact_dedup(spark, data_dir)
    reference = corpus_duck.sql(plans.EXACT_DEDUP_SQL)
    assert result_df.columns == reference.columns and to_multiset(
        result_df
    ) == to_multiset(reference.fetchall())
