"""Tests for benchmark decontamination. The questions and answers are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapfolio.kernels.arrays import offsets
from mapfolio.llm import plans
from mapfolio.llm.decontamination import (
    benchmark_overlap,
    remove_contaminated_spans,
    drop_contaminated,
    summarize_overlap_by_item,
)
from mapfolio.llm.word_automaton import WordAutomaton
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    preserves_other_columns,
    generate_text,
)


def make_items_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def find_words(text: str | None) -> list[re.Match]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = [match[0] for match in find_words(text)]
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    result = []
    for doc_id, text in rows:
        matches = find_words(text)
        words, mask, ids = (
            [match[0] for match in matches],
            bytearray(len(matches)),
            set(),
        )
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    mask[start : start + size] = b"\1" * size
                    ids |= matched_ids
        word_spans = (run.span() for run in re.finditer(b"\1+", mask))
        spans = tuple(
            (matches[a].start(), matches[b - 1].end(), a, b) for a, b in word_spans
        )
        result.append(
            (
                doc_id,
                len(words),
                sum(mask),
                tuple(sorted(map(str, ids - {None}))),
                spans,
            )
        )
    return result


def compute_overlap(spark, rows: list[tuple], items: list[tuple], **options):
    result = benchmark_overlap(
        documents(spark, rows), make_items_df(spark, items), **options
    ).collect()
    return to_multiset(
        (*row[:3], tuple(row.item_ids), tuple(map(tuple, row.spans))) for row in result
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=6), min_size=1, max_size=12
    ),
    st.integers(0, 700),
)
def test_automaton_finds_all_matches_across_lanes(patterns, length):
    text = random.Random(length).choices([-1, 0, 1, 2], [1, 20, 9, 3], k=length)
    sizes = np.array(list(map(len, patterns)))
    automaton = WordAutomaton(np.concatenate(patterns), offsets(sizes)[:-1], sizes, 3)
    expected = {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, automaton.final_states)
        for start in range(length)
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text, np.int32)))) == sorted(expected)


def test_matches_map_to_original_character_offsets(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = spark.createDataFrame(
        [("q1", "Which café sells 7 pies?", "Chez Zoé")], schema
    )
    texts = [
        "🙂 WHICH -- café\nsells: 7! Then… chez  Zoé.",
        "7 pies chez",
        "CAFÉ sells 7",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    options = {"fields": ["question", "answer"]}
    overlaps = (
        benchmark_overlap(docs_df, benchmark_df, window=3, **options)
        .filter("n_hit > 0")
        .collect()
    )
    assert [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in overlaps] == [
        (0, 8, 6, ["q1"])
    ]
    matched_texts = [texts[0][span.start : span.end] for span in overlaps[0].spans]
    assert matched_texts == ["WHICH -- café\nsells: 7", "chez  Zoé"]

    filtered_df = drop_contaminated(docs_df, benchmark_df, window=3, **options)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, window=3, **options)
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        list(enumerate(texts))[1:]
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        enumerate(["🙂 ! Then… .", *texts[1:]])
    )
    assert preserves_other_columns(filtered_df) and preserves_other_columns(cleaned_df)


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, enumerate(["a b", "a", "", "b", "a b"]))
    single_batch_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    overlap_df = benchmark_overlap(
        single_batch_df, make_items_df(spark, [(1, "a b"), (2, "ba"), (3, "b a")])
    )
    assert [(row.n_hit, row.item_ids) for row in overlap_df.collect()] == [
        (2, ["1"]),
        *[(0, [])] * 3,
        (2, ["1"]),
    ]


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 9_000], ids=["one pass", "several"]
)
def test_overlap_matches_brute_force_on_edge_cases(spark, automaton_bytes):
    words = generate_text(1, 300).split()
    items = [
        (n, " ".join(words[12 * n : 12 * n + 12 + n % 3])) for n in (1, 2, 3, 9, 10, 12)
    ]
    items += [
        (2, generate_text(2, 40)),
        (20, generate_text(2, 15)),
        (20, generate_text(2, 15)),
        (None, generate_text(4, 11)),
    ]
    items += [
        (30, None),
        (31, ""),
        (32, "?!"),
        (33, "ONE"),
        (34, "two, words"),
        (35, "ab " * 12),
    ]
    rows = make_edge_case_rows()
    actual = compute_overlap(spark, rows, items, automaton_bytes=automaton_bytes)
    assert actual == to_multiset(brute_force_overlap(rows, items, 10))
    assert any(ids == ("1", "10", "12", "2", "3", "9") for *_, ids, _ in actual)


def test_summary_counts_matching_documents_per_item(spark):
    items = [
        (1, "red fox"),
        (1, "owl"),
        (2, "blue hen"),
        (3, "elk"),
        (4, None),
        (None, "owl"),
    ]
    rows = [
        (9, "Red fox, owl, owl"),
        (7, "an owl"),
        (7, "an owl"),
        (None, "elk"),
        (5, None),
    ]
    benchmark_df = make_items_df(spark, items)
    overlap_df = benchmark_overlap(documents(spark, rows), benchmark_df)
    unmatched = [("2", 0, None), ("4", 0, None)]
    assert to_multiset(
        summarize_overlap_by_item(overlap_df, benchmark_df)
    ) == to_multiset([("1", 3, 7), ("3", 1, None), *unmatched])
    assert to_multiset(
        summarize_overlap_by_item(overlap_df.limit(0), benchmark_df)
    ) == to_multiset((n, 0, None) for n in "1234")


def test_empty_tables(spark):
    assert compute_overlap(spark, [(1, "a b")], []) == to_multiset([(1, 2, 0, (), ())])
    assert not compute_overlap(spark, [], [(1, "a b")])
    with pytest.raises(ValueError):
        compute_overlap(spark, [], [], window=0)


def test_documents_are_scanned_once_without_shuffle(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_df = drop_contaminated(docs_df, make_items_df(spark, [(1, "a b")]))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_plan_matches_reference_sql(spark, data_dir, corpus_duck):
    expected = corpus_duck.sql(plans.BENCHMARK_OVERLAP_SQL)
    result_df = plans.benchmark_decontamination(spark, data_dir)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
    assert not result_df.filter("contaminated").isEmpty()
