import pytest

import corpus_pipeline
from mapfolio.llm.batches import BATCH_SETTING
from mapfolio.llm.corpus import SCHEMAS, select_rows_by_key, row_key
from tests.llm.support import (
    assert_contiguous_packing,
    make_edge_case_rows,
    to_multiset,
    documents,
    find_connected_components,
    id_order,
    preserves_other_columns,
    normalise,
    generate_text,
    simhash,
)


def write_tables(spark, output_dir, rows: list[tuple]) -> str:
    doc_rows = [(doc_id, text, "xx", None, len(text)) for doc_id, text in rows]
    for name, data in (("documents", doc_rows), ("labels", [])):
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, target):
    original = generate_text(1, 3000)
    passage = generate_text(2, 60)
    # The insult is synthetic test data.
    rows = {
        0: f"You idiot. {original}",
        1: original,
        2: original.replace(" ", "\n"),
        3: f"{original} ba",
        4: f"first {passage}!",
        5: f"second:{passage}?",
        6: generate_text(3, 100),
    }
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows.items()), target
    )
    stage_dfs = [
        spark.read.parquet(f"{target}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for stage_df, changes in zip(
        stage_dfs, [{0: None}, {2: None}, {3: None}, {5: "second:?"}]
    ):
        rows = {doc_id: text for doc_id, text in (rows | changes).items() if text}
        expected = [
            (doc_id, text, "xx", None, len(text)) for doc_id, text in rows.items()
        ]
        assert sorted(map(tuple, stage_df.collect())) == expected
    pieces = packed_df.collect()
    assert {piece.doc_id for piece in pieces} == rows.keys()
    assert_contiguous_packing(pieces, 1024)


def test_interrupted_run_resumes_unless_input_changed(
    spark, tmp_path, target, monkeypatch
):
    def make_stage(name: str) -> tuple:
        def transform(_, docs_df, __):
            calls.append(name)
            if calls == ["one", "two", "three"]:
                raise InterruptedError
            return docs_df.withColumn("n_chars", docs_df.n_chars + 1)

        return name, transform

    calls, session = [], spark.newSession()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stage, ("one", "two", "three")))
    )
    first_dir, second_dir = (
        write_tables(spark, tmp_path / text, [(1, text)]) for text in ("a", "bb")
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(session, first_dir, target)
    assert corpus_pipeline.run(session, first_dir, target).first().n_chars == 4
    assert corpus_pipeline.run(session, second_dir, target).first().n_chars == 5
    assert calls[3:] == ["three", "one", "two", "three"]
    assert session.conf.get(BATCH_SETTING, None) is None


def test_select_rows_by_key_shuffles_text_once(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, [(1, "a"), (1, "a"), (None, "b"), (0, "b"), (2, "c")]
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    docs_df.filter("doc_id IS NULL OR doc_id = 1").select(row_key()).write.parquet(
        f"{input_dir}/keys"
    )
    selected_df = select_rows_by_key(docs_df, spark.read.parquet(f"{input_dir}/keys"))
    # Expect one shuffle for the texts and one for the keys.
    assert (
        selected_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert sorted(selected_df.select("text", "doc_id").collect()) == [
        ("a", 1),
        ("b", None),
    ]


def test_dedup_keeps_first_row_per_group_on_edge_cases(spark):
    rows = make_edge_case_rows(2000)
    first_by_text = {}
    for row in sorted(rows, key=lambda row: id_order(row[0])):
        first_by_text.setdefault(normalise(row[1]), row)
    exact_deduped_df = corpus_pipeline.exact_dedup(
        spark, documents(spark, rows), ""
    ).checkpoint()
    assert to_multiset(exact_deduped_df.select("doc_id", "text")) == to_multiset(
        first_by_text.values()
    )

    fingerprints = {row: simhash(row[1]) for row in first_by_text.values()}
    expected = [
        next(r for r in fingerprints if fingerprints[r] in component)
        for component in find_connected_components(fingerprints.values(), 2)
    ]
    near_deduped_df = corpus_pipeline.simhash_near_dedup(spark, exact_deduped_df, "")
    assert to_multiset(near_deduped_df.select("doc_id", "text")) == to_multiset(
        expected
    )
    assert len(expected) < len(first_by_text) < len(rows)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(2000), []], ids=["awkward", "empty"]
)
def test_stages_handle_edge_case_and_empty_tables(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    input_dir = write_tables(spark, tmp_path, [])
    for _, stage in corpus_pipeline.STAGES:
        assert preserves_other_columns(docs_df)
        docs_df = stage(spark, docs_df, input_dir).checkpoint()
    assert bool(assert_contiguous_packing(docs_df.collect(), 1024)) == bool(rows)
