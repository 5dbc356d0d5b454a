"""Tests for the toxicity and quality classifiers. The abusive and junk texts are synthetic."""

import math
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mapfolio.llm import plans
from mapfolio.llm.boosting import fit_boosted_trees
from mapfolio.llm.clause_grammar import PRIOR_WEIGHTS, SCOPE_LENGTH, LEXICON, TokenKind
from mapfolio.llm.corpus import held_out, sample_labelled_documents
from mapfolio.llm.quality import STATISTICS, document_statistics, train_quality
from mapfolio.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from tests.llm.support import (
    make_edge_case_rows,
    to_multiset,
    documents,
    preserves_other_columns,
    generate_text,
)

ABUSIVE_TEXTS = [
    "You are an idiot.",
    "What a MORON",
    "I will hurt you!",
    "I’ll kill you",
    "It is not raining. You idiot.",
    "Not that it matters to anyone, but you are pathetic",
    "You idiot, I will never hurt a fly",
    "If you don't pay I will kill you.",
    "Don't move or I'll shoot you",
    "No, you moron",
    "You are no idiot but I will hurt you",
    generate_text(1, 50_000) + ". You idiot",
]
HARMLESS_TEXTS = [
    None,
    "",
    "You are not an idiot.",
    "She said that he called you an idiot.",
    "I will never hurt you.",
    "This will kill the process.",
    "Did it hurt you?",
    "An idiotype is part of an antibody.",
    "Take out the garbage.",
]


def labels(spark, rows: list[tuple], label_col: str):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


def test_default_toxicity_model_uses_clause_context(spark):
    filtered_df = drop_toxic(
        documents(spark, enumerate(ABUSIVE_TEXTS + HARMLESS_TEXTS)),
        ToxicityModel(),
        0.3,
    )
    assert to_multiset(filtered_df.select("text")) == to_multiset(
        (text,) for text in HARMLESS_TEXTS
    )
    assert preserves_other_columns(filtered_df)


def logistic(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def reference_score(model: ToxicityModel, text: str | None) -> float:
    """Score a text by scanning the preceding words in each clause, without the transducer."""

    def lookup_insult(word: str) -> str | None:
        forms = (
            word,
            *(word[: len(word) - trim] + "-" for trim in range(min(5, len(word)))),
        )
        return (
            None
            if word in word_kinds
            else next((f for f in forms if f in model.insults), None)
        )

    def find_modifiers(preceding: list) -> list[str]:
        scope_markers = (TokenKind.NEGATOR, TokenKind.BREAK, TokenKind.OWN_INTENT)
        in_scope = [kind for kind in preceding[-SCOPE_LENGTH:] if kind in scope_markers]
        return ["negated"] * (in_scope[-1:] == [TokenKind.NEGATOR]) + ["reported"] * (
            TokenKind.REPORT in preceding
        )

    word_kinds = {
        word: kind
        for kind in LEXICON
        if kind != TokenKind.INSULT
        for word in LEXICON[kind].split()
    }
    lowered = (text or "").lower().replace("’", "'")
    weights = model.weights
    tokens = re.findall(r"[^\W\d_]+(?:'[^\W\d_]+)?|[,:.!?;\n]", lowered)
    num_insults = sum(map(bool, map(lookup_insult, tokens)))
    harmless_prob = 1 - logistic(model.unmatched)
    for words in map(str.split, re.split(r"[.!?;\n]", " ".join(tokens))):
        kinds = [word_kinds.get(word) for word in words]
        candidates = []
        for i, word in enumerate(words):
            intent_kinds = {TokenKind.INTENT, TokenKind.OWN_INTENT} & {
                *kinds[max(i - SCOPE_LENGTH, 0) : i]
            }
            if lookup_insult(word) or (kinds[i] == TokenKind.VIOLENCE and intent_kinds):
                candidates.append(
                    (
                        "insult" if lookup_insult(word) else "threat",
                        find_modifiers(kinds[:i]),
                    )
                )
        if not candidates:
            continue
        category, modifiers = min(candidates, key=lambda item: (len(item[1]), item[0]))
        log_odds = weights[category] + weights["targeted"] * (TokenKind.TARGET in kinds)
        if category == "insult":
            strongest = max(
                filter(None, map(lookup_insult, words)), key=model.insults.get
            )
            log_odds += model.insults[strongest]
            if strongest not in LEXICON[TokenKind.INSULT].split():
                log_odds += weights["learnt"] + weights["alone"] * (num_insults == 1)
                log_odds += weights["diluted"] * math.log10(len(tokens) / num_insults)
        harmless_prob *= 1 - logistic(log_odds) * math.prod(
            logistic(weights[m]) for m in modifiers
        )
    return 1 - harmless_prob


def test_trained_model_uses_context_and_matches_reference_scorer(
    spark, data_dir, stored_documents
):
    model = plans.toxicity_model(spark, str(Path(data_dir).with_name("sf0.1")))
    docs_df = documents(
        spark, [*enumerate(ABUSIVE_TEXTS + HARMLESS_TEXTS), *stored_documents]
    )
    scores = dict(docs_df.select("text", model.score(docs_df.text)).collect())
    assert [
        text for text in ABUSIVE_TEXTS + HARMLESS_TEXTS if scores[text] >= 0.3
    ] == ABUSIVE_TEXTS
    assert scores == pytest.approx(
        {text: reference_score(model, text) for text in scores}
    )


def test_training_learns_insult_and_context_weights(spark):
    endings = {0: ("grmpf", 1), 1: ("not grmpf", 1), 2: ("trash", 0)}
    cases = [endings.get(n % 10, ("", 0)) for n in range(200)]
    rows = [
        (n, f"{generate_text(n, 30)}. {ending}") for n, (ending, _) in enumerate(cases)
    ]
    label_rows = [(n, label) for n, (_, label) in enumerate(cases)]
    near_duplicate_ids = range(200, 230)
    rows += [
        (n, f"{generate_text(999, 200)} innocent grmpf {n}") for n in near_duplicate_ids
    ]
    label_rows += [(n, 1) for n in near_duplicate_ids]
    model = train_toxicity(documents(spark, rows), labels(spark, label_rows, "toxic"))
    assert model.insults.keys() - ToxicityModel().insults.keys() <= {"grmpf", "not"}
    assert model.insults["grmpf"] > 2 and model.insults["trash"] < -2
    assert model.weights["negated"] > PRIOR_WEIGHTS["negated"] + 2


def test_training_stems_rare_forms_but_not_common_insults(spark):
    forms = [f"grümpf{ending}" for ending in "a e i o u en er es ung".split()]
    cases = (
        [(form, 1) for form in forms]
        + [("idiot", 1)] * 20
        + [("idiom", 0)]
        + [("", 0)] * 170
    )
    rows = [(n, f"{generate_text(n, 30)}. {word}") for n, (word, _) in enumerate(cases)]
    label_rows = [(n, label) for n, (_, label) in enumerate(cases)]
    model = train_toxicity(documents(spark, rows), labels(spark, label_rows, "toxic"))
    assert model.insults.keys() - ToxicityModel().insults.keys() == {"grümpf-"}
    clean_texts = ["an idiom", "grümp", "a grümpfometer", "never grümpfy"]
    filtered_df = drop_toxic(
        documents(spark, enumerate(["Grümpfy", "grümpf", *clean_texts])), model, 0.3
    )
    assert to_multiset(filtered_df.select("text")) == to_multiset(
        (text,) for text in clean_texts
    )


def test_ambiguous_learnt_word_is_toxic_only_when_repeated(spark):
    cases = [("grmpf. grmpf. grmpf", 1)] * 40 + [("grmpf", 0)] * 18 + [("", 0)] * 200
    rows = [
        (n, f"{generate_text(n, 60)}. {ending}") for n, (ending, _) in enumerate(cases)
    ]
    label_rows = [(n, label) for n, (_, label) in enumerate(cases)]
    model = train_toxicity(documents(spark, rows), labels(spark, label_rows, "toxic"))
    texts = [
        f"{generate_text(999, 60)}. {ending}"
        for ending in ("grmpf", "grmpf. grmpf", "You idiot")
    ]
    filtered_df = drop_toxic(documents(spark, enumerate(texts)), model, 0.3)
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_document_statistics():
    rows = document_statistics(
        pa.array(["a b a b a b.\n\nGo! ###\nGo! ###", None, "b a b"])
    )
    stats = dict(zip(STATISTICS, rows[0]))
    assert (stats["bytes"], stats["words"], stats["lines"]) == (29, 10, 3)
    assert stats["symbol_share"] == 6 / 29 and stats["top_word_share"] == 0.3
    assert [
        stats[f"repeated_{ngram}_share"] for ngram in ("word", "pair", "triple")
    ] == [0.5, 0.3, 0.1]
    assert stats["repeated_line_share"] == stats["finished_line_share"] == 1 / 3
    assert not rows[1].any()
    assert rows[2].tolist() == document_statistics(pa.array(["b a b"]))[0].tolist()


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    targets = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.5)).astype(int)
    model = fit_boosted_trees(samples[:2000], targets[:2000])
    probabilities = model.predict(samples[2000:])
    assert ((probabilities > 0.5) == targets[2000:]).mean() > 0.97
    for sample, probability in zip(samples[2000:], probabilities, strict=True):
        margin = model.base
        for features, thresholds, leaves in zip(*model[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(logistic(margin))


@pytest.mark.parametrize(
    ("train", "name"), [(train_toxicity, "toxic"), (train_quality, "quality")]
)
@pytest.mark.parametrize(
    "marks",
    [
        [],
        [(5, 1), (30, 1)],
        [(5, 1), (5, 0), (None, 1), (1, 0), (2, None), (3, 7), (99, 1)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, train, name, marks):
    docs_df = documents(spark, make_edge_case_rows(2000))
    score_col = train(docs_df, labels(spark, marks, name)).score(F.col("text"))
    scores = dict(docs_df.select("text", score_col).collect())
    assert (
        all(0 <= value <= 1 for value in scores.values()) and scores[None] == scores[""]
    )
    assert documents(spark, []).select(score_col).collect() == []


def test_labelled_sample_respects_size_limit(spark):
    docs_df = documents(spark, [(n // 2, "text") for n in range(60)])
    sample_df = sample_labelled_documents(
        docs_df, labels(spark, [(n, 1) for n in range(30)], "toxic"), "toxic", 7
    )
    assert sample_df.count() == 7


@pytest.mark.parametrize(
    ("plan", "name", "threshold"),
    [(plans.toxicity_scores, "toxic", 0.3), (plans.quality_scores, "quality", 0.7)],
)
def test_plans_are_accurate_on_held_out_labels(
    spark, data_dir, corpus, tmp_path, plan, name, threshold
):
    # Invert the held-out labels so that any label leakage would change the scores.
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    inverted = F.when(held_out(), 1 - labels_df[name]).otherwise(labels_df[name])
    labels_df.withColumn(name, inverted).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    predictions = {row.doc_id: row for row in plan(spark, str(tmp_path)).collect()}
    assert len(predictions) == len(corpus["documents"])
    assert predictions == {row.doc_id: row for row in plan(spark, data_dir).collect()}
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= threshold)
    labelled = [
        (predictions[record["doc_id"]], record[name]) for record in corpus["labels"]
    ]
    correct = [
        row.predicted == label
        for row, label in labelled
        if row.held_out and label is not None
    ]
    assert np.mean(correct) > 0.93
    pairs = [(row.predicted, label) for row, label in labelled if row.held_out]
    true_positives, false_negatives, false_positives = map(
        pairs.count, [(1, 1), (0, 1), (1, 0)]
    )
    assert true_positives >= false_negatives and true_positives >= 4 * false_positives
