"""Check quality scores against a reference that evaluates one text and one tree at a time."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mapfolio.llm.corpus import held_out, read_corpus_table
from mapfolio.llm.quality import document_statistics, train_quality
from tests.llm.support import make_edge_case_rows, documents

CHARACTER_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"\d",
    rb"\s",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb"[\x80-\xff]",
)


def mean(values: list) -> float:
    return sum(values) / max(len(values), 1)


def repeated_share(parts: list[bytes], n: int) -> float:
    ngrams = [tuple(parts[start : start + n]) for start in range(len(parts) - n + 1)]
    return (len(ngrams) - len(set(ngrams))) / max(len(parts), 1)


def reference_statistics(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = data.split()
    lines = list(filter(None, data.split(b"\n")))
    class_counts = [len(re.findall(pattern, data)) for pattern in CHARACTER_CLASSES]
    lengths = list(map(len, words))
    mean_length = mean(lengths)
    return [
        len(data),
        *(
            count / max(len(data), 1)
            for count in [*class_counts, len(data) - sum(class_counts)]
        ),
        len(words),
        mean_length,
        math.sqrt(mean([(length - mean_length) ** 2 for length in lengths])),
        mean([length <= 3 for length in lengths]),
        mean([length >= 12 for length in lengths]),
        max(Counter(words).values(), default=0) / max(len(words), 1),
        *(repeated_share(words, n) for n in (1, 2, 3)),
        len(lines),
        mean(list(map(len, lines))),
        repeated_share(lines, 1),
        mean([line[-1] in b".!?" for line in lines]),
    ]


def reference_score(forest, statistics: list[float]) -> float:
    margin = forest.base
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if statistics[features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    return 1 / (1 + math.exp(-margin))


@pytest.fixture(scope="module")
def statistics(stored_documents) -> dict:
    return {
        text: reference_statistics(text)
        for _, text in [*stored_documents, *make_edge_case_rows()]
    }


def test_batch_statistics_match_per_text_reference(statistics):
    actual = document_statistics(pa.array(list(statistics), pa.string()))
    np.testing.assert_allclose(actual, list(statistics.values()), rtol=1e-9, atol=1e-12)


def test_scores_match_reference_tree_traversal(spark, data_dir, statistics):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality(docs, labels.filter(~held_out()))
    df = documents(spark, enumerate(statistics))
    actual = [
        score
        for _, score in sorted(df.select("doc_id", model.score(df.text)).collect())
    ]
    assert actual == pytest.approx(
        [reference_score(model.forest, stats) for stats in statistics.values()]
    )
    assert min(actual) < 0.1 and max(actual) > 0.9
