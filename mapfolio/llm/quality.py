"""Quality classifier using boosted trees over document-level text statistics."""

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import list_offsets, segment_ids
from mapfolio.llm.batches import (
    binary_column,
    flatten_column,
    find_key_runs,
    sliced_udf,
)
from mapfolio.llm.boosting import BoostedTrees, fit_boosted_trees
from mapfolio.llm.corpus import MAX_EXAMPLES, sample_labelled_documents

_SENTENCE_ENDS = b".!?"
# Classes of UTF-8 bytes. All other bytes are symbols.
_CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    "bytes",
    *(f"{name}_share" for name in [*_CHARACTER_CLASSES, "symbol"]),
    "words",
    "mean_word_length",
    "word_length_deviation",
    "short_word_share",
    "long_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_triple_share",
    "lines",
    "mean_line_length",
    "repeated_line_share",
    "finished_line_share",
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Null or empty texts produce zeros."""
    data, bounds = flatten_column(texts)
    texts = binary_column(data, bounds).view(pa.string())
    sizes = np.diff(bounds)
    byte_counts = [
        np.bincount(data[start:end], minlength=256) for start, end in pairwise(bounds)
    ]
    byte_counts = np.reshape(byte_counts, (-1, 256))
    class_counts = [
        byte_counts[:, list(chars)].sum(axis=1) for chars in _CHARACTER_CLASSES.values()
    ]
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    mean_word_length = words.mean(words.lengths)
    features = [
        sizes,
        *(
            count / np.maximum(sizes, 1)
            for count in [*class_counts, sizes - sum(class_counts)]
        ),
        words.counts,
        mean_word_length,
        np.sqrt(words.mean((words.lengths - mean_word_length[words.rows]) ** 2)),
        words.mean(words.lengths <= 3),
        words.mean(words.lengths >= 12),
        words.top_share(),
        *(words.repeated_share(ngram_size) for ngram_size in (1, 2, 3)),
        lines.counts,
        lines.mean(lines.lengths),
        lines.repeated_share(1),
        lines.mean(np.isin(lines.last_bytes, list(_SENTENCE_ENDS))),
    ]
    return np.stack(features, axis=1, dtype=np.float64)


class _TextSegments:
    """The non-empty segments (words or lines) of a batch of texts."""

    def __init__(self, segment_lists: pa.ListArray):
        segments = segment_lists.flatten()
        data, bounds = flatten_column(segments)
        non_empty = np.diff(bounds) > 0
        self.rows = segment_ids(list_offsets(segment_lists))[non_empty]
        self.lengths = np.diff(bounds)[non_empty]
        self.last_bytes = data[bounds[1:][non_empty] - 1]
        self.counts = np.bincount(self.rows, minlength=len(segment_lists))
        self._codes = pc.dictionary_encode(segments).indices.to_numpy()[non_empty]

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def top_share(self) -> np.ndarray:
        """Return the relative frequency of each text's most common segment."""
        keys = np.sort(self.rows << 32 | self._codes)
        max_counts = np.zeros_like(self.counts)
        run_starts, run_lengths = find_key_runs(keys)
        np.maximum.at(max_counts, keys[run_starts] >> 32, run_lengths)
        return max_counts / np.maximum(self.counts, 1)

    def repeated_share(self, ngram_size: int) -> np.ndarray:
        """Return the fraction of each text's segments that start an n-gram seen earlier in it."""
        keys = self.rows
        for offset in range(ngram_size):
            codes = self._codes[offset:]
            keys = pc.dictionary_encode(
                keys[: len(codes)] << 32 | codes
            ).indices.to_numpy()
            keys = keys.astype(np.int64)
        is_repeat = np.zeros(len(self.rows), bool)
        is_repeat[1 : len(keys)] = keys[1:] <= np.maximum.accumulate(keys)[:-1]
        is_repeat[: len(keys)] &= self.rows[: len(keys)] == self.rows[ngram_size - 1 :]
        return self.mean(is_repeat)


class QualityModel(NamedTuple):
    forest: BoostedTrees

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""

        def score_statistics(texts: pa.Array) -> pa.Array:
            return pa.array(self.forest.predict(document_statistics(texts)))

        return sliced_udf(score_statistics, "double")(text.cast("binary"))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled documents.

    Features are computed on the executors, so no text is collected to the driver. With no training
    examples, all scores are 0.5.
    """

    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return binary_column(
            document_statistics(texts), np.arange(len(texts) + 1) * n_features
        )

    n_features = len(STATISTICS)
    statistics = sliced_udf(extract_packed_features, "binary")(F.col("text")).alias(
        "statistics"
    )
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    examples = sample.select("doc_id", "label", statistics).toArrow().sort_by("doc_id")
    features = flatten_column(examples["statistics"], np.float64)[0].reshape(
        -1, n_features
    )
    return QualityModel(fit_boosted_trees(features, examples["label"].to_numpy()))
