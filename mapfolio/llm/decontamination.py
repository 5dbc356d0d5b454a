"""Benchmark decontamination: find corpus passages that match benchmark questions or answers.

Both sides are tokenised into *words*: runs of ASCII letters, digits and non-ASCII characters, with
A to Z lowercased. Each n-gram of ``window`` words in a benchmark text is a pattern, and a shorter
text is a single pattern. All patterns are compiled into one Aho-Corasick automaton, which is
broadcast so that each document is scanned once without a shuffle. Matches are mapped back to
character offsets in the original text.

The automaton's size is estimated before anything is collected. A benchmark too large for one
automaton is sharded across several, with one corpus scan per shard; the result is the same.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import nested, concat_ranges
from mapfolio.llm.batches import (
    binary_column,
    flatten_column,
    sliced_udf,
    split_by_size,
)
from mapfolio.llm.corpus import row_key
from mapfolio.llm.word_automaton import STATE_BYTES, WordAutomaton
from mapfolio.operators.numbering import with_running_totals
from mapfolio.operators.skew import lookup_join
from mapfolio.runtime import reliable_checkpoint

WINDOW_WORDS = 10
AUTOMATON_BYTES = 192 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maps each byte to its lowercase form, or to zero if it is a word delimiter.
_CASE_FOLD_TABLE = bytes(
    byte * (byte > 0x7F or chr(byte).isalnum()) for byte in range(256)
).lower()
_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_MATCHES_SCHEMA = (
    "struct<n_words: long, item_ids: array<string>, "
    f"spans: array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>>"
)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per row of ``docs``.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer;
    windows never cross field boundaries. ``item_ids`` lists the distinct matched items, sorted as
    strings. Items with a null id produce matches but are not listed. ``spans`` are the maximal runs
    of matched words: ``start`` and ``end`` are character offsets in the original text, and
    ``first_word`` and ``end_word`` are word offsets. Both ranges are zero-based and end-exclusive.

    Null and empty texts have no words on either side, an empty benchmark matches nothing, and
    duplicate documents each get their own row. A text needs about 30 times its size in memory.
    """
    scanned = _with_matches(docs, benchmark, fields, window, automaton_bytes)
    span_lengths = F.transform(
        "found.spans", lambda span: span["end_word"] - span["first_word"]
    )
    n_hit = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    doc_id = F.col("row.doc_id").cast("long").alias("doc_id")
    return scanned.select(
        doc_id, "found.n_words", n_hit.alias("n_hit"), "found.item_ids", "found.spans"
    )


def summarize_overlap_by_item(overlap: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Aggregate :func:`benchmark_overlap` results by item to show which are uncontaminated.

    Returns each distinct ``item_id`` as a string, the number of matching ``documents`` (0 if none)
    and their smallest id as ``first_doc_id``. Duplicate documents are counted separately, and items
    with a null id are excluded. Partial aggregation means each task shuffles one row per item.
    """
    matches = overlap.select("doc_id", F.explode("item_ids").alias("item_id"))
    items = benchmark.select(F.col("item_id").cast("string")).filter(
        F.isnotnull("item_id")
    )
    combined = matches.withColumn("hit", F.lit(True)).unionByName(
        items, allowMissingColumns=True
    )
    return combined.groupBy("item_id").agg(
        F.count("hit").alias("documents"), F.min("doc_id").alias("first_doc_id")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return the rows with no :func:`benchmark_overlap` matches under ``settings``, unchanged."""
    scanned = _with_matches(docs, benchmark, **settings)
    return scanned.filter(F.size("found.spans") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Return all rows with :func:`benchmark_overlap` spans removed. Null texts stay null."""
    text = F.col("row.text")
    spans = F.col("found.spans")
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    clean_text = F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)
    scanned = _with_matches(docs, benchmark, **settings)
    return scanned.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    first_shard, *other_shards = _shard_benchmark(
        benchmark, fields, window, automaton_bytes
    )
    text = F.col("text").cast("binary")
    row = F.struct("*").alias("row")
    if not other_shards:
        return docs.select(
            row, _make_scan_udf(first_shard, window)(text).alias("found")
        )

    def find_shard_matches(shard: DataFrame) -> DataFrame:
        scanned = docs.select(
            row_key(), _make_scan_udf(shard, window)(text).alias("more")
        )
        return reliable_checkpoint(scanned.filter(F.size("more.spans") > 0))

    other_matches = reduce(DataFrame.unionByName, map(find_shard_matches, other_shards))
    matches_by_key = other_matches.groupBy("key").agg(
        F.collect_set("more").alias("more")
    )
    joined = lookup_join(docs.select(row_key(), row), matches_by_key, ["key"], "left")
    scanned = joined.withColumn(
        "found", _make_scan_udf(first_shard, window)(F.col("row.text").cast("binary"))
    )
    shard_results = F.concat(F.array("found"), F.coalesce("more", F.array()))
    return scanned.select("row", _merge_matches(shard_results).alias("found"))


def _shard_benchmark(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> list[DataFrame]:
    """Shard the texts so each automaton fits in ``max_bytes``, excluding the shard's last text."""
    texts = F.explode(F.array(*(F.col(name).cast("string") for name in fields))).alias(
        "text"
    )
    items = benchmark.select(F.col("item_id").cast("string"), texts)
    n_words = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long")
    size = n_words * (window + 1) * STATE_BYTES + F.octet_length(
        F.concat_ws("", "item_id", "text")
    )
    items = reliable_checkpoint(
        items.filter(n_words > 0).distinct().withColumn("size", size)
    )
    if items.agg(F.zeroifnull(F.sum("size"))).first()[0] <= max_bytes:
        return [items]
    single_group = items.withColumn("all", F.lit(True))
    totals = with_running_totals(
        single_group, ["all"], ["item_id", "text"], {"end": F.col("size")}
    )
    sharded = reliable_checkpoint(
        totals.withColumn("share", F.expr(f"(end - size) div {max_bytes:d}"))
    )
    shard_ids = sorted(
        row.share for row in sharded.select("share").distinct().collect()
    )
    return [sharded.filter(F.col("share") == shard_id) for shard_id in shard_ids]


def _make_scan_udf(items: DataFrame, window: int) -> Callable[[Column], Column]:
    table = items.select("item_id", F.col("text").cast("binary")).toArrow()
    index = items.sparkSession.sparkContext.broadcast(BenchmarkIndex(table, window))

    def scan_for_items(texts: pa.Array) -> pa.Array:
        return index.value.scan(texts)

    # Mark as nondeterministic, or Spark would inline the UDF into a filter and evaluate it twice.
    return sliced_udf(scan_for_items, _MATCHES_SCHEMA).asNondeterministic()


def _merge_matches(shard_results: Column) -> Column:
    """Merge the per-shard match results for one text.

    With starts and ends sorted separately, gaps occur exactly where a start exceeds the prior end.
    """
    spans = F.flatten(shard_results["spans"])
    sorted_spans = F.arrays_zip(
        *(F.sort_array(spans[name]).alias(name) for name in _SPAN_FIELDS)
    )

    def merge_spans(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["end_word"] < right["first_word"], F.lit(True))

        def extend_span(first: Column, last: Column) -> Column:
            return first.withField("end", last["end"]).withField(
                "end_word", last["end_word"]
            )

        first_spans = F.filter(
            spans, lambda span, i: has_gap(F.get(spans, i - 1), span)
        )
        last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
        return F.zip_with(first_spans, last_spans, extend_span)

    return F.struct(
        shard_results[0]["n_words"].alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten(shard_results["item_ids"]))).alias(
            "item_ids"
        ),
        F.transform(F.array(sorted_spans), merge_spans)[0].alias("spans"),
    )


class _Words(NamedTuple):
    """A tokenised batch: normalised words, their byte ranges and each text's first word index."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> "_Words":
        lowercased = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        in_word = lowercased != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = binary_column(
            lowercased[in_word], np.append(0, np.cumsum(ends - starts))
        )
        return cls(values, starts, ends, np.searchsorted(starts, bounds))


class BenchmarkIndex:
    """An automaton over a table of ``item_id`` and ``text``, with a pattern-to-item index."""

    def __init__(self, items: pa.Table, window: int):
        words = _Words.of(*flatten_column(items["text"]))
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.firsts)
        pattern_lengths = np.minimum(word_counts, window)
        pattern_counts = np.where(word_counts > 0, word_counts - pattern_lengths + 1, 0)
        self._vocabulary = encoded.dictionary
        self._automaton = WordAutomaton(
            encoded.indices.to_numpy(),
            concat_ranges(words.firsts[:-1], pattern_counts),
            np.repeat(pattern_lengths, pattern_counts),
            len(self._vocabulary),
        )
        self._ids = items["item_id"].drop_null().unique().sort()
        ranks = np.repeat(
            pc.index_in(items["item_id"], self._ids).fill_null(-1), pattern_counts
        )
        state_item_keys = (self._automaton.final_states * len(self._ids) + ranks)[
            ranks >= 0
        ]
        self._held, self._holders = np.divmod(
            np.unique(state_item_keys), len(self._ids)
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_words``, ``item_ids`` and ``spans`` for each text."""
        data, bounds = flatten_column(texts)
        words = _Words.of(data, bounds)
        symbols = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        # Insert a non-matching sentinel before each text so matches cannot cross text boundaries.
        positions, states = self._automaton.matches(
            np.insert(symbols, words.firsts, -1)
        )
        rows = (
            np.searchsorted(words.firsts + np.arange(len(words.firsts)), positions) - 1
        )
        ends = positions - rows
        spans = _merge_word_spans(
            data, bounds, words, rows, ends - self._automaton.depths[states], ends
        )
        columns = np.diff(words.firsts), self._items(rows, states, len(texts)), spans
        return pa.StructArray.from_arrays(columns, ["n_words", "item_ids", "spans"])

    def _items(self, rows: np.ndarray, states: np.ndarray, n_texts: int) -> pa.Array:
        """Return the sorted item ids matched by each text. Many items may share a pattern."""
        states, rows = np.divmod(
            np.unique(states.astype(np.int64) * n_texts + rows), n_texts
        )
        starts, ends = (
            np.searchsorted(self._held, states, side) for side in ("left", "right")
        )
        sizes, keys = ends - starts, np.empty(0, np.int64)
        for batch in split_by_size(sizes):
            item_ranks = self._holders[concat_ranges(starts[batch], sizes[batch])]
            keys = np.union1d(
                keys, np.repeat(rows[batch], sizes[batch]) * len(self._ids) + item_ranks
            )
        rows, ranks = np.divmod(keys, len(self._ids))
        return nested(
            self._ids.take(ranks), np.searchsorted(rows, np.arange(n_texts + 1))
        )


def _merge_word_spans(
    data: np.ndarray,
    bounds: np.ndarray,
    words: _Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent word ranges into spans with offsets relative to each text."""
    rows, starts, ends = np.sort(rows), np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (ends[:-1] < starts[1:]) | (rows[:-1] != rows[1:])
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )
    utf8_continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(utf8_continuation_offsets, byte_offsets)

    char_base = to_char_offsets(bounds[rows])
    word_base = words.firsts[rows]
    start, end = (
        to_char_offsets(pos) - char_base
        for pos in (words.starts[starts], words.ends[ends - 1])
    )
    fields = start, end, starts - word_base, ends - word_base
    spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    return nested(spans, np.searchsorted(rows, np.arange(len(bounds))))
