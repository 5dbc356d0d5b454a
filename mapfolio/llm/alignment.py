"""Aligning the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B).

*Alignments* are rows with the binary ``a_ids`` and ``b_ids`` of a text and the ``moves`` of
:mod:`mapfolio.llm.merge_path`, one byte for each link. That is compact enough to store for a whole
corpus. :func:`links`, :func:`groups` and :func:`group_text` spell a row out, and
:mod:`mapfolio.llm.token_pairs` sums alignments up into a mapping between the two vocabularies.
"""

import json
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from mapfolio.kernels.arrays import list_offsets, nested, offsets, segment_ids
from mapfolio.llm.batches import (
    binary_column,
    flatten_column,
    cache_per_worker,
    row_sizes,
    split_by_size,
)
from mapfolio.llm.corpus import doc_id, text_or_empty
from mapfolio.llm.merge_path import (
    STEPS_PER_SEGMENT,
    group_bounds,
    linked_token_indices,
    merge_token_ends,
)
from mapfolio.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from mapfolio.llm.tokenizing import TOKEN_DTYPE, Encoder

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "moves")
# An alignment is four times as long as its text, and Spark's usual batches of them crowd executors.
ALIGNMENT_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}
_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_a", "n_b", "n_groups", "n_links"), pa.int64())
    | dict.fromkeys(ALIGNMENT_COLUMNS, pa.binary())
)
# The bytes of text, and the links, that a task works on at a time.
_BYTES_AT_ONCE, _LINKS_AT_ONCE = 1 << 20, 1 << 18


def align_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    model_path: str,
    piece_steps: int = STEPS_PER_SEGMENT,
) -> DataFrame:
    """The alignment of every row, with ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    B puts a space before a text, so A is given one too. The names of special tokens are ordinary
    text. A text that is null or empty, or that either side does not spell back byte for byte, has
    no tokens. There is no shuffle, and a text needs about 60 times its size in memory.
    """
    if piece_steps < 1:
        raise ValueError(f"a piece needs at least one step, not {piece_steps}")
    definition = Path(tokenizer_path).read_text("utf-8")
    model = Path(model_path).read_bytes()
    tokenizers = cache_per_worker(_Tokenizers, definition, model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_by_size(row_sizes(batch["text"]), _BYTES_AT_ONCE):
                a, b = tokenizers().encode(batch["text"][rows])
                # Texts lie end to end, and both sides end where a text does, so one merge serves.
                moves, links, groups = merge_token_ends(
                    a.ends, b.ends, a.bounds + b.bounds, piece_steps
                )
                counts = map(np.diff, (a.bounds, b.bounds, groups, links))
                packed = map(
                    binary_column, (a.ids, b.ids, moves), (a.bounds, b.bounds, links)
                )
                yield pa.record_batch(
                    [batch["doc_id"][rows], *counts, *packed], _SCHEMA
                )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        align, from_arrow_schema(_SCHEMA)
    )


def links() -> Column:
    """The links of an alignment in order: the places, from 0, of tokens ``a`` and ``b``."""

    def list_links(rows: Alignments) -> pa.Array:
        (a, b), own = linked_token_indices(rows.moves), segment_ids(rows.link_bounds)
        places = [a - rows.a_bounds[own], b - rows.b_bounds[own]]
        return nested(pa.StructArray.from_arrays(places, ["a", "b"]), rows.link_bounds)

    return map_alignments(list_links, "array<struct<a: long, b: long>>")


def groups() -> Column:
    """The groups of an alignment in order: the ids ``a`` and ``b`` that spell the same bytes."""

    def list_groups(rows: Alignments) -> pa.Array:
        a, b = group_bounds(rows.moves)
        ids = (pa.array(own, pa.int64()) for own in (rows.a_ids, rows.b_ids))
        sides = pa.StructArray.from_arrays(list(map(nested, ids, (a, b))), ["a", "b"])
        return nested(sides, np.searchsorted(a, rows.a_bounds))

    return map_alignments(list_groups, "array<struct<a: array<long>, b: array<long>>>")


def format_alignment_groups() -> Column:
    """The groups of an alignment as ``a1,a2|b1;a3|b2,b3``, in decimal ids; empty without tokens."""

    def write_groups(rows: Alignments) -> pa.Array:
        a, b = group_bounds(rows.moves)
        is_a = np.repeat(np.tile([True, False], len(a) - 1), np.diff([a, b]).T.ravel())
        ids = np.empty(len(is_a), TOKEN_DTYPE)
        ids[is_a], ids[~is_a] = rows.a_ids, rows.b_ids
        coded = pa.array(ids).dictionary_encode()
        numerals = pc.binary_join_element_wise(
            coded.dictionary.cast(pa.string()), ",", ""
        )
        text, edges = flatten_column(numerals.take(coded.indices))
        text = text.copy()
        text[edges[a[1:] + b[:-1]] - 1], text[edges[a[1:] + b[1:]] - 1] = b"|;"
        closed = binary_column(text, edges[rows.a_bounds + rows.b_bounds])
        return pc.ascii_rtrim(closed.cast(pa.string()), ";")

    return map_alignments(write_groups, "string")


class Alignments(NamedTuple):
    """Some alignments end to end, with the bounds of each."""

    a_ids: np.ndarray
    a_bounds: np.ndarray
    b_ids: np.ndarray
    b_bounds: np.ndarray
    moves: np.ndarray
    link_bounds: np.ndarray

    @classmethod
    def in_slices(
        cls, a_ids: pa.Array, b_ids: pa.Array, moves: pa.Array
    ) -> Iterator["Alignments"]:
        for rows in split_by_size(row_sizes(moves), _LINKS_AT_ONCE):
            a, b = (flatten_column(ids[rows], TOKEN_DTYPE) for ids in (a_ids, b_ids))
            yield cls(*a, *b, *flatten_column(moves[rows]))


def map_alignments(work: Callable[[Alignments], pa.Array], returns: str) -> Column:
    """The value that ``work`` gives each alignment. Several such columns share a Python worker."""

    def in_slices(a_ids: pa.Array, b_ids: pa.Array, moves: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(work, Alignments.in_slices(a_ids, b_ids, moves)))
        )

    in_slices.__name__ = work.__name__
    return F.arrow_udf(in_slices, returns)(*ALIGNMENT_COLUMNS)


class _Tokens(NamedTuple):
    """The ids of some texts, each text's bounds among them, and the byte where each id ends."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    def only(self, texts: np.ndarray) -> "_Tokens":
        counts = np.diff(self.bounds)
        sizes = np.diff(self.ends, prepend=0)
        kept = np.repeat(texts, counts)
        return _Tokens(self.ids[kept], offsets(counts * texts), np.cumsum(sizes[kept]))


class _Tokenizers:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, definition: str, model: bytes):
        self._spellings = _byte_level_vocab_bytes(
            definition
        ), _sentencepiece_vocab_bytes(model)
        self._a = Encoder(definition)
        self._b = PieceModel(model)

    def encode(self, texts: pa.Array) -> list[_Tokens]:
        spaced = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        closed, bounds = self._a.encode(spaced, end_id=0)
        a = np.delete(closed, bounds[1:] - 1), bounds - np.arange(len(bounds))
        pieces = self._b.encode(texts)
        b = pieces.flatten().to_numpy().astype(TOKEN_DTYPE), list_offsets(pieces)

        sides, faithful = [], row_sizes(texts) > 0
        for (ids, bounds), spellings in zip((a, b), self._spellings):
            data, edges = flatten_column(spellings.take(ids))
            same = pc.equal(binary_column(data, edges[bounds]), spaced)
            faithful &= same.to_numpy(zero_copy_only=False)
            sides.append(_Tokens(ids, bounds, edges[1:]))
        return sides if faithful.all() else [side.only(faithful) for side in sides]


def _byte_level_vocab_bytes(definition: str) -> pa.Array:
    """A byte-level vocabulary writes visible bytes as themselves, and the others from U+0100 on."""
    stand_ins = count(0x100)
    vocabulary = json.loads(definition)["model"]["vocab"]
    visible = {byte for byte in range(0x21, 0x100) if chr(byte).isprintable()}
    byte_of = {
        byte if byte in visible else next(stand_ins): byte for byte in range(0x100)
    }
    spellings = [b""] * (max(vocabulary.values()) + 1)
    for entry, number in vocabulary.items():
        spellings[number] = entry.translate(byte_of).encode("latin-1")
    return pa.array(spellings, pa.large_binary())


def _sentencepiece_vocab_bytes(model: bytes) -> pa.Array:
    library = SentencePieceProcessor(model_proto=model)

    def spelled(number: int) -> bytes:
        piece = library.id_to_piece(number)
        if library.is_byte(number):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()

    return pa.array(map(spelled, range(library.vocab_size())), pa.large_binary())
