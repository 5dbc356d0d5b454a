import random
import struct
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from mapfolio.llm import plans
from mapfolio.llm.piece_model import PieceModel
from mapfolio.llm.sentence_pieces import SentencePieceTokenizer
from mapfolio.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import make_edge_case_rows, documents


@cache
def bpe_models() -> tuple[SentencePieceProcessor, PieceModel]:
    proto = Path(resolve_tokenizer_path(plans.PIECE_MODEL)).read_bytes()
    return SentencePieceProcessor(model_proto=proto), PieceModel(proto)


@cache
def unigram_models() -> tuple[SentencePieceProcessor, PieceModel]:
    """Build both tokenizers from a synthetic unigram model protobuf with random scores."""

    def encode_field(number: int, content: bytes) -> bytes:
        return bytes([number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(3)
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    # Exclude repeated letters so that no two segmentations share the same pieces and tie on score.
    words = [word for word in words if len(set(word)) == len(word)]
    texts = ["▁", *words, *(f"▁{word}" for word in words[::2])]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, -rng.uniform(1, 9), 1) for text in texts),
    ]
    proto = (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    return SentencePieceProcessor(model_proto=proto), PieceModel(proto)


def assert_matches_reference_tokenizer(models: tuple, texts: list[str]) -> None:
    reference, model = models
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("theinor .=-\n▁é🙂") | st.text(" a"), min_size=1))
def test_bpe_model_matches_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(bpe_models(), texts)


def test_long_runs_of_one_character():
    runs = [char * size + "x" for char in " -=.a" for size in range(1, 70)]
    assert_matches_reference_tokenizer(bpe_models(), [*runs, "ab" * 20_000])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc abcxy", max_size=12), min_size=1))
@example(["xx ayxb"])
def test_unigram_model_matches_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(unigram_models(), texts)


def test_edge_case_rows_round_trip(spark):
    tokenizer = SentencePieceTokenizer(resolve_tokenizer_path(plans.PIECE_MODEL))
    docs = documents(spark, make_edge_case_rows())
    ids = tokenizer.encode(docs.text)
    for text, encoded, decoded in docs.select(
        "text", ids, tokenizer.decode(ids)
    ).collect():
        assert encoded == bpe_models()[0].encode(text or "") and decoded == (text or "")
    assert docs.limit(0).select(ids).collect() == []


def test_decode_skips_null_and_control_ids():
    hello_ids = bpe_models()[0].encode("Hello")
    id_lists = pa.array([None, [], [1, *hello_ids, None, 2]], pa.list_(pa.int32()))
    assert bpe_models()[1].decode(id_lists).to_pylist() == ["", "", "Hello"]


def test_plan_matches_reference_tokenizer(spark, data_dir, stored_documents):
    result = plans.sentence_piece_round_trip(spark, data_dir).collect()
    expected = {
        doc_id: bpe_models()[0].encode(text or "") for doc_id, text in stored_documents
    }
    assert {row.doc_id: row.ids for row in result} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in result)
