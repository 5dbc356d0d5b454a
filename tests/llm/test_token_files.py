import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from mapfolio.llm import pfor, plans, tokenizing
from mapfolio.llm.token_files import (
    TokenFileReader,
    read_tokens,
    write_token_file,
    write_tokens,
)
from mapfolio.llm.tokenizing import (
    TOKEN_DTYPE,
    Encoder,
    pack_ids,
    resolve_tokenizer_path,
)
from tests.llm.support import make_edge_case_rows, to_multiset, documents, id_order

CHARACTERS = "aZs 1.'\n\té×Σİ水🙂\x1c\x85\xa0\u0301\u2003\u3000"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*CHARACTERS, "  ", "'ll", " the"])
).map("".join)


@cache
def both_encoders(name: str) -> tuple[Tokenizer, Encoder]:
    definition = Path(resolve_tokenizer_path(name)).read_text()
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = True
    return reference, Encoder(definition)


def reference_token_ids(
    text: str | None, name: str = plans.FILE_TOKENIZER
) -> list[int]:
    return [*both_encoders(name)[0].encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [plans.FILE_TOKENIZER, plans.PACKING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = both_encoders(name)[1].encode(pa.array(texts, pa.string()), 2)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("limit", ["MEMO_BYTES", "MEMO_SLOTS"])
def test_full_cache_does_not_change_token_ids(monkeypatch, limit):
    monkeypatch.setattr(tokenizing, limit, 2)
    encoder = Encoder(Path(resolve_tokenizer_path(plans.FILE_TOKENIZER)).read_text())
    for text in ("one two three four", "four five one", "one two"):
        ids, _ = encoder.encode(pa.array([text]), 2)
        assert ids.tolist() == reference_token_ids(text)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    reference = Tokenizer.from_file(resolve_tokenizer_path(plans.PACKING_TOKENIZER))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(reference.to_str()).encode(pa.array(["one, two"]), 2)
    assert ids.tolist() == [*reference.encode("one, two").ids, 2]


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 255, 256, 33 * 256 + 7])
def test_pfor_blocks_round_trip_at_every_bit_width(count, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2 ** (np.arange(count) // pfor.BLOCK_SIZE % 33))
    values[rng.random(count) < 0.02] = 2**32 - 1
    data, offsets = pfor.encode(values.astype(TOKEN_DTYPE), percentile)
    assert pfor.decode(data, offsets[:-1])[:count].tolist() == values.tolist()


def test_pfor_stores_outlier_as_single_exception():
    values = np.arange(256, dtype=TOKEN_DTYPE) % 8 + 1000
    values[5] = 1000 + (300 << 3)
    data, _ = pfor.encode(values)
    assert data[:7].tobytes() == (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[7 + 3 * 32 :].tobytes() == bytes([5]) + (300).to_bytes(2, "little")


def test_reader_supports_range_reads_and_rejects_truncated_files():
    ids = np.random.default_rng(1).integers(0, 50_000, 2000).astype(TOKEN_DTYPE)
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([n]), chunk, [0, len(chunk)])
        for n, chunk in enumerate(np.split(ids, [9, 700]))
    ]
    assert write_token_file(sink, batches) == 2000
    content = sink.getvalue().to_pybytes()
    for start, end in [(0, 2000), (0, 0), (255, 257), (512, 768), (1999, 2000)]:
        assert (
            TokenFileReader(content).ids(start, end).tolist() == ids[start:end].tolist()
        )
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(content[:-1])


def test_edge_case_rows_round_trip_in_order(spark, target):
    rows = make_edge_case_rows()
    path = resolve_tokenizer_path(plans.FILE_TOKENIZER)
    write_tokens(documents(spark, rows), target, path, 2)
    stored = sorted(read_tokens(spark, target).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=id_order
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]
    expected = [(doc_id, pack_ids(reference_token_ids(text))) for doc_id, text in rows]
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in stored) == to_multiset(
        expected
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), target, path, 2)


def test_empty_table(spark, target):
    write_tokens(
        documents(spark, []), target, resolve_tokenizer_path(plans.FILE_TOKENIZER), 2
    )
    assert read_tokens(spark, target).collect() == []


def test_plan_matches_reference_tokenizer(spark, data_dir, stored_documents):
    expected, start = [], 0
    for doc_id, text in sorted(stored_documents):
        ids = reference_token_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert to_multiset(plans.token_files(spark, data_dir)) == to_multiset(expected)
