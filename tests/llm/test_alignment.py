import base64
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mapfolio.llm import merge_path, plans
from mapfolio.llm.alignment import align_tokens, format_alignment_groups, groups, links
from mapfolio.llm.token_pairs import compute_link_support, count_token_pairs
from mapfolio.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import make_edge_case_rows, to_multiset, documents

TOKENIZER_PATHS = [resolve_tokenizer_path(name) for name in plans.ALIGNED_TOKENIZERS]
EDGE_CASE_TEXTS = [
    "a▁b",
    "<s> <unk></s><0x41>",
    " lead",
    "trail  ",
    " " * 40,
    "\r\n\t",
    "ﬁ 𝔘 ½ é é",
]


class Alignment(NamedTuple):
    a: list[int]
    b: list[int]
    links: list[tuple]
    groups: list[tuple]

    def pairs(self) -> list[tuple]:
        return [(self.a[i], self.b[j]) for i, j in self.links]

    def text(self) -> str:
        sides = ((",".join(map(str, ids)) for ids in group) for group in self.groups)
        return ";".join(map("|".join, sides))


@cache
def libraries() -> tuple:
    tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer.encode_special_tokens = True
    rank_lines = (
        Path(TOKENIZER_PATHS[0]).with_suffix(".tiktoken").read_bytes().splitlines()
    )
    vocab = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, rank_lines)
    }
    return tokenizer, vocab, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


@cache
def byte_by_byte(text: str | None) -> Alignment:
    """Build a reference alignment by mapping each byte to its token in both tokenizers."""
    tokenizer, vocab, model = libraries()
    a = tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b = model.encode(text or "")
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if model.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b, model.id_to_piece(b))
    ]
    decoded = [vocab[n] for n in a], pieces
    if not text or any(b"".join(side) != f" {text}".encode() for side in decoded):
        return Alignment([], [], [], [])
    byte_to_token = (
        [n for n, token in enumerate(side) for _ in token] for side in decoded
    )
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in decoded
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    id_groups = [
        (a[a_index[lo] : a_index[hi]], b[b_index[lo] : b_index[hi]]) for lo, hi in spans
    ]
    return Alignment(a, b, sorted(set(zip(*byte_to_token))), id_groups)


def counted(rows: list[tuple]) -> dict[tuple, tuple]:
    """Map each id pair to its document frequency and whether that is the highest for its A id."""
    counts = Counter(
        pair for _, text in rows for pair in set(byte_by_byte(text).pairs())
    )
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def support(text: str | None, counts: dict[tuple, tuple]) -> tuple[int, int]:
    pair_stats = [counts.get(pair, (0, False)) for pair in byte_by_byte(text).pairs()]
    return sum(is_best for _, is_best in pair_stats), sum(
        count for count, _ in pair_stats
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return make_edge_case_rows(20_000) + list(enumerate(EDGE_CASE_TEXTS, 100))


@pytest.fixture(scope="module")
def aligned(spark, rows):
    return align_tokens(
        documents(spark, rows), *TOKENIZER_PATHS, piece_steps=7
    ).checkpoint()


@settings(deadline=None)
@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)), st.integers(1, 20))
def test_merge_path_matches_brute_force_for_any_piece_size(
    a_bounds, b_bounds, piece_steps
):
    a_ends, b_ends = (
        np.array(sorted(bounds | {60})) for bounds in (a_bounds, b_bounds)
    )
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    steps = np.arange(len(merged) + 1)
    expected_crossings = [
        sum(side == "a" for _, side in merged[:count]) for count in steps
    ]
    assert (
        merge_path.find_diagonal_crossings(a_ends, b_ends, steps).tolist()
        == expected_crossings
    )

    moves, link_counts, group_counts = merge_path.merge_token_ends(
        a_ends, b_ends, steps, piece_steps
    )
    expected_links = [
        (i, j)
        for i, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if a_start < b_end and b_start < a_end
    ]
    assert list(zip(*merge_path.linked_token_indices(moves))) == expected_links
    shared_ends = sorted(a_bounds & b_bounds | {60})
    a, b = merge_path.group_bounds(moves)
    assert a_ends[a[1:] - 1].tolist() == b_ends[b[1:] - 1].tolist() == shared_ends
    assert group_counts[a + b].tolist() == list(range(len(shared_ends) + 1))
    assert link_counts[-1] == len(expected_links)


def test_links_and_groups_match_reference_on_edge_cases(aligned, rows):
    columns = "doc_id", "n_a", "n_b", "n_links", "n_groups"
    result = aligned.select(
        *columns, links(), groups(), format_alignment_groups()
    ).collect()
    actual = [
        (*row[:5], *(list(map(tuple, items)) for items in row[5:7]), row[7])
        for row in result
    ]
    expected = [(doc_id, byte_by_byte(text)) for doc_id, text in rows]
    expected = [
        (doc_id, *map(len, ref), ref.links, ref.groups, ref.text())
        for doc_id, ref in expected
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert {row.doc_id for row in result if not row.n_a} == {None, 1, 2, 100}


def test_token_pairs_are_counted_once_per_document(aligned, rows):
    assert to_multiset(count_token_pairs(aligned)) == to_multiset(
        (*pair, *stats) for pair, stats in counted(rows).items()
    )


@pytest.mark.parametrize("room", [10**6, 200, 0], ids=["broadcast", "mixed", "joined"])
def test_link_support_is_independent_of_broadcast_limit(aligned, rows, room):
    support_df = compute_link_support(
        aligned, count_token_pairs(aligned), "doc_id", broadcast_pairs=room
    )
    counts = counted(rows)
    assert to_multiset(support_df) == to_multiset(
        (doc_id, *support(text, counts)) for doc_id, text in rows
    )


def test_link_support_accepts_counts_from_another_corpus(spark, aligned, rows):
    other_rows = [(1, "one two words, unheard of"), (2, None)]
    other_df = align_tokens(documents(spark, other_rows), *TOKENIZER_PATHS)
    support_df = compute_link_support(other_df, count_token_pairs(aligned), "doc_id")
    counts = counted(rows)
    assert to_multiset(support_df) == to_multiset(
        (doc_id, *support(text, counts)) for doc_id, text in other_rows
    )


def test_handles_empty_table_and_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    for docs_df, expected in (
        (documents(spark, []), []),
        (invalid_df, [(0, "", 0, 0)]),
    ):
        aligned_df = align_tokens(docs_df, *TOKENIZER_PATHS)
        assert (
            compute_link_support(
                aligned_df,
                count_token_pairs(aligned_df),
                "n_a",
                format_alignment_groups(),
            ).collect()
            == expected
        )


def test_plan_matches_reference_alignment(spark, data_dir, stored_documents):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        alignment = byte_by_byte(text)
        digest = sha256(alignment.text().encode()).hexdigest() if alignment.a else ""
        sizes = map(len, (alignment.a, alignment.b, alignment.groups, alignment.links))
        return doc_id, *sizes, *support(text, counts), digest

    counts = counted(stored_documents)
    result_df = plans.tokenizer_alignment(spark, data_dir)
    assert result_df.dtypes == [
        *(
            (name, "bigint")
            for name in "doc_id n_a n_b n_groups n_links n_best count_sum".split()
        ),
        ("groups_sha256", "string"),
    ]
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in stored_documents
    )
