"""Small synthetic corpora and brute-force reference versions of the deduplication operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key row rest block route spans kept fingerprint label score ids length start offset rank "
    "count lane piece words chunks n_bytes a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of random syllables."""
    rng = random.Random(seed)
    syllables = "ba do fi gu ke lö mé nu pa ri so tu vñ za 水".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows with nulls, empty and very long texts, duplicate rows and ids, and extreme ids."""
    text = generate_text(1, 300)
    long_text = generate_text(2, long_text_words)
    return [
        (5, text),
        (5, text),
        (5, generate_text(3, 40)),
        (9, text.replace(" ", " \t\n")),
        (10, text.upper()),
        (11, text + " ba"),
        (None, text),
        (None, generate_text(4, 50)),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, "one"),
        (-(2**63), "two words"),
        (2**63 - 2, "Two\x0bwords"),
        (
            20,
            "nul \x00 and 🙂 and\N{NO-BREAK SPACE}more, isn't it?  <|endoftext|> 12 É",
        ),
        (30, long_text),
        (
            31,
            long_text[: len(long_text) // 2]
            + "edit"
            + long_text[len(long_text) // 2 :],
        ),
        (40, "ab " * 3000),
        (41, "ab " * 2000 + "c"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, adding all ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    columns["doc_id"] = pa.array([row[0] for row in rows], pa.int64())
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def id_order(doc_id: int | None) -> float:
    return inf if doc_id is None else doc_id


def preserves_other_columns(df: DataFrame) -> bool:
    other_values = to_multiset(df.drop("doc_id", "text"))
    return df.columns == [
        *CONFLICTING_COLUMNS,
        "doc_id",
        "text",
    ] and other_values.keys() <= {tuple(CONFLICTING_COLUMNS)}


def normalise(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int
) -> set[frozenset[int]]:
    """Group unsigned fingerprints into connected components by pairwise Hamming distance."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def remove_duplicate_spans(rows: Iterable[tuple], length: int) -> list[tuple]:
    """Return (doc_id, size, removed spans, remaining bytes) per row by indexing every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, text in sorted(texts, key=lambda row: id_order(row[0])):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], id_order(doc_id))
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < id_order(doc_id):
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        remaining = bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )
        result.append((doc_id, len(text), spans, remaining))
    return result


def assert_contiguous_packing(pieces: list, max_length: int) -> int:
    """Assert that sequence ids and offsets are contiguous from 0 and return the sequence count."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    num_sequences = 0
    for sequence_id, sequence_pieces in groupby(
        sorted_pieces, lambda piece: piece.sequence_id
    ):
        next_offset = 0
        for piece in sequence_pieces:
            assert piece.offset == next_offset
            next_offset += piece.length
        assert sequence_id == num_sequences and next_offset <= max_length
        num_sequences += 1
    return num_sequences
