"""Tokenize text with a ``tokenizers`` file, caching the token ids of each word per worker."""

import json
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mapfolio.llm.batches import binary_column, flatten_column, mixed, cache_per_worker

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

MEMO_BYTES = 32 << 20
MEMO_SLOTS = 1 << 22

# Tokenizer settings that guarantee no token spans a boundary from _find_word_boundaries.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
_PRE_TOKENIZERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_SPLIT_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class WordCache:
    """Encodes texts word by word, using a fixed-size cache of token ids.

    The cache is direct-mapped: each word hashes to one slot, and lookups compare the word's bytes
    to detect collisions. The cache is cleared when it fills up.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._forget()

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. ``is_word_end`` flags each word's last byte."""
        starts = np.zeros(len(data) + 1, bool)
        starts[1 : len(is_word_end) + 1] = is_word_end
        starts[text_offsets] = True
        starts = np.flatnonzero(starts)
        words = pc.dictionary_encode(binary_column(data, starts))
        ids, id_offsets = flatten_column(
            self._look_up(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return ids, id_offsets[np.searchsorted(starts, text_offsets)]

    def _forget(self) -> None:
        self._words, self._ids = _StringPool(), _StringPool()
        self._places = np.zeros(MEMO_SLOTS, np.int32)

    def _look_up(self, words: pa.Array) -> pa.Array:
        slots = _hash_words(words) % len(self._places)
        pool_indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(pool_indices), words))
        cached_ids = self._ids.take(pool_indices)
        new_words = words.take(misses)
        new_ids = pa.array(self._encode_words(new_words.to_pylist()), pa.binary())
        if self._words.has_room(new_words) and self._ids.has_room(new_ids):
            self._places[slots[misses]] = self._words.extend(new_words)
            self._ids.extend(new_ids)
        else:
            self._forget()
        order = np.arange(len(words))
        order[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)


class _StringPool:
    """Stores byte strings in fixed-size buffers. Index 0 is an empty sentinel matching no word."""

    def __init__(self):
        self._data = np.empty(MEMO_BYTES, np.uint8)
        self._bounds = np.zeros(MEMO_SLOTS, np.int32)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers).take(indices)

    def has_room(self, strings: pa.Array) -> bool:
        free_bytes = len(self._data) - self._bounds[self._count]
        return strings.nbytes <= free_bytes and self._count + len(strings) < len(
            self._bounds
        )

    def extend(self, strings: pa.Array) -> np.ndarray:
        """Append ``strings`` and return their indices."""
        (data, offsets), end = flatten_column(strings), self._bounds[self._count]
        indices = self._count + np.arange(len(strings))
        self._data[end : end + len(data)], self._bounds[indices + 1] = (
            data,
            end + offsets[1:],
        )
        self._count += len(strings)
        return indices


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    data, offsets = flatten_column(words)
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = windows[offsets[:-1]]
    tail = windows[np.maximum(offsets[1:] - 8, offsets[:-1])]
    return mixed(
        mixed(head << excess_bits) + (tail << excess_bits) + lengths.astype(np.uint64)
    )


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled, and special tokens in the input are treated as plain text.
    Texts are split into words only when that is known to be safe for the tokenizer's settings.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_cache(json.loads(tokenizer_json))
        self._spelling = self._plain_spelling() if self._by_word else {}
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        data, offsets = flatten_column(texts)
        is_word_end = (
            _find_word_boundaries(data) if self._by_word else np.zeros(0, bool)
        )
        ids, offsets = self._memo.encode(data, offsets, is_word_end)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _plain_spelling(self) -> dict[int, str]:
        """Build a translation table that normalizes and pre-tokenizes ``_PLAIN_WORD`` matches."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(word: str) -> str:
            normalized = (
                normalizer.normalize_str(word) if normalizer is not None else word
            )
            return pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        return str.maketrans(
            {" ": preprocess(" a")[:-1]} | {ch: preprocess(ch) for ch in letters}
        )

    def _encode_words(self, words: list[bytes]) -> Iterable[bytes]:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        for word in words:
            text = word.decode(errors="replace")
            if char_map and _PLAIN_WORD.fullmatch(text):
                yield pack_ids(
                    [token.id for token in tokenize(text.translate(char_map))]
                )
            else:
                yield pack_ids(
                    self._tokenizer.encode(text, add_special_tokens=False).ids
                )


def make_encoder_loader(path: str) -> Callable[[], Encoder]:
    """Read a tokenizer file on the driver so tasks can load an :class:`Encoder` without it."""
    return cache_per_worker(Encoder, Path(path).read_text(encoding="utf-8"))


def _supports_word_cache(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    return (
        all(step in _NORMALIZERS for step in get_steps("normalizer", "normalizers"))
        and get_steps("pre_tokenizer", "pretokenizers") in _PRE_TOKENIZERS
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes guaranteed to end a token, without decoding the UTF-8.

    These are an ASCII letter followed by an ASCII non-letter, and any byte before a space that has
    non-whitespace on at least one side. Non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    starts_visible = is_visible | (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_space = data == 0x20
    mask = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        | is_visible[:-1] & is_space[1:]
    )
    mask[:-1] |= is_space[1:-1] & starts_visible[2:]
    return mask
