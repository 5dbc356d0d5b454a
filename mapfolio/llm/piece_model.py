"""SentencePiece segmentation using a Viterbi search shared across words with a common prefix.

The best segmentation of a prefix does not depend on what follows it. Visiting words in sorted order
is a depth-first trie traversal, so each word reuses the forward scores of the prefix it shares with
the previous word, and only the remaining characters are scored.

In a unigram model, a path's score is the sum of its piece scores. In a BPE model, a transition is
valid only if encoding the two pieces' concatenation yields the same two pieces; exactly one path
has only valid transitions (Berglund and van der Merwe, 2023). Both produce the same ids as
SentencePiece.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from mapfolio.kernels.arrays import list_offsets
from mapfolio.llm.batches import binary_column, decoded, flatten_column
from mapfolio.llm.tokenizing import WordCache, pack_ids

WORD_BOUNDARY_MARKER = "▁"

_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "
_STEP_CACHE_SIZE = 1 << 17


class PieceModel:
    """Encodes and decodes text with a serialised unigram or BPE model.

    Pieces must not span words, and user-defined symbols are treated as ordinary pieces.
    """

    def __init__(self, proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        self._ids = {processor.id_to_piece(i): pack_ids([i]) for i in regular_ids}
        self._scores = {
            processor.id_to_piece(i): processor.get_score(i) for i in regular_ids
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError("models whose pieces span several words are not supported")
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        # Without byte fallback, a run of unknown characters maps to one id and must not be split.
        self._apart = np.full(
            (256, 256), processor.is_byte(processor.piece_to_id("<0x00>"))
        )
        self._apart[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._apart[pair] = False
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._merging = not _supports_nbest(processor)
        self._step = lru_cache(_STEP_CACHE_SIZE)(self._ending_pieces)
        self._history = lru_cache(_STEP_CACHE_SIZE)(self._merge_history)
        self._may_follow = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)
        self._memo = WordCache(self.encode_words)
        self._surfaces = pa.array(
            map(self._surface, range(processor.vocab_size())), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null texts produce an empty list."""
        normalized = pa.array(
            map(self._library.normalize, decoded(texts)), pa.large_string()
        )
        data, bounds = flatten_column(normalized)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_word_start = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        # Split off punctuation that no piece joins to a word, to reduce the distinct word count.
        split_mask = self._apart[data[:-1], data[1:]]
        split_mask[:-2] |= is_word_start[1:]
        ids, bounds = self._memo.encode(data, bounds, split_mask)
        return pa.ListArray.from_arrays(bounds, ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Null lists, null ids and control ids produce no text."""
        data, token_bounds = flatten_column(self._surfaces.take(ids.flatten()))
        texts = decoded(binary_column(data, token_bounds[list_offsets(ids)]))
        dummy_prefix = (
            " " if self._library.normalize("a").startswith(WORD_BOUNDARY_MARKER) else ""
        )
        return pa.array(
            (text.removeprefix(dummy_prefix) for text in texts), pa.string()
        )

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode normalized words as packed token ids in a single trie traversal."""
        encoded, prev_word = [b""] * len(words), ""
        # For each node on the current trie path: its longest suffix that is a prefix of a piece,
        # the last piece of its best segmentation, and that segmentation's score.
        states, pieces, forward_scores = [""], [""], [0.0]
        step = self._step
        select_piece = self._allowed_piece if self._merging else self._best_piece
        for word_idx in sorted(range(len(words)), key=words.__getitem__):
            word, prefix_length = words[word_idx].decode(), 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_length += 1
            del (
                states[prefix_length + 1 :],
                pieces[prefix_length + 1 :],
                forward_scores[prefix_length + 1 :],
            )
            for char in word[prefix_length:]:
                state, candidates = step(states[-1] + char)
                score, piece = select_piece(candidates, pieces, forward_scores)
                states.append(state)
                pieces.append(piece)
                forward_scores.append(score)
            encoded[word_idx], prev_word = (
                b"".join(list(self._trace_back(pieces))[::-1]),
                word,
            )
        return encoded

    def _ending_pieces(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that starts a piece, and all suffixes that are candidate pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        state = next(suffix for suffix in suffixes if suffix in self._prefixes)
        return state, [
            suffix for suffix in suffixes if suffix in self._ids or len(suffix) == 1
        ]

    def _best_piece(
        self, candidates: list[str], _: list[str], forward_scores: list[float]
    ):
        scores = [
            forward_scores[-len(p)] + self._scores.get(p, self._unknown_score)
            for p in candidates
        ]
        return max(scores), candidates[scores.index(max(scores))]

    def _allowed_piece(self, candidates: list[str], pieces: list[str], _: list[float]):
        for piece in candidates:
            if len(piece) == 1 or self._may_follow(pieces[-len(piece)], piece):
                return 0.0, piece

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the first and last symbols before each BPE merge in ``piece``, with its score."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return history
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges by priority and check that no merge crosses their boundary."""
        right_merges = self._history(right)
        if right_merges[-1][0] != right or not left:
            return right_merges[-1][0] == right
        left_merges = iter(self._history(left))
        right_merges = iter(right_merges)
        get_score = self._scores.get
        (_, tail, left_score), (head, _, right_score) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_score = get_score(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                head, _, right_score = next(right_merges)
            elif left_score == -inf:
                return True
            else:
                _, tail, left_score = next(left_merges)

    def _trace_back(self, pieces: list[str]) -> Iterator[bytes]:
        end = len(pieces) - 1
        while end:
            piece = pieces[end]
            end -= len(piece)
            yield self._ids.get(piece) or self._fallback(piece, pieces[end])

    def _fallback(self, char: str, prev_piece: str) -> bytes:
        """Encode ``char`` with byte fallback if available, else emit one id per run of unknowns."""
        ids = [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()]
        if self._library.is_byte(ids[0]):
            return pack_ids(ids)
        return (
            b""
            if prev_piece and prev_piece not in self._ids
            else pack_ids([self._library.unk_id()])
        )

    def _surface(self, token_id: int) -> bytes:
        processor = self._library
        if processor.is_byte(token_id):
            return bytes([int(processor.id_to_piece(token_id)[1:-1], 16)])
        if processor.is_unknown(token_id):
            return _UNKNOWN_TEXT.encode()
        piece = (
            "" if processor.is_control(token_id) else processor.id_to_piece(token_id)
        )
        return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best segmentation, which only unigram models do."""
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True
