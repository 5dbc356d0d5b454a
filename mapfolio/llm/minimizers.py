"""Minimizers (Schleimer, Wilkerson and Aiken, 2003): fingerprints shared by equal text windows."""

from typing import NamedTuple

import numpy as np

from mapfolio.llm.batches import mixed, find_key_runs
from mapfolio.llm.bwt import full_window_mask

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows within a text that share a minimizer."""

    starts: np.ndarray
    windows: np.ndarray
    marks: np.ndarray


def choose_gram_length(length: int) -> int:
    """Return an n-gram length that makes chance matches rare but lets many windows share a gram."""
    return max(1, 3 * length // 5)


def find_minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> MinimizerRuns:
    """Group windows of ``length`` bytes into runs by their minimizer (minimum n-gram hash)."""
    window_mask = full_window_mask(bounds, length)
    gram_length = choose_gram_length(length)
    chunk_runs = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = data[start : start + _CHUNK_SIZE + length - 1].astype(np.uint64)
        for shift in _doubling_shifts(gram_length):
            hashes = (
                hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, shift, 1 << 64))
                + hashes[shift:]
            )
        hashes *= np.uint64(_HASH_MULTIPLIER)
        for shift in _doubling_shifts(length - gram_length + 1):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
        is_valid = window_mask[start : start + len(hashes)]
        run_starts, run_lengths = find_key_runs(hashes, is_valid)
        run_starts, run_lengths = (
            run_starts[is_valid[run_starts]],
            run_lengths[is_valid[run_starts]],
        )
        chunk_runs.append((start + run_starts, run_lengths, mixed(hashes[run_starts])))
    return MinimizerRuns(*map(np.concatenate, zip(*chunk_runs)))


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that build a rolling aggregate over ``width`` items by doubling."""
    return [
        min(1 << step, width - (1 << step)) for step in range((width - 1).bit_length())
    ]
