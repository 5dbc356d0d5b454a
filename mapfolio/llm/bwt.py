"""Find repeated fixed-length substrings in a batch of texts using the Burrows-Wheeler transform."""

import numpy as np

from mapfolio.kernels.arrays import concat_ranges
from mapfolio.llm.batches import find_key_runs

NO_DOCUMENT_ID = np.iinfo(np.int64).max


def full_window_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Mark positions in concatenated texts where a ``length``-byte window fits within its text."""
    tail_lengths = np.minimum(np.diff(bounds), length - 1)
    mask = np.ones(bounds[-1], bool)
    mask[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    return mask


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a cyclic text, radix-sorted by their first ``depth`` bytes."""
    wrapped = np.resize(data, len(data) + depth)
    return np.lexsort(
        [wrapped[offset : offset + len(data)] for offset in reversed(range(depth))]
    )


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute longest common prefix (LCP) lengths of adjacent sorted suffixes, up to ``max_lcp``.

    Each entry compares a suffix with its predecessor. Uses the breadth-first search of Beller, Gog,
    Ohlebusch and Schnattinger (2013). Suffixes with a common prefix form an interval. Step
    ``depth`` prepends every possible byte to the previous step's prefixes. If a resulting interval
    ends at a boundary that no shorter prefix has reached, the LCP there is exactly ``depth``. Only
    those intervals are expanded further.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[0] = 0
    starts, sizes = np.array([0]), np.array([size])
    for depth in range(max_lcp):
        rows = concat_ranges(starts, sizes)
        prev_bytes = bwt[rows]
        order = np.argsort(prev_bytes, kind="stable")
        interval_ids = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
        run_starts, sizes = find_key_runs(interval_ids[order], prev_bytes[order])
        starts = lf_mapping[rows[order[run_starts]]]
        unvisited = np.flatnonzero(lcp[starts + sizes] == max_lcp)
        if not len(unvisited):
            break
        starts = starts[unvisited]
        sizes = sizes[unvisited]
        lcp[starts + sizes] = depth
    return lcp[:-1]


def find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Mark positions whose ``length``-byte window also occurs in a document with a smaller id."""
    order = suffix_array(data, length)
    run_starts = np.flatnonzero(compute_lcp_array(data[order - 1], length) < length)
    is_full_window = full_window_mask(bounds, length)
    window_doc_ids = np.where(
        is_full_window, np.repeat(doc_ids, np.diff(bounds)), NO_DOCUMENT_ID
    )[order]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(window_doc_ids, run_starts),
        np.diff(run_starts, append=len(data)),
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[order] = min_doc_ids < window_doc_ids
    return is_repeated & is_full_window
