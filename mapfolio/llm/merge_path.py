"""Align two tokenisations of the same bytes using Merge Path (Odeh et al., 2012).

Merging the end offsets of the A and B tokens traces a path through a grid: a step right consumes an
A token and a step down consumes a B token. The path crosses diagonal d after exactly d steps, and
binary search finds the crossing without traversing the path. Evenly spaced diagonals therefore
partition the merge into independent *segments* of equal work, regardless of skew in text length.
All segments are processed in lockstep, with one vectorised operation per step.

An alignment is encoded as one *move* per *link*, a pair of tokens with overlapping bytes. The move
records which of the two tokens end there. A *group* ends where both do.
"""

import numpy as np

from mapfolio.kernels.arrays import offsets

A_ENDS, B_ENDS = 1, 2
BOTH_END = A_ENDS | B_ENDS
STEPS_PER_SEGMENT = 128

_NO_LINK = 0


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Return the number of A tokens consumed at each diagonal. Ties consume A first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        consumed = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[consumed]], high[active[~consumed]] = (
            mid[consumed] + 1,
            mid[~consumed],
        )
    return low


def merge_segments(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_size: int
) -> np.ndarray:
    """Return one row of moves per segment, with 0 for steps that produce no link."""
    total_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, total_steps, segment_size)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a
    # Pad the last segment with sentinel tokens past the end of the data, whose ends never tie.
    sentinels = a_ends[-1] + 1 + np.arange(segment_size + 1)
    a_bounds = np.concatenate([[0], a_ends, sentinels[:-1]])
    b_ends = np.append(b_ends, sentinels[-1])
    moves = np.empty((segment_size, len(diagonals)), np.uint8)
    for step in range(segment_size):
        a_start = a_bounds[a]
        a_end = a_bounds[a + 1]
        b_end = b_ends[b]
        a_first = a_end <= b_end
        # After a tie, the B token must still be consumed but does not overlap the current A token.
        moves[step] = (a_start < b_end) * (a_first * A_ENDS | (b_end <= a_end) * B_ENDS)
        a += a_first
        b += ~a_first
    moves[total_steps - diagonals[-1] :, -1] = _NO_LINK
    return moves.T


def merge_token_ends(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    step_offsets: np.ndarray,
    segment_size: int = STEPS_PER_SEGMENT,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all moves, and the link and group counts before each of ``step_offsets``.

    Both arrays of end offsets must be strictly increasing and finish at the same byte. Each segment
    counts only its own links and group ends. Prefix sums combine these counts across segments, so a
    group can span a segment boundary.
    """
    if not len(a_ends):
        return (
            np.empty(0, np.uint8),
            np.zeros_like(step_offsets),
            np.zeros_like(step_offsets),
        )
    segments = merge_segments(a_ends, b_ends, segment_size)
    segment_ids = np.minimum(step_offsets // segment_size, len(segments) - 1)
    in_prefix = (
        np.arange(segment_size) < (step_offsets - segment_ids * segment_size)[:, None]
    )

    def count_before_offsets(mask: np.ndarray) -> np.ndarray:
        return offsets(mask.sum(axis=1))[segment_ids] + (
            mask[segment_ids] & in_prefix
        ).sum(axis=1)

    is_link = segments != _NO_LINK
    return (
        segments[is_link],
        count_before_offsets(is_link),
        count_before_offsets(segments == BOTH_END),
    )


def linked_token_indices(moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices for each link."""
    end_masks = (moves & side != 0 for side in (A_ENDS, B_ENDS))
    return tuple(np.cumsum(mask, dtype=np.int32) - mask for mask in end_masks)


def group_bounds(moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's start index in the A and B tokens, followed by the last group's end."""
    end_moves = (moves[moves & side != 0] for side in (A_ENDS, B_ENDS))
    return tuple(
        np.append(0, np.flatnonzero(side_moves == BOTH_END) + 1)
        for side_moves in end_moves
    )
