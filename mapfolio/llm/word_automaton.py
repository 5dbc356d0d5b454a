"""An Aho-Corasick automaton (1975) over word ids, stored in flat arrays.

Each state takes 17 bytes and represents a whole word, so a million ten-word patterns fit in a
worker's memory. A character trie with one object per node would need gigabytes.
"""

import numpy as np

STATE_BYTES = 17
# Text is split into lanes of this many symbols, which are scanned in lockstep.
_LANE_LENGTH = 256
_ROOT = 0


class WordAutomaton:
    """Matches the patterns ``symbols[start : start + size]``, with symbols below ``vocab_size``.

    States are numbered breadth-first. ``final_states`` holds each pattern's accepting state, and
    ``depths`` holds each state's depth in the trie.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        vocab_size: int,
    ):
        self._alphabet = vocab_size
        self._longest = int(sizes.max(initial=1))
        states = np.full(len(starts), _ROOT)
        levels = [np.array([-1])]
        num_states = 1
        for depth in range(self._longest):
            active = np.flatnonzero(sizes > depth)
            arc_keys = states[active] * vocab_size + symbols[starts[active] + depth]
            arcs, arc_indices = np.unique(arc_keys, return_inverse=True)
            states[active], num_states = num_states + arc_indices, num_states + len(
                arcs
            )
            levels.append(arcs)
        # Each state's incoming arc, encoded as parent * vocab_size + symbol, in ascending order.
        self._arcs = np.concatenate(levels)
        self.final_states = states
        depths = np.arange(len(levels), dtype=np.min_scalar_type(len(levels)))
        self.depths = np.repeat(depths, list(map(len, levels)))
        self._link_suffixes()

    def _link_suffixes(self) -> None:
        """Build failure links (longest proper suffix) and output links (longest pattern suffix)."""
        self._failures = np.full(len(self._arcs), _ROOT, np.int32)
        self._outputs = np.full(len(self._arcs), _ROOT, np.int32)
        self._outputs[self.final_states] = self.final_states
        for depth in range(2, self._longest + 1):
            level = slice(*np.searchsorted(self.depths, [depth, depth + 1]))
            parents, symbols = np.divmod(self._arcs[level], self._alphabet)
            self._failures[level] = self._step(self._failures[parents], symbols)
            direct = self._outputs[level]
            inherited = self._outputs[self._failures[level]]
            self._outputs[level] = np.where(direct != _ROOT, direct, inherited)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links as needed."""
        next_states = np.full(len(states), _ROOT, np.int32)
        lanes = np.flatnonzero(symbols >= 0)
        states = states[lanes]
        while len(lanes):
            arc_keys = states.astype(np.int64) * self._alphabet + symbols[lanes]
            candidates = np.searchsorted(self._arcs, arc_keys, "right") - 1
            has_arc = self._arcs[candidates] == arc_keys
            next_states[lanes[has_arc]] = candidates[has_arc]
            should_retry = ~has_arc & (states != _ROOT)
            lanes = lanes[should_retry]
            states = self._failures[states[should_retry]]
        return next_states

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's last position and accepting state. Negative symbols never match.

        A state depends on at most as many symbols as the longest pattern, so lanes overlap enough
        for each to be in the correct state when it reaches its own segment of the text.
        """
        overlap = self._longest - 1
        padded = np.pad(
            text, (overlap, _LANE_LENGTH - len(text) % _LANE_LENGTH), constant_values=-1
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_LENGTH
        )[::_LANE_LENGTH]
        state_history = np.full(
            (overlap + _LANE_LENGTH + 1, len(lanes)), _ROOT, np.int32
        )
        for step, symbols in enumerate(np.ascontiguousarray(lanes.T)):
            state_history[step + 1] = self._step(state_history[step], symbols)

        states = self._outputs[state_history[overlap + 1 :].T.ravel()]
        positions = np.flatnonzero(states != _ROOT)
        hits = [(positions, states[positions])]
        while len(hits[-1][0]):
            positions, states = hits[-1]
            suffix_states = self._outputs[self._failures[states]]
            hits.append(
                (
                    positions[suffix_states != _ROOT],
                    suffix_states[suffix_states != _ROOT],
                )
            )
        return tuple(map(np.concatenate, zip(*hits)))
