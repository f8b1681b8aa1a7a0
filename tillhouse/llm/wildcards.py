"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern uses one bit for its start state and one per character. All patterns share one bit
vector of 64-bit words. See Navarro and Raffinot, "Flexible Pattern Matching in Strings" (2002).
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

STATE_WORDS_AT_ONCE = 2**20
ALL_BYTES = bytes(range(256))
# The bytes that follow the leading byte of a multi-byte UTF-8 character.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
WILDCARDS = {
    "?": (ALL_BYTES.translate(None, CONTINUATION_BYTES + b"/"), CONTINUATION_BYTES),
    "*": (b"", ALL_BYTES.translate(None, b"/")),
    "**": (b"", ALL_BYTES),
}


class GlobAutomaton:
    """A full-string glob matcher. Its transition tables use 64 bytes per pattern character.

    `?` matches any single character except `/`, `*` matches any sequence without a `/`, and `**`
    matches any sequence. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        transitions = defaultdict(list)
        self_loops = defaultdict(list)
        start_states = []
        accept_states = []
        state = -1
        for pattern in patterns:
            start_states.append(state := state + 1)
            for advance_bytes, loop_bytes in _iter_transitions(pattern):
                if advance_bytes:
                    transitions[advance_bytes].append(state := state + 1)
                if loop_bytes:
                    self_loops[loop_bytes].append(state)
            accept_states.append(state)
        self.words = max(state, 0) // 64 + 1
        self.enter, self.stay = self._table(transitions), self._table(self_loops)
        self.start, self.accept = self._mask(start_states), self._mask(accept_states)
        self.ends = np.array(accept_states, np.int64)

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none matches."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        lengths = np.diff(offsets)
        matches = np.empty(len(strings), np.int64)
        num_batches = len(strings) * self.words // STATE_WORDS_AT_ONCE + 1
        for indices in np.array_split(np.argsort(-lengths), num_batches):
            matches[indices] = self._first_accepted(
                self._run(data, offsets[indices], lengths[indices])
            )
        return matches

    def _run(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton over all strings, one byte at a time.

        Strings must be sorted by descending length so that the active rows always form a prefix.
        """
        states = np.tile(self.start, (len(lengths), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, count in enumerate(active_counts):
            active = states[:count]
            symbols = data[offsets[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:count] = (shifted & self.enter[symbols]) | (
                active & self.stay[symbols]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accept
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self.ends, lowest_set_bit), -1)

    def _mask(self, states: list[int]) -> np.ndarray:
        bits = np.zeros(64 * self.words, bool)
        bits[states] = True
        return np.packbits(bits, bitorder="little").view("<u8")

    def _table(self, states_by_bytes: dict[bytes, list[int]]) -> np.ndarray:
        table = np.zeros((len(ALL_BYTES), self.words), np.uint64)
        for symbols, states in states_by_bytes.items():
            table[list(symbols)] |= self._mask(states)
        return table


def _iter_transitions(pattern: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield the forward-transition bytes and self-loop bytes for each step of a pattern."""
    for token in re.findall(r"\*\*|\\.|.", pattern, re.DOTALL):
        if token in WILDCARDS:
            yield WILDCARDS[token]
        else:
            yield from ((bytes([symbol]), b"") for symbol in token[-1].encode())
