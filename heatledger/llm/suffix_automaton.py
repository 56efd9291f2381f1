"""A suffix automaton of a sample text, stored as a transition table for vectorised cross-parsing of other texts."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import zstandard

# This byte never occurs in valid UTF-8. It pads short segments and is a no-op for the parser.
PADDING = 0xFF


class CrossParser(NamedTuple):
    """Greedy parser that splits a text into the longest phrases found in the sample (Ziv and Merhav, 1993).

    ``symbols`` maps each byte to a column of the transition table. Each table entry is twice the offset of the next
    state's row, plus 1 if that byte starts a new phrase.
    """

    sample_bytes: int
    symbols: bytes
    compressed_table: bytes

    @classmethod
    def build(cls, sample: bytes) -> CrossParser:
        alphabet = sorted(set(sample))
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        width = len(alphabet) + 2
        symbols = np.full(256, unknown_symbol, np.uint8)
        symbols[alphabet] = np.arange(len(alphabet))
        symbols[PADDING] = padding_symbol

        transitions = build_suffix_automaton(sample.translate(symbols.tobytes()))
        # Row 0 is a state with no transitions, used at the start of a text and after a byte not in the sample.
        targets = np.zeros((len(transitions) + 1, width), np.int32)
        for state, state_transitions in enumerate(transitions, 1):
            for symbol, target in state_transitions.items():
                targets[state, symbol] = target + 1
        table = np.where(targets > 0, 2 * width * targets, 2 * width * targets[1] + 1)
        table[:, padding_symbol] = 2 * width * np.arange(len(table))
        return cls(
            len(sample),
            symbols.tobytes(),
            zstandard.compress(table.astype("<i4").tobytes()),
        )

    def bits_per_phrase(self) -> float:
        """Return the bit cost of a phrase's offset and length, which makes samples of different sizes comparable."""
        return math.log2(self.sample_bytes) + 8

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        table = np.frombuffer(zstandard.decompress(self.compressed_table), "<i4")
        symbols = np.frombuffer(
            segments.tobytes().translate(self.symbols), np.uint8
        ).reshape(segments.shape)
        states, phrase_counts = np.zeros((2, segments.shape[1]), np.int32)
        for symbol_row in symbols:
            states = table.take(states + symbol_row)
            phrase_counts += states & 1
            states >>= 1
        return phrase_counts


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 match exactly the text's substrings (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    last_state = 0
    for symbol in text:
        state = last_state
        last_state = add_state({}, 0, max_lengths[last_state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last_state] = next_state = transitions[state][symbol]
        if max_lengths[next_state] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[next_state]),
                suffix_links[next_state],
                max_lengths[state] + 1,
            )
            suffix_links[next_state] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state].get(symbol) == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
