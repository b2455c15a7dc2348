"""A BPE tokenizer compiled into a deterministic transducer that counts tokens.

A state is the suffix of the input so far whose tokenization could still change. Each character
transitions to the next state and emits the number of newly finalised tokens. The full state space of a
large vocabulary would not fit in memory, so transitions are compiled lazily on first use and cached;
later uses take a single lookup in a flat table.
"""

import numpy as np

from fleetpulse.llm.lazy_table import LazyHashTable
from fleetpulse.llm.vocabulary import SYMBOL_BITS, Vocabulary

START_STATE = 0

# End-of-text sentinel that resets to the start state. A lone surrogate never appears in decoded text.
END_SYMBOL = "\ud800"

COUNT_BITS = 24


class CountingTransducer:
    def __init__(self, model_file: bytes):
        self.vocabulary = Vocabulary(model_file)
        if not (self.vocabulary.is_bpe and self.vocabulary.byte_ids):
            raise ValueError("only BPE models with byte fallback can be compiled")
        self._unfinished = {
            piece[:length]
            for piece in self.vocabulary.ids
            for length in range(len(piece))
        }
        self._clear()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted token count for each (state, code point) pair."""
        transitions = self._transitions[states << SYMBOL_BITS | symbols]
        return transitions >> COUNT_BITS, transitions & (2**COUNT_BITS - 1)

    def shrink(self, max_transitions: int, state: int) -> int:
        """Clear the cache if it exceeds `max_transitions` and return the possibly reassigned id of `state`."""
        if self._transitions.size <= max_transitions:
            return state
        saved_state = self._states[state]
        self._clear()
        return self._number(*saved_state)

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self._states: list[tuple[str, bytes]] = []
        self._transitions = LazyHashTable(self._compile)
        self._number("", b"\0")

    def _number(self, pending: str, token_lengths: bytes) -> int:
        """Get or assign the state id for `pending`; `token_lengths[n]` is the length of the last token of `pending[:n]`."""
        state_id = self._numbers.setdefault(pending, len(self._states))
        if state_id == len(self._states):
            self._states.append((pending, token_lengths))
        return state_id

    def _compile(self, key: int) -> int:
        (text, token_lengths), char = self._states[key >> SYMBOL_BITS], chr(
            key & (2**SYMBOL_BITS - 1)
        )
        if char == END_SYMBOL:
            boundary = len(text)
        else:
            text += char
            token_lengths += bytes([self._last_token_length(text, token_lengths)])
            boundary = self._final_boundary(text, token_lengths)

        num_tokens, end = 0, boundary
        while end:
            piece = text[end - token_lengths[end] : end]
            num_tokens += 1 if piece in self.vocabulary.ids else len(piece.encode())
            end -= token_lengths[end]
        return (
            self._number(text[boundary:], b"\0" + token_lengths[boundary + 1 :])
            << COUNT_BITS
            | num_tokens
        )

    def _last_token_length(self, text: str, token_lengths: bytes) -> int:
        """Return the length of the last token: the only suffix piece that can follow the token preceding it."""
        for start in range(len(text) - 1):
            piece = text[start:]
            if piece in self.vocabulary.ids and self.vocabulary.may_follow(
                text[start - token_lengths[start] : start], piece
            ):
                return len(piece)
        return 1

    def _final_boundary(self, text: str, token_lengths: bytes) -> int:
        """Return the last token boundary that further input cannot change.

        The next token must start where the remaining text is a proper prefix of a vocabulary piece. The
        tokens before each candidate start are known, so backtrack through them until all candidates converge.
        """
        starts = {
            start for start in range(len(text) + 1) if text[start:] in self._unfinished
        }
        while len(starts) > 1:
            starts.remove(max_start := max(starts))
            starts.add(max_start - token_lengths[max_start])
        return starts.pop()
