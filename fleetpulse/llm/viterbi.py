"""Segment words into SentencePiece pieces.

An Aho-Corasick automaton built from the pieces scans each word once. At every position, its output links
list all pieces that end there, and each is a candidate for that position's best score (Viterbi).

A unigram model ranks paths by total score. BPE scores are merge priorities, so maximising their sum
would give a different tokenisation from the one the model was trained on. For BPE, a piece is therefore
a candidate only if it may follow the previous piece, which leaves exactly the BPE path.
"""

from itertools import pairwise
from math import inf

import numpy as np

from fleetpulse.llm.lazy_table import LazyHashTable
from fleetpulse.llm.vocabulary import SYMBOL_BITS, Vocabulary

# The automaton's root state. As a piece, it represents an out-of-vocabulary character.
ROOT = UNKNOWN = 0

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

# Words up to this length are processed as a vectorised batch. Longer ones are too rare to benefit.
MAX_VECTORISED_LENGTH = 256

# The lookup caches are reset once they exceed this size, to bound memory usage.
MAX_CACHE_SIZE = 1 << 21


class PieceAutomaton:
    """An Aho-Corasick automaton. Every chain of output links terminates at the root."""

    def __init__(self, pieces: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self.children[state].setdefault(char, len(self.children))
                if state == len(self.children):
                    self.children.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self.failure = [0] * len(self.children)
        self.output = [0] * len(self.children)
        bfs_queue = list(self.children[0].values())
        for state in bfs_queue:
            for char, child in self.children[state].items():
                suffix = self.failure[child] = self.step(self.failure[state], char)
                self.output[child] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                bfs_queue.append(child)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(char, 0)


class Segmenter:
    """Viterbi segmenter. Pieces are identified by their automaton state."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = PieceAutomaton(list(vocabulary.ids))
        pieces = self.automaton.piece
        unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.ids = np.array(
            [vocabulary.ids.get(piece, vocabulary.unknown_id) for piece in pieces],
            np.int32,
        )
        self._scores = np.array(
            [vocabulary.scores.get(piece, unknown_score) for piece in pieces]
        )
        self._lengths = np.array([len(piece) or 1 for piece in pieces])
        self._output = np.array(self.automaton.output)
        self._longest_match = np.where(
            list(map(bool, pieces)), np.arange(len(pieces)), self._output
        )
        pairs = {
            ord(a) << SYMBOL_BITS | ord(b)
            for piece in vocabulary.ids
            for a, b in pairwise(piece)
        }
        self._joined_pairs = np.array(sorted(pairs), np.int64)
        self._forget()

    def _forget(self) -> None:
        step = self.automaton.step
        pieces = self.automaton.piece
        may_follow = self.vocabulary.may_follow
        self._steps = LazyHashTable(
            lambda key: step(key >> SYMBOL_BITS, chr(key % 2**SYMBOL_BITS))
        )
        self._neighbours = LazyHashTable(
            lambda key: may_follow(pieces[key >> 32], pieces[key % 2**32])
        )

    def best_paths(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best piece ending at each character, and a mask of those on the best path.

        `symbols` holds the concatenated code points of non-empty words with the given `lengths`.
        """
        if self._steps.size + self._neighbours.size > MAX_CACHE_SIZE:
            self._forget()
        stops = self._part_ends(symbols, lengths)
        starts = stops - np.diff(stops, prepend=0)
        is_long = stops - starts > MAX_VECTORISED_LENGTH
        best_pieces = self._relax_together(symbols, starts[~is_long], stops[~is_long])
        for start, stop in zip(starts[is_long], stops[is_long]):
            best_pieces[start:stop] = self._relax_alone(symbols[start:stop].tolist())

        on_path = np.zeros(len(symbols), bool)
        ends = stops - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[best_pieces[ends]]
            ends, starts = ends[ends >= starts], starts[ends >= starts]
        return best_pieces, on_path

    def _part_ends(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return word end offsets, plus split points in long words where no piece contains the character pair.

        Every path passes through these points, so the parts can be segmented independently. They are common
        in text without spaces.
        """
        stops = lengths.cumsum()
        candidates = np.flatnonzero(
            (lengths > MAX_VECTORISED_LENGTH).repeat(lengths)[:-1]
        )
        pairs = (
            symbols[candidates].astype(np.int64) << SYMBOL_BITS
            | symbols[candidates + 1]
        )
        can_split = self._joined_pairs.searchsorted(
            pairs, "left"
        ) == self._joined_pairs.searchsorted(pairs, "right")
        is_end = np.zeros(len(symbols) + 1, bool)
        is_end[stops] = is_end[candidates[can_split] + 1] = True
        return np.flatnonzero(is_end)

    def _relax_together(
        self, symbols: np.ndarray, positions: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        best_scores = np.full(len(symbols), -inf)
        best_pieces = np.full(len(symbols), UNKNOWN)
        states, depth = np.full(len(positions), ROOT), 1
        while len(positions):
            states = self._steps[states << SYMBOL_BITS | symbols[positions]]
            ends = positions
            pieces = self._longest_match[states]
            while len(ends):
                lengths = self._lengths[pieces]
                has_previous = lengths < depth
                scores = (
                    np.where(has_previous, best_scores[ends - lengths], 0)
                    + self._scores[pieces]
                )
                improved = scores > best_scores[ends]
                if self.vocabulary.is_bpe:
                    previous_pieces = np.where(
                        has_previous, best_pieces[ends - lengths], ROOT
                    )
                    improved &= (
                        self._neighbours[previous_pieces << 32 | pieces] == 1
                    ) | (pieces == UNKNOWN)
                best_scores[ends[improved]], best_pieces[ends[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                # Output links end at a single character, known or unknown. With BPE, only one piece can be valid.
                active = (lengths > 1) & ~(improved & self.vocabulary.is_bpe)
                ends = ends[active]
                pieces = self._output[pieces[active]]
            unfinished = positions + 1 < stops
            positions = positions[unfinished] + 1
            stops = stops[unfinished]
            states = states[unfinished]
            depth += 1
        return best_pieces

    def _relax_alone(self, symbols: list[int]) -> list[int]:
        """Run the Viterbi forward pass for one word (the scalar version of `_relax_together`)."""
        automaton = self.automaton
        vocabulary = self.vocabulary
        best_scores = [0.0]
        best_pieces = [ROOT]
        state = ROOT
        for symbol in symbols:
            state = automaton.step(state, chr(symbol))
            best_score = -inf
            best_piece = UNKNOWN
            piece = self._longest_match.item(state)
            length = 0
            while length != 1:
                length = self._lengths.item(piece)
                score = best_scores[-length] + self._scores.item(piece)
                left = automaton.piece[best_pieces[-length]]
                right = automaton.piece[piece]
                if score > best_score and (
                    not vocabulary.is_bpe
                    or piece == UNKNOWN
                    or vocabulary.may_follow(left, right)
                ):
                    best_score, best_piece = score, piece
                    if vocabulary.is_bpe:
                        break
                piece = automaton.output[piece]
            best_scores.append(best_score)
            best_pieces.append(best_piece)
        return best_pieces[1:]
