"""Exact token counting without materialising tokens, using a prefix scan over per-chunk state maps.

Texts are split into fixed-size chunks regardless of token boundaries, and thousands of chunks run through
the counting transducer in parallel. Each chunk yields a map from its possible entry states to an exit
state and a token count. These maps compose associatively, so a parallel prefix scan gives the cumulative
count after each chunk, and one long text parallelises as well as many short ones.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetpulse.llm.transducer import END_SYMBOL, START_STATE, CountingTransducer
from fleetpulse.llm.vocabulary import read_model
from fleetpulse.llm.workers import decode_texts, cache_per_worker, batch_text_chunks

# Use a prime so that chunk boundaries quickly cover every phase of a periodic text.
CHUNK_SIZE = 61
WINDOW = CHUNK_SIZE << 14

# Limits worker memory to about 150 MB. Above this, the transition cache is cleared and recompiled on demand.
MAX_TRANSITIONS = 1_000_000

NO_STATE = -1


class _SpeculativeChunkRunner:
    """Runs each chunk from a guessed state. Reruns from other states stop early once they converge with that run."""

    def __init__(
        self,
        transducer: CountingTransducer,
        symbols: np.ndarray,
        guessed_states: np.ndarray,
    ):
        self._step = transducer.step
        self._columns = np.ascontiguousarray(symbols.reshape(-1, CHUNK_SIZE).T)
        self._states, self._tallies = (
            np.empty(self._columns.shape, np.int32) for _ in range(2)
        )
        self.exits = guessed_states
        self.counts = np.zeros(len(guessed_states), np.int64)
        for position, column in enumerate(self._columns):
            self.exits, emitted = self._step(self.exits, column)
            self.counts += emitted
            self._states[position], self._tallies[position] = self.exits, self.counts

    def starting_in(self, entry_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit state and token count of each chunk whose entry state is not NO_STATE."""
        active = np.flatnonzero(entry_states != NO_STATE)
        exit_states = entry_states.copy()
        counts = np.zeros(len(entry_states), np.int64)
        for position, column in enumerate(self._columns):
            exit_states[active], emitted = self._step(
                exit_states[active], column[active]
            )
            counts[active] += emitted
            has_converged = exit_states[active] == self._states[position, active]
            converged = active[has_converged]
            active = active[~has_converged]
            exit_states[converged] = self.exits[converged]
            counts[converged] += (
                self.counts[converged] - self._tallies[position, converged]
            )
            if not len(active):
                break
        return exit_states, counts


def _build_state_maps(
    transducer: CountingTransducer, symbols: np.ndarray, initial_state: int
) -> list[np.ndarray]:
    """Build three arrays indexed by [chunk, entry]: the next chunk's entry index, the token count and the exit state.

    Entry 0 of the first chunk is `initial_state`. Entries are added until each exit state is an entry of the next chunk.
    """
    entry_states = [
        np.append(initial_state, np.full(len(symbols) // CHUNK_SIZE - 1, START_STATE))
    ]
    runner = _SpeculativeChunkRunner(transducer, symbols, entry_states[0])
    state_maps = []
    exit_states = runner.exits
    counts = runner.counts
    while True:
        incoming = np.append(NO_STATE, exit_states[:-1])
        entry_states.append(
            np.where(
                (np.array(entry_states) == incoming).any(axis=0), NO_STATE, incoming
            )
        )
        next_entry = np.where(
            incoming == NO_STATE, 0, (np.array(entry_states) == incoming).argmax(axis=0)
        )
        state_maps.append((np.roll(next_entry, -1), counts, exit_states))
        if (entry_states[-1] == NO_STATE).all():
            return [np.stack(field, axis=1) for field in zip(*state_maps)]
        exit_states, counts = runner.starting_in(entry_states[-1])


def compose_prefixes(next_entry: np.ndarray, counts: np.ndarray) -> None:
    """Compose the chunk state maps in place with an inclusive prefix scan, doubling the stride at each step."""
    stride = 1
    while stride < len(next_entry):
        preceding = next_entry[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], preceding, axis=1
        )
        next_entry[stride:] = np.take_along_axis(next_entry[stride:], preceding, axis=1)
        stride *= 2


def _iter_padded_segments(texts: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Yield (row index, chunk-aligned segment) pairs, padding each text's last segment with at least one END_SYMBOL."""
    for row, text in enumerate(texts):
        for start in range(0, len(text) + 1, WINDOW):
            segment = text[start : start + WINDOW]
            yield row, (
                segment
                if len(segment) == WINDOW
                else segment + END_SYMBOL * (CHUNK_SIZE - len(segment) % CHUNK_SIZE)
            )


def count_tokens(
    transducer: CountingTransducer,
    texts: pa.Array,
    most_transitions: int = MAX_TRANSITIONS,
) -> np.ndarray:
    """Return the token count of each UTF-8 text in `texts`."""
    totals = np.zeros(len(texts), np.int64)
    state = START_STATE
    for window in batch_text_chunks(
        _iter_padded_segments(
            map(transducer.vocabulary.normalised, decode_texts(texts))
        ),
        WINDOW,
    ):
        next_entry, counts, exit_states = _build_state_maps(
            transducer, window.symbols, transducer.shrink(most_transitions, state)
        )
        compose_prefixes(next_entry, counts)
        np.add.at(
            totals,
            window.rows,
            np.diff(counts[window.lengths.cumsum() // CHUNK_SIZE - 1, 0], prepend=0),
        )
        state = exit_states[-1, next_entry[-2, 0] if len(exit_states) > 1 else 0]
    return totals


def token_count(
    spark: SparkSession, text: Column, model_path: str | None = None
) -> Column:
    """Count the SentencePiece BPE tokens in the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. Strings such as `<s>` are treated as plain text. Texts of any
    length are processed in windows to bound memory. Each row is counted independently, so duplicates
    and other columns have no effect, and empty input returns an empty result.
    """
    get_transducer = cache_per_worker(spark, CountingTransducer, read_model(model_path))

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(get_transducer(), texts))

    return n_tokens(text.cast("binary"))
