"""Block-Max MaxScore over one shard's posting lists, run within a single task.

Documents are scanned in windows of increasing size. In each window, lists whose combined upper bounds
cannot exceed the heap's minimum score are non-essential, and only the other lists generate candidates.
A candidate's upper bound is its partial score plus the maxima of the non-essential blocks that may contain
it. Those blocks are decompressed, highest-bound lists first, only for candidates that can still enter the
heap. Until the heap is full, a score threshold from other shards is used for pruning.
"""

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetpulse.llm.postings import (
    CorpusSize,
    compute_impacts,
    rescale_impact_bounds,
    decode_postings,
)

# Initial sizes of document windows and non-essential list groups, and the growth factor for both.
FIRST_WINDOW, FIRST_GROUP, GROWTH = 256, 2, 4

# Small windows fill the heap early, which is unnecessary when the search starts with a threshold.
INITIAL_WINDOW_WITH_THRESHOLD = 1 << 14


class ShardSearcher:
    """Searches the posting lists of one shard of `corpus`. `decompressed` counts the blocks decoded so far.

    All lists are searched at once using the composite key `list_id * len(lengths) + document`.
    """

    def __init__(
        self, posting_lists: pa.Array, lengths: np.ndarray, corpus: CorpusSize
    ):
        blocks = pc.list_flatten(posting_lists)
        n_blocks = pc.list_value_length(posting_lists).to_numpy()
        self.norms = corpus.norms(lengths)
        self.size = len(lengths)
        self.decompressed = 0
        self.data = pc.struct_field(blocks, "data").to_pylist()
        ratio = (self.norms / CorpusSize.of(lengths).norms(lengths)).min()
        block_maxima = rescale_impact_bounds(
            pc.struct_field(blocks, "peak").to_numpy(), ratio
        )
        list_ids = np.arange(len(posting_lists)).repeat(n_blocks)
        self.last_keys = (
            list_ids * self.size + pc.struct_field(blocks, "last").to_numpy()
        )
        self.list_peaks = np.maximum.reduceat(
            block_maxima, n_blocks.cumsum() - n_blocks
        )
        # Append a sentinel block that belongs to no list, for lookups past the last block.
        self.owners = np.append(list_ids, -1)
        self.peaks = np.append(block_maxima, 0)

    def best(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        initial_threshold: int = 0,
    ) -> list[tuple[int, int]]:
        """Return the top `k` (score, document) pairs above `initial_threshold` for distinct weighted lists.

        Ties go to the earlier document.
        """
        bounds = weights * self.list_peaks[list_ids]
        order = bounds.argsort()
        list_ids = list_ids[order]
        weights = weights[order]
        cumulative_bounds = bounds[order].cumsum()
        heap = []
        start = 0
        stop = INITIAL_WINDOW_WITH_THRESHOLD if initial_threshold else FIRST_WINDOW
        while start < self.size and cumulative_bounds[-1] > (
            threshold := heap[0][0] if len(heap) == k else initial_threshold
        ):
            pivot = np.searchsorted(cumulative_bounds, threshold, side="right")
            candidates = self._candidates(
                list_ids[pivot:], weights[pivot:], start, min(stop, self.size)
            )
            documents, scores = self._completed(
                *candidates, list_ids[:pivot][::-1], weights[:pivot][::-1], threshold
            )
            top_k = np.argsort(-scores, kind="stable")[:k]
            for entry in zip(scores[top_k].tolist(), (-documents[top_k]).tolist()):
                (heappush if len(heap) < k else heappushpop)(heap, entry)
            start, stop = stop, stop * GROWTH
        return [(score, -negated_doc) for score, negated_doc in heap]

    def _postings(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.decompressed += len(blocks)
        return decode_postings([self.data[block] for block in blocks.tolist()])

    def _candidates(
        self, list_ids: np.ndarray, weights: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the window's documents that occur in the essential lists, with their partial scores."""
        first, last = np.searchsorted(
            self.last_keys, list_ids * self.size + np.array([[start], [stop - 1]])
        )
        counts = last - first + (self.owners[last] == list_ids)
        scores = np.zeros(self.size, np.int64)
        if counts.any():
            blocks = (first - counts.cumsum() + counts).repeat(counts) + np.arange(
                counts.sum()
            )
            block_indices, documents, frequencies = self._postings(blocks)
            np.add.at(
                scores,
                documents,
                weights.repeat(counts)[block_indices]
                * compute_impacts(frequencies, self.norms[documents]),
            )
        documents = start + np.flatnonzero(scores[start:stop])
        return documents, scores[documents]

    def _completed(
        self,
        documents: np.ndarray,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the non-essential lists and return the candidates above `threshold`, with their full scores."""
        bounds = scores.copy()
        groups, size = [], FIRST_GROUP
        while len(list_ids):
            groups.append((list_ids[:size, None], weights[:size, None]))
            list_ids = list_ids[size:]
            weights = weights[size:]
            size = min(size * GROWTH, FIRST_WINDOW)
        for group_lists, group_weights in groups:
            bounds += (
                group_weights * self.peaks[self._blocks_at(group_lists, documents)]
            ).sum(axis=0)
        for group_lists, group_weights in groups:
            documents = documents[bounds > threshold]
            bounds = bounds[bounds > threshold]
            blocks = self._blocks_at(group_lists, documents)
            bounds -= (
                group_weights
                * (self.peaks[blocks] - self._impacts_at(blocks, documents))
            ).sum(axis=0)
        return documents[bounds > threshold], bounds[bounds > threshold]

    def _blocks_at(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return a [list, document] matrix of the block that may contain each document, or -1 past a list's end."""
        blocks = np.searchsorted(self.last_keys, list_ids * self.size + documents)
        return np.where(self.owners[blocks] == list_ids, blocks, -1)

    def _impacts_at(self, blocks: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return exact impacts for a `_blocks_at` matrix, with 0 where the block does not contain the document."""
        if not len(unique_blocks := np.unique(blocks[blocks >= 0])):
            return np.zeros_like(blocks)
        block_indices, posting_docs, frequencies = self._postings(unique_blocks)
        keys = unique_blocks[block_indices] * self.size + posting_docs
        lookup_keys = blocks * self.size + documents
        positions = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        return compute_impacts(
            frequencies[positions] * (keys[positions] == lookup_keys),
            self.norms[documents],
        )
