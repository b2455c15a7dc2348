"""Random-hyperplane locality-sensitive hashing (LSH): a plane separates two vectors with probability angle / pi."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, shiftleft, shiftright

from fleetpulse.llm.buckets import TileBatch, ranges

WORD_BITS = 64

# Target number of unrelated vectors per bucket. Determines the key width, subject to the limits below.
BUCKET_SIZE = 64
LEAST_KEY_BITS, MOST_KEY_BITS = 6, 28
MAX_TABLES = 256

# Sketch size in words of sign bits, independent of the number of vectors and tables.
SKETCH_WORDS = 2

PAIRS_PER_BATCH = 1 << 14
DIMENSIONS_PER_BATCH = 1024


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a zero-padded matrix of doubles. Vectors with a null or non-finite element become zero rows.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow in products.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponent)


def group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) for each vector length, to avoid padding all vectors to the longest one."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, as_matrix(vectors.take(rows))


def _binomial_upper_bound(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the smallest k such that P(X > k) <= `tail_prob`, where X ~ Binomial(`trials`, `success_prob`)."""
    pmf = np.ones(1)
    for _ in range(trials):
        pmf = np.convolve(pmf, [1 - success_prob, success_prob])
    return int(np.searchsorted(pmf.cumsum(), 1 - tail_prob))


@dataclass(frozen=True)
class SignHash:
    """LSH scheme with `tables` hash tables and keys of `key_bits` sign bits, packed so that no key spans two words.

    The leading words of a vector's signature form its sketch. Vectors are treated as dissimilar if the Hamming
    distance between their sketches exceeds `most_differing`.
    """

    tables: int
    key_bits: int
    words: int
    most_differing: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss: float, seed: int
    ) -> "SignHash":
        """Choose parameters with a false negative rate of at most `miss` at cosine `threshold`, for any `num_vectors`."""
        bit_flip_prob = acos(threshold) / pi

        def required_tables(key_bits: int) -> int:
            return ceil(log(miss / 2) / log(1 - (1 - bit_flip_prob) ** key_bits))

        key_bits = min(
            max(ceil(log2(max(num_vectors, 1) / BUCKET_SIZE)), LEAST_KEY_BITS),
            MOST_KEY_BITS,
        )
        while key_bits > 1 and required_tables(key_bits) > MAX_TABLES:
            key_bits -= 1
        num_words = max(
            ceil(required_tables(key_bits) / (WORD_BITS // key_bits)), SKETCH_WORDS
        )
        max_distance = _binomial_upper_bound(
            WORD_BITS * SKETCH_WORDS, bit_flip_prob, miss / 2
        )
        return cls(required_tables(key_bits), key_bits, num_words, max_distance, seed)

    def _key_places(self) -> list[tuple[int, int]]:
        """Return the word index and bit offset of each table's key."""
        slots = (
            divmod(table, WORD_BITS // self.key_bits) for table in range(self.tables)
        )
        return [(word, slot * self.key_bits) for word, slot in slots]

    def words_of(self, matrix: np.ndarray) -> np.ndarray:
        """Compute each row's signature: the signs of its random projections, packed into 64-bit words."""
        rng = np.random.default_rng(self.seed)
        parts = np.hsplit(
            matrix, range(DIMENSIONS_PER_BATCH, matrix.shape[1], DIMENSIONS_PER_BATCH)
        )
        projections = (
            sum(
                part @ rng.standard_normal((part.shape[1], WORD_BITS)) for part in parts
            )
            for _ in range(self.words)
        )
        return np.hstack(
            [np.packbits(projection > 0, axis=1) for projection in projections]
        ).view(np.int64)

    def signs(self, vector: Column) -> Column:
        """Compute the `words_of` signature of a vector column. Zero or invalid vectors give null."""

        @arrow_udf("array<long>")
        def plane_signs(vectors: pa.Array) -> pa.Array:
            signatures = np.zeros((len(vectors), self.words), np.int64)
            is_valid = np.zeros(len(vectors), bool)
            for rows, matrix in group_by_length(vectors):
                signatures[rows], is_valid[rows] = self.words_of(matrix), matrix.any(
                    axis=1
                )
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * self.words
            return pa.ListArray.from_arrays(
                offsets, signatures.ravel(), mask=pa.array(~is_valid)
            )

        return plane_signs(vector)

    def keys(self, signature: Column, dimensions: Column) -> Column:
        """Return the bucket key for each table. Vectors of different dimensions never share a key."""
        prefix = shiftleft(dimensions.cast("long"), self.key_bits)
        mask = 2**self.key_bits - 1
        return array(
            *(
                prefix + shiftright(signature[word], shift).bitwiseAND(mask)
                for word, shift in self._key_places()
            )
        )

    def candidates(
        self, tiles: TileBatch, signatures: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of members that pass the sketch distance filter and are not in the same clique."""
        sketch = np.ascontiguousarray(signatures[:, :SKETCH_WORDS].T).view(np.uint64)
        clique = tiles.members.field("clique").fill_null(-1).to_numpy()
        for a, b in ranges(tiles.first, tiles.stop, PAIRS_PER_BATCH):
            hamming_distance = sum(
                np.bitwise_count(word[a] ^ word[b]).astype(np.int16) for word in sketch
            )
            is_candidate = (hamming_distance <= self.most_differing) & (
                (clique[a] != clique[b]) | (clique[a] < 0)
            )
            yield a[is_candidate], b[is_candidate]

    def first_meetings(
        self, tiles: TileBatch, signatures: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `candidates` that do not collide in an earlier table, so each pair is emitted only once per job."""
        for a, b in self.candidates(tiles, signatures):
            for table, (word, shift) in enumerate(self._key_places()):
                in_later_table = tiles.table[a] > table
                if not in_later_table.any():
                    break
                seen = in_later_table & (
                    (signatures[a, word] ^ signatures[b, word]) >> shift
                    & (2**self.key_bits - 1)
                    == 0
                )
                a, b = a[~seen], b[~seen]
            yield a, b
