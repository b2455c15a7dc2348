"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams within each task and aggregates the counts in one small shuffle. The model is a
language-by-hash-bucket matrix whose size is independent of the corpus size. It is broadcast in blocks
of languages, and tasks multiply each block by the sparse n-gram counts of a batch of texts.

A background class with a uniform distribution over buckets is scored alongside the trained languages.
Without it, text in an unseen script would be assigned to the closest language with a score near 1.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from fleetpulse.llm.workers import TextBatch, decode_texts, batch_text_chunks
from fleetpulse.runtime import staged

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# Prior odds of the background class against all trained languages combined.
BACKGROUND_ODDS = 0.01

# Number of languages counted, collected, broadcast and scored at a time (16 MB of the model).
LANGUAGES_PER_BLOCK = 64

# Characters hashed per batch. Keeps a batch under 2**16 segments, so a segment index and a bucket fit in 32 bits.
WINDOW = 1 << 16

# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _iter_text_segments(texts: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Yield overlapping (row, segment) chunks of each lowercased, space-padded text that contains a letter."""
    overlap = MAX_NGRAM_LENGTH - 1
    for row, text in enumerate(texts):
        if any(map(str.isalpha, text)):
            padded = f"{' ' * overlap}{text.lower()} "
            for start in range(0, len(padded) - overlap, WINDOW):
                yield row, padded[start : start + WINDOW + overlap]


def _ngram_buckets(text_batch: TextBatch) -> np.ndarray:
    """Hash n-grams: `buckets[n - 1, i]` is the bucket of the n-gram ending at the i-th non-overlap character."""
    is_ngram_end = np.ones(len(text_batch.symbols), bool)
    is_ngram_end[
        (text_batch.lengths.cumsum() - text_batch.lengths)[:, None]
        + np.arange(MAX_NGRAM_LENGTH - 1)
    ] = False
    hashes = np.zeros_like(text_batch.symbols)
    buckets = []
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = (
            np.roll(hashes, 1) + text_batch.symbols + np.uint32(1)
        ) * HASH_MULTIPLIER
        buckets.append(hashes[is_ngram_end] >> np.uint32(32 - BUCKET_BITS))
    return np.array(buckets)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero n-gram counts per language for one task's (language, text) rows."""
    counts = {}

    def flush_counts(language: str) -> pa.RecordBatch:
        buckets = (bucket_counts := counts.pop(language)).nonzero()[0]
        return pa.record_batch(
            {
                "language": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )

    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_batch in batch_text_chunks(
                _iter_text_segments(decode_texts(texts)), WINDOW
            ):
                batch_counts = np.bincount(
                    _ngram_buckets(text_batch).ravel(), minlength=BUCKETS
                )
                counts[language] = counts.pop(language, 0) + batch_counts
            if len(counts) > LANGUAGES_PER_BLOCK:
                yield flush_counts(next(iter(counts)))
    yield from map(flush_counts, list(counts))


def _language_slices(languages: int) -> list[slice]:
    return [
        slice(start, start + LANGUAGES_PER_BLOCK)
        for start in range(0, languages, LANGUAGES_PER_BLOCK)
    ]


def _log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the [text, language] log-likelihoods and each text's scored character count (0 if it has no letters)."""
    totals = np.zeros((len(texts), len(log_probabilities)))
    char_counts = np.zeros(len(texts), int)
    for text_batch in batch_text_chunks(
        _iter_text_segments(decode_texts(texts)), WINDOW
    ):
        segment_keys = np.arange(len(text_batch.rows), dtype=np.uint32) << BUCKET_BITS
        ngram_keys = segment_keys.repeat(
            text_batch.lengths - (MAX_NGRAM_LENGTH - 1)
        ) | _ngram_buckets(text_batch)
        # Store the counts as a compressed sparse row (CSR) matrix with one row per segment.
        unique_keys, counts = np.unique(ngram_keys, return_counts=True)
        columns, row_starts = (unique_keys % BUCKETS).astype(np.intp), np.searchsorted(
            unique_keys, segment_keys
        )
        products = [
            np.add.reduceat(weights[columns] * counts, row_starts)
            for weights in log_probabilities
        ]
        np.add.at(totals, text_batch.rows, np.transpose(products))
        np.add.at(
            char_counts, text_batch.rows, text_batch.lengths - (MAX_NGRAM_LENGTH - 1)
        )
    return totals, char_counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted `languages`, log priors from n-gram shares and [language, bucket] log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        language_col: str = "lang",
        smoothing: float = 0.1,
    ) -> "LanguageModel":
        """Train on the full text of every labelled row that contains a letter, including duplicate rows.

        Supports any number of languages, at 256 KB each. With no usable rows (e.g. an empty table), the
        model has no languages and predicts every text as undetermined. Other columns are ignored.
        """
        labelled = docs.select(
            col(language_col).cast("string").alias("language"),
            col(text_col).cast("binary").alias("text"),
        ).dropna()
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "language string, bucket long, n long"
        )
        with staged(
            partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
        ) as ngram_counts:
            languages = sorted(
                language
                for (language,) in ngram_counts.select("language").distinct().collect()
            )
            totals = np.empty(len(languages))
            matrix = np.empty((len(languages), BUCKETS), np.float32)
            for block in _language_slices(len(languages)):
                block_counts = ngram_counts.filter(
                    col("language").isin(languages[block])
                ).toArrow()
                counts = np.full(matrix[block].shape, float(smoothing))
                rows = pc.index_in(
                    block_counts["language"], pa.array(languages[block])
                ).to_numpy()
                counts[rows, block_counts["bucket"].to_numpy()] += block_counts[
                    "n"
                ].to_numpy()
                totals[block] = counts.sum(axis=1)
                matrix[block] = np.log(counts / totals[block, None])
        return cls(languages, np.log(totals / totals.sum()), matrix)

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a (language, score) struct for the full text, of any length. Ties go to the first language.

        The score is the posterior probability. Log-likelihoods are divided by the number of n-gram lengths
        because every length covers the same characters. Text that better fits the background class gets the
        closest language with a score near 0. Null text or text without letters returns `und` with score 0.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        labels = np.array(self.languages, object)
        blocks = _language_slices(len(self.languages))
        matrices = [
            spark.sparkContext.broadcast(self.log_probabilities[block])
            for block in blocks
        ]
        log_priors = self.log_priors

        @arrow_udf("language string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            best_idx, (max_log_joint, log_total) = np.zeros(len(texts), int), np.full(
                (2, len(texts)), -np.inf
            )
            for block, matrix in zip(blocks, matrices):
                log_likelihoods, char_counts = _log_likelihoods(texts, matrix.value)
                log_joint = log_likelihoods / MAX_NGRAM_LENGTH + log_priors[block]
                best_idx = np.where(
                    log_joint.max(axis=1) > max_log_joint,
                    block.start + log_joint.argmax(axis=1),
                    best_idx,
                )
                max_log_joint = np.maximum(max_log_joint, log_joint.max(axis=1))
                log_total = np.logaddexp(
                    log_total, np.logaddexp.reduce(log_joint, axis=1)
                )
            log_background = np.log(BACKGROUND_ODDS) - char_counts * np.log(BUCKETS)
            has_letters = char_counts > 0
            score = np.exp(max_log_joint - np.logaddexp(log_total, log_background))
            language = pa.array(
                np.where(has_letters, labels[best_idx], UNDETERMINED), pa.string()
            )
            return pa.StructArray.from_arrays(
                [language, pa.array(score * has_letters)], ["language", "score"]
            )

        return identify(text.cast("binary"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return rows, unchanged, predicted as one of `languages` (default: all trained) with score >= `min_score`."""
    target_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = model.predict(docs.sparkSession, col(text_col))
    return docs.filter(
        prediction["language"].isin(sorted(target_languages))
        & (prediction["score"] >= min_score)
    )
