"""Document quality scoring with a byte-level convolutional network.

Training is data-parallel. Examples are hash-partitioned across a few workers; in each round, every worker
trains on its partition starting from the shared weights, and the results are averaged. Scoring is a
plain projection: the weights (400 KB) are shipped to the executors, so no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from fleetpulse.llm.byte_network import (
    CHUNK,
    LAYER_SIZES,
    run_adam_steps,
    init_weights,
    probabilities,
)
from fleetpulse.llm.tables import written
from fleetpulse.llm.workers import slice_by_size
from fleetpulse.runtime import broadcast_if_small, shuffled, spread, staged

MIN_QUALITY_SCORE = 0.3

BATCH_SIZE = 16
MIN_STEPS_PER_ROUND = 64
MIN_EXAMPLES_PER_LEARNER = 512
LEARNING_RATE = 0.01

BYTES_AT_ONCE = 1 << 20


def _iter_training_batches(
    examples: pa.Table, seed: int
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield shuffled mini-batches of one worker's examples, for enough epochs to reach `MIN_STEPS_PER_ROUND`."""
    rng = np.random.default_rng(seed)
    id_order = pc.sort_indices(examples["id"]).to_numpy()
    n_epochs = ceil(MIN_STEPS_PER_ROUND * BATCH_SIZE / len(examples))
    indices = np.concatenate([rng.permutation(id_order) for _ in range(n_epochs)])
    texts = examples["text"].to_pylist()
    labels = examples["label"].to_numpy()
    for batch_indices in np.array_split(indices, len(indices) // BATCH_SIZE):
        yield [texts[i] for i in batch_indices], labels[batch_indices]


def _train_and_average(
    examples: DataFrame, weights: np.ndarray, learning_rate: float, seed: int
) -> np.ndarray:
    def train_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "learner": group["learner"][:1],
                "weights": [
                    run_adam_steps(
                        weights, _iter_training_batches(group, seed), learning_rate
                    )
                ],
            }
        )

    worker_weights = (
        spread(examples, "learner")
        .groupBy("learner")
        .applyInArrow(train_group, "learner long, weights array<double>")
    )
    return np.stack(
        worker_weights.toArrow().sort_by("learner")["weights"].to_numpy()
    ).mean(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """A text quality classifier, with the network weights stored as a flat vector."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        most_examples: int = 4096,
        max_workers: int = 8,
        rounds: int = 4,
        seed: int = 0,
    ) -> "QualityModel":
        """Train a binary (0/1) classifier on the full text of at most `most_examples` labelled documents.

        Examples are sampled by id hash, so the model does not depend on row order or partitioning. Labels that
        are null, have a null id or match no document are skipped. Duplicate ids use the mean label and the
        lexicographically smallest text. Null text is treated as empty and other columns are ignored.
        With no training examples, the model scores every text 0.5.
        """
        texts = docs.select(
            col(id_col).alias("id"),
            coalesce(text_col, lit("")).cast("binary").alias("text"),
        )
        valid_labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("label")
        ).dropna()
        matched_labels = (
            valid_labels.groupBy("id")
            .agg(avg("label").alias("label"))
            .join(shuffled(texts), "id", "left_semi")
        )
        sample = written(
            matched_labels.orderBy(xxhash64("id", lit(seed)), "id").limit(most_examples)
        )
        weights = init_weights(seed)
        if not (n_examples := sample.count()):
            return cls(weights)

        n_workers = min(max_workers, ceil(n_examples / MIN_EXAMPLES_PER_LEARNER))
        train_set = (
            texts.join(broadcast_if_small(sample), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
        )
        with staged(
            train_set.withColumn("learner", pmod(xxhash64("id"), lit(n_workers)))
        ) as examples:
            for round_index in range(rounds):
                weights = _train_and_average(
                    examples,
                    weights,
                    LEARNING_RATE * (1 - round_index / rounds),
                    seed + round_index,
                )
        return cls(weights)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights to a new `folder` so that other jobs can score unlabelled corpora."""
        spark.createDataFrame(pa.table({"weights": [self.weights]})).write.parquet(
            folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        weights = pc.list_flatten(
            spark.read.parquet(folder).select("weights").toArrow()["weights"]
        ).to_numpy()
        if len(weights) != sum(LAYER_SIZES):
            raise ValueError(
                f"{folder} holds {len(weights)} weights, but the network has {sum(LAYER_SIZES)}"
            )
        return cls(weights)

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text, of any length or encoding. Null is scored as empty text."""
        weights = self.weights

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            texts, scores = texts.fill_null(b""), np.empty(len(texts))
            for batch_slice in slice_by_size(
                pc.add(pc.binary_length(texts), CHUNK), BYTES_AT_ONCE
            ):
                scores[batch_slice] = probabilities(
                    weights, texts[batch_slice].to_pylist()
                )
            return pa.array(scores)

        return quality(text.cast("binary"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged and including duplicates. Empty input returns no rows."""
    return docs.filter(model.score(col(text_col)) >= min_score)


def threshold_report(
    docs: DataFrame,
    labels: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    steps: int = 100,
) -> DataFrame:
    """Report what `filter_by_quality` would retain at each threshold (`least_score`) from 0 to 1, in a single pass.

    The columns count the retained `documents`, their `bytes`, and how many are labelled `good` or `bad`.
    Pass held-out labels that were not used for training. An id is good if its mean label is at least 0.5.
    Duplicate rows are all counted, null text is treated as empty, and labels with a null id or value are skipped.
    Other columns are ignored, and empty input produces zero counts.
    """
    nearest_step = F.round(col("score") * steps)
    text = col(text_col)
    step = (
        (nearest_step - (col("score") < nearest_step / steps).cast("int"))
        .cast("long")
        .alias("step")
    )
    scored = docs.select(col(id_col), model.score(text), octet_length(text)).toDF(
        "id", "score", "bytes"
    )
    totals_by_id = scored.groupBy("id", step).agg(
        count("*").alias("documents"), F.sum("bytes").alias("bytes")
    )
    raw_labels = labels.select(id_col, label_col).toDF("id", "label")
    binary_labels = raw_labels.groupBy("id").agg(
        expr("avg(nanvl(double(label), NULL)) >= 0.5 AS is_good")
    )
    labelled = totals_by_id.join(shuffled(binary_labels), "id", "left").withColumns(
        {
            "good": expr("IF(is_good, documents, 0)"),
            "bad": expr("IF(NOT is_good, documents, 0)"),
        }
    )

    metric_cols = ("documents", "bytes", "good", "bad")
    all_steps = docs.sparkSession.range(steps + 1).toDF("step")
    histogram = (
        labelled.unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .sum(*metric_cols)
    )
    descending_window = Window.orderBy(desc("step"))
    running_totals = (
        zeroifnull(F.sum(name).over(descending_window)).alias(name)
        for name in metric_cols
    )
    return histogram.toDF("step", *metric_cols).select(
        (col("step") / steps).alias("least_score"), *running_totals
    )
