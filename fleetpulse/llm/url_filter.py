"""Classify URLs by rules, falling back to logistic regression on hashed character n-grams.

Parsing, features, gradients and scores are all DataFrame expressions. The fixed-size weight vector
is embedded in the query plan, so classification takes a single pass with no join or shuffle.
"""

import csv
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib.resources import files
from math import sqrt
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from fleetpulse.runtime import staged

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Number of recent steps L-BFGS uses to estimate curvature, and the gradient norm below which it stops.
LBFGS_HISTORY_SIZE = 8
GRADIENT_TOLERANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


def starter_labels(spark: SparkSession) -> DataFrame:
    """Load a small hand-labelled (url, blocked) dataset on reserved domains, for use until you have your own.

    Gambling, adult content, pharmacy spam, advertising, fraud and malware are blocked by host or path. Many have
    a similar allowed URL, so the model does not learn to penalise digits, language directories or suffixes.
    """
    rows = list(
        csv.DictReader(
            files(__package__).joinpath("labelled_urls.csv").read_text().splitlines()
        )
    )
    records = from_json(
        lit(json.dumps(rows)), "array<struct<url: string, blocked: string>>"
    )
    return (
        spark.range(1)
        .select(inline(records))
        .withColumn("blocked", col("blocked").cast("boolean"))
    )


def url_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`) with A-Z lowercased; empty if the URL is null or lacks `://`."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if the URL is null or lacks `://`."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def ngram_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of the host and path n-grams, namespaced by field and with boundary markers."""

    def hash_ngrams(field: str, text: Column, length: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), text, lit("$")), lit(f"(?s)(?=(.{{{length}}}))"), 1
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(field), ngram), lit(num_buckets))
        )

    fields = {"host": host, "path": path}
    return array_distinct(
        concat(
            *(hash_ngrams(*field, n) for field in fields.items() for n in NGRAM_LENGTHS)
        )
    )


def _feature_value(features: Column) -> Column:
    """Return the L2-normalised value of each active feature, so that long URLs do not outweigh short ones."""
    return 1 / F.sqrt(greatest(size(features), lit(1)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    max_evals: int,
) -> np.ndarray:
    """Minimise `objective` by L-BFGS with backtracking line search, in at most `max_evals` (loss, gradient) evaluations."""
    weights = np.zeros(num_weights)
    history = []
    step_size = 1.0
    loss, gradient = objective(weights)
    for _ in range(max_evals - 1):
        if sqrt(gradient @ gradient) < GRADIENT_TOLERANCE:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        step = step_size * direction
        new_loss, new_gradient = objective(weights + step)
        if new_loss < loss:
            history = [*history, (step, new_gradient - gradient)][-LBFGS_HISTORY_SIZE:]
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 4
    return weights


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        labelled_urls: DataFrame,
        url_col: str = "url",
        label_col: str = "blocked",
        most_examples: int = 4096,
        num_buckets: int = 1 << 15,
        l2_penalty: float = 1e-4,
        max_evals: int = 25,
    ) -> "UrlModel":
        """Fit an L2-regularised model to URLs labelled true or 1 (block) and false or 0 (allow).

        At most `most_examples` distinct examples are sampled by hash, up to half per class. Class weights
        are balanced, however rare either class is. Unlabelled rows are ignored and null URLs are treated
        as empty. With no training examples, every URL scores 0.5.
        """
        url = col(url_col)
        label = col(label_col).cast("boolean").cast("int")
        examples = labelled_urls.select(
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            label.alias("label"),
        )
        hash_ordered = examples.distinct().orderBy(
            xxhash64("host", "path"), "host", "path"
        )
        allowed, blocked = (
            hash_ordered.filter(col("label") == value).limit(most_examples // 2)
            for value in (0, 1)
        )
        features = ngram_features(col("host"), col("path"), num_buckets).alias(
            "features"
        )

        with staged(
            _sparse_matrix(
                allowed.union(blocked).select("label", features), intercept=num_buckets
            )
        ) as staged_matrix:
            feature_matrix = staged_matrix.coalesce(1)
            class_counts = dict(
                feature_matrix.filter(col("bucket") == num_buckets)
                .groupBy("label")
                .count()
                .collect()
            )
            class_weight = 0.5 / when(
                col("label") == 1, class_counts.get(1, 1)
            ).otherwise(class_counts.get(0, 1))

            def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
                sums = np.zeros((len(weights), 2))
                for bucket, *totals in _gradient_and_loss(
                    feature_matrix, class_weight, weights
                ).collect():
                    sums[bucket] = totals
                return (
                    sums[-1, 1] + l2_penalty / 2 * weights @ weights,
                    sums[:, 0] + l2_penalty * weights,
                )

            return cls(_minimise_lbfgs(objective, num_buckets + 1, max_evals))

    def block_probability(self, features: Column) -> Column:
        # Spark constant-folds this into a single array, which is much faster than passing thousands of literals.
        weights = from_json(lit(json.dumps(self.weights.tolist())), "array<float>")
        weight_sum = aggregate(
            features, lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return _sigmoid(weight_sum * _feature_value(features) + float(self.weights[-1]))


def _sparse_matrix(examples: DataFrame, intercept: int) -> DataFrame:
    """Return (example, label, bucket, value) rows for each example's non-zero features and intercept term."""
    numbered = examples.withColumn("example", monotonically_increasing_id())
    exploded = numbered.withColumn(
        "bucket", explode(array_append("features", intercept))
    )
    value = when(col("bucket") == intercept, 1.0).otherwise(
        _feature_value(col("features"))
    )
    return exploded.select("example", "label", "bucket", value.alias("value"))


def _gradient_and_loss(
    feature_matrix: DataFrame, class_weight: Column, weights: np.ndarray
) -> DataFrame:
    """Compute each bucket's logistic loss gradient and the weighted loss of the examples containing that bucket."""
    weights_df = feature_matrix.sparkSession.sql(
        "VALUES (:weights) AS model (weights)",
        {"weights": json.dumps(weights.tolist())},
    )
    weight = weights_df.select(from_json("weights", "array<double>")).scalar()[
        col("bucket")
    ]
    scored = feature_matrix.withColumn(
        "log_odds", F.sum(weight * col("value")).over(Window.partitionBy("example"))
    )
    log_odds = col("log_odds")
    label = col("label")
    loss = (
        log1p(exp(-F.abs(log_odds))) + greatest(log_odds, lit(0.0)) - label * log_odds
    )
    gradient = (_sigmoid(log_odds) - label) * col("value")
    return scored.groupBy("bucket").agg(
        F.sum(class_weight * gradient), F.sum(class_weight * loss)
    )


def _best_matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return (name, verdict) of the longest matching rule, breaking ties by longer host, then block over allow."""
    candidates = []
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}: {rule}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        candidates.append(
            when(is_match, struct(lit(rule.host + rule.path), lit(rule.verdict)))
        )
    return coalesce(*candidates, lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Return `id_col`, host, path, rule (null if none matches), verdict and block_probability for each row.

    If no rule matches, a URL is blocked when its probability exceeds `threshold`. Null or malformed URLs have
    an empty host and path and are scored by the intercept alone. URLs are never truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    url = col(url_col)
    host = col("host")
    path = col("path")
    parsed = pages.select(
        col(id_col).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    # Leaves partitioning unchanged, but stops Spark from scoring an in-memory table before constant-folding the weights.
    parsed = parsed.coalesce(2**31 - 1)
    scored = parsed.withColumn(
        "features", ngram_features(host, path, len(model.weights) - 1)
    ).withColumns(
        {
            "rule": _best_matching_rule(host, path, rules),
            "block_probability": model.block_probability(col("features")),
        }
    )
    prediction = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        col("id").alias(id_col),
        host,
        path,
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", prediction).alias("verdict"),
        "block_probability",
    )
