"""Clustering and anomaly detection for spectra, based on the log power of channel 0 in ten frequency bands."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log10,
    sqrt,
)

from fleetpulse.functions.arrays import mean_at, positions_between
from fleetpulse.operators.spectra import LOW_CUT_OFF
from fleetpulse.runtime import checkpoint
from fleetpulse.schemas import FACT_KEY

BAND_EDGES = (LOW_CUT_OFF, *range(25, 251, 25))
BANDS = tuple(f"band_{index}" for index in range(len(BAND_EDGES) - 1))

COMPONENTS = 3
CLUSTERS = 4

# k-means is initialised from the best of SEED_TRIALS runs on a histogram of all shapes, with HISTOGRAM_BINS bins per
# leading component. It then iterates until the fraction of rows that would change cluster is below the tolerance.
HISTOGRAM_BINS = 16
SEED_TRIALS = 12
CONVERGENCE_TOLERANCE = 0.001


def band_features(spectra: DataFrame, axes: DataFrame) -> DataFrame:
    """Return the key and the ten log10 band powers of each spectrum with positive power in every band."""
    positions = (
        positions_between("freq", *edges).alias(band)
        for band, edges in zip(BANDS, pairwise(BAND_EDGES))
    )
    joined = spectra.join(axes.select("len", *positions), "len")
    features = checkpoint(
        joined.select(
            *FACT_KEY, *(log10(mean_at("powers_0", band)).alias(band) for band in BANDS)
        )
    )
    return features.filter(reduce(and_, (F.abs(band) < float("inf") for band in BANDS)))


def _linear_combination(weights: Sequence[float], offset: float) -> Column:
    terms = (f"{weight:.17e}D * {band}" for weight, band in zip(weights, BANDS))
    return expr(" + ".join([*terms, f"{offset:.17e}D"]))


def _principal_components(features: DataFrame) -> list[tuple[Column, float]]:
    """Return a (centred projection, variance) pair for each principal component, in descending order of variance."""
    pairs = list(combinations_with_replacement(BANDS, 2))
    moments = features.selectExpr(
        *(f"avg({band})" for band in BANDS), *(f"avg({a} * {b})" for a, b in pairs)
    ).first()
    mean, products = np.split(
        np.array([value or 0.0 for value in moments]), [len(BANDS)]
    )
    second_moments = np.zeros((len(BANDS), len(BANDS)))
    second_moments[np.triu_indices(len(BANDS))] = products
    variances, eigenvectors = np.linalg.eigh(
        second_moments - np.outer(mean, mean), UPLO="U"
    )
    return [
        (_linear_combination(axis, -axis @ mean), float(variance))
        for axis, variance in zip(eigenvectors.T, variances)
    ][::-1]


def anomaly_scores(features: DataFrame, n_components: int = COMPONENTS) -> DataFrame:
    """Score each spectrum by its squared reconstruction error from the fleet's leading principal components."""
    squared_residuals = (
        F.pow(projection, 2)
        for projection, _ in _principal_components(features)[n_components:]
    )
    return features.select(*FACT_KEY, sum(squared_residuals, lit(0.0)).alias("score"))


def _histogram(shapes: DataFrame) -> np.ndarray:
    """Return the row count and mean shape per cell of a fixed PCA grid with bins half a standard deviation wide."""
    half_bins = HISTOGRAM_BINS // 2
    bins = [
        greatest(
            least(
                floor(2 * projection / max(variance, 1e-12) ** 0.5), lit(half_bins - 1)
            ),
            lit(-half_bins),
        )
        for projection, variance in _principal_components(shapes)[:COMPONENTS]
    ]
    cells = shapes.groupBy(*bins).agg(count("*"), *map(avg, BANDS))
    return np.array(sorted(cells.collect())).reshape(-1, len(cells.columns))[
        :, len(bins) :
    ]


def _init_centroids(histogram: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ trials."""
    if not len(histogram):
        return np.zeros((n_clusters, len(BANDS)))
    weights = histogram[:, 0]
    points = histogram[:, 1:]
    rng = np.random.default_rng(0)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights[:, None] * ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_trial() -> np.ndarray:
        centroids = rng.choice(points, 1, p=weights / weights.sum())
        while len(centroids) < n_clusters:
            sampling_weights = (
                compute_costs(centroids).min(axis=1) + np.finfo(float).tiny
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(20):
            labels = compute_costs(centroids).argmin(axis=1)
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    points, axis=0, weights=weights * (labels == cluster)
                )
        return centroids

    return min(
        (run_trial() for _ in range(SEED_TRIALS)),
        key=lambda centroids: compute_costs(centroids).min(axis=1).sum(),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: np.ndarray) -> str:
        return " + ".join(
            f"pow({band} - {value:.17e}D, 2)" for band, value in zip(BANDS, centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _with_nearest_cluster(shapes: DataFrame, centroids: np.ndarray) -> DataFrame:
    with_distances = shapes.withColumn("_to", _squared_distances(centroids))
    return with_distances.withColumn(
        "cluster", expr("int(array_position(_to, array_min(_to))) - 1")
    ).drop("_to")


def cluster_by_shape(features: DataFrame, n_clusters: int = CLUSTERS) -> DataFrame:
    """Cluster the spectra by gain-normalised shape using k-means.

    Returns the key, the normalised bands, `cluster`, and the `distance` to that cluster's centroid.
    """
    gain = sum(map(col, BANDS)) / len(BANDS)
    shapes = features.withColumn("gain", gain).selectExpr(
        *FACT_KEY, *(f"{band} - gain AS {band}" for band in BANDS)
    )
    centroids = _init_centroids(_histogram(shapes), n_clusters)
    while True:
        assigned = _with_nearest_cluster(shapes, centroids)
        for cluster, *mean in assigned.groupBy("cluster").avg(*BANDS).collect():
            centroids[cluster] = mean
        with_distances = assigned.withColumn("_to", _squared_distances(centroids))
        sq_distance = get("_to", "cluster")
        reassign_rate = with_distances.select(
            avg((sq_distance > array_min("_to") + 1e-12).cast("int"))
        ).first()[0]
        if (reassign_rate or 0) < CONVERGENCE_TOLERANCE:
            return with_distances.withColumn("distance", sqrt(sq_distance)).drop("_to")


def mean_shapes(clustered: DataFrame) -> DataFrame:
    """Return the size and mean shape of each cluster produced by `cluster_by_shape`."""
    return clustered.groupBy("cluster").agg(
        count("*").alias("n_spectra"), array(*map(avg, BANDS)).alias("shape")
    )
