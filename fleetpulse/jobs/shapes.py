"""Cluster the fleet's spectra by shape and store the mean shape of each cluster."""

from pyspark.sql import DataFrame

from fleetpulse.models.spectrum_shapes import (
    CLUSTERS,
    band_features,
    mean_shapes,
    cluster_by_shape,
)
from fleetpulse.schemas import FACT_KEY, Schema
from fleetpulse.sources.store import Store

MEAN_SHAPES = Schema(
    "mean_shapes", {"cluster": "int", "n_spectra": "bigint", "shape": "array<double>"}
)


def refresh_mean_shapes(
    store: Store, spectra: DataFrame, axes: DataFrame, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Store the mean shape of each cluster, and return every spectrum's cluster and distance from that shape."""
    clustered = cluster_by_shape(band_features(spectra, axes), num_clusters)
    store[MEAN_SHAPES].overwrite(mean_shapes(clustered))
    return clustered.select(*FACT_KEY, "cluster", "distance")
