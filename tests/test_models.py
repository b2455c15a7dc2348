"""Validate iterative algorithms and fitted models against brute-force references and held-out data."""

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fleetpulse.functions.time import MINUTE, timestamp_lit
from fleetpulse.models import dropout, environment, spectrum_shapes
from fleetpulse.operators.baseline import clipped_spectrum
from fleetpulse.plans.defaults import TODAY
from fleetpulse.plans.spectra.queries import (
    spectrum_anomaly_scores,
    spectrum_shape_clusters,
)
from fleetpulse.schemas import FREQUENCY_AXES, MEASUREMENTS, POWERS, SPECTRA
from fleetpulse.sources.tables import read_table, read_tables
from tests.support import (
    query_duckdb,
    assert_tables_equal,
    at,
    create_df,
    collect_sorted_rows,
)


def read_spectra_with_axes(folder) -> list[dict]:
    return query_duckdb(
        folder, "FROM spectra JOIN frequency_axes USING (len)"
    ).to_pylist()


def reference_sigma_clip(values: list[float]) -> list[float]:
    scale = max(Fraction(value).denominator for value in values)
    inliers = [int(Fraction(value) * scale) for value in values]
    while True:
        n, total = len(inliers), sum(inliers)
        threshold = 9 * (n * sum(value**2 for value in inliers) - total**2)
        inliers = [value for value in inliers if (n * value - total) ** 2 <= threshold]
        if len(inliers) == n:
            return [value / scale for value in inliers]


@pytest.mark.parametrize(
    "spectra_per_task", [10**6, 69], ids=["in memory", "busy devices by aggregation"]
)
def test_sigma_clipping_matches_exact_arithmetic(
    spark, fleet_dir, setting, spectra_per_task
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    series = defaultdict(list)
    for row in read_spectra_with_axes(fleet_dir):
        for channel, column in enumerate(POWERS):
            for freq, power in zip(row["freq"], row[column] or []):
                if freq is not None and freq > 0.1 and power is not None:
                    series[row["du_id"], channel, freq].append(power)
    inliers = {
        key: reference_sigma_clip(values) for key, values in sorted(series.items())
    }

    tables = read_tables(spark, fleet_dir, SPECTRA, FREQUENCY_AXES)
    actual = collect_sorted_rows(
        clipped_spectrum(*tables, spectra_per_task=spectra_per_task)
    )

    assert [row[:5] for row in actual] == [
        (*key, len(series[key]), len(values)) for key, values in inliers.items()
    ]
    assert [row[5] for row in actual] == pytest.approx(
        [np.mean(values) for values in inliers.values()], rel=1e-9
    )


@pytest.mark.parametrize(
    "spectra_per_task", [100, 0], ids=["in memory", "by aggregation"]
)
def test_sigma_clipping_keeps_constant_and_boundary_values(spark, spectra_per_task):
    spiky_powers = [1.0] * 14 + [100.0**exponent for exponent in range(1, 7)]
    rows = [
        (
            at(n),
            1,
            1,
            [0.1],
            [0.7 if n else 12.3] if n < 10 else None,
            [spiky_powers[n]],
        )
        for n in range(len(spiky_powers))
    ]
    axes_df = create_df(spark, FREQUENCY_AXES, [(1, [5.0])])
    clipped_df = clipped_spectrum(
        create_df(spark, SPECTRA, rows), axes_df, spectra_per_task=spectra_per_task
    )
    assert collect_sorted_rows(clipped_df, "channel", "n_total", "n_kept") == [
        (0, 20, 20),
        (1, 10, 10),
        (2, 20, 14),
    ]


def compute_band_features(folder) -> tuple[list, np.ndarray]:
    features = {}
    for row in read_spectra_with_axes(folder):
        points = [
            point
            for point in zip(row["freq"], row["powers_0"] or [])
            if None not in point
        ]
        edges = pairwise([0.1, *range(25, 251, 25)])
        bands = [
            [power for freq, power in points if low < freq <= high]
            for low, high in edges
        ]
        if all(band and np.mean(band) > 0 for band in bands):
            features[row["datetime"], row["du_id"]] = np.log10(
                [np.mean(band) for band in bands]
            )
    return sorted(features), np.array([features[key] for key in sorted(features)])


def test_anomaly_scores_match_svd_reconstruction_error(spark, fleet_dir):
    keys, features = compute_band_features(fleet_dir)
    centred = features - features.mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False).Vh[:3]

    actual = collect_sorted_rows(spectrum_anomaly_scores(spark, fleet_dir))

    assert [row[:2] for row in actual] == keys
    residuals = ((centred - centred @ components.T @ components) ** 2).sum(axis=1)
    assert [row[2] for row in actual] == pytest.approx(residuals, rel=0, abs=1e-9)


def test_shape_clusters_converge_and_are_compact_on_realistic_data(
    spark, fleet_dir, awkward_dir
):
    keys, features = compute_band_features(fleet_dir)
    shapes = features - features.mean(axis=1, keepdims=True)

    actual = collect_sorted_rows(spectrum_shape_clusters(spark, fleet_dir))

    assert [row[:2] for row in actual] == keys
    clusters, distances = (
        np.array([row[column] for row in actual]) for column in (2, 3)
    )
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(keys)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.98
    if fleet_dir != awkward_dir:
        assert (distances**2).sum() <= 0.3 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_spectrum_shape_is_gain_invariant(spark):
    axes_df = create_df(
        spark, FREQUENCY_AXES, [(1, [25.0 * band for band in range(1, 11)])]
    )
    spectra_df = create_df(
        spark,
        SPECTRA,
        [
            (at(gain), 1, 1, [gain * (band + 1.0) for band in range(10)])
            for gain in (0, 1, 7)
        ],
    )
    features_df = spectrum_shapes.band_features(spectra_df, axes_df)
    assert [
        distance
        for (distance,) in collect_sorted_rows(
            spectrum_shapes.cluster_by_shape(features_df), "distance"
        )
    ] == pytest.approx([0, 0])
    assert [
        score
        for (score,) in collect_sorted_rows(
            spectrum_shapes.anomaly_scores(features_df), "score"
        )
    ] == pytest.approx([0, 0])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_device_mean_baseline(spark, data_root, scale):
    measurements_df = read_table(spark, str(data_root / scale), MEASUREMENTS)
    training_df = environment.filter_valid_readings(measurements_df).where(
        col("datetime") < timestamp_lit(TODAY)
    )
    device_means = dict(training_df.groupBy("du_id").avg("temperature").collect())

    forecast = (
        environment.temperature_forecast(measurements_df, TODAY).toArrow().to_pandas()
    )

    assert forecast.groupby("du_id").time.nunique().to_dict() == dict.fromkeys(
        device_means, 24
    )
    assert np.isfinite(forecast.predicted).all()
    baseline_mae = (forecast.actual - forecast.du_id.map(device_means)).abs().mean()
    assert (forecast.actual - forecast.predicted).abs().mean() <= 0.6 * baseline_mae


def test_forecast_does_not_leak_future_data(spark, fleet_dir):
    measurements_df = read_table(spark, fleet_dir, MEASUREMENTS)
    history_df = measurements_df.where(col("datetime") < timestamp_lit(TODAY))
    with_future_df, without_future_df = (
        environment.temperature_forecast(df, TODAY)
        for df in (measurements_df, history_df)
    )
    assert_tables_equal(
        with_future_df.drop("actual"), without_future_df.drop("actual").dropna()
    )


def test_dropout_risk_meets_minimum_auc_on_held_out_data(spark, data_root):
    measurements_df = read_table(spark, str(data_root / "sf0.1"), MEASUREMENTS)
    predictions = dropout.dropout_risk(measurements_df, TODAY).toArrow().to_pandas()
    dropout_count = predictions.dropped.sum()
    auc = (
        predictions.risk.rank()[predictions.dropped].mean() - (dropout_count + 1) / 2
    ) / (len(predictions) - dropout_count)
    assert dropout_count >= 500
    assert auc >= 0.62


def test_dropout_labels_match_brute_force_and_risks_do_not_leak_future_data(
    spark, awkward_dir
):
    measurements_df = read_table(spark, awkward_dir, MEASUREMENTS)
    readings = measurements_df.select("datetime", "du_id").toArrow().to_pandas()
    expected = []
    for time, du_id in readings[readings.datetime >= TODAY].itertuples(index=False):
        ids_in_horizon = readings.du_id[
            readings.datetime.between(
                time, time + pd.Timedelta(minutes=5), inclusive="right"
            )
        ]
        if len(ids_in_horizon):
            expected.append((time, du_id, du_id not in set(ids_in_horizon)))

    predictions = collect_sorted_rows(dropout.dropout_risk(measurements_df, TODAY))

    assert [row[:3] for row in predictions] == sorted(expected)
    risks = {row[:2]: row[3] for row in predictions}
    assert all(0 <= risk <= 1 for risk in risks.values())
    early_predictions = collect_sorted_rows(
        dropout.dropout_risk(
            measurements_df.where(col("datetime") < timestamp_lit(TODAY + 3 * MINUTE)),
            TODAY,
        )
    )
    assert early_predictions
    assert [row[3] for row in early_predictions] == pytest.approx(
        [risks[row[:2]] for row in early_predictions]
    )
