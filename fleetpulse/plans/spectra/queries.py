"""Queries on the stored power spectra."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.time import TimestampLike, Period
from fleetpulse.jobs import dashboards, shapes
from fleetpulse.models import spectrum_shapes
from fleetpulse.operators import baseline, radio_health, sketches, spectra, waveforms
from fleetpulse.plans.defaults import LAST_7_DAYS, NOW
from fleetpulse.plans.workspace import with_sized_session
from fleetpulse.schemas import FREQUENCY_AXES, MEASUREMENTS, RAW_SAMPLES, SPECTRA
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import read_table

PICKED_TIME = "2025-03-30 06:15:00"
BOTH_TIERS_PERIOD = Period.between("2025-03-01", NOW)


def _read_spectra_and_axes(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SPECTRA, period), read_table(
        spark, data_dir, FREQUENCY_AXES
    )


def weighted_spectrum(
    spark: SparkSession,
    data_dir: str,
    period: Period = LAST_7_DAYS,
    du_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return the spectrum panel data: weighted mean power per device and frequency on all four channels."""
    return spectra.weighted_spectrum(
        *_read_spectra_and_axes(spark, data_dir, period), period, du_ids
    )


def weighted_spectrum_at(
    spark: SparkSession,
    data_dir: str,
    timestamp: TimestampLike = PICKED_TIME,
    period: Period = LAST_7_DAYS,
    du_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return the spectrum panel data within a minute of `timestamp`; 'All' selects the whole period."""
    return weighted_spectrum(
        spark, data_dir, spectra.resolve_period(period, timestamp), du_ids
    )


def spectrum_dashboard(
    spark: SparkSession, data_dir: str, period: Period = LAST_7_DAYS
) -> DataFrame:
    """Refresh the spectrum panel and its filter options, and return the spectral peak per device and channel."""
    store = Store.temporary(spark)
    dashboards.refresh_spectrum_dashboard(
        store, *_read_spectra_and_axes(spark, data_dir, period), period
    )
    return dashboards.spectrum_legend(store)


def select_spectra(
    spark: SparkSession,
    data_dir: str,
    period: Period = LAST_7_DAYS,
    du_ids: Collection[int] | None = None,
    timestamp: TimestampLike = spectra.ALL_TIMES,
) -> DataFrame:
    """Export the spectrum panel's source spectra, each joined to its frequency axis."""
    spectra_df, axes_df = _read_spectra_and_axes(
        spark, data_dir, spectra.resolve_period(period, timestamp)
    )
    return spectra.attach_axis(
        spectra.select_spectra(spectra_df, period, du_ids, timestamp), axes_df
    )


def devices_in_range(
    spark: SparkSession, data_dir: str, period: Period = LAST_7_DAYS
) -> DataFrame:
    """Return the dashboard's device filter options: devices with a spectrum in the period."""
    return spectra.devices_in_range(
        read_table(spark, data_dir, SPECTRA, period), period
    )


def spectrum_times(
    spark: SparkSession, data_dir: str, period: Period = LAST_7_DAYS
) -> DataFrame:
    """Return the dashboard's time filter options: 'All', then the spectrum timestamps in descending order."""
    return spectra.spectrum_times(read_table(spark, data_dir, SPECTRA, period), period)


def explode_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all spectra to long format, with one row per array position and one column per channel."""
    return spectra.explode_spectra(*_read_spectra_and_axes(spark, data_dir))


def expand_recent_spectra(
    spark: SparkSession, data_dir: str, timestamp: TimestampLike = NOW
) -> DataFrame:
    """Materialize the last month of spectra in long format so that panels do not have to explode arrays."""
    store = Store.temporary(spark)
    dashboards.refresh_recent_spectra(
        store, *_read_spectra_and_axes(spark, data_dir), timestamp
    )
    return store[dashboards.RECENT_SPECTRA].read()


def tiered_spectrum(
    spark: SparkSession,
    data_dir: str,
    period: Period = BOTH_TIERS_PERIOD,
    du_ids: Collection[int] | None = None,
    use_stored_tier: bool = False,
) -> DataFrame:
    """Return each device's unweighted mean spectrum, separately for the period's last month and for older data.

    If `use_stored_tier` is set, `data_dir` must be a store; the last month is read from its exploded recent tier.
    """
    if use_stored_tier:
        return dashboards.read_tiered_panel(
            Store(spark, data_dir), period, du_ids
        ).drop("n_points")
    spectra_df, axes_df = _read_spectra_and_axes(spark, data_dir, period)
    recent_df = spectra.recent_tier(spectra_df, axes_df, period.end)
    return spectra.tiered_spectrum(
        recent_df, spectra_df, axes_df, period.end, period, du_ids
    ).drop("n_points")


def fleet_spectrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site's radio background: weighted mean power per hour and frequency across all devices."""
    return spectra.fleet_spectrogram(*_read_spectra_and_axes(spark, data_dir))


def spectra_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spectra that the spectrum panel drops or that bias its mean low, by device and fault type."""
    return radio_health.spectra_quality_audit(*_read_spectra_and_axes(spark, data_dir))


def interference_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect narrowband interference lines in each device's mean spectrum."""
    return radio_health.interference_lines(*_read_spectra_and_axes(spark, data_dir))


def channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dead and noisy channels by comparing each device's mean power with the fleet's."""
    return radio_health.channel_health(*_read_spectra_and_axes(spark, data_dir))


def clipped_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline spectrum with transients removed."""
    return baseline.clipped_spectrum(*_read_spectra_and_axes(spark, data_dir))


@with_sized_session(SPECTRA, MEASUREMENTS)
def spectra_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each spectrum's power levels to the last known temperature and voltage to study their effect on gain."""
    measurements = read_table(spark, data_dir, MEASUREMENTS)
    return radio_health.spectra_with_conditions(
        *_read_spectra_and_axes(spark, data_dir), measurements
    )


@with_sized_session(RAW_SAMPLES)
def waveform_noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's hourly baseline, noise and peak to detect offsets and spikes in the raw waveforms."""
    return waveforms.waveform_noise(read_table(spark, data_dir, RAW_SAMPLES))


def approx_spectrum_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's noise envelope: lower, median and upper power quantiles per channel and frequency."""
    return sketches.spectrum_quantiles(*_read_spectra_and_axes(spark, data_dir))


def spectrum_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each spectrum by its residual after accounting for the fleet's typical variation."""
    return spectrum_shapes.anomaly_scores(
        spectrum_shapes.band_features(*_read_spectra_and_axes(spark, data_dir))
    )


def spectrum_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spectra into four groups by shape to identify hardware families, and store the mean shapes."""
    return shapes.refresh_mean_shapes(
        Store.temporary(spark), *_read_spectra_and_axes(spark, data_dir)
    )
