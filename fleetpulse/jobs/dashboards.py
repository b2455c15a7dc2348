"""Serving tables for dashboards. Each table is refreshed atomically, so readers never see a partial write."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from fleetpulse.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    TimestampLike,
    Period,
    floor_instant,
    subtract_month,
    timestamp_lit,
)
from fleetpulse.operators import availability, report, resample
from fleetpulse.operators import spectra as spectrum
from fleetpulse.operators.ordered import number_rows
from fleetpulse.operators.sketches import hourly_device_sketches
from fleetpulse.runtime import run_concurrently
from fleetpulse.schemas import (
    DEVICES,
    FREQUENCY_AXES,
    MEASUREMENTS,
    METRICS,
    SPECTRA,
    Schema,
)
from fleetpulse.sources.store import Store, Table

DEFAULT_LENGTH = 30 * DAY

_PANEL_KEY_COLUMNS = {"time": "timestamp", "du_id": "bigint"}
_MEAN_COLUMNS = dict.fromkeys(METRICS, "double")

SENSOR_PANELS = Schema("sensor_panels", _PANEL_KEY_COLUMNS | _MEAN_COLUMNS)
ACTIVE_DEVICES_PANEL = Schema(
    "active_devices_panel", {"time": "timestamp", "count": "bigint", "band": "int"}
)
GAUGE_PANELS = Schema(
    "gauge_panels", {"du_id": "bigint", "binned": "double", "effective": "double"}
)

SPECTRUM_PANEL = Schema(
    "spectrum_panel",
    {"du_id": "bigint", "freq": "double"}
    | dict.fromkeys(spectrum.MEAN_POWERS, "double"),
)
DEVICE_CHOICES = Schema("device_choices", {"du_id": "bigint"})
TIME_CHOICES = Schema("time_choices", {"time_str": "string", "position": "bigint"})

ZOOM_ROLLUPS = Schema(
    "ladder_rollups",
    {"width_minutes": "int", **_PANEL_KEY_COLUMNS, "n_rows": "bigint", **_MEAN_COLUMNS},
    key=("width_minutes", *_PANEL_KEY_COLUMNS),
    dated_by="time",
    split_by="width_minutes",
    bucketed=True,
)
DEVICE_SKETCHES = Schema(
    "device_sketches", {"time": "timestamp", "n_rows": "bigint", "sketch": "binary"}
)
TEMPERATURE_MATRIX = Schema(
    "temperature_matrix", {"time": "timestamp", "temperatures": "array<double>"}
)
MATRIX_DEVICES = Schema(
    "temperature_matrix_devices", {"position": "bigint", "du_id": "bigint"}
)
RECENT_SPECTRA = Schema(
    "recent_spectra",
    {"datetime": "timestamp", "du_id": "bigint", "idx": "int", "frequency": "double"}
    | dict.fromkeys(spectrum.TIER_CHANNELS, "double"),
    dated_by="datetime",
    hourly=True,
)


def refresh_environment_dashboard(
    store: Store,
    measurements: DataFrame,
    devices: DataFrame,
    period: Period | None = None,
) -> None:
    """Write the temperature, voltage, active-device and gauge panels, by default for the last 30 days."""
    period = period or Period.last(DEFAULT_LENGTH)
    hourly_counts = resample.active_devices_hourly(measurements, period)
    active_devices = report.threshold_bands(
        hourly_counts, "count", report.ACTIVE_DEVICE_THRESHOLDS
    )
    run_concurrently(
        store.spark,
        lambda: store[SENSOR_PANELS].overwrite(
            resample.bucketed_grid(measurements, devices, period)
        ),
        lambda: store[ACTIVE_DEVICES_PANEL].overwrite(active_devices),
        lambda: store[GAUGE_PANELS].overwrite(
            availability.registered_availability(measurements, devices, period)
        ),
    )


def environment_legend(store: Store) -> DataFrame:
    """Return each device's per-metric minimum and maximum and its gauge values from the stored panels."""
    min_max_aggs = (
        agg_fn(metric).alias(f"{metric}_{suffix}")
        for metric in METRICS
        for suffix, agg_fn in (("min", F.min), ("max", F.max))
    )
    legends = store[SENSOR_PANELS].read().groupBy("du_id").agg(*min_max_aggs)
    return (
        store[GAUGE_PANELS]
        .read()
        .join(legends, "du_id", "left")
        .select(*legends.columns, "binned", "effective")
        .withColumnsRenamed(
            {"binned": "uptime_percentage", "effective": "effective_percentage"}
        )
    )


def refresh_spectrum_dashboard(
    store: Store,
    spectra: DataFrame,
    axes: DataFrame,
    period: Period | None = None,
    du_ids: Collection[int] | None = None,
    selected_time: TimestampLike = spectrum.ALL_TIMES,
) -> None:
    """Write the spectrum panel and its device and time choices, by default for the last seven days."""
    period = spectrum.resolve_period(period)
    run_concurrently(
        store.spark,
        lambda: store[SPECTRUM_PANEL].overwrite(
            spectrum.weighted_spectrum(spectra, axes, period, du_ids, selected_time)
        ),
        lambda: store[DEVICE_CHOICES].overwrite(
            spectrum.devices_in_range(spectra, period)
        ),
        lambda: store[TIME_CHOICES].overwrite(spectrum.spectrum_times(spectra, period)),
    )


def spectrum_legend(store: Store) -> DataFrame:
    """Return each selectable device's frequency count and the peak power and peak frequency of each channel."""
    peak_aggs = []
    for channel, power in enumerate(map(col, spectrum.MEAN_POWERS)):
        lowest_peak_freq = max_by(
            "freq", when(power.isNotNull(), struct(power, -col("freq")))
        )
        peak_aggs += [
            F.max(power).alias(f"peak_{channel}"),
            lowest_peak_freq.alias(f"peak_freq_{channel}"),
        ]
    points = (
        store[DEVICE_CHOICES]
        .read()
        .unionByName(store[SPECTRUM_PANEL].read(), allowMissingColumns=True)
    )
    return points.groupBy("du_id").agg(count("freq").alias("frequencies"), *peak_aggs)


def refresh_dashboards(store: Store, period: Period | None = None) -> None:
    """Refresh both dashboards from the store's tables, reading only the date partitions they display."""
    environment_period = period or Period.last(DEFAULT_LENGTH)
    spectrum_period = spectrum.resolve_period(period)
    refresh_environment_dashboard(
        store,
        store[MEASUREMENTS].scan(environment_period.widened(DAY)),
        store[DEVICES].read(),
        environment_period,
    )
    refresh_spectrum_dashboard(
        store,
        store[SPECTRA].scan(spectrum_period),
        store[FREQUENCY_AXES].read(),
        spectrum_period,
    )


def _refresh_since(table: Table, rows: DataFrame, since: TimestampLike | None) -> None:
    """Overwrite the table with `rows`. If `since` is given, leave earlier date partitions unchanged."""
    if since is None:
        table.overwrite(rows)
        return
    first_day = floor_instant(since, DAY)
    changed_rows = rows.filter(col(table.schema.dated_by) >= timestamp_lit(first_day))
    table.replace_dates(
        changed_rows, {day for day in table.dates() if day >= first_day.date()}
    )


def refresh_zoom_rollups(
    store: Store, measurements: DataFrame, changed_since: TimestampLike | None = None
) -> None:
    """Write the means at all five zoom levels, for all dates or incrementally from the date of `changed_since`."""
    if changed_since is not None:
        measurements = measurements.filter(
            col("datetime") >= timestamp_lit(floor_instant(changed_since, DAY))
        )
    _refresh_since(
        store[ZOOM_ROLLUPS], resample.bucket_ladder_rollups(measurements), changed_since
    )


def read_zoom_rollup(store: Store, period: Period) -> DataFrame:
    """Read the stored means for a chart of `period`, scanning only the partitions for its bucket width and dates."""
    width = resample.bucket_width(period)
    return (
        store[ZOOM_ROLLUPS]
        .scan(period.floored(width))
        .filter(col("width_minutes") == width // MINUTE)
    )


def refresh_recent_spectra(
    store: Store,
    spectra: DataFrame,
    axes: DataFrame,
    now: TimestampLike,
    changed_since: TimestampLike | None = None,
) -> None:
    """Store the spectra for the month before `now` in long format, and delete older rows.

    If `changed_since` is given, earlier dates are not recomputed.
    """
    table = store[RECENT_SPECTRA]
    _refresh_since(table, spectrum.recent_tier(spectra, axes, now), changed_since)
    cutoff = subtract_month(now)
    expiring_dates = {day for day in table.dates() if day <= cutoff.date()}
    if changed_since is not None and expiring_dates:
        table.replace_dates(
            table.read({cutoff.date()}).filter(
                col("datetime") >= timestamp_lit(cutoff)
            ),
            expiring_dates,
        )


def read_tiered_panel(
    store: Store, period: Period, du_ids: Collection[int] | None = None
) -> DataFrame:
    """Compute `tiered_spectrum` using the stored recent tier, which must cover the month before the period's end."""
    recent = store[RECENT_SPECTRA].scan(period)
    spectra = store[SPECTRA].scan(period)
    return spectrum.tiered_spectrum(
        recent, spectra, store[FREQUENCY_AXES].read(), period.end, period, du_ids
    )


def refresh_device_sketches(store: Store, measurements: DataFrame) -> None:
    """Store one small sketch per hour for estimating the active-device count over any time range."""
    store[DEVICE_SKETCHES].overwrite(hourly_device_sketches(measurements))


def refresh_temperature_matrix(
    store: Store, measurements: DataFrame, devices: DataFrame
) -> None:
    """Store the hour-by-device matrix of mean temperatures and its position-to-device mapping."""
    matrix_table = store[TEMPERATURE_MATRIX]
    hourly_means = resample.bucket_means(measurements, HOUR, ["temperature"])
    run_concurrently(
        store.spark,
        lambda: matrix_table.overwrite(
            report.device_matrix(hourly_means, devices, "temperature", "temperatures")
        ),
        lambda: store[MATRIX_DEVICES].overwrite(
            number_rows(devices.select("du_id"), "du_id").rows
        ),
    )
