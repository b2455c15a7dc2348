"""Filter, explode and average stored power spectra.

A spectrum's power values align by position with the frequency axis for its `len`. Arrays may be null,
shorter or longer than the axis, and may contain nulls. Axes merge only at exactly equal frequencies.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    try_divide,
)

from fleetpulse.functions.arrays import or_empty
from fleetpulse.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    TimestampLike,
    Period,
    bucket,
    subtract_month,
    timestamp_lit,
    format_utc,
)
from fleetpulse.operators.ordered import number_rows
from fleetpulse.operators.selection import (
    filter_by_devices,
    observed_devices,
    filter_by_period,
)
from fleetpulse.schemas import CHANNELS, POWERS

# Spectrum panel settings: the cut-off at or below which frequencies are excluded, the margin on either
# side of a selected time, the option that selects the whole period, and the default period length.
LOW_CUT_OFF = 0.1
SELECTED_TIME_MARGIN = MINUTE
ALL_TIMES = "All"
DEFAULT_PERIOD_LENGTH = 7 * DAY

POINT_POWERS = tuple(f"p{channel}" for channel in CHANNELS)
WEIGHTED_POWERS = tuple(f"weighted_{channel}" for channel in CHANNELS)
MEAN_POWERS = tuple(f"chan_{channel}" for channel in CHANNELS)
TIER_CHANNELS = ("chan_x", "chan_y", "chan_z")


def resolve_period(
    period: Period | None = None, at: TimestampLike = ALL_TIMES
) -> Period:
    """Return the period around `at` if a time is selected, otherwise `period` (default: the last seven days)."""
    if at != ALL_TIMES:
        return Period.around(at, SELECTED_TIME_MARGIN)
    return period or Period.last(DEFAULT_PERIOD_LENGTH)


def select_spectra(
    spectra: DataFrame,
    period: Period | None = None,
    du_ids: Collection[int] | None = None,
    at: TimestampLike = ALL_TIMES,
) -> DataFrame:
    """Filter spectra by period or selected time, and optionally by device."""
    return filter_by_devices(
        filter_by_period(spectra, resolve_period(period, at)), du_ids
    )


def devices_in_range(spectra: DataFrame, period: Period) -> DataFrame:
    """Return the devices with a spectrum in the period, sorted by du_id."""
    return observed_devices(filter_by_period(spectra, period)).orderBy("du_id")


def spectrum_times(spectra: DataFrame, period: Period) -> DataFrame:
    """Return the time picker options: 'All', then each second with a spectrum, newest first."""
    labels = (
        filter_by_period(spectra, period)
        .select(format_utc(col("datetime")).alias("time_str"))
        .distinct()
    )
    options = labels.union(
        spectra.sparkSession.range(1, numPartitions=1).select(lit(ALL_TIMES))
    )
    return number_rows(options, col("time_str") != ALL_TIMES, desc("time_str")).rows


def attach_axis(spectra: DataFrame, axes: DataFrame) -> DataFrame:
    """Add `freq`, the frequency axis of each spectrum. Spectra without a matching axis are dropped."""
    return spectra.join(axes, "len").select(*spectra.columns, "freq")


def axis_points(
    spectra: DataFrame, axes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Explode each spectrum to one row per frequency bin: `columns`, 1-based idx, freq and powers p0 to p3."""
    points = attach_axis(spectra, axes).select(
        "*", posexplode("freq").alias("_at", "_freq")
    )
    powers = (
        get(array, "_at").alias(name) for array, name in zip(POWERS, POINT_POWERS)
    )
    return points.select(
        *columns, (col("_at") + 1).alias("idx"), col("_freq").alias("freq"), *powers
    )


def band_points(
    spectra: DataFrame, axes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the `axis_points` above the low-frequency cut-off."""
    return axis_points(spectra, axes, *columns).filter(col("freq") > LOW_CUT_OFF)


def unpivot_channels(
    points: DataFrame, keys: Sequence[str], value_col: str = "power"
) -> DataFrame:
    """Unpivot the columns p0 to p3 into four rows of (`keys`, channel, `value_col`)."""
    return points.select(
        *keys, posexplode(F.array(*POINT_POWERS)).alias("channel", value_col)
    )


def explode_spectra(spectra: DataFrame, axes: DataFrame) -> DataFrame:
    """Explode spectra to long format, null-padding each spectrum's five arrays to the length of the longest."""
    arrays = dict(zip(("freq", *POINT_POWERS), ("freq", *POWERS)))
    zipped = arrays_zip(
        *(or_empty(array).alias(name) for name, array in arrays.items())
    )
    points = attach_axis(spectra, axes).select(
        "datetime", "du_id", "weight", posexplode(zipped).alias("at", "point")
    )
    return points.select(
        "datetime", "du_id", (col("at") + 1).alias("idx"), "weight", "point.*"
    )


def explode_by_index(
    spectra: DataFrame, axes: DataFrame, channels: Sequence[str] = POWERS[:3]
) -> DataFrame:
    """Explode three channels to long format, with one row per element of the first channel."""
    points = attach_axis(spectra, axes).select(
        "*", posexplode(channels[0]).alias("at", "_first")
    )
    return points.select(
        "datetime",
        "du_id",
        (col("at") + 1).alias("idx"),
        get("freq", "at").alias("frequency"),
        *(
            get(array, "at").alias(name)
            for array, name in zip(channels, TIER_CHANNELS, strict=True)
        ),
    )


def weighted_sums(
    spectra: DataFrame, axes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute total_weight and each channel's weighted power sum per `keys` and frequency. The sums are additive."""
    sums = (
        F.sum(col(power) * col("weight")).alias(name)
        for power, name in zip(POINT_POWERS, WEIGHTED_POWERS)
    )
    points = band_points(spectra, axes, *keys, "weight")
    return points.groupBy(*keys, "freq").agg(
        F.sum("weight").alias("total_weight"), *sums
    )


def weighted_means(sums: DataFrame) -> DataFrame:
    """Convert `weighted_sums` output to the weighted means chan_0 to chan_3.

    The channels share one denominator, so a missing power value lowers its channel's mean.
    """
    means = {
        mean_col: try_divide(sum_col, "total_weight")
        for mean_col, sum_col in zip(MEAN_POWERS, WEIGHTED_POWERS)
    }
    return sums.withColumns(means).drop(*WEIGHTED_POWERS)


def weighted_spectrum(
    spectra: DataFrame,
    axes: DataFrame,
    period: Period | None = None,
    du_ids: Collection[int] | None = None,
    at: TimestampLike = ALL_TIMES,
) -> DataFrame:
    """Compute the weighted mean power per device and frequency for the spectra returned by `select_spectra`."""
    sums = weighted_sums(select_spectra(spectra, period, du_ids, at), axes, ["du_id"])
    return weighted_means(sums).drop("total_weight")


def fleet_spectrogram(spectra: DataFrame, axes: DataFrame) -> DataFrame:
    """Compute the fleet-wide weighted mean power and contributing device count per hour and frequency.

    Devices are counted per combination of axes before the axes are exploded; a distinct count on
    the exploded points would shuffle every one of them.
    """
    hourly = spectra.withColumn("time", bucket("datetime", HOUR))
    axis_combinations = (
        hourly.join(axes, "len", "left_semi")
        .groupBy("time", "du_id")
        .agg(sort_array(collect_set("len")).alias("lens"))
        .groupBy("time", "lens")
        .count()
    )
    device_counts = (
        attach_axis(axis_combinations.withColumn("len", explode("lens")), axes)
        .select("time", "lens", "count", explode("freq").alias("freq"))
        .distinct()
        .groupBy("time", "freq")
        .agg(F.sum("count").alias("n_devices"))
    )
    means = weighted_means(weighted_sums(hourly, axes, ["time"])).drop("total_weight")
    return device_counts.join(means, ["time", "freq"])


def recent_tier(spectra: DataFrame, axes: DataFrame, now: TimestampLike) -> DataFrame:
    """Return the spectra from one calendar month before `now` onwards, in long format."""
    return explode_by_index(
        spectra.filter(col("datetime") >= timestamp_lit(subtract_month(now))), axes
    )


def tiered_spectrum(
    recent: DataFrame,
    spectra: DataFrame,
    axes: DataFrame,
    now: TimestampLike,
    period: Period,
    du_ids: Collection[int] | None = None,
    at: TimestampLike = ALL_TIMES,
) -> DataFrame:
    """Compute unweighted mean spectra separately for two tiers: the pre-exploded last month and older arrays."""
    is_recent = col("datetime") >= timestamp_lit(subtract_month(now))
    recent_points = recent.filter(is_recent).withColumn("tier", lit("recent"))
    old_points = explode_by_index(spectra.filter(~is_recent), axes).withColumn(
        "tier", lit("old")
    )
    points = select_spectra(recent_points.unionByName(old_points), period, du_ids, at)
    return (
        points.filter(col("frequency") > LOW_CUT_OFF)
        .groupBy("du_id", "tier", "frequency")
        .agg(
            count("*").alias("n_points"),
            *(avg(channel).alias(channel) for channel in TIER_CHANNELS),
        )
    )
