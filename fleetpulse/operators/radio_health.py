"""Detect faulty channels, interference and data quality issues in stored spectra. Averages are unweighted."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from fleetpulse.functions.arrays import mean_at, positions_between
from fleetpulse.operators.as_of import with_last_known
from fleetpulse.operators.ordered import values_at_ranks
from fleetpulse.operators.selection import observed_devices
from fleetpulse.operators.spectra import (
    LOW_CUT_OFF,
    POINT_POWERS,
    axis_points,
    band_points,
    unpivot_channels,
)
from fleetpulse.runtime import broadcast_if_small, checkpoint
from fleetpulse.schemas import CHANNELS, METRICS, POWERS

LINE_RATIO = 3
HEALTH_RATIO = 10


def spectra_quality_audit(spectra: DataFrame, axes: DataFrame) -> DataFrame:
    """Count, per device, the spectra that the spectrum panel drops or that bias its averages low."""
    joined = spectra.join(
        axes.select("len", array_size("freq").alias("axis_size")), "len", "left"
    )
    failure_conditions = {
        "no_axis": col("axis_size").isNull(),
        "bad_weight": coalesce("weight", lit(0)) <= 0,
        "null_channel": reduce(or_, (col(power_col).isNull() for power_col in POWERS)),
        "ragged": reduce(
            or_, (array_size(power_col) != col("axis_size") for power_col in POWERS)
        ),
        "null_element": reduce(
            or_, (exists(power_col, isnull) for power_col in POWERS)
        ),
    }
    failure_counts = (
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    )
    return joined.groupBy("du_id").agg(count("*").alias("n_spectra"), *failure_counts)


def _mean_powers(points: DataFrame, *keys: str) -> DataFrame:
    return points.groupBy(*keys).agg(
        *(avg(power_col).alias(power_col) for power_col in POINT_POWERS)
    )


def interference_lines(
    spectra: DataFrame, axes: DataFrame, ratio: float = LINE_RATIO
) -> DataFrame:
    """Find frequency bins in each device's mean spectrum with more than `ratio` times the power of both neighbours."""
    bin_key = ("du_id", "len", "idx", "freq")
    means = _mean_powers(axis_points(spectra, axes, "du_id", "len"), *bin_key)
    freq_window = Window.partitionBy("du_id", "len", "channel").orderBy("idx")
    points = unpivot_channels(means, bin_key).withColumns(
        {
            "below": lag("power").over(freq_window),
            "above": lead("power").over(freq_window),
        }
    )
    neighbour_max = greatest("below", "above")
    is_line = (
        (col("below") > 0) & (col("above") > 0) & (col("power") > ratio * neighbour_max)
    )
    return points.filter(is_line & (col("freq") > LOW_CUT_OFF)).select(
        "du_id",
        "len",
        "channel",
        "idx",
        "freq",
        "power",
        (col("power") / neighbour_max).alias("ratio"),
    )


def channel_health(
    spectra: DataFrame, axes: DataFrame, ratio: float = HEALTH_RATIO
) -> DataFrame:
    """Classify each channel as missing, dead, noisy or ok by comparing its mean power to the exact fleet median."""
    means = _mean_powers(band_points(spectra, axes, "du_id"), "du_id")
    channels = checkpoint(
        unpivot_channels(
            observed_devices(spectra).join(means, "du_id", "left"), ["du_id"]
        )
    )
    median_ranks = {"lower": ceil(col("n") / 2), "upper": floor(col("n") / 2) + 1}
    medians = values_at_ranks(channels, ["channel"], "power", median_ranks).select(
        "channel", ((col("lower") + col("upper")) / 2).alias("fleet_median")
    )
    power = col("power")
    median = col("fleet_median")
    status = (
        when(power.isNull(), "missing")
        .when(power < median / ratio, "dead")
        .when(power > median * ratio, "noisy")
        .otherwise("ok")
    )
    joined = channels.join(
        broadcast_if_small(medians, len(CHANNELS)), "channel", "left"
    )
    return joined.select(
        "du_id", "channel", "power", "fleet_median", status.alias("status")
    )


def spectra_with_conditions(
    spectra: DataFrame, axes: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return each spectrum's mean in-band power per channel, with the device's last known temperature and voltage."""
    band_indices = axes.select(
        "len", positions_between("freq", LOW_CUT_OFF).alias("in_band")
    )
    levels = spectra.join(band_indices, "len", "left").select(
        "datetime",
        "du_id",
        *(
            mean_at(power_col, "in_band").alias(f"level_{channel}")
            for channel, power_col in zip(CHANNELS, POWERS)
        ),
    )
    return with_last_known(levels, measurements, METRICS)
