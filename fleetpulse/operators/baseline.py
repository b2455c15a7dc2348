"""Per-device baseline spectra computed by iterative sigma clipping.

A *series* is all power values for one device, channel and frequency. Each iteration drops values
more than `sigmas` population standard deviations from the mean of the remaining values, until none
are dropped. Series that fit in memory are clipped within a single task. Series from high-volume
devices stay distributed and need one aggregation per iteration. Both strategies are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnan, least, stddev_pop

from fleetpulse.operators.spectra import POINT_POWERS, band_points, unpivot_channels
from fleetpulse.runtime import broadcast_if_small, checkpoint

SIGMAS = 3.0

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
TOLERANCE_FACTOR = 1 + 1e-12

# Maximum spectra per device for in-memory clipping: about 100 MB per frequency.
SPECTRA_PER_TASK = 2_000_000

_SERIES_KEY = ("du_id", "channel", "freq")
_RESULT_SCHEMA = "du_id bigint, channel int, freq double, n_total bigint, n_kept bigint, power double"


def _sigma_clip_in_partitions(points: DataFrame, sigmas: float) -> DataFrame:
    def sigma_clip(
        values: np.ndarray, series_ids: np.ndarray, n_series: int
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(n_series, np.int64)
        means = np.zeros(n_series)
        while len(values):
            n = np.bincount(series_ids, minlength=n_series)
            counts[n > 0] = n[n > 0]
            means[n > 0] = np.bincount(series_ids, values, n_series)[n > 0] / n[n > 0]
            sq_deviations = (values - means[series_ids]) ** 2
            is_outlier = (
                sq_deviations * n[series_ids]
                > sigmas**2
                * np.bincount(series_ids, sq_deviations, n_series)[series_ids]
            )
            active_mask = (np.bincount(series_ids[is_outlier], minlength=n_series) > 0)[
                series_ids
            ] & ~is_outlier
            values = values[active_mask]
            series_ids = series_ids[active_mask]
        return counts, means

    def compute_baselines(table: pa.Table) -> Iterator[pa.RecordBatch]:
        du_id = table["du_id"].to_numpy()
        freq = table["freq"].to_numpy()
        is_start = np.append(True, (du_id[1:] != du_id[:-1]) | (freq[1:] != freq[:-1]))
        series_ids = np.cumsum(is_start) - 1
        n_series = is_start.sum()
        for channel, power_col in enumerate(POINT_POWERS):
            valid_series_ids = series_ids[table[power_col].is_valid().to_numpy()]
            n_total = np.bincount(valid_series_ids, minlength=n_series)
            n_kept, power = sigma_clip(
                table[power_col].drop_null().to_numpy(), valid_series_ids, n_series
            )
            key = {
                "du_id": du_id[is_start],
                "channel": np.full(n_series, channel, np.int32),
                "freq": freq[is_start],
            }
            yield pa.record_batch(
                {**key, "n_total": n_total, "n_kept": n_kept, "power": power}
            ).filter(n_total > 0)

    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Clip complete series, buffering each batch's last (du_id, freq) group as it may span batches."""
        buffered = []
        for batch in batches:
            du_id = batch["du_id"].to_numpy()
            freq = batch["freq"].to_numpy()
            if last_group_start := np.argmax((du_id == du_id[-1]) & (freq == freq[-1])):
                yield from compute_baselines(
                    pa.Table.from_batches([*buffered, batch[:last_group_start]])
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from compute_baselines(pa.Table.from_batches(buffered))

    partitioned = points.select("du_id", "freq", *POINT_POWERS).repartition(
        "du_id", "freq"
    )
    return partitioned.sortWithinPartitions("du_id", "freq").mapInArrow(
        clip_partition, _RESULT_SCHEMA
    )


def _sigma_clip_by_aggregation(points: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip with one distributed aggregation per iteration.

    The retained values of a series always form an interval, so each iteration only narrows its bounds.
    """

    def compute_stats(values: DataFrame, n_total: Column) -> DataFrame:
        min_value = F.min("value")
        max_value = F.max("value")
        low, high = (
            avg("value") + sign * sigmas * stddev_pop("value") for sign in (-1, 1)
        )
        return values.groupBy(*_SERIES_KEY).agg(
            n_total.alias("n_total"),
            count("*").alias("n_kept"),
            avg("value").alias("power"),
            greatest(low, min_value).alias("low"),
            least(high, max_value).alias("high"),
            (
                (min_value < max_value)
                & ~isnan(low)
                & ((min_value < low) | (max_value > high))
            ).alias("has_outliers"),
        )

    values = unpivot_channels(points, ["du_id", "freq"], "value").filter(
        col("value").isNotNull()
    )
    stats = checkpoint(compute_stats(values, count("*")))
    while n_unconverged := stats.filter("has_outliers").count():
        bounds = stats.filter("has_outliers").select(
            *_SERIES_KEY, "n_total", "low", "high"
        )
        inliers = values.join(
            broadcast_if_small(bounds, n_unconverged), list(_SERIES_KEY)
        ).filter("value BETWEEN low AND high")
        updated_stats = stats.filter("NOT has_outliers").union(
            compute_stats(inliers, F.max("n_total"))
        )
        stats = checkpoint(updated_stats.hint("rebalance"))
    return stats.select(*_SERIES_KEY, "n_total", "n_kept", "power")


def clipped_spectrum(
    spectra: DataFrame,
    axes: DataFrame,
    sigmas: float = SIGMAS,
    spectra_per_task: int = SPECTRA_PER_TASK,
) -> DataFrame:
    """Return each series' total count, along with its count and mean power after clipping outliers."""
    if sigmas < 1:
        raise ValueError("with sigmas under 1, a pass could remove a whole series")
    skewed_devices = checkpoint(
        spectra.groupBy("du_id")
        .count()
        .filter(col("count") > spectra_per_task)
        .select("du_id")
    )
    n_skewed = skewed_devices.count()
    if not n_skewed:
        return _sigma_clip_in_partitions(
            band_points(spectra, axes, "du_id"), sigmas * TOLERANCE_FACTOR
        )
    skewed_devices = broadcast_if_small(skewed_devices, n_skewed)
    regular_points, skewed_points = (
        band_points(spectra.join(skewed_devices, "du_id", how), axes, "du_id")
        for how in ("anti", "semi")
    )
    return _sigma_clip_in_partitions(regular_points, sigmas * TOLERANCE_FACTOR).union(
        _sigma_clip_by_aggregation(skewed_points, sigmas * TOLERANCE_FACTOR)
    )
