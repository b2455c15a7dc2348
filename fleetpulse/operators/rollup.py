"""Deduplicate raw samples and roll them up to one row per device and minute."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    collect_list,
    count,
    expr,
    flatten,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unix_micros,
    when,
)

from fleetpulse.functions.arrays import longest
from fleetpulse.functions.signal import fft_power
from fleetpulse.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    bucket,
    time_bucket_index,
    micros,
)
from fleetpulse.schemas import FACT_KEY, METRICS, POWERS, TRACES

SAMPLE_RATE = 500
PARTIAL_SUM_INTERVAL = SECOND / 100

# Beyond this many microseconds from the epoch, a sample's day no longer fits in 64 bits.
MAX_TIMESTAMP_MICROS = 2**63 - micros(DAY)


def has_key() -> Column:
    """Check that a raw row has a non-null device ID and timestamp."""
    return F.col("du_id").isNotNull() & F.col("ts").isNotNull()


def is_loadable() -> Column:
    """Check that a raw row has a key and a timestamp that can be bucketed by minute and day without overflow."""
    return has_key() & unix_micros("ts").between(
        -MAX_TIMESTAMP_MICROS, MAX_TIMESTAMP_MICROS
    )


def with_minute(samples: DataFrame) -> DataFrame:
    """Add `datetime`, the sample timestamp truncated to the minute."""
    return samples.withColumn("datetime", bucket("ts", MINUTE))


def _keep_first_received(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[Column]
) -> DataFrame:
    arrival_window = Window.partitionBy(*keys).orderBy(
        "received_at", "filename", "entry_no", *tiebreakers
    )
    return (
        df.withColumn("_copy", row_number().over(arrival_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def deduplicate_samples(raw_samples: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Keep the first row received for each (du_id, ts), dropping rows that are not loadable.

    Spark keeps only the first row per key in each task before the shuffle, so heavily
    duplicated keys do not cause skew.
    """
    return _keep_first_received(
        raw_samples.filter(is_loadable()), ("ts", "du_id"), tiebreakers
    )


def samples_by_minute(
    raw_samples: DataFrame, *tiebreakers: Column, keep_unloadable: bool = False
) -> DataFrame:
    """Deduplicate as in `deduplicate_samples`, add the minute, and sort by minute, device and timestamp.

    A single shuffle both deduplicates and co-locates each minute's samples, so they can be written by date
    and partially aggregated before any further shuffle. All duplicates of a sample go to the same task.

    With `keep_unloadable`, unloadable rows sort first, with a null minute. Only these rows have `unloadable` set:
    it holds their file, entry and input `split`, which distributes them across tasks even if all are duplicates.
    """
    df = with_minute(raw_samples.filter(is_loadable()))
    sort_keys = (*FACT_KEY, "ts")
    if keep_unloadable:
        source = struct("filename", "entry_no", spark_partition_id().alias("split"))
        derived_cols = {
            "datetime": bucket(when(is_loadable(), F.col("ts")), MINUTE),
            "unloadable": when(~is_loadable(), source),
        }
        df = raw_samples.withColumns(derived_cols)
        sort_keys = (*sort_keys, "unloadable")
    return _keep_first_received(
        df.repartitionByRange(*sort_keys), sort_keys, tiebreakers
    )


def rollup_readings(samples: DataFrame) -> DataFrame:
    """Aggregate deduplicated samples per device and minute: mean temperature and voltage, count and timestamps."""
    by_minute = with_minute(samples).groupBy(*FACT_KEY)
    return by_minute.agg(
        *(avg(metric).alias(metric) for metric in METRICS),
        count("*").cast("int").alias("weight"),
        sort_array(collect_list(unix_micros("ts"))).alias("ts_list"),
    )


def minute_readings(samples: DataFrame) -> DataFrame:
    """Collect deduplicated samples into time-ordered `readings` (at, temperature, voltage) per device and minute."""
    reading = struct(unix_micros("ts").alias("at"), *METRICS)
    return (
        with_minute(samples)
        .groupBy(*FACT_KEY)
        .agg(sort_array(collect_list(reading)).alias("readings"))
    )


def power_spectrum(samples: DataFrame) -> DataFrame:
    """Compute the power spectrum of every sample that has a waveform.

    `len` is the length of the sample's longest trace. A channel whose trace is shorter or contains a
    null gets a null spectrum.
    """
    waveforms = samples.withColumn("len", longest(TRACES)).filter(
        F.col("len").isNotNull()
    )

    def null_if_incomplete(trace: str) -> Column:
        return expr(
            f"IF(array_size({trace}) = len AND NOT exists({trace}, x -> x IS NULL), {trace}, NULL)"
        )

    powers = (
        fft_power(null_if_incomplete(trace)).alias(name)
        for trace, name in zip(TRACES, POWERS)
    )
    return waveforms.select("du_id", "ts", "len", *powers)


def _sum_arrays(column: str) -> Column:
    """Sum a group's equal-length arrays element-wise, returning null if there are none."""
    arrays = f"collect_list({column})"
    first = f"get({arrays}, 0)"
    rest = f"slice({arrays}, 2, size({arrays}))"
    return expr(
        f"aggregate({rest}, {first}, (total, more) -> zip_with(total, more, (a, b) -> a + b))"
    )


def rollup_spectra(sample_spectra: DataFrame) -> DataFrame:
    """Average the `power_spectrum` rows of deduplicated samples element-wise per device, minute and length.

    Whole arrays are summed in two stages, first per PARTIAL_SUM_INTERVAL and then per minute. This spreads a burst
    across many tasks and caps group size at the microseconds per interval or the intervals per minute.
    """
    keys = (*FACT_KEY, "len")
    count_cols = {power_col: f"n_{power_col}" for power_col in POWERS}

    def sum_spectra(
        grouped: GroupedData, count_fn: Callable[[str], Column], times: Column
    ) -> DataFrame:
        sums = (_sum_arrays(power_col).alias(power_col) for power_col in POWERS)
        return grouped.agg(
            *sums,
            *(count_fn(col).alias(name) for col, name in count_cols.items()),
            times.alias("ts_list"),
        )

    def average_power(power_col: str) -> Column:
        return expr(
            f"transform({power_col}, total -> total / {count_cols[power_col]}) AS {power_col}"
        )

    by_interval = with_minute(sample_spectra).groupBy(
        *keys, time_bucket_index("ts", PARTIAL_SUM_INTERVAL)
    )
    partial_sums = sum_spectra(by_interval, count, collect_list(unix_micros("ts")))
    all_times = sort_array(flatten(collect_list("ts_list")))
    # Keep all lengths for a device and minute in one partition, so comparing them needs no further shuffle.
    by_minute = partial_sums.repartition(*FACT_KEY).groupBy(*keys)
    minute_sums = sum_spectra(
        by_minute, lambda power_col: F.sum(count_cols[power_col]), all_times
    )
    return minute_sums.select(
        *keys,
        *map(average_power, POWERS),
        array_size("ts_list").alias("weight"),
        "ts_list",
    )


def waveform_lengths(raw_samples: DataFrame) -> DataFrame:
    """Return the distinct values of `len`, the length of each row's longest trace."""
    return raw_samples.select(longest(TRACES).alias("len")).dropna().distinct()


def frequency_axes(df: DataFrame, sample_rate: float = SAMPLE_RATE) -> DataFrame:
    """Build the frequency axis for each distinct `len` in `df`."""
    freq = transform(
        expr("sequence(0, len div 2)"), lambda k: k * sample_rate / F.col("len")
    )
    return df.select("len").distinct().withColumn("freq", freq)
