"""Raw waveform statistics for offsets, noise and spikes that are not visible in a mean spectrum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    avg,
    count,
    exists,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from fleetpulse.functions.arrays import longest
from fleetpulse.functions.time import HOUR, bucket
from fleetpulse.operators.ordered import values_at_ranks
from fleetpulse.operators.rollup import deduplicate_samples
from fleetpulse.runtime import checkpoint, shuffled
from fleetpulse.schemas import CHANNELS, TRACES


def _trace_stats(trace_col: str) -> Column:
    """Return a usable trace's mean, standard deviation and peak deviation, mean-centering to avoid precision loss."""
    size = array_size(trace_col)

    def compute_centered_stats(trace_mean: Column) -> Column:
        sum_squares = aggregate(
            trace_col,
            lit(0.0),
            lambda acc, x: acc + (x - trace_mean) * (x - trace_mean),
        )
        peak_deviation = greatest(
            array_max(trace_col) - trace_mean, trace_mean - array_min(trace_col)
        )
        return struct(
            trace_mean.alias("level"),
            sqrt(sum_squares / size).alias("spread"),
            peak_deviation.alias("pulse"),
        )

    mean = aggregate(trace_col, lit(0.0), lambda acc, x: acc + x) / size
    return when(
        (size == longest(TRACES)) & ~exists(trace_col, isnull),
        transform(array(mean), compute_centered_stats)[0],
    )


def waveform_noise(raw_samples: DataFrame) -> DataFrame:
    """Return the mean `baseline`, exact median `noise` and maximum `peak` per hour, device and channel with a waveform.

    Samples are deduplicated. A trace is usable if it has no nulls and is as long as its sample's longest trace. All
    three metrics are null for groups with no usable trace. Traces are reduced to scalars map-side and never shuffled.
    """
    channel_structs = (
        struct(
            lit(channel).alias("channel"),
            array_size(trace_col).alias("size"),
            _trace_stats(trace_col).alias("of"),
        )
        for channel, trace_col in zip(CHANNELS, TRACES)
    )
    sample_stats_df = raw_samples.withColumn(
        "channels", when(longest(TRACES).isNotNull(), array(*channel_structs))
    )
    trace_stats_df = deduplicate_samples(sample_stats_df).select(
        bucket("ts", HOUR).alias("time"), "du_id", inline("channels")
    )
    group_cols = ["time", "du_id", "channel"]
    trace_stats_df = checkpoint(
        trace_stats_df.filter("size > 0").select(*group_cols, "of.*")
    )
    hourly_df = trace_stats_df.groupBy(group_cols).agg(
        count("*").alias("n_traces"),
        count("level").alias("n_usable"),
        avg("level").alias("baseline"),
        F.max("pulse").alias("peak"),
    )
    median_bounds_df = values_at_ranks(
        trace_stats_df,
        group_cols,
        "spread",
        {"lower": expr("(n + 1) div 2"), "upper": expr("n div 2 + 1")},
    )
    report_df = hourly_df.join(shuffled(median_bounds_df), group_cols, "left")
    return report_df.selectExpr(
        *group_cols,
        "n_traces",
        "n_usable",
        "baseline",
        "(lower + upper) / 2 AS noise",
        "peak"
    )
