"""Predict which devices are about to stop reporting.

The model is naive Bayes over three factors: the device's own history, its battery voltage, and
its sample count for the minute. Training is a single aggregation, and each factor's effect can be
read from the resulting table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    explode,
    floor,
    lit,
    log,
)

from fleetpulse.functions.time import (
    MINUTE,
    TimestampLike,
    instant,
    micros,
    micros_between,
    timestamp_lit,
)
from fleetpulse.operators.timeline import Timeline
from fleetpulse.operators.uptime import with_next_report
from fleetpulse.runtime import broadcast_if_small, checkpoint

HORIZON = 5 * MINUTE
VOLTS_PER_LEVEL = 0.25

# Dropout pseudo-count that smooths each factor level toward the fleet-wide rate.
PRIOR_DROPOUTS = 2.0


def _factors() -> dict[str, Column]:
    return {
        "device": col("du_id"),
        "voltage": floor(col("voltage") / VOLTS_PER_LEVEL),
        "samples": col("weight").cast("bigint"),
    }


def build_dropout_examples(
    measurements: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build labelled examples from rows followed by a report from any device within `horizon`.

    `dropped` is true if the row's own device did not report again within `horizon`.
    """
    has_gap = coalesce(
        micros_between("datetime", "next_time") > micros(horizon), lit(True)
    )
    timeline = Timeline(measurements)
    fleet_gap_starts = timeline.steps().filter(has_gap).select("datetime")
    reports = with_next_report(
        measurements.select("datetime", "du_id", "voltage", "weight")
    )
    examples = reports.join(
        broadcast_if_small(fleet_gap_starts, timeline.size), "datetime", "left_anti"
    )
    return examples.withColumn("dropped", has_gap).drop("next_time")


def fit_effects(examples: DataFrame) -> tuple[float, DataFrame]:
    """Return the fleet-wide dropout odds and a (factor, level, effect) table of additive log-odds effects."""
    levels = create_map(
        *(part for name, level in _factors().items() for part in (lit(name), level))
    )
    counts = checkpoint(
        examples.select(explode(levels).alias("factor", "level"), "dropped")
        .groupBy("factor", "level")
        .agg(
            count_if("dropped").alias("dropped"),
            count_if(~col("dropped")).alias("stayed"),
        )
    )
    n_dropped, n_stayed = (
        counts.filter(col("factor") == "device")
        .agg(F.sum("dropped"), F.sum("stayed"))
        .first()
    )
    prior_odds = ((n_dropped or 0) + 1) / ((n_stayed or 0) + 1)
    effect = log(
        (col("dropped") + PRIOR_DROPOUTS)
        / (col("stayed") * prior_odds + PRIOR_DROPOUTS)
    )
    return prior_odds, counts.select("factor", "level", effect.alias("effect"))


def dropout_risk(
    measurements: DataFrame, start: TimestampLike, horizon: timedelta = HORIZON
) -> DataFrame:
    """Score every example at or after `start` with a model trained only on earlier rows."""
    history = measurements.filter(col("datetime") < timestamp_lit(start))
    is_label_known = col("datetime") < timestamp_lit(instant(start) - horizon)
    prior_odds, effects = fit_effects(
        build_dropout_examples(history, horizon).filter(is_label_known)
    )
    n_levels = effects.count()

    scored = build_dropout_examples(
        measurements.filter(col("datetime") >= timestamp_lit(start)), horizon
    )
    scored = scored.withColumn("log_odds", log(lit(prior_odds)))
    for name, level in _factors().items():
        factor_effects = broadcast_if_small(
            effects.filter(col("factor") == name).drop("factor"), n_levels
        )
        scored = scored.withColumn("level", level).join(factor_effects, "level", "left")
        scored = scored.withColumn(
            "log_odds", col("log_odds") + coalesce("effect", lit(0.0))
        ).drop("effect")
    return scored.select(
        "datetime", "du_id", "dropped", (1 / (1 + exp(-col("log_odds")))).alias("risk")
    )
