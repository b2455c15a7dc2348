"""Incrementally update the spectrum dashboard tables from newly ingested spectra."""

from datetime import UTC, datetime

from fleetpulse.functions.spans import EMPTY_SPANS, Spans
from fleetpulse.functions.time import HOUR, TimestampLike, micros, subtract_month
from fleetpulse.jobs.changes import LocatedRows, overwrite_spans
from fleetpulse.jobs.dashboards import RECENT_SPECTRA
from fleetpulse.operators.resample import with_time_bucket
from fleetpulse.operators.spectra import recent_tier, weighted_sums
from fleetpulse.runtime import run_concurrently, checkpoint_with_metrics
from fleetpulse.schemas import FREQUENCY_AXES, SPECTRA, Schema
from fleetpulse.sources.store import Store
from fleetpulse.streaming.minutes import DAILY_SPECTRUM_SUMS

# Frequency axes that have already been applied to the derived tables.
APPLIED_AXES = Schema("applied_axes", {"len": "bigint"}, key=("len",))


def follow_spectra(
    store: Store, changed: LocatedRows | None = None, now: TimestampLike | None = None
) -> None:
    """Update the expanded recent tier and the daily weighted spectra for the `changed` minutes.

    Rows over a month older than `now` (default: the current time) expire from the tier but remain in the spectra.
    A new axis also applies to older spectra, so their time ranges are backfilled. On the first call, all axes are new.
    """
    now = now or datetime.now(UTC)
    spectra = store[SPECTRA]
    axes = store[FREQUENCY_AXES].read()
    new_axes = checkpoint_with_metrics(
        axes.select("len").join(store[APPLIED_AXES].read(), "len", "left_anti")
    )
    spans = changed.spans if changed else EMPTY_SPANS
    if new_axes.size.rows:
        backfill_metric = (
            spectra.read()
            .join(new_axes.side(), "len", "left_semi")
            .select(Spans.metric("datetime"))
            .first()[0]
        )
        spans = Spans(spans.ranges + Spans.observed(backfill_metric).ranges)
    expired_spans = Spans.between(last=micros(subtract_month(now)) - 1)
    hour_spans = spans.widened(HOUR)

    # A stored spectrum can be replaced, so sums are stored per hour and recomputed rather than incremented.
    hourly_sums = weighted_sums(
        with_time_bucket(spectra.within(hour_spans), HOUR), axes, ["time", "du_id"]
    )
    recent_spectra = recent_tier(spectra.within(spans), axes, now)
    run_concurrently(
        store.spark,
        lambda: overwrite_spans(
            store[RECENT_SPECTRA],
            recent_spectra,
            Spans(expired_spans.ranges + spans.ranges),
        ),
        lambda: overwrite_spans(store[DAILY_SPECTRUM_SUMS], hourly_sums, hour_spans),
    )
    if new_axes.size.rows:
        store[APPLIED_AXES].append(new_axes.rows)
