"""Track deliveries whose file size has not stabilized yet, and their polls, across micro-batches.

An event is a poll (path, observed_at, size) or, if it has `content`, a delivery. Events are only ever
appended to the log, and a later tombstone row closes their attempt. Each batch uses Bloom filters to look up
only its own paths, so pending files with no new events add no cost, regardless of their number or size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from fleetpulse.jobs.changes import locate_rows, read_candidate_rows
from fleetpulse.jobs.ingest import ATTEMPT_KEY
from fleetpulse.runtime import (
    CheckpointResult,
    checkpoint,
    checkpoint_with_metrics,
    prepare_join_side,
)
from fleetpulse.schemas import LISTINGS, Schema
from fleetpulse.sources.store import MicroBatch, Commit, Store

# `modified_at` identifies an event's attempt. A tombstone row (`closes` is true) contains only the attempt key.
ATTEMPT_LOG = Schema(
    "attempt_log",
    {
        **LISTINGS.columns,
        "content": "binary",
        "modified_at": "timestamp",
        "closes": "boolean",
    },
    key=("path",),
)

BATCHES_PER_CLEANUP = 16


def filter_deliveries(events: DataFrame) -> DataFrame:
    return events.filter("content IS NOT NULL").select(
        "path", col("observed_at").alias("modified_at"), "content"
    )


def filter_polls(events: DataFrame) -> DataFrame:
    return events.filter("content IS NULL").select(*LISTINGS.columns)


def get_pending_keys(outcomes: DataFrame) -> CheckpointResult:
    """Return the keys of attempts that are still pending. Only the latest attempt per path can still stabilize."""
    latest = outcomes.groupBy("path").agg(
        F.max(struct("modified_at", "status")).alias("last")
    )
    return checkpoint_with_metrics(
        latest.filter("last.status = 'pending'").select("path", "last.modified_at")
    )


def _aggregate_attempts(log_entries: DataFrame) -> DataFrame:
    return log_entries.groupBy(*ATTEMPT_KEY).agg(bool_or("closes").alias("closed"))


def _get_open_keys(log_entries: DataFrame) -> DataFrame:
    return _aggregate_attempts(log_entries).filter("NOT closed").drop("closed")


class OpenAttempts:
    """A snapshot of a store's attempt log at construction time, plus the batch committed through this instance."""

    def __init__(self, store: Store):
        self.table = store[ATTEMPT_LOG]

    def keys(self) -> DataFrame:
        return _get_open_keys(self.table.read())

    def resumed_by(self, new_events: DataFrame) -> DataFrame:
        """Union `new_events` with prior events of their paths' open attempts. Only prior events have `modified_at`."""
        prior_events = self.table.read(())
        if self.table.folders:
            paths = locate_rows(self.table, new_events.select("path").distinct())
            log_entries = read_candidate_rows(self.table, paths).join(
                paths.side(), "path", "left_semi"
            )
            prior_events = checkpoint(
                log_entries.join(
                    paths.side(_get_open_keys(log_entries)),
                    list(ATTEMPT_KEY),
                    "left_semi",
                )
            )
        return prior_events.drop("closes").unionByName(
            new_events, allowMissingColumns=True
        )

    def stage(
        self, events: DataFrame, pending_keys: CheckpointResult, batch: MicroBatch
    ) -> Commit:
        """Stage the new `events` of the attempts in `pending_keys`, and tombstones for all other resumed attempts."""
        new_events = events.filter("modified_at IS NULL").drop("modified_at")
        pending_events = new_events.join(pending_keys.side(), "path").filter(
            "observed_at >= modified_at"
        )
        resumed_keys = events.select(*ATTEMPT_KEY).dropna().distinct()
        tombstones = resumed_keys.join(
            pending_keys.side(), list(ATTEMPT_KEY), "left_anti"
        ).withColumn("closes", lit(True))
        rows = pending_events.withColumn("closes", lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        commit_append = self.table.stage(rows, batch=batch)

        def commit() -> None:
            commit_append()
            if (batch.number + 1) % BATCHES_PER_CLEANUP == 0:
                self.sweep()

        return commit

    def sweep(self) -> None:
        """Purge closed attempts once they are the majority, so a cleanup rewrites fewer attempts than it deletes."""
        log_entries = self.table.read()
        closed_count, total_count = (
            _aggregate_attempts(log_entries).agg(count_if("closed"), count("*")).first()
        )
        if 2 * closed_count > total_count:
            self.table.overwrite(
                log_entries.join(
                    prepare_join_side(_get_open_keys(log_entries)),
                    list(ATTEMPT_KEY),
                    "left_semi",
                )
            )
