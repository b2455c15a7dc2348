"""Detect when files are fully written from a stream of file size polls.

Spark's state store holds four integers per pending file. A file that is no longer polled cannot be
classified, but its state must still be evicted: when the watermark passes its deadline, an event-time timeout
moves it to the expired files table. If it is ever polled again, it is marked unstable.

Serializing a key's state to Python costs far more than evaluating a file, so state is keyed by path shard.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from math import inf
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit, pmod, timestamp_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetpulse.functions.time import micros, timestamp_lit
from fleetpulse.jobs.changes import locate_rows, missing, read_candidate_rows
from fleetpulse.operators.files import DEFAULT_RULES, WatchRules
from fleetpulse.runtime import checkpoint, shuffled
from fleetpulse.schemas import Schema
from fleetpulse.sources.store import MicroBatch, Store
from fleetpulse.streaming.run import AVAILABLE_NOW, StreamConfig

FILE_DECISIONS = Schema(
    "file_decisions",
    {"path": "string", "status": "string", "decided_at": "timestamp", "size": "bigint"},
    key=("path",),
)
EXPIRED_FILES = Schema(
    "lapsed_files", {"path": "string", "deadline": "timestamp"}, key=("path",)
)

# Sentinel size for a missing file. It is below any real size, so the max per timestamp prefers a real one.
NOT_FOUND = -(2**63)

# The watermark is capped at LAST_WATERMARK, so it never reaches NEVER_LATE.
LAST_WATERMARK = "2200-01-01"
NEVER_LATE = "2201-01-01"

# Changing the shard count invalidates existing stream checkpoints.
SHARDS = 4096


class _PendingFileState(NamedTuple):
    """A pending file's last `size`, consecutive polls at that size (`repeats`) and expiry watermark (`lapses`)."""

    deadline: int
    size: int = NOT_FOUND
    repeats: int = 0
    lapses: int = 0


def _drop_redundant_polls(
    batches: Iterable[pa.RecordBatch], timeout: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate polls before the shuffle, keeping only the latest of those known to be past a path's deadline."""
    for batch in batches:
        polls = pa.table(batch).group_by(["path", "at"]).aggregate([("size", "max")])
        polls = polls.join(
            polls.group_by("path").aggregate([("at", "min"), ("at", "max")]), "path"
        )
        is_relevant = (pc.field("at") - pc.field("at_min") <= timeout) | (
            pc.field("at") == pc.field("at_max")
        )
        relevant_polls = polls.filter(is_relevant).select(["path", "at", "size_max"])
        yield from relevant_polls.rename_columns(batch.schema.names).to_batches()


def _group_polls_by_path(
    frames: Iterable[pd.DataFrame],
    pending: Mapping[str, _PendingFileState],
    timeout: int,
) -> list[tuple[str, int, int, dict[int, int]]]:
    """Return (path, deadline, latest poll time, sizes by timestamp up to the deadline) for each polled path."""
    deadlines = {path: file.deadline for path, file in pending.items()}
    latest_times = {}
    sizes = defaultdict(dict)
    for frame in frames:
        paths, timestamps, polled_sizes = (
            frame[name].tolist() for name in ("path", "at", "size")
        )
        for path, ts, size in zip(paths, timestamps, polled_sizes):
            deadlines[path], latest_times[path] = min(
                deadlines.get(path, inf), ts + timeout
            ), max(latest_times.get(path, ts), ts)
            if size > sizes[path].get(ts, NOT_FOUND):
                sizes[path][ts] = size
        for path in set(paths):
            sizes[path] = {
                ts: size for ts, size in sizes[path].items() if ts <= deadlines[path]
            }
    return [
        (path, deadlines[path], latest_ts, sizes[path])
        for path, latest_ts in latest_times.items()
    ]


def _track_file_stability(
    _: tuple[int],
    frames: Iterable[pd.DataFrame],
    state: GroupState,
    timeout: int,
    equal_sizes: int,
) -> Iterator[pd.DataFrame]:
    """Update a shard's state and emit at most one status event per path.

    The status is 'stable', 'unstable', 'opened' (newly pending) or 'lapsed' (expired while pending).
    """
    pending = (
        {path: _PendingFileState(*fields) for path, fields in json.loads(state.get[0])}
        if state.exists
        else {}
    )
    events = []
    watermark = state.getCurrentWatermarkMs()
    for path, deadline, latest_ts, sizes in _group_polls_by_path(
        () if state.hasTimedOut else frames, pending, timeout
    ):
        was_pending = path in pending
        previous_state = pending.pop(path, _PendingFileState(deadline))
        size = previous_state.size
        repeats = previous_state.repeats
        for ts, polled_size in sorted(sizes.items()):
            size, repeats = polled_size, repeats + 1 if polled_size == size else 1
            if repeats == equal_sizes:
                events.append((path, "stable", ts, size))
                break
        else:
            if latest_ts > deadline:
                events.append((path, "unstable", deadline, NOT_FOUND))
                continue
            pending[path] = _PendingFileState(
                deadline, size, repeats, max(deadline // 1000, watermark) + 1
            )
            if not was_pending:
                events.append((path, "opened", deadline, NOT_FOUND))
    for path in [path for path, file in pending.items() if file.lapses < watermark]:
        events.append((path, "lapsed", pending.pop(path).deadline, NOT_FOUND))
    if pending:
        state.update((json.dumps(list(pending.items())),))
        state.setTimeoutTimestamp(min(file.lapses for file in pending.values()))
    elif state.exists:
        state.remove()
    return (
        [pd.DataFrame(events, columns=["path", "status", "at", "size"])]
        if events
        else []
    )


def decide_stable_files(
    listings: DataFrame,
    store: Store,
    run: StreamConfig = AVAILABLE_NOW,
    rules: WatchRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append one decision per path as soon as it is stable or has timed out. Polls must arrive in event-time order."""

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        decisions_table = store[FILE_DECISIONS]
        expired_table = store[EXPIRED_FILES]
        if not (
            new_events := locate_rows(expired_table, missing(decisions_table, batch_df))
        ).size.rows:
            return
        joined = checkpoint(
            new_events.rows.join(
                shuffled(read_candidate_rows(expired_table, new_events)), "path", "left"
            )
        )
        polled_files = joined.where("status != 'lapsed'").selectExpr(
            "path",
            "nvl2(deadline, 'unstable', status) AS status",
            "coalesce(deadline, timestamp_micros(at)) AS decided_at",
            "IF(deadline IS NULL AND status = 'stable', size, NULL) AS size",
        )
        decisions_table.append(polled_files.where("status != 'opened'"))
        newly_expired = joined.where("status = 'lapsed' AND deadline IS NULL")
        expired_table.append(
            newly_expired.withColumn("deadline", timestamp_micros("at"))
        )

    timeout = micros(rules.timeout)
    polls = listings.selectExpr(
        "path", "unix_micros(observed_at) AS at", f"coalesce(size, {NOT_FOUND}) AS size"
    )
    polls = polls.mapInArrow(
        partial(_drop_redundant_polls, timeout=timeout),
        "path string, at long, size long",
    )
    event_time = least(timestamp_micros("at"), timestamp_lit(LAST_WATERMARK))
    polls = polls.withColumn("clock", event_time).withWatermark("clock", "0 seconds")
    # The watermark only drives timeouts. Once it is computed, override the event time so no poll is dropped as late.
    future_event_time = timestamp_lit(NEVER_LATE).alias(
        "clock", metadata=polls.schema["clock"].metadata
    )
    events = (
        polls.select(
            "path",
            "at",
            "size",
            future_event_time,
            pmod(xxhash64("path"), lit(SHARDS)).alias("shard"),
        )
        .groupBy("shard")
        .applyInPandasWithState(
            partial(
                _track_file_stability, timeout=timeout, equal_sizes=rules.equal_sizes
            ),
            "path string, status string, at long, size long",
            "undecided string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return run.start("decide_stable_files", events, store, process_batch)
