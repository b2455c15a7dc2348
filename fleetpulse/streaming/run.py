"""Configure and start streaming queries that run a batch job on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.jobs.maintenance import compact
from fleetpulse.runtime import current_streaming_query_id
from fleetpulse.sources.store import MicroBatch, Store

BatchHandler = Callable[[DataFrame, MicroBatch], object]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    `restart_state` is the checkpoint location, which defaults to a directory in the store. `interval` sets
    a processing-time trigger; without it, the query processes all available data and stops.
    """

    restart_state: str | None = None
    interval: timedelta | None = None

    def state_of(self, name: str, store: Store) -> str:
        return self.restart_state or store.restart_state(name)

    def start(
        self,
        name: str,
        stream: DataFrame,
        store: Store,
        handler: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling `handler` on each micro-batch.

        Spark replays an unfinished micro-batch after a restart, so `handler` must be idempotent.
        Tables that it writes through `store` are compacted as needed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df,
                batch := MicroBatch(current_streaming_query_id(store.spark), batch_id),
            )
            for schema in store.written.pop(batch.stream, {}).values():
                compact(store[schema])

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        return writer.start(checkpointLocation=self.state_of(name, store))


AVAILABLE_NOW = StreamConfig()
