"""A sequential index over the distinct timestamps of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetpulse.operators.ordered import number_rows
from fleetpulse.runtime import broadcast_if_small


class Timeline:
    """Numbers the distinct datetimes in `rows`, called *ticks*, from 1 to `size`.

    Consecutive numbering makes finding the previous tick simple arithmetic, and lets a device's
    full series be generated within the partition that holds its row.
    """

    def __init__(self, rows: DataFrame):
        self._ticks, self.size = number_rows(
            rows.select("datetime").distinct(), "datetime", name="tick"
        )

    def _lookup(self, tick_col: str, time_col: str) -> DataFrame:
        return broadcast_if_small(
            self._ticks.select("tick", "datetime").toDF(tick_col, time_col), self.size
        )

    def with_number(self, rows: DataFrame, time_col: str, tick_col: str) -> DataFrame:
        """Add `tick_col`, the tick number of the timestamp in `time_col`."""
        return rows.join(self._lookup(tick_col, time_col), time_col, "left")

    def with_time(self, rows: DataFrame, tick_col: str, time_col: str) -> DataFrame:
        """Add `time_col`, the timestamp of the tick in `tick_col`, or null if the tick is out of range."""
        return rows.join(self._lookup(tick_col, time_col), tick_col, "left")

    def steps(self) -> DataFrame:
        """Return each tick with its datetime and the next tick's timestamp (next_time), which is null for the last."""
        with_next_tick = self._ticks.withColumn("following", col("tick") + 1)
        return self.with_time(with_next_tick, "following", "next_time").drop(
            "following"
        )
