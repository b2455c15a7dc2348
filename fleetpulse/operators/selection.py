"""Row filters and device lookups."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetpulse.functions.time import Period


def filter_by_period(
    df: DataFrame, period: Period, time_col: str = "datetime"
) -> DataFrame:
    """Return the rows within a period. Use `Period.without_start` or `without_end` for open intervals."""
    return df.filter(period.contains(time_col))


def filter_by_devices(df: DataFrame, du_ids: Collection[int] | None) -> DataFrame:
    """Return the rows for the given devices, or all rows if `du_ids` is None."""
    return df if du_ids is None else df.filter(col("du_id").isin(list(du_ids)))


def observed_devices(df: DataFrame) -> DataFrame:
    """Return the distinct device IDs in `df`, including unregistered devices."""
    return df.select("du_id").distinct()


def device_positions(devices: DataFrame) -> DataFrame:
    """Return the coordinates of every registered device."""
    return devices.select("longitude", "latitude", "du_id")
