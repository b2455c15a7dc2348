"""A spatial index of cubic grid cells for finding devices within a given radius of each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from fleetpulse.functions.geo import (
    AXES,
    MIN_CELL_SIZE,
    to_cartesian,
    encode_grid_cell,
    chord_length,
)
from fleetpulse.runtime import spread


class SpatialGrid:
    """Grid index of registered devices.

    The cell size is `radii` times the chord length of the great-circle radius `radius_m`.
    `points` has the columns du_id, x, y, z and cell.
    """

    def __init__(self, devices: DataFrame, radius_m: float, radii: float):
        self.radius = chord_length(radius_m)
        self._side = self.radius * radii
        if self._side < MIN_CELL_SIZE:
            raise ValueError(
                f"the radius must be at least {MIN_CELL_SIZE / radii:.1f} m"
            )
        cell = encode_grid_cell(floor(col(axis) / self._side) for axis in AXES)
        self.points = devices.select("du_id", *to_cartesian()).withColumn("cell", cell)

    def around(self) -> DataFrame:
        """Pair each point with every `other_cell` that may contain a device within the radius, including its own."""
        candidates = spread(self.points, "du_id")
        for axis in AXES:
            bounds = (
                floor((col(axis) + offset) / self._side)
                for offset in (-self.radius, self.radius)
            )
            candidates = candidates.withColumn(
                f"index_{axis}", explode(sequence(*bounds))
            )
        other_cell = encode_grid_cell(col(f"index_{axis}") for axis in AXES)
        return candidates.select(*self.points.columns, other_cell.alias("other_cell"))
