"""Compare devices with their spatial neighbours without materialising device pairs, even in dense areas."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetpulse.functions.crowds import (
    MEDIAN_COLUMNS,
    any_within_radius,
    make_radius_median_udf,
)
from fleetpulse.functions.geo import AXES, CELL_BITS, tile_code
from fleetpulse.functions.time import HOUR
from fleetpulse.operators.cells import SpatialGrid
from fleetpulse.operators.components import with_component
from fleetpulse.operators.resample import (
    active_hours,
    bucket_means,
    build_device_bucket_grid,
    with_time_bucket,
)
from fleetpulse.runtime import (
    broadcast_if_small,
    checkpoint,
    prepare_join_side,
    shuffled,
)

NEIGHBOUR_METRES = 1500.0
LINK_METRES = 1000.0

# Medians use cells MEDIAN_CELL_RADII radii wide. Cells with more than DEVICES_PER_TASK devices are split across tasks.
MEDIAN_CELL_RADII = 8
DEVICES_PER_TASK = 2048

# Approximate maximum number of points per array when shuffling a cell's offline devices.
POINTS_PER_ARRAY = 4096

# Clusters are merged within tiles of 128 cells per side, then 2,048, then globally.
TILE_LEVELS = (7, 11, CELL_BITS)


def neighbourhoods(grid: SpatialGrid) -> DataFrame:
    """Replicate each device to every (cell, share) group that needs its readings.

    `asks` marks the one group that computes the device's own median. `share` is a salt for dense cells:
    the number of salts grows with the square root of the cell's device count, as does the work per device.
    """
    num_salts = ceil(sqrt(count("*") / DEVICES_PER_TASK))
    occupied_cells = grid.points.groupBy(col("cell").alias("other_cell")).agg(
        num_salts.alias("shares")
    )
    members = grid.around().join(prepare_join_side(occupied_cells), "other_cell")
    members = members.withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    is_query_point = (col("cell") == col("other_cell")) & (
        pmod(F.hash("du_id"), "shares") == col("share")
    )
    return members.select(
        "du_id",
        *AXES,
        col("other_cell").alias("cell"),
        "share",
        is_query_point.alias("asks"),
    )


def neighbour_temperature_check(
    measurements: DataFrame, devices: DataFrame, radius_metres: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Return each registered device's hourly temperature and the exact median temperature of its neighbours.

    The middle values of a neighbourhood are computed with the device itself included. Excluding it shifts
    the median by at most one rank, so three values suffice.
    """
    grid = SpatialGrid(devices, radius_metres, MEDIAN_CELL_RADII)
    hourly = bucket_means(
        measurements.filter(col("temperature").isNotNull()), HOUR, ["temperature"]
    )
    readings = hourly.select(
        unix_micros("time").alias("hour"), "du_id", col("temperature").alias("value")
    )
    grouped = readings.join(shuffled(neighbourhoods(grid)), "du_id").groupBy(
        "hour", "cell", "share"
    )
    schema = f"hour bigint, du_id bigint, value double, n bigint, {', '.join(f'{name} double' for name in MEDIAN_COLUMNS)}"
    median_candidates = grouped.applyInArrow(
        make_radius_median_udf(grid.radius, readings.columns), schema
    )

    def neighbour_value(offset: int) -> Column:
        candidate = col(MEDIAN_COLUMNS[offset])
        next_candidate = col(MEDIAN_COLUMNS[offset + 1])
        return when(candidate < col("value"), candidate).otherwise(next_candidate)

    num_neighbours = col("n") - 1
    median = when(num_neighbours % 2 == 1, neighbour_value(0)).when(
        num_neighbours > 0, (neighbour_value(0) + neighbour_value(1)) / 2
    )
    columns = {
        "temperature": col("value"),
        "neighbours": num_neighbours,
        "neighbour_median": median,
    }
    return median_candidates.withColumns(columns).select(
        timestamp_micros("hour").alias("time"), "du_id", *columns
    )


def cell_links(offline_points: DataFrame, grid: SpatialGrid) -> DataFrame:
    """Return an edge (hour, a, b) for each pair of cells with offline devices within the radius of each other.

    `offline_points` has the columns (hour, du_id, cell, x, y, z).
    """
    array_counts = checkpoint(
        grid.points.groupBy("cell").agg(
            ceil(count("*") / POINTS_PER_ARRAY).alias("arrays")
        )
    )
    nearby = (
        grid.around()
        .filter("cell < other_cell")
        .select(col("cell").alias("a"), col("other_cell").alias("b"))
    )
    nearby = nearby.join(
        broadcast_if_small(array_counts.select(col("cell").alias("b"))),
        "b",
        "left_semi",
    ).distinct()

    grouped = offline_points.join(broadcast_if_small(array_counts), "cell").groupBy(
        "hour", "cell", pmod(F.hash("du_id"), "arrays")
    )
    point_arrays = grouped.agg(collect_list(array(*AXES)).alias("points"))
    left, right = (
        point_arrays.selectExpr("hour", f"cell AS {side}", f"points AS points_{side}")
        for side in "ab"
    )
    pairs = left.join(shuffled(nearby), "a").join(shuffled(right), ["hour", "b"])
    return pairs.filter(
        any_within_radius(col("points_a"), col("points_b"), grid.radius)
    ).select("hour", "a", "b")


def outage_clusters(
    measurements: DataFrame, devices: DataFrame, radius_metres: float = LINK_METRES
) -> DataFrame:
    """Cluster the registered devices that were offline in the same hour into spatially connected components.

    Only hours in which at least one device reported are included. A cluster's ID is its smallest du_id. Cells are
    half a radius wide, so all devices within a cell are connected and only edges between cells are needed.
    """
    grid = SpatialGrid(devices, radius_metres, radii=0.5)
    device_hours = build_device_bucket_grid(
        devices, with_time_bucket(measurements, HOUR)
    )
    offline = device_hours.join(
        shuffled(active_hours(measurements)), ["time", "du_id"], "left_anti"
    )
    offline_points = checkpoint(
        offline.select(unix_micros("time").alias("hour"), "du_id").join(
            grid.points, "du_id"
        )
    )
    edges = cell_links(offline_points, grid)

    tile_fns = [partial(tile_code, level=level) for level in TILE_LEVELS]
    labelled = with_component(
        offline_points.select("hour", "du_id", "cell"), edges, "hour", "cell", tile_fns
    )
    clusters = labelled.groupBy("hour", "component").agg(
        F.min("du_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return labelled.join(shuffled(clusters), ["hour", "component"]).select(
        timestamp_micros("hour").alias("time"), "du_id", "cluster_id", "cluster_size"
    )
