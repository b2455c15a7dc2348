"""Exact radius queries on point sets, run within tasks without an all-pairs comparison.

Both searches repeatedly bisect a point set, as in a k-d tree. If a half's bounding box lies entirely inside
or outside a point's radius, the point is resolved for that whole half, so only points near the boundary
need further comparison.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exists, size, when

from fleetpulse.functions.geo import AXES, is_within_distance

MEDIAN_COLUMNS = ("below_middle", "middle", "above_middle")

# Maximum pair counts for brute-force comparison in NumPy and in the JVM, respectively.
SMALL_PAIR_COUNT = 1 << 15
TINY_PAIR_COUNT = 64


def _make_bounding_box_helpers() -> tuple[Callable, Callable]:
    """Return the helpers as local functions, which are pickled by value so executors do not need this package."""

    def squared_distance_bounds(
        points: np.ndarray, box_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's minimum and maximum squared distance to the bounding box of `box_points`."""
        below_min = box_points.min(axis=0) - points
        above_max = points - box_points.max(axis=0)
        near_offsets = np.maximum(below_min, above_max).clip(min=0)
        far_offsets = np.minimum(below_min, above_max)
        return np.square(near_offsets).sum(axis=1), np.square(far_offsets).sum(axis=1)

    def bisect_points(points: np.ndarray) -> list[np.ndarray]:
        """Split the points along their widest axis and return the indices of each non-empty half."""
        order = points[:, np.ptp(points, axis=0).argmax()].argsort()
        return [half for half in np.array_split(order, 2) if len(half)]

    return squared_distance_bounds, bisect_points


def make_radius_median_udf(
    radius: float, passthrough_cols: Sequence[str]
) -> Callable[[pa.Table], pa.Table]:
    """Build an `applyInArrow` function that finds neighbourhood medians over rows of (x, y, z, value, asks).

    For each query row (`asks` is true), it returns `passthrough_cols`, the count `n` of rows within the radius
    (including itself), and `MEDIAN_COLUMNS`: their values at zero-based sorted positions n // 2 - 1 to n // 2 + 1.
    """
    squared_distance_bounds, bisect_points = _make_bounding_box_helpers()

    def compute_medians(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        points = np.column_stack([group[axis].to_numpy() for axis in AXES])
        values = group["value"].to_numpy()
        query_indices = np.flatnonzero(group["asks"].to_numpy())
        counts = np.zeros(len(group), np.int64)
        median_values = np.zeros((len(MEDIAN_COLUMNS), len(group)))

        stack = (
            [(query_indices, np.arange(len(group)), 0)] if len(query_indices) else []
        )
        while stack:
            queries, candidates, trimmed_count = stack.pop()
            min_dist_sq, max_dist_sq = squared_distance_bounds(
                points[candidates], points[queries]
            )
            keep_mask = min_dist_sq <= radius**2
            shared = np.flatnonzero(max_dist_sq <= radius**2)
            # Neighbours shared by all query points can be trimmed in pairs from both ends of the sort order,
            # as long as the values around the median remain.
            trim_pairs = max(
                0, (2 * len(shared) - keep_mask.sum()) // 2 - len(MEDIAN_COLUMNS)
            )
            keep_mask[shared[:trim_pairs]] = keep_mask[
                shared[len(shared) - trim_pairs :]
            ] = False
            candidates, trimmed_count = (
                candidates[keep_mask],
                trimmed_count + 2 * trim_pairs,
            )
            if len(queries) > 1 and len(queries) * len(candidates) > SMALL_PAIR_COUNT:
                stack += [
                    (queries[half], candidates, trimmed_count)
                    for half in bisect_points(points[queries])
                ]
                continue
            dist_sq = sum(
                np.square(axis[queries, None] - axis[candidates]) for axis in points.T
            )
            cum_counts = (dist_sq <= radius**2).cumsum(axis=1)
            counts[queries] = cum_counts[:, -1] + trimmed_count
            for offset, column in enumerate(median_values):
                column[queries] = values[
                    candidates[
                        (cum_counts >= cum_counts[:, -1:] // 2 + offset).argmax(axis=1)
                    ]
                ]

        result = {
            **{name: group[name] for name in passthrough_cols},
            "n": counts,
            **dict(zip(MEDIAN_COLUMNS, median_values)),
        }
        return pa.table(result).take(query_indices)

    return compute_medians


def any_within_radius(left: Column, right: Column, radius: float) -> Column:
    """Check whether any [x, y, z] point in the `left` array is within `radius` of any point in the `right` array."""
    squared_distance_bounds, bisect_points = _make_bounding_box_helpers()

    def has_close_pair(*point_sets: pa.ListScalar) -> bool:
        stack = [
            [
                points.values.flatten().to_numpy().reshape(-1, len(AXES))
                for points in point_sets
            ]
        ]
        while stack:
            box_points, candidates = stack.pop()
            min_dist_sq, max_dist_sq = squared_distance_bounds(candidates, box_points)
            if (max_dist_sq <= radius**2).any():
                return True
            if len(candidates := candidates[min_dist_sq <= radius**2]):
                stack += [
                    (candidates[half], box_points) for half in bisect_points(candidates)
                ]
        return False

    @arrow_udf("boolean")
    def has_close_pair_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        results = np.zeros(len(left_batch), bool)
        for row in np.flatnonzero(left_batch.is_valid()):
            results[row] = has_close_pair(left_batch[row], right_batch[row])
        return pa.array(results)

    def is_close(a: Column, b: Column) -> Column:
        return is_within_distance(
            (a[axis] - b[axis] for axis in range(len(AXES))), radius
        )

    use_udf = size(left).cast("bigint") * size(right) > TINY_PAIR_COUNT
    brute_force = exists(left, lambda a: exists(right, lambda b: is_close(a, b)))
    return when(
        use_udf, has_close_pair_udf(when(use_udf, left), when(use_udf, right))
    ).otherwise(brute_force)
