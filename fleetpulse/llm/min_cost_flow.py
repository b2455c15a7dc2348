"""Min-cost flow solver for the transportation problem, using successive shortest paths."""

import numpy as np


def _cheapest_path(
    left: np.ndarray, room: np.ndarray, flow: np.ndarray, cost: np.ndarray
) -> tuple[list, list]:
    """Return the sources and sinks of a shortest augmenting path, in reverse order.

    The path runs from remaining supply (`left`) to remaining capacity (`room`). Uses Bellman-Ford because
    reverse edges, which cancel existing flow, have negative costs.
    """
    source_dist = np.where(left > 0, 0, np.inf)
    sink_dist = np.full(len(room), np.inf)
    source_pred = np.full(len(left), -1)
    sink_pred = np.full(len(room), -1)

    def relax(dist: np.ndarray, pred: np.ndarray, candidates: np.ndarray) -> bool:
        improved = candidates.min(axis=1) < dist
        dist[improved], pred[improved] = candidates[improved].min(axis=1), candidates[
            improved
        ].argmin(axis=1)
        return improved.any()

    while relax(sink_dist, sink_pred, source_dist + cost.T):
        relax(source_dist, source_pred, np.where(flow > 0, sink_dist - cost, np.inf))

    sources = []
    sinks = []
    sink = np.where(room > 0, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.append(sink)
        sources.append(sink_pred[sink])
        sink = source_pred[sources[-1]]
    return sources, sinks


def _push_direct_flow(
    left: np.ndarray, room: np.ndarray, flow: np.ndarray, admissible: np.ndarray
) -> None:
    for source in np.flatnonzero(left):
        available = room * admissible[source]
        amounts = np.clip(left[source] - (available.cumsum() - available), 0, available)
        flow[source] += amounts
        room -= amounts
        left[source] -= amounts.sum()


def solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return `flow[source, sink]` that routes all `supply` within `capacity`, minimizing the sum of `flow * cost`.

    All inputs must contain non-negative integers. Path costs never decrease, so each augmentation also saturates
    every direct edge that costs no more than the shortest path. With uniform move costs, two searches suffice.
    """
    if supply.sum() > capacity.sum():
        raise ValueError("the capacities cannot hold the supply")
    flow = np.zeros(cost.shape, np.int64)
    remaining_supply = supply.copy()
    remaining_capacity = capacity.copy()
    while remaining_supply.any():
        sources, sinks = _cheapest_path(
            remaining_supply, remaining_capacity, flow, cost
        )
        reverse_edges = (sources[:-1], sinks[1:])
        bottleneck = min(
            remaining_supply[sources[-1]],
            remaining_capacity[sinks[0]],
            *flow[reverse_edges]
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        remaining_supply[sources[-1]] -= bottleneck
        remaining_capacity[sinks[0]] -= bottleneck
        _push_direct_flow(
            remaining_supply,
            remaining_capacity,
            flow,
            cost == cost[sources, sinks].sum() - cost[reverse_edges].sum(),
        )
    return flow
