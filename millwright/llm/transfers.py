"""Plan data transfers from old shards to new shards by solving a minimum-cost flow problem."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Per-byte cost of a transfer from a source shard to a target shard. Must be a non-negative integer.
CostFunction = Callable[[int, int], int]


class Transfer(NamedTuple):
    source: int
    target: int
    size: int


def bytes_moved(source: int, target: int) -> int:
    """Return a per-byte cost of 0 if the data stays on the same shard, and 1 otherwise."""
    return int(source != target)


def allocate_proportionally(total: int, weights: Sequence[float]) -> list[int]:
    """Split `total` into integers that are proportional to `weights` and sum exactly to `total`."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            "capacities must not be negative, and at least one must be positive"
        )
    cumulative = list(accumulate(map(Fraction, weights), initial=0))
    return [
        total * end // cumulative[-1] - total * start // cumulative[-1]
        for start, end in pairwise(cumulative)
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    cost: CostFunction = bytes_moved,
) -> list[Transfer]:
    """Return the minimum-cost transfers that fit the source shard `sizes` into the target shard `capacities`.

    Data that stays in place is represented as a transfer from a shard to itself. Uses the successive shortest path
    algorithm, which may reverse earlier transfers. The graph has one node per shard, regardless of data volume.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new shards cannot hold the old ones")
    sources = sorted(sizes)
    supply = np.array([sizes[source] for source in sources], np.int64)
    free_space = np.array(capacities, np.int64)
    costs = np.array(
        [
            cost(source, target)
            for source in sources
            for target in range(len(free_space))
        ],
        float,
    )
    costs = costs.reshape(len(supply), len(free_space))
    flow = np.zeros(costs.shape, np.int64)

    def augment_flow(
        forward_edges: list[tuple[int, int]], reverse_edges: list[tuple[int, int]]
    ) -> None:
        path_source = forward_edges[-1][0]
        path_target = forward_edges[0][1]
        bottleneck = min(
            supply[path_source],
            free_space[path_target],
            *(flow[edge] for edge in reverse_edges)
        )
        supply[path_source] -= bottleneck
        free_space[path_target] -= bottleneck
        for edges, delta in ((forward_edges, bottleneck), (reverse_edges, -bottleneck)):
            for edge in edges:
                flow[edge] += delta

    for zero_cost_edge in zip(*np.nonzero(costs == 0)):
        augment_flow([zero_cost_edge], [])
    while supply.any():
        augment_flow(*_find_min_cost_path(costs, flow, supply, free_space))
    return [
        Transfer(sources[i], int(j), int(flow[i, j])) for i, j in zip(*np.nonzero(flow))
    ]


def _find_min_cost_path(
    costs: np.ndarray, flow: np.ndarray, supply: np.ndarray, free_space: np.ndarray
) -> tuple[list, list]:
    """Find the cheapest augmenting path by running Bellman-Ford from all shards with remaining supply.

    Returns the forward edges and the reverse edges, each ordered from the end of the path to its start.
    """
    source_dist = np.where(supply > 0, 0.0, np.inf)
    target_dist = np.full(len(free_space), np.inf)
    source_pred = np.full(len(supply), -1)
    target_pred = np.full(len(free_space), -1)

    def relax(dist: np.ndarray, pred: np.ndarray, candidates: np.ndarray) -> bool:
        is_shorter = candidates.min(axis=0) < dist
        dist[is_shorter], pred[is_shorter] = (
            candidates.min(axis=0)[is_shorter],
            candidates.argmin(axis=0)[is_shorter],
        )
        return is_shorter.any()

    while relax(target_dist, target_pred, source_dist[:, None] + costs):
        relax(
            source_dist, source_pred, np.where(flow > 0, target_dist - costs, np.inf).T
        )

    forward_edges, reverse_edges = [], []
    target = np.where(free_space > 0, target_dist, np.inf).argmin()
    while target >= 0:
        source = target_pred[target]
        forward_edges.append((source, target))
        target = source_pred[source]
        if target >= 0:
            reverse_edges.append((source, target))
    return forward_edges, reverse_edges
