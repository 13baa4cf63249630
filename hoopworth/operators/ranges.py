"""Batched ``start:stop`` range queries over one array, evaluated in O(log n) vectorized passes.

These NumPy routines are used by :mod:`hoopworth.operators.bands` on the rows of a single tile.
"""

from collections.abc import Iterator

import numpy as np


def range_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return each range's sum. Unlike differencing prefix sums, this loses no precision to huge values outside the range."""
    sums = np.zeros(len(starts))
    for _, boundary_nodes in _decompose_ranges(starts, stops):
        for query_indices, node in boundary_nodes:
            sums[query_indices] += values[node]
        values = np.add.reduceat(values, np.arange(0, len(values), 2))
    return sums


def range_order_statistics(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the value at the given 0-based sorted position in each range, found bit by bit as in a wavelet matrix."""
    order = np.argsort(values)
    ranks = np.argsort(order)
    for bit in reversed(range(len(values).bit_length())):
        is_zero = ranks >> bit & 1 == 0
        zeros_before = np.append(0, np.cumsum(is_zero))
        n_zeros = zeros_before[stops] - zeros_before[starts]
        go_left = positions < n_zeros
        positions = np.where(go_left, positions, positions - n_zeros)
        starts, stops = (
            np.where(
                go_left,
                zeros_before[bound],
                zeros_before[-1] + bound - zeros_before[bound],
            )
            for bound in (starts, stops)
        )
        ranks = np.append(ranks[is_zero], ranks[~is_zero])
    return values[order[ranks[starts]]]


def range_top_n(
    costs: np.ndarray,
    scores: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    min_scores: np.ndarray,
    n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query indices, row indices) for the ``n`` lowest-cost rows in each range that meet its minimum score."""
    size = len(costs)
    cost_order = np.argsort(costs)
    score_order = np.argsort(-scores)
    cost_ranks = np.argsort(cost_order)
    score_ranks = np.argsort(score_order)
    n_eligible = np.searchsorted(-scores[score_order], -min_scores, "right")
    # Rows are identified by their cost rank, and ``size`` is the sentinel for an empty slot.
    top_ranks = np.full((len(starts), n), size)
    for level, boundary_nodes in _decompose_ranges(starts, stops):
        nodes = np.arange(size) >> level
        sort_keys = np.sort(nodes * size + score_ranks)
        # Offset each node's values below those of all earlier nodes, so that the running minimum resets per node.
        offsets = nodes * (size + 1)
        candidates = cost_ranks[score_order[sort_keys % size]] - offsets
        prefix_top_n = np.empty((size, n), top_ranks.dtype)
        for slot in range(n):
            running_min = np.minimum.accumulate(candidates)
            prefix_top_n[:, slot] = running_min + offsets
            # The larger of each candidate and the preceding running minimum becomes a candidate for the next slot.
            candidates = np.minimum(
                np.maximum(candidates, np.append(size, running_min[:-1])),
                size - offsets,
            )
        for query_indices, node in boundary_nodes:
            last_eligible = (
                np.searchsorted(sort_keys, node * size + n_eligible[query_indices]) - 1
            )
            node_top_n = np.where(
                (last_eligible >= node << level)[:, None],
                prefix_top_n[last_eligible],
                size,
            )
            top_ranks[query_indices] = np.sort(
                np.hstack([top_ranks[query_indices], node_top_n])
            )[:, :n]
    return np.nonzero(top_ranks < size)[0], cost_order[top_ranks[top_ranks < size]]


def _decompose_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Decompose the ranges into segment tree nodes of ``2 ** level`` rows, at most one per range boundary per level."""
    level = 0
    while (is_active := starts < stops).any():
        left, right = (
            np.flatnonzero(is_active & (bound % 2 == 1)) for bound in (starts, stops)
        )
        yield level, [(left, starts[left]), (right, stops[right] - 1)]
        starts, stops, level = (starts + 1) // 2, stops // 2, level + 1
