"""In-memory divide-and-conquer search for the longest chain (non-decreasing subsequence).

Points are the columns of an array, in order. A point can follow an earlier one if it dominates it,
that is, it is greater or equal in every coordinate. Splitting on position and then on each
coordinate in turn (Bentley, "Multidimensional divide-and-conquer", 1980) takes O(n log(n)**d) time
for n points in d dimensions.
"""

from operator import le

import numpy as np

# Up to this many points on either side, pairwise comparison is faster than recursing.
_FEW_POINTS = 256


def find_longest_chain(points: np.ndarray) -> np.ndarray:
    """Return a mask of the longest chain ending at the last point. Ties favor later points.

    A point that dominates all earlier points and is dominated by all later ones is in every longest
    chain. In most series that covers all but a few points, and only those few are searched.
    """
    in_chain = (points <= points[:, -1:]).all(axis=0)
    eligible_points = points[:, in_chain]
    prefix_max = np.maximum.accumulate(eligible_points, axis=1)
    suffix_min = np.minimum.accumulate(eligible_points[:, ::-1], axis=1)[:, ::-1]
    search_indices = np.append(
        np.flatnonzero(in_chain)[(prefix_max > suffix_min).any(axis=0)],
        points.shape[1] - 1,
    )
    search_points = points[:, search_indices]
    in_chain[search_indices] = backtrack_chain(
        search_points,
        compute_chain_lengths(search_points, np.zeros(len(search_indices), np.int64)),
    )
    return in_chain


def compute_chain_lengths(points: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Return the length of the longest chain ending at each point.

    For each point, ``before`` is the length of the longest chain preceding ``points`` it can extend.
    """
    lengths = before + 1
    if len(lengths) <= _FEW_POINTS:
        dominates = _follows(points, points)
        for i in range(1, len(lengths)):
            max_length = (lengths[:i] * dominates[i, :i]).max()
            lengths[i] = max(lengths[i], max_length + 1)
        return lengths
    mid = len(lengths) // 2
    left_lengths = compute_chain_lengths(points[:, :mid], before[:mid])
    prefix_lengths = max_dominated_weight(
        points[:, :mid], left_lengths, points[:, mid:]
    )
    right_lengths = compute_chain_lengths(
        points[:, mid:], np.maximum(before[mid:], prefix_lengths)
    )
    return np.concatenate([left_lengths, right_lengths])


def max_dominated_weight(
    points: np.ndarray, weights: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return the maximum weight among the points each probe dominates, or 0 if there are none."""
    max_weights = np.zeros(probes.shape[1], np.int64)
    if (
        not len(max_weights)
        or not (is_eligible := (points.T <= probes.max(axis=1)).all(axis=1)).any()
    ):
        return max_weights
    points = points.compress(is_eligible, axis=1)
    weights = weights[is_eligible]
    active_dims = points.max(axis=1) > probes.min(axis=1)
    points = points[active_dims]
    probes = probes[active_dims]
    if len(points) == 0:
        return max_weights + weights.max()
    if len(points) == 1:
        order = np.argsort(points[0])
        prefix_max = np.maximum.accumulate(np.append(0, weights[order]))
        return prefix_max[np.searchsorted(points[0, order], probes[0], "right")]
    if len(weights) * len(max_weights) <= _FEW_POINTS**2:
        return (weights * _follows(probes, points)).max(axis=1)

    values = np.concatenate([points[0], probes[0]])
    pivot = min(
        np.partition(values, len(values) // 2)[len(values) // 2], values.max() - 1
    )
    is_low_point = points[0] <= pivot
    is_low_probe = probes[0] <= pivot
    low_points = points.compress(is_low_point, axis=1)
    high_points = points.compress(~is_low_point, axis=1)
    low_probes = probes.compress(is_low_probe, axis=1)
    high_probes = probes.compress(~is_low_probe, axis=1)
    max_weights[is_low_probe] = max_dominated_weight(
        low_points, weights[is_low_point], low_probes
    )
    # High probes always exceed low points in the first coordinate, so it can be dropped.
    cross_weights = max_dominated_weight(
        low_points[1:], weights[is_low_point], high_probes[1:]
    )
    max_weights[~is_low_probe] = np.maximum(
        cross_weights,
        max_dominated_weight(high_points, weights[~is_low_point], high_probes),
    )
    return max_weights


def backtrack_chain(points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a chain mask by backtracking from the last point via each latest valid predecessor."""
    in_chain = np.zeros(len(lengths), bool)
    successor = points[:, -1].tolist()
    target_length = int(lengths[-1])
    for i, length in reversed(list(enumerate(lengths.tolist()))):
        if length == target_length and all(
            map(le, point := points[:, i].tolist(), successor)
        ):
            in_chain[i], successor, target_length = True, point, target_length - 1
    return in_chain


def _follows(probes: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (probes[:, :, None] >= points[:, None, :]).all(axis=0)
