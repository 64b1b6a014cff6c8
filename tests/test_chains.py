"""Tests that divide-and-conquer chain search matches brute-force pairwise comparison."""

from operator import le
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.plans import chain_search
from tests.made_up import INT_MAX, INT_MIN


def brute_force_chain(points):
    """Return the longest chain ending at the last point as descending indices. Later indices break ties."""
    best_chains = []
    for index, point in enumerate(points):
        candidates = (
            chain for chain in best_chains if all(map(le, points[chain[0]], point))
        )
        best_chains.append(
            [index, *max(candidates, key=lambda chain: (len(chain), chain), default=[])]
        )
    return best_chains[-1]


def divide_and_conquer_chain(points):
    return np.flatnonzero(chain_search.find_longest_chain(np.array(points).T))[
        ::-1
    ].tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([INT_MIN, 0, 1, 2, 3, INT_MAX])] * 3), min_size=1
    )
)
def test_matches_brute_force_on_short_series_with_ties(points):
    with patch.object(chain_search, "_FEW_POINTS", 1):
        for series in (points, [*points, (INT_MAX,) * 3]):
            assert divide_and_conquer_chain(series) == brute_force_chain(series)


@pytest.mark.parametrize("trend", [-1, 0, 0.05, 1])
def test_matches_brute_force_on_long_noisy_series(trend):
    noise = np.random.default_rng(0).integers(0, 60, (1100, 3))
    points = [
        *(noise + trend * np.arange(1100)[:, None]).astype(int).tolist(),
        [9999] * 3,
    ]
    assert divide_and_conquer_chain(points) == brute_force_chain(points)


def test_uses_far_fewer_comparisons_than_brute_force():
    def count_comparisons(num_points):
        points = np.random.default_rng(0).integers(0, 10**6, (3, num_points))
        with patch.object(
            chain_search, "_follows", wraps=chain_search._follows
        ) as follows_spy:
            chain_search.compute_chain_lengths(points, np.zeros(num_points, int))
        return sum(a.shape[1] * b.shape[1] for (a, b), _ in follows_spy.call_args_list)

    assert count_comparisons(64_000) < 64_000**2 / 8
