"""Run the Spark jobs for a parametrised test's cases concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def precompute_cases(
    request: pytest.FixtureRequest, test_func: Callable, compute: Callable
) -> dict[str, Future]:
    """Call ``compute`` with the parameters of each selected case and return futures by case name."""
    cases = [item for item in request.session.items if item.function is test_func]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            case.name: pool.submit(compute, **case.callspec.params) for case in cases
        }
