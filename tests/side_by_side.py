"""Run parametrized test cases concurrently, since one job on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_NUM_THREADS = 6


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `check` with the parameters of each selected test that uses the requesting fixture.

    Yield the futures keyed by test name.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(_NUM_THREADS)
    try:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
