"""Run the cases of a parametrized test concurrently.

On tiny tables, a job's runtime is dominated by single-threaded query planning.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

WORKERS = 6


@contextmanager
def running_ahead(request, check):
    """Submit ``check`` with the parameters of each selected test that uses the requesting fixture.

    Yields a function that waits for the case with the given parameters and re-raises any exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(WORKERS)
    try:
        futures = {
            frozenset(case.items()): pool.submit(check, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
