"""Helpers for running parametrized test cases concurrently."""

import functools
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

_THREADS = 5


def side_by_side(test: Callable) -> Callable:
    """Run all selected cases in a thread pool on the first call, then report each result as pytest reaches it.

    Jobs on small tables are dominated by Spark query planning, which uses one core per job. The test must accept
    `request`; its other arguments must be parametrized values or fixtures shared by all cases.
    """
    futures: dict[str, Future] = {}

    @functools.wraps(test)
    def wrapper(request, **kwargs) -> None:
        if not futures:
            cases = [case for case in request.session.items if case.function is wrapper]
            with ThreadPoolExecutor(_THREADS) as pool:
                for case in cases:
                    futures[case.nodeid] = pool.submit(
                        test, request, **{**kwargs, **case.callspec.params}
                    )
        futures[request.node.nodeid].result()

    return wrapper
