"""A pytest plugin that runs independent Spark tests concurrently.

Tests on small datasets mostly wait on short sequential Spark jobs, leaving most cores idle.
Spark tests whose arguments are only read-only fixtures, their own parameters and ``tmp_path`` are
therefore submitted to a thread pool, and pytest collects the results in order. All other tests run
serially afterwards. Pass ``--spark-threads 0`` to disable concurrency when debugging.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import filterfalse

import pytest

SHARED_FIXTURES = {
    "spark",
    "sample_dir",
    "large_dir",
    "awkward_dir",
    "empty_dir",
    "stop_at_every_step",
}

_FUTURE_KEY = pytest.StashKey[Future]()


def _parameters(test):
    names = [
        name
        for mark in test.iter_markers("parametrize")
        for name in mark.args[0].split(",")
    ]
    return {name: test.callspec.params[name] for name in map(str.strip, names)}


def _get_fixture_names(test):
    return set(inspect.signature(test.function).parameters).difference(
        _parameters(test)
    )


def _can_run_concurrently(test):
    return "spark" in _get_fixture_names(test) and _get_fixture_names(test) <= {
        *SHARED_FIXTURES,
        "tmp_path",
    }


def _is_skipped(test):
    return any(mark.args[0] for mark in test.iter_markers("skipif"))


def pytest_addoption(parser):
    parser.addoption(
        "--spark-threads", type=int, default=6, help="Spark tests to run at once"
    )


def pytest_collection_modifyitems(items):
    # Tests that repeatedly restart a job are the slowest, so schedule them first.
    items.sort(
        key=lambda test: "stop_at_every_step" in _get_fixture_names(test), reverse=True
    )
    items.sort(key=_can_run_concurrently, reverse=True)


@pytest.fixture(scope="session", autouse=True)
def start_independent_tests(request, tmp_path_factory):
    def resolve_fixture(name):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    num_threads = request.config.getoption("--spark-threads")
    pool = ThreadPoolExecutor(max_workers=max(num_threads, 1))
    concurrent_tests = filter(
        _can_run_concurrently, request.session.items if num_threads else []
    )
    for test in filterfalse(_is_skipped, concurrent_tests):
        fixtures = {name: resolve_fixture(name) for name in _get_fixture_names(test)}
        test.stash[_FUTURE_KEY] = pool.submit(
            test.function, **fixtures, **_parameters(test)
        )
    # Register this finalizer last so it runs before the fixtures used by the threads are torn down.
    request.session.addfinalizer(lambda: pool.shutdown(cancel_futures=True))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
