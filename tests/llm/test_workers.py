"""Tests that workers return freed memory to the OS after each task."""

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from platform import libc_ver

import numpy as np
import pytest

from wickline.llm.workers import releases_memory


def get_rss_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def scatter(batches):
    """Fragment the heap so it cannot shrink: allocate 128 MB of small arrays and retain a few."""
    for _ in batches:
        yield [np.ones(4096) for _ in range(4096)][255::256]


def growth_after_task(release):
    rss_before = get_rss_megabytes()
    results = list((releases_memory(scatter) if release else scatter)(iter([0])))
    return get_rss_megabytes() - rss_before, len(results)


@pytest.mark.skipif(libc_ver()[0] != "glibc", reason="only glibc can trim its heap")
def test_freed_memory_is_returned_to_os():
    with ProcessPoolExecutor(2, get_context("spawn"), max_tasks_per_child=1) as pool:
        (baseline_growth, _), (trimmed_growth, _) = pool.map(
            growth_after_task, [False, True]
        )
    assert trimmed_growth < 32 < baseline_growth


def test_batches_are_consumed_lazily():
    batches = iter([1, 2, 3])
    doubled = releases_memory(lambda numbers: (2 * number for number in numbers))(
        batches
    )
    assert (next(doubled), next(batches), list(doubled)) == (2, 2, [6])


def test_task_exception_propagates():
    with pytest.raises(ZeroDivisionError):
        list(
            releases_memory(lambda numbers: (1 / number for number in numbers))(
                iter([0])
            )
        )
