"""Release unused Python worker memory between tasks.

Spark reuses a worker for the lifetime of its executor, and allocators retain memory that a task has
freed. An idle worker would therefore stay at its peak memory usage through all later stages, where
it counts against the executor's memory limit along with the JVM heap.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

BatchTask = Callable[[Iterator], Iterator]


def release_free_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def releases_memory(task: BatchTask) -> BatchTask:
    """Decorate a batch iterator function to release freed memory when it exits."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            release_free_memory()

    return wrapper
