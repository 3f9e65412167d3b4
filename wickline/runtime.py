"""Spark session setup, working directories, caching, materialization and concurrent jobs."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.files import FileSystem, literal_path

log = logging.getLogger(__name__)

# Writes a DataFrame under a descriptive name and returns it read back from storage.
Store = Callable[[DataFrame, str], DataFrame]

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A payload with three years of bars can reach 700 KB, so the default batch could be gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Let AQE coalesce small partitions and split skewed ones in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Listing ten years of monthly partitions is faster on the driver than with one task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A stream recompiles its generated code every micro-batch unless it all fits in the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "wickline") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def new_working_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss."""
    return _stored(rows, new_working_dir(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` for temporary tables scoped to the ``with`` block.

    Tables are written to a new, randomly named directory. Only that directory is deleted on exit.
    """
    shared_dir = get_shared_dir(spark)
    with FileSystem(spark, shared_dir).temporary_folder(shared_dir) as temp_dir:
        yield lambda rows, purpose: _stored(
            rows, f"{temp_dir}/{purpose}-{uuid.uuid4().hex}"
        )


@contextmanager
def cached(rows: DataFrame, *, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed.

    ``eager`` populates the cache immediately. This avoids duplicate computation by concurrent
    actions and gives Spark size statistics for planning broadcast joins.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    A failing step does not stop the others; the first failure is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    failures = [future.exception() for future in futures if future.exception()]
    for failure in failures[1:]:
        log.error("a concurrent step failed as well", exc_info=failure)
    return [future.result() for future in futures]
