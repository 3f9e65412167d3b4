"""Streaming file sources for landing directories, and replay of stored feeds for backfills."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wickline.runtime import get_shuffle_partitions, new_working_dir
from wickline.sources.files import FileSystem, literal_path
from wickline.sources.landing import read_response_files
from wickline.streaming.base import StreamingJob

_MIN_SLICES = 3
# A micro-batch is cached and may be held in the state store, so it must be sized to the cluster.
_BATCH_ROWS_PER_TASK = 1_000_000


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.options(**options)


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``folder``, reading at most ``max_files`` per micro-batch."""
    return (
        _create_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def read_raw_response_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the raw response bodies a fetcher writes to ``<folder>/asset_pair=<pair>/<name>``."""
    return read_response_files(_create_stream_reader(spark, max_files), folder)


def _compute_slice_bounds(feed: DataFrame, arrival_col: str) -> list[int]:
    """Return the arrival time quantiles that split the feed into roughly equal slices.

    Each value is the inclusive upper bound of a slice, in epoch microseconds.
    """
    row_count = feed.count()
    required_slices = math.ceil(
        row_count / (get_shuffle_partitions(feed.sparkSession) * _BATCH_ROWS_PER_TASK)
    )
    num_slices = max(required_slices, _MIN_SLICES)
    percentiles = [i / num_slices for i in range(1, num_slices + 1)]
    (bounds,) = feed.agg(
        F.percentile_approx(F.unix_micros(arrival_col), percentiles)
    ).first()
    return sorted(set(bounds or []))


def _write_slices(feed: DataFrame, arrival_col: str, folder: str) -> list[str]:
    """Write the feed's slices in a single pass and return their directories in arrival order."""
    bounds = _compute_slice_bounds(feed, arrival_col)
    if not bounds:
        feed.write.parquet(folder)
        return [folder]
    arrival_micros = F.unix_micros(arrival_col)
    upper_bound = F.coalesce(
        *[F.when(arrival_micros <= bound, bound) for bound in bounds]
    )
    feed.withColumn("until", upper_bound).write.partitionBy("until").parquet(folder)
    return [f"{folder}/until={bound}" for bound in bounds]


def replay(job: StreamingJob, feed: DataFrame, arrival_col: str) -> DataFrame:
    """Backfill ``job`` from a stored feed and return the job's result.

    The feed is split into roughly equal slices, ordered by the ``arrival_col`` timestamp, which
    must be non-null. The job runs once and processes each slice as one micro-batch.
    """
    spark = feed.sparkSession
    working_dir = new_working_dir(spark, "replay")
    fs = FileSystem(spark, working_dir)
    landing_dir = f"{working_dir}/landing"
    first_slice_dir, *remaining_slice_dirs = _write_slices(
        feed, arrival_col, f"{working_dir}/waiting"
    )
    fs.rename(first_slice_dir, f"{landing_dir}/0")
    query = job.start(
        read_landing_stream(spark, literal_path(landing_dir), feed.schema), "0 seconds"
    )
    try:
        query.processAllAvailable()
        for slice_index, slice_dir in enumerate(remaining_slice_dirs, 1):
            fs.rename(slice_dir, f"{landing_dir}/{slice_index}")
            # Call twice: the first call may return early if a file listing began before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
