"""Direct binary file I/O from Spark tasks, on storage shared by all executors.

Each task writes to a hidden temporary file and then renames it. Writes are idempotent: another
attempt at the task replaces the file with the same rows, so lost executors and stragglers do not
affect the result. The output is complete once Spark commits the ``manifest`` listing its files.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.files import FileSystem


def new_folder(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``, raising FileExistsError if it already exists."""
    filesystem = FileSystem(spark, path)
    if filesystem.exists(path):
        raise FileExistsError(path)
    return filesystem.absolute(path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def task_file_name(extension: str) -> str:
    """Return a file name that is unique to the current partition and stable across attempts."""
    return f"part-{TaskContext.get().partitionId():07d}.{extension}"


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``uri`` only if the block succeeds."""
    filesystem, path = _resolve_uri(uri)
    parent_dir, file_name = posixpath.split(path)
    tmp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(tmp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at ``uri`` for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition a file list into as many partitions as files, as Spark cannot see file sizes."""
    return files_df.repartition(max(files_df.count(), 1))
