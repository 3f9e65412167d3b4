"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_datasets
from tests.support import write_datasets
from wickline.sources.files import FileSystem

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def pytest_collection_modifyitems(items):
    if "TEST_DATA_DIR" not in os.environ:
        for item in (item for item in items if "data_root" in item.fixturenames):
            item.add_marker(
                pytest.mark.skipif(True, reason="set TEST_DATA_DIR to the sample data")
            )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone to expose any dependence on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny stages that don't benefit from the C2 JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "128")
        # Hadoop spawns a process per local file created, including checksums and _SUCCESS markers.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample datasets at all three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def stop_at_every_step():
    """Yield a fault-injection runner that retries an action until it succeeds.

    Each table under the given directory fails once before a commit and once after a commit.
    The runner returns the number of injected failures.
    """
    original_create_text = FileSystem.create_text
    failures_by_dir = {}

    def fail_once(table_path, phase):
        for base_dir, failures in list(failures_by_dir.items()):
            if (
                table_path.is_relative_to(base_dir)
                and (table_path, phase) not in failures
            ):
                failures.add((table_path, phase))
                raise RuntimeError("stopped by the test")

    def create_text_with_failures(fs, path, text):
        table_path = Path(path).parent.parent
        fail_once(table_path, "before")
        original_create_text(fs, path, text)
        fail_once(table_path, "after")

    def run_with_retries(base_dir, action):
        failures_by_dir[base_dir] = set()
        while True:
            try:
                action()
                return len(failures_by_dir.pop(base_dir))
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "create_text", create_text_with_failures)
        yield run_with_retries
