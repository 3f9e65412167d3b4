"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place deletes the old rows before the new ones are durable. Instead, each
write goes to a new folder and is committed by a small numbered JSON manifest listing the table's
folders. A job that fails before writing the manifest leaves the table unchanged. The manifest
also records job progress, so data and progress are always consistent.

A table supports one writer at a time. Nothing is deleted; see ``Table.unused_folders``.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any, Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.utc import as_utc, timestamp_lit
from wickline.runtime import run_concurrently
from wickline.sources import catalog
from wickline.sources.files import FileSystem, literal_path
from wickline.sources.partitioning import TimePartitioning, Partitioning

log = logging.getLogger(__name__)

# Spark's partition name for rows with a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Table property mapping derived view names to SQL queries, which refer to the table as `rows`.
DERIVED_VIEWS = "views"


@dataclass
class _Version:
    format: str
    number: int = 0
    schema: dict | None = None
    partitioning: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    receipts: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def layout(self) -> Partitioning | None:
        return (
            Partitioning.from_fields(self.partitioning) if self.partitioning else None
        )

    def new_folder(self, prefix: str) -> str:
        return f"{prefix}/{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*columns).filter(F.lit(False))


class Table:
    """A versioned table at ``path``. ``partitioning`` applies only when the table is created.

    Each write can commit progress metadata atomically with its data: ``receipts`` (rows that
    identify the processed deliveries) and ``marks`` (named offsets in a sequence).
    ``properties`` hold table metadata, such as how a model was fitted.
    """

    FORMAT = "parquet"

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._initial_partitioning = asdict(partitioning) if partitioning else None
        self._files = FileSystem(spark, path)
        self._last_seen: tuple[int, str] | None = None

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def stored_format(self) -> str:
        """Return the data file format, which is not Parquet for a CSV staging table."""
        return self._current().format

    def partitioning(self) -> Partitioning | None:
        """Return the table's partitioning, or None if it is unpartitioned."""
        return self._current().layout()

    def properties(self) -> dict[str, Any]:
        """Return the table properties recorded by writers."""
        return self._current().properties

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions, unaffected by later writes."""
        version = self._published()
        schema = StructType.fromJson(version.schema)
        folders = self._paths(_list_partition_folders(version, partitions))
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self._reader()
            .schema(schema)
            .load([*map(literal_path, folders)], self.FORMAT)
        )

    def read_since(self, since: datetime, until: datetime | None = None) -> DataFrame:
        """Read rows whose partitioning timestamp is at or after ``since`` and before ``until``."""
        time_col = F.col(self.partitioning().column)
        partitions = self.partitions_since(since)
        if until is None:
            return self.read(partitions).filter(time_col >= timestamp_lit(since))
        df = self.read(
            {name for name in partitions if name <= str(as_utc(until).date())}
        )
        return df.filter(
            (time_col >= timestamp_lit(since)) & (time_col < timestamp_lit(until))
        )

    def folders(self) -> list[str]:
        """Return the current version's data folders, for external tools to read."""
        return self._paths(_list_partition_folders(self._current()))

    def partitions(self) -> set[str]:
        """Return the names of the stored partitions."""
        return set(self._current().partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` maps to, at most one per calendar day or bucket."""
        partitioning = self.partitioning()
        partition_value = partitioning.value(df) if partitioning else F.lit(None)
        values_df = df.select(partition_value.alias("value")).distinct()
        return {
            name or NULL_PARTITION
            for (name,) in values_df.selectExpr("string(value)").collect()
        }

    def partitions_since(self, since: datetime) -> set[str]:
        """Return the stored partitions that may contain timestamps at or after ``since``."""
        version = self._current()
        if not isinstance(version.layout(), TimePartitioning):
            return set(version.partitions)
        ordinal = as_utc(since).toordinal() - version.layout().days
        cutoff_date = str(datetime.fromordinal(ordinal).date()) if ordinal > 0 else ""
        return {
            name
            for name in version.partitions
            if name != NULL_PARTITION and name > cutoff_date
        }

    def mark(self, name: str) -> int | None:
        """Return the last offset committed under ``name``, if any."""
        return self._current().marks.get(name)

    def receipts(self, schema: StructType) -> DataFrame | None:
        """Read the ``schema`` columns from receipts that have them all, or return None if none do."""
        folders = [
            literal_path(folder)
            for columns, folders in self._current().receipts.items()
            if set(schema.names) <= set(columns.split(","))
            for folder in self._paths(folders)
        ]
        return self.spark.read.schema(schema).parquet(*folders) if folders else None

    def show_in(self, database: str) -> list[str]:
        """Register a view in ``database``, named after the table folder and updated on each commit.

        Returns the names of the view and its derived views. The view of a partitioned table also
        exposes the partition column, which enables partition pruning.
        """
        marker_path = f"{self.path}/databases/{quote(database, safe='')}.name"
        if not self._files.exists(marker_path):
            self._files.create_text(marker_path, "")
        return self._update_views(self._published(), database)

    def create_if_absent(self, schema_or_df: StructType | DataFrame) -> Self:
        """Create the table from a schema or an initial DataFrame, unless it already exists."""
        version = self._current()
        if version.number:
            return self
        if isinstance(schema_or_df, DataFrame):
            return self.replace(schema_or_df)
        version.schema = schema_or_df.jsonValue()
        self._publish(version)
        return self

    def replace(self, df: DataFrame, **commit_metadata: Any) -> Self:
        """Overwrite the table with ``df``, which may be derived from it or change its schema."""
        version = self._current()
        version.schema, version.partitions = None, {}
        return self._write(version, df, **commit_metadata)

    def append(self, df: DataFrame, **commit_metadata: Any) -> Self:
        """Append ``df`` without modifying existing rows."""
        return self._write(self._current(), df, **commit_metadata)

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, **commit_metadata: Any
    ) -> Self:
        """Atomically drop ``partitions`` and append ``df``, whose rows may be in any partition."""
        version = self._current()
        for name in partitions:
            version.partitions.pop(name, None)
        return self._write(version, df, **commit_metadata)

    def compact(self) -> Self:
        """Compact each set of receipts and each fragmented partition into a single folder."""
        version = self._current()
        receipt_folders, version.receipts = version.receipts, {}
        for folders in receipt_folders.values():
            receipts = self.spark.read.parquet(*map(literal_path, self._paths(folders)))
            self._add_receipts(version, receipts.hint("rebalance"))
        fragmented = {
            name for name, folders in version.partitions.items() if len(folders) > 1
        }
        df = self.read(fragmented).hint("rebalance")
        for name in fragmented:
            del version.partitions[name]
        if fragmented:
            self._add_rows(version, df)
        self._publish(version)
        return self

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes, for a retention policy to expire.

        Call only when no job is writing: an in-progress write looks the same as an abandoned one.
        """
        version = self._current()
        all_folders = [
            f"receipts/{name}" for name in self._files.names(f"{self.path}/receipts")
        ]
        for name in self._files.names(f"{self.path}/rows"):
            partitions = self._files.names(f"{self.path}/rows/{name}", "*=*")
            all_folders += [f"rows/{name}/{partition}" for partition in partitions] or [
                f"rows/{name}"
            ]
        unused = set(all_folders).difference(
            *version.partitions.values(), *version.receipts.values()
        )
        return self._paths(sorted(unused))

    def _reader(self) -> DataFrameReader:
        return self.spark.read

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:08d}.json"

    def _current(self) -> _Version:
        # Streams commit a version per batch, so list the folder once, then probe for newer versions.
        # Manifests are immutable, so each one is read at most once.
        version_number, manifest_json = self._last_seen or (self._newest_listed(), None)
        while self._files.exists(self._version_file(version_number + 1)):
            version_number = version_number + 1
            manifest_json = None
        if not version_number:
            return _Version(format=self.FORMAT, partitioning=self._initial_partitioning)
        manifest_json = manifest_json or self._files.read_text(
            self._version_file(version_number)
        )
        self._last_seen = version_number, manifest_json
        return _Version(**json.loads(manifest_json))

    def _newest_listed(self) -> int:
        latest_file = self._files.last_name(f"{self.path}/versions", "*.json") or "0"
        return int(latest_file.removesuffix(".json"))

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]

    def _published(self) -> _Version:
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return version

    def _write(
        self,
        version: _Version,
        df: DataFrame,
        *,
        receipts: DataFrame | None = None,
        marks: Mapping[str, int] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> Self:
        if receipts is None:
            self._add_rows(version, df)
        else:
            run_concurrently(
                self.spark,
                lambda: self._add_rows(version, df),
                lambda: self._add_receipts(version, receipts.distinct()),
            )
        version.marks.update(marks or {})
        version.properties.update(properties or {})
        self._publish(version)
        return self

    def _add_rows(self, version: _Version, df: DataFrame) -> None:
        if version.schema is None:
            version.schema = df.schema.jsonValue()
        else:
            df = _conform_to_schema(df, StructType.fromJson(version.schema))
        folder = version.new_folder("rows")
        layout = version.layout()
        path = f"{self.path}/{folder}"
        if not layout:
            self._writer(df).save(path, self.FORMAT)
            version.partitions.setdefault(NULL_PARTITION, []).append(folder)
            return
        self._writer(layout.arrange(df)).partitionBy(layout.name).save(
            path, self.FORMAT
        )
        for partition_folder in self._files.names(path, f"{layout.name}=*"):
            partition = partition_folder.removeprefix(f"{layout.name}=")
            version.partitions.setdefault(partition, []).append(
                f"{folder}/{partition_folder}"
            )

    def _add_receipts(self, version: _Version, receipts: DataFrame) -> None:
        folder = version.new_folder("receipts")
        receipts.write.parquet(f"{self.path}/{folder}")
        version.receipts.setdefault(",".join(receipts.columns), []).append(folder)

    def _publish(self, version: _Version) -> None:
        version.number += 1
        manifest_json = json.dumps(asdict(version))
        self._files.create_text(self._version_file(version.number), manifest_json)
        self._last_seen = version.number, manifest_json
        log.info("published version %d of %s", version.number, self.path)
        for marker_name in self._files.names(f"{self.path}/databases", "*.name"):
            self._update_views(version, unquote(marker_name.removesuffix(".name")))

    def _update_views(self, version: _Version, database: str) -> list[str]:
        root = self._files.absolute(self.path)
        layout = version.layout()
        schema = StructType.fromJson(version.schema)
        base_query = catalog.build_folders_query(
            root, _list_partition_folders(version), schema, layout and layout.name
        )
        views = {root.rpartition("/")[2]: base_query}
        for name, query in version.properties.get(DERIVED_VIEWS, {}).items():
            views[name] = f"WITH rows AS ({base_query}) {query}"
        for name, query in views.items():
            catalog.create_or_replace_view(self.spark, database, name, query)
        return list(views)


def _list_partition_folders(
    version: _Version, partitions: Collection[str] | None = None
) -> list[str]:
    return [
        folder
        for name, folders in sorted(version.partitions.items())
        if partitions is None or name in partitions
        for folder in folders
    ]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names and types against ``schema``, and reorder the columns to match."""
    expected = {column.name: column.dataType.simpleString() for column in schema}
    if dict(df.dtypes) != expected:
        raise ValueError(f"expected the columns {expected}, got {dict(df.dtypes)}")
    return df.select(schema.names)
