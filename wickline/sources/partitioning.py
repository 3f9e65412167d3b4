"""Table partitioning strategies that limit how many folders an update reads and rewrites."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wickline.functions.utc import utc_date
from wickline.schemas import PAIR_COL, PERIOD_START_COL


@dataclass(frozen=True)
class Partitioning(ABC):
    """Derives the partition column ``name`` from ``column``.

    Rows with a non-null value in the ``unless`` column go to the null partition.
    """

    name: ClassVar[str]
    column: str
    _: KW_ONLY
    unless: str | None = None

    @abstractmethod
    def _value(self, df: DataFrame) -> Column: ...

    def value(self, df: DataFrame) -> Column:
        """Return the partition value expression for ``df``, which may lack the ``unless`` column."""
        if self.unless in df.columns:
            return F.when(F.col(self.unless).isNull(), self._value(df))
        return self._value(df)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to produce well-sized output files."""
        return df.withColumn(self.name, self.value(df)).hint("rebalance", self.name)

    @staticmethod
    def from_fields(fields: dict) -> "Partitioning":
        """Deserialize a partitioning from its dataclass fields."""
        return (TimePartitioning if "days" in fields else HashPartitioning)(**fields)


@dataclass(frozen=True)
class TimePartitioning(Partitioning):
    """Partitions by date or timestamp into intervals of ``days`` days, named by start date."""

    name = "partition_start"
    days: int

    def _value(self, df: DataFrame) -> Column:
        is_date = isinstance(df.schema[self.column].dataType, DateType)
        date = F.col(self.column) if is_date else utc_date(self.column)
        return F.date_sub(date, F.pmod(F.unix_date(date), F.lit(self.days)))


@dataclass(frozen=True)
class HashPartitioning(Partitioning):
    """Hashes ``column`` into a fixed number of ``buckets``, so equal values share a bucket."""

    name = "partition_bucket"
    buckets: int

    def _value(self, df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets))


def partition_by_day(column: str = PERIOD_START_COL) -> Partitioning:
    """Partition by day, for tables whose recent rows are rewritten often, such as hourly bars."""
    return TimePartitioning(column, 1)


def partition_by_month(column: str = PERIOD_START_COL) -> Partitioning:
    """Partition into 30-day intervals, for tables with one row per pair and day."""
    return TimePartitioning(column, 30)


def partition_by_pair(num_buckets: int) -> Partitioning:
    """Hash-partition by pair, for jobs that read the full history of a few pairs at a time."""
    return HashPartitioning(PAIR_COL, num_buckets)
