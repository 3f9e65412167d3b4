"""Detect key skew, so that only skewed data incurs the cost of skew handling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.keyed import greatest_per_key
from wickline.runtime import get_shuffle_partitions

# Session config key: a group with at most this many rows is never treated as skewed.
MIN_SKEW_ROWS = "spark.wickline.minSkewRows"

_DEFAULT_MIN_SKEW_ROWS = 50_000


class KeyDistribution(NamedTuple):
    """Skew summary: ``is_even`` means no partition is over ``allowance`` rows above the average."""

    is_even: bool
    allowance: int
    tasks: int


def get_min_skew_rows(spark: SparkSession) -> int:
    """Return the session's ``MIN_SKEW_ROWS`` setting."""
    return int(spark.conf.get(MIN_SKEW_ROWS, str(_DEFAULT_MIN_SKEW_ROWS)))


def measure_key_distribution(df: DataFrame, key: Sequence[str]) -> KeyDistribution:
    """Measure the partition skew of a shuffle by ``key``, without shuffling the input rows."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(F.pmod(F.hash(*key), F.lit(num_partitions))).count()
    partition_sizes = [row["count"] for row in counts.collect()]
    avg_size = sum(partition_sizes) // num_partitions
    allowance = max(avg_size // 2, get_min_skew_rows(df.sparkSession))
    return KeyDistribution(
        max(partition_sizes, default=0) <= avg_size + allowance,
        allowance,
        num_partitions,
    )


def deduplication_order(
    time_cols: Sequence[str], ranking: Sequence[str]
) -> list[Column]:
    """Return a sort order of ``time_cols`` ascending, then ``ranking`` descending (nulls last)."""
    return [*map(F.asc, time_cols), *map(F.desc_nulls_last, ranking)]


def drop_consecutive_duplicates(
    df: DataFrame, window: WindowSpec, time_cols: Sequence[str]
) -> DataFrame:
    """Drop each row whose ``time_cols`` match those of the previous row in ``window``."""
    time_key = F.struct(*time_cols) if len(time_cols) > 1 else F.col(time_cols[0])
    flagged = df.withColumn(
        "_repeats", F.lag(time_key).over(window).eqNullSafe(time_key)
    )
    return flagged.filter(~F.col("_repeats")).drop("_repeats")


def deduplicate_by_time(
    df: DataFrame,
    group_cols: Sequence[str],
    time_cols: Sequence[str],
    ranking: Sequence[str],
) -> DataFrame:
    """Keep the row with the greatest ``ranking`` for each group and non-null time.

    Without skew, duplicates are dropped using a sort that downstream windows and aggregations on
    the same groups reuse, so they all share one shuffle. Skewed data is deduplicated with an
    aggregation first.
    """
    if not measure_key_distribution(df, group_cols).is_even:
        return greatest_per_key(df, [*group_cols, *time_cols], ranking)
    window = Window.partitionBy(*group_cols).orderBy(
        *deduplication_order(time_cols, ranking)
    )
    return drop_consecutive_duplicates(
        df.select(*group_cols, *time_cols, *ranking), window, time_cols
    )
