"""Skew-aware window calculations per pair that avoid processing a whole pair in one task.

A table with one row per pair and date can use a plain window, because the date range bounds the
partition size. Trades and tables with duplicates have no such bound. For those, each skewed pair
is range-partitioned, sorted and split into equal-sized chunks. Chunks overlap by the number of
rows that their window frames need, so the results are identical to those of a plain window.
Non-skewed pairs are not split.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.balance import (
    KeyDistribution,
    drop_consecutive_duplicates,
    deduplication_order,
    measure_key_distribution,
)
from wickline.operators.keyed import greatest_per_key
from wickline.runtime import materialize
from wickline.schemas import PAIR_COL

CHUNK = "_chunk"

# Chunks are hash-partitioned, so they must be well below the per-task row limit to balance evenly.
CHUNKS_PER_ALLOWANCE = 8
IS_OVERLAP = "_borrowed"
_POSITION = "_position"

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def pair_window(*order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by pair, for data whose size is bounded by the date range."""
    return Window.partitionBy(PAIR_COL).orderBy(*order_by)


def trailing(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of the last ``num_rows`` rows, including the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class PairSeries:
    """Per-pair time series, partitioned for window functions with bounded row frames."""

    _rows: DataFrame
    _window: WindowSpec
    _is_split: bool

    @classmethod
    def unsplit(cls, df: DataFrame, order_by: Sequence[Column | str]) -> Self:
        """Create a series that uses a plain window per pair, without chunking."""
        unsplit_df = df.withColumns(
            {CHUNK: F.lit(None).cast("long"), IS_OVERLAP: F.lit(False)}
        )
        return cls(unsplit_df, pair_window(*order_by), False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        *,
        before: int = 0,
        after: int = 0,
        sized_by: DataFrame | None = None,
        reduce_long: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Self:
        """Partition ``df`` for frames of at most ``before`` preceding and ``after`` following rows.

        Skew is detected eagerly by scanning the pair column. If ``df`` is expensive to compute,
        pass its source DataFrame as ``sized_by``. ``reduce_long`` is applied to the rows of skewed
        pairs before they are sorted.
        """
        sizing_df = df if sized_by is None else sized_by
        distribution = measure_key_distribution(sizing_df, [PAIR_COL])
        skewed_pairs = _find_skewed_pairs(sizing_df, distribution)
        unsplit_series = cls.unsplit(df, order_by)
        if not skewed_pairs:
            return unsplit_series

        is_skewed = _is_pair_in(skewed_pairs)
        indexed_df = _with_positions(
            reduce_long(df.filter(is_skewed)), order_by, distribution.tasks
        )
        chunk_size = max(
            distribution.allowance // CHUNKS_PER_ALLOWANCE, before, after, 1
        )
        partitioned_df = (
            _split_into_overlapping_chunks(
                indexed_df, chunk_size, before, after
            ).unionByName(
                unsplit_series._rows.filter(~is_skewed), allowMissingColumns=True
            )
            # Duplicates compress so well that AQE would otherwise coalesce their chunks again.
            .repartition(distribution.tasks, PAIR_COL, CHUNK)
        )
        return cls(
            partitioned_df,
            Window.partitionBy(PAIR_COL, CHUNK).orderBy(_POSITION, *order_by),
            True,
        )

    @classmethod
    def of_greatest(
        cls,
        df: DataFrame,
        time_cols: Sequence[str],
        ranking: Sequence[str],
        *,
        before: int,
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Like ``of``, but keep only the greatest row by ``ranking`` per pair and non-null time."""
        series = cls.of(
            df.select(PAIR_COL, *time_cols, *ranking),
            deduplication_order(time_cols, ranking),
            before=before,
            sized_by=sized_by,
            reduce_long=partial(
                greatest_per_key, key=[PAIR_COL, *time_cols], ranking=ranking
            ),
        )
        return replace(
            series,
            _rows=drop_consecutive_duplicates(series._rows, series._window, time_cols),
        )

    def apply(self, *steps: WindowStep) -> Self:
        """Add columns by calling each step with the data and window. Steps must not drop rows."""
        df = self._rows
        for step in steps:
            df = step(df, self._window)
        return replace(self, _rows=df)

    def chunks(self) -> DataFrame:
        """Return each input row once. ``CHUNK`` increases within split pairs, else it is null."""
        return self._rows.filter(~F.col(IS_OVERLAP)).drop(IS_OVERLAP, _POSITION)

    def rows(self) -> DataFrame:
        """Return each input row once, with the added columns."""
        return self.chunks().drop(CHUNK)

    def rows_with_running_sums(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Like ``rows``, but add cumulative sums of non-null amounts for each pair."""
        non_overlap_df = self._rows.filter(~F.col(IS_OVERLAP))
        running_sums = non_overlap_df.withColumns(
            {
                name: F.sum(amount).over(cumulative_frame(self._window))
                for name, amount in amounts.items()
            }
        )
        if self._is_split:
            chunk_totals = (
                non_overlap_df.filter(F.col(CHUNK).isNotNull())
                .groupBy(PAIR_COL, CHUNK)
                .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
            )
            running_sums = _add_chunk_offsets(running_sums, chunk_totals, list(amounts))
        return running_sums.drop(CHUNK, IS_OVERLAP, _POSITION)


def _find_skewed_pairs(
    df: DataFrame, distribution: KeyDistribution
) -> list[str | None]:
    """Collect the pairs that exceed the per-task row limit: at most about two per task."""
    if distribution.is_even:
        return []
    pair_counts = df.groupBy(PAIR_COL).count()
    return [
        row[PAIR_COL]
        for row in pair_counts.filter(F.col("count") > distribution.allowance).collect()
    ]


def _is_pair_in(pairs: Sequence[str | None]) -> Column:
    pair = F.col(PAIR_COL)
    is_match = pair.isin([name for name in pairs if name is not None])
    return pair.isNull() | is_match if None in pairs else pair.isNotNull() & is_match


def _with_positions(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Add a consecutive row index, using a distributed sort by pair and ``order_by``."""
    # Break ties by input partition ID so that identical rows spread across range partitions.
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, PAIR_COL, *order_by, "_origin")
        .sortWithinPartitions(PAIR_COL, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Range boundaries are sampled, so the row IDs are only stable once materialized.
    sorted_df = materialize(sorted_df, "long-series")
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, position = [0] * num_partitions, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = position - first_id
        position += row_count
    offset = F.get(F.lit(offsets), "_range")
    return sorted_df.select(*df.columns, (F.col("_id") + offset).alias(_POSITION))


def _split_into_overlapping_chunks(
    indexed_df: DataFrame, chunk_size: int, before: int, after: int
) -> DataFrame:
    """Assign each row to a chunk and replicate it to every chunk whose frames include it."""

    def chunk_id_at(offset: int) -> Column:
        return F.floor((F.col(_POSITION) + offset) / chunk_size)

    exploded_df = indexed_df.withColumn(
        CHUNK, F.explode(F.sequence(chunk_id_at(-after), chunk_id_at(before)))
    )
    return exploded_df.withColumn(IS_OVERLAP, F.col(CHUNK) != chunk_id_at(0))


def _add_chunk_offsets(
    running_sums: DataFrame, chunk_totals: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Convert per-chunk running sums to per-pair sums by adding the preceding chunks' totals."""
    chunk_key = F.struct(PAIR_COL, CHUNK)
    offset_cols = [
        F.sum(name).over(preceding_frame(pair_window(CHUNK))).alias(name)
        for name in sum_cols
    ]
    chunk_offsets = chunk_totals.select(
        chunk_key.alias("_into"), F.struct(*offset_cols).alias("_carry")
    )
    # Safe to broadcast: chunk size scales with the data, so there are at most a few dozen chunks
    # per shuffle partition.
    joined_df = running_sums.join(
        F.broadcast(chunk_offsets), chunk_key == F.col("_into"), "left"
    )
    return joined_df.withColumns(
        {
            name: F.col(name) + F.coalesce(F.col("_carry")[name], F.lit(0))
            for name in sum_cols
        }
    ).drop("_into", "_carry")
