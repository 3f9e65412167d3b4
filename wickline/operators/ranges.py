"""Time range partitioning of skewed pairs, for tables too large to rescan or materialize.

``PairSeries.of`` numbers the rows of skewed pairs, which supports any ordering but takes several
scans and a materialized copy. When each row has a unique time key, two scans are enough: one
samples the range bounds, and the other feeds the only large shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.balance import (
    drop_consecutive_duplicates,
    deduplication_order,
    get_min_skew_rows,
)
from wickline.operators.keyed import greatest_per_key
from wickline.operators.series import (
    IS_OVERLAP,
    CHUNK,
    CHUNKS_PER_ALLOWANCE,
    PairSeries,
    pair_window,
)
from wickline.runtime import cached, materialize, get_shuffle_partitions
from wickline.schemas import PAIR_COL


class _SampledBounds(NamedTuple):
    """Start times of each skewed pair's chunks after the first. Without skew, ``bounds`` is None."""

    bounds: DataFrame | None
    most_bounds: int
    has_mass_repeats: bool


def _sample_bounds(
    df: DataFrame, time_cols: Sequence[str], min_chunk_rows: int
) -> _SampledBounds:
    """Sample range bounds at least ``min_chunk_rows`` distinct times apart, at most 16 per task."""
    spark = df.sparkSession
    samples_per_threshold = min_chunk_rows * CHUNKS_PER_ALLOWANCE
    sample = df.select(PAIR_COL, *time_cols).sample(
        min(samples_per_threshold / get_min_skew_rows(spark), 1.0), seed=0
    )
    with cached(
        sample.groupBy(PAIR_COL, *time_cols).agg(F.count("*").alias("copies"))
    ) as time_counts:
        pair_stats = time_counts.groupBy(PAIR_COL).agg(
            F.count("*").alias("size"), F.max("copies").alias("copies")
        )
        total_size, max_pair_size, max_copies = pair_stats.agg(
            F.sum("size"), F.max("size"), F.max("copies")
        ).first()
        skew_threshold = max(
            (total_size or 0) // get_shuffle_partitions(spark) // 2,
            samples_per_threshold,
        )
        has_duplicate_skew = (max_copies or 0) > skew_threshold
        if (max_pair_size or 0) <= skew_threshold:
            return _SampledBounds(None, 0, has_duplicate_skew)
        # Downsample so that even the largest pair has only a few hundred time keys per task.
        fraction = samples_per_threshold / skew_threshold
        downsampled = time_counts.sample(fraction, seed=1).join(
            pair_stats.filter(F.col("size") > skew_threshold), PAIR_COL
        )
        numbered = downsampled.withColumn(
            "place", F.row_number().over(pair_window(*time_cols))
        )
        bounds_array = F.sort_array(F.collect_list(F.struct(*time_cols))).alias(
            "_bounds"
        )
        bounds = (
            numbered.filter(F.col("place") % min_chunk_rows == 0)
            .groupBy(PAIR_COL)
            .agg(bounds_array)
        )
        return _SampledBounds(
            materialize(bounds, "bounds"),
            max_pair_size // min_chunk_rows,
            has_duplicate_skew,
        )


def _assign_chunks(
    df: DataFrame, time_cols: Sequence[str], sampled: _SampledBounds
) -> DataFrame:
    """Assign each row a chunk by binary search over the bounds. Non-skewed pairs get a null chunk."""
    chunk = F.col(CHUNK)
    time_key = F.struct(*time_cols)
    df = df.join(F.broadcast(sampled.bounds), PAIR_COL, "left")
    df = df.withColumn(CHUNK, F.when(F.col("_bounds").isNotNull(), 0))
    for bit in reversed(range(sampled.most_bounds.bit_length())):
        is_at_or_after_bound = F.get("_bounds", chunk + (1 << bit) - 1) <= time_key
        df = df.withColumn(
            CHUNK, F.when(is_at_or_after_bound, chunk + (1 << bit)).otherwise(chunk)
        )
    return df.drop("_bounds")


def range_partition_series(
    df: DataFrame, time_cols: Sequence[str], ranking: Sequence[str], *, before: int
) -> PairSeries:
    """Build the same series as ``PairSeries.of_greatest`` in two scans, without copying ``df``."""
    df, order = df.select(PAIR_COL, *time_cols, *ranking), deduplication_order(
        time_cols, ranking
    )
    sampled = _sample_bounds(df, time_cols, before + 1)
    if sampled.has_mass_repeats:
        df = greatest_per_key(df, [PAIR_COL, *time_cols], ranking)
    if sampled.bounds is None:
        return PairSeries.unsplit(
            drop_consecutive_duplicates(df, pair_window(*order), time_cols), order
        )

    num_partitions = get_shuffle_partitions(df.sparkSession)
    by_chunk = Window.partitionBy(PAIR_COL, CHUNK)
    chunked = _assign_chunks(df, time_cols, sampled).repartition(
        num_partitions, PAIR_COL, CHUNK
    )
    # The partition ID condition prevents filter pushdown, so the shuffle is shared with `chunked`.
    skewed_rows = chunked.filter(
        F.col(CHUNK).isNotNull() | (F.spark_partition_id() < 0)
    )
    overlap_rows = (
        skewed_rows.withColumn(
            "_age", F.dense_rank().over(by_chunk.orderBy(*map(F.desc, time_cols)))
        )
        .filter(F.col("_age") <= before)
        .withColumn(CHUNK, F.col(CHUNK) + 1)
        .repartition(num_partitions, PAIR_COL, CHUNK)
    )
    parts = [
        part.select(*df.columns, CHUNK, F.lit(part is overlap_rows).alias(IS_OVERLAP))
        for part in (chunked, overlap_rows)
    ]
    window = by_chunk.orderBy(*order)
    return PairSeries(
        drop_consecutive_duplicates(parts[0].union(parts[1]), window, time_cols),
        window,
        True,
    )
