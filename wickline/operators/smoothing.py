"""Exponentially smoothed indicators, which depend on a pair's full history."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.indicators import (
    LONG_WINDOW,
    RSI_WINDOW,
    SHORT_WINDOW,
    relative_strength_index,
    with_price_change,
)
from wickline.operators.series import preceding_frame, pair_window, cumulative_frame
from wickline.schemas import CLOSE_COL, PAIR_COL

_MAX_WEIGHT = 1e100


def _decayed_sums(df: DataFrame, decay_factors: Mapping[str, float]) -> DataFrame:
    """Replace each named column x with y[t] = decay * y[t-1] + x[t], per pair in date order.

    Unrolled, y[t] is decay**t times the running sum of x[k] / decay**k, which a window computes.
    To avoid overflow, t restarts in each block and the carry-over from earlier blocks is added.
    """
    block_size = int(math.log(_MAX_WEIGHT) / -math.log(min(decay_factors.values())))
    row_index = F.row_number().over(pair_window("date")) - 1
    offset = F.col("_offset")
    block_window = cumulative_frame(
        Window.partitionBy(PAIR_COL, "_block").orderBy("date")
    )
    preceding_window = preceding_frame(pair_window("_block", "date"))

    def sum_within_block(name: str, decay: float) -> Column:
        weight = F.pow(F.lit(decay), offset)
        return F.sum(F.col(name) / weight).over(block_window) * weight

    def add_carryover(name: str, decay: float) -> Column:
        block_sums = F.collect_list(F.when(offset == block_size - 1, F.col(name))).over(
            preceding_window
        )
        carryover = F.aggregate(
            block_sums, F.lit(0.0), lambda acc, x: acc * decay**block_size + x
        )
        return F.col(name) + carryover * F.pow(F.lit(decay), offset + 1)

    return (
        df.withColumn("_index", row_index)
        .withColumns(
            {
                "_block": F.floor(F.col("_index") / block_size),
                "_offset": F.col("_index") % block_size,
            }
        )
        .withColumns(
            {
                name: sum_within_block(name, decay)
                for name, decay in decay_factors.items()
            }
        )
        .withColumns(
            {name: add_carryover(name, decay) for name, decay in decay_factors.items()}
        )
        .drop("_index", "_block", "_offset")
    )


def exponential_moving_averages(
    closes: DataFrame, spans: Sequence[int] = (SHORT_WINDOW, LONG_WINDOW)
) -> DataFrame:
    """Add ``ema_<span>`` to daily closes, seeded with the first close, using alpha = 2/(span+1)."""
    if min(spans) < 2:
        raise ValueError("a span must cover at least 2 rows")
    decay_factors = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    # Smooth the difference between the EMA and the close so a constant series stays exact.
    price_drop = F.coalesce(
        F.lag(CLOSE_COL).over(pair_window("date")) - F.col(CLOSE_COL), F.lit(0.0)
    )
    weighted_drops = closes.withColumn("_fall", price_drop).withColumns(
        {name: F.col("_fall") * decay for name, decay in decay_factors.items()}
    )
    ema_cols = [(F.col(CLOSE_COL) + F.col(name)).alias(name) for name in decay_factors]
    return _decayed_sums(weighted_drops, decay_factors).select(
        *closes.columns, *ema_cols
    )


def wilder_rsi(closes: DataFrame, periods: int = RSI_WINDOW) -> DataFrame:
    """Compute the RSI of daily closes with Wilder's smoothing, as used by charting tools.

    The averages are seeded with the mean of the first ``periods`` changes and are null until then.
    """
    if periods < 2:
        raise ValueError("smoothing needs at least 2 periods")
    window = pair_window("date")
    change_count = F.col("_changes_seen")
    source_cols = {"avg_gain": "gain", "avg_loss": "loss"}

    def compute_contribution(source_col: str) -> Column:
        seed_sum = F.when(
            change_count == periods, F.sum(source_col).over(cumulative_frame(window))
        )
        return (
            seed_sum.when(change_count > periods, F.col(source_col)).otherwise(0.0)
            / periods
        )

    contributions = (
        with_price_change(closes, window)
        .withColumn("_changes_seen", F.row_number().over(window) - 1)
        .withColumns(
            {
                name: compute_contribution(source_col)
                for name, source_col in source_cols.items()
            }
        )
    )
    average_cols = [
        F.when(change_count >= periods, F.col(name)).alias(name) for name in source_cols
    ]
    return (
        _decayed_sums(contributions, dict.fromkeys(source_cols, 1 - 1 / periods))
        .select(PAIR_COL, "date", *average_cols)
        .withColumn(
            "rsi_wilder", relative_strength_index(F.col("avg_gain"), F.col("avg_loss"))
        )
    )
