"""Per-pair grid search for the smoothing factor (alpha) of simple exponential smoothing.

The one-step error follows e[t] = (1 - alpha) * e[t-1] + change[t]. The recurrence is linear, so a
block of rows can be summarised without knowing its initial error. Blocks are summarised in
parallel, for all alphas at once, and only each pair's block summaries are merged sequentially.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wickline.forecasting.training import (
    MIN_ROWS,
    DEFAULT_TARGET,
    get_observed_series,
    is_duplicate_timestamp,
)
from wickline.operators.series import CHUNK
from wickline.schemas import PAIR_COL

# The candidate alphas are 1/100, 2/100, ..., 1.
_GRID_SIZE = 100
_BLOCK_ROWS = 32_768
_SUMS = ("squares", "cross", "entry_squares", "last_error")
_SUMMARY = StructType([StructField(name, ArrayType(DoubleType())) for name in _SUMS])


@F.arrow_udf(_SUMMARY)
def _summarize_blocks(blocks: pa.Array) -> pa.Array:
    """Compute error sums per block of changes and per alpha, independent of the initial error.

    For an initial error c, the block's SSE is squares + 2c * cross + c**2 * entry_squares, and its
    final error is last_error + c * decay**rows.
    """
    decay = 1 - np.arange(1, _GRID_SIZE + 1) / _GRID_SIZE
    changes = blocks.values.to_numpy()
    block_offsets = blocks.offsets.to_numpy()
    length_order = np.argsort(np.diff(block_offsets))
    starts = block_offsets[length_order]
    lengths = np.diff(block_offsets)[length_order]
    sums = np.zeros((len(_SUMS), len(blocks), _GRID_SIZE))
    cumulative_decay = np.ones(_GRID_SIZE)
    for row_index in range(lengths.max(initial=0)):
        num_finished = np.searchsorted(lengths, row_index, side="right")
        squares, cross, entry_squares, error = sums[:, num_finished:]
        error *= decay
        error += changes[starts[num_finished:] + row_index, None]
        cumulative_decay *= decay
        squares += error * error
        cross += error * cumulative_decay
        entry_squares += cumulative_decay * cumulative_decay
    output_offsets = np.arange(len(blocks) + 1, dtype=np.int32) * _GRID_SIZE
    sums_in_input_order = sums[:, np.argsort(length_order)]
    list_arrays = [
        pa.ListArray.from_arrays(output_offsets, values.ravel())
        for values in sums_in_input_order
    ]
    return pa.StructArray.from_arrays(list_arrays, names=_SUMS)


def _evaluate_alpha(index: Column) -> Column:
    """Compute the SSE and final smoothed level for the alpha at ``index`` in the grid."""
    alpha = (index + 1) / _GRID_SIZE

    def merge_block(acc: Column, block: Column) -> Column:
        squares, cross, entry_squares, last_error = (
            block["sums"][name][index] for name in _SUMS
        )
        initial_error = acc["error"]
        block_sse = squares + initial_error * (
            2 * cross + initial_error * entry_squares
        )
        return F.struct(
            (acc["sse"] + block_sse).alias("sse"),
            (last_error + initial_error * F.pow(1 - alpha, block["changes"])).alias(
                "error"
            ),
        )

    def build_result(acc: Column) -> Column:
        level = F.col("last_value") - (1 - alpha) * acc["error"]
        return F.struct(
            acc["sse"].alias("sse"), alpha.alias("alpha"), level.alias("forecast")
        )

    initial_state = F.struct(F.lit(0.0).alias("sse"), F.lit(0.0).alias("error"))
    return F.aggregate("blocks", initial_state, merge_block, build_result)


def tune_smoothing(bars: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Return the best ``alpha`` for each fittable pair, with its ``sse`` and one-step forecast."""

    def with_change(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "ts_1": F.lag("ts").over(window),
                "change": F.col("value")
                - F.coalesce(F.lag("value").over(window), "value"),
                "block": F.floor(F.row_number().over(window) / _BLOCK_ROWS),
            }
        )

    series = get_observed_series(bars, target, F.asc("ts"), before=1)
    chunked_rows = series.apply(with_change).chunks()
    blocks = chunked_rows.groupBy(PAIR_COL, CHUNK, "block").agg(
        F.sort_array(F.collect_list(F.struct("ts", "change")))["change"].alias(
            "changes"
        ),
        F.max("ts").alias("ts"),
        F.max_by("value", "ts").alias("value"),
        F.bool_or(is_duplicate_timestamp()).alias("repeats"),
    )
    # A duplicate timestamp excludes the whole pair, so skip summarising and collecting its block.
    is_valid = ~F.col("repeats")
    sums = _summarize_blocks(F.when(is_valid, F.col("changes")).otherwise(F.array()))
    summaries = blocks.withColumns({"sums": sums, "changes": F.size("changes")})
    summary = F.when(is_valid, F.struct("ts", "changes", "sums"))
    pair_summaries = summaries.groupBy(PAIR_COL).agg(
        F.sort_array(F.collect_list(summary)).alias("blocks"),
        F.sum("changes").alias("n"),
        F.max_by("value", "ts").alias("last_value"),
        F.bool_or("repeats").alias("repeats"),
    )
    best_fit = F.array_min(
        F.transform(F.sequence(F.lit(0), F.lit(_GRID_SIZE - 1)), _evaluate_alpha)
    )
    return (
        pair_summaries.filter((F.col("n") >= MIN_ROWS) & ~F.col("repeats"))
        .withColumn("best", best_fit)
        .select(PAIR_COL, "n", "best.alpha", "best.sse", "best.forecast")
    )
