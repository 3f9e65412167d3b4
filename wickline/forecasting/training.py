"""Prepare training data and validate that each series can be fitted."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.keyed import all_not_null
from wickline.operators.series import PairSeries
from wickline.schemas import BAR_KEY, PAIR_COL, PERIOD_START_COL

DEFAULT_TARGET = "price_open"
MIN_ROWS = 3
TOO_SHORT = "too_short"
REPEATED_TIME = "repeated_time"

OnError = Literal["skip", "abort"]

_MAX_ERROR_EXAMPLES = 5


class UnfittableSeriesError(ValueError):
    """Raised when a series cannot be fitted and ``on_error`` is abort."""


def training_view(bars: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Select the timestamp, target and pair of every bar."""
    return bars.select(PERIOD_START_COL, target, PAIR_COL)


def get_observed_series(
    bars: DataFrame, target: str, order_by: Column, *, before: int, after: int = 0
) -> PairSeries:
    """Return each pair's non-null ``ts`` and target ``value``, partitioned for window functions."""
    valid_bars = bars.filter(all_not_null(*BAR_KEY, target))
    points = valid_bars.select(
        PAIR_COL, F.col(PERIOD_START_COL).alias("ts"), F.col(target).alias("value")
    )
    return PairSeries.of(
        points, [order_by], before=before, after=after, reduce_long=_cap_duplicates
    )


def _cap_duplicates(points: DataFrame) -> DataFrame:
    """Cap duplicates at two rows per timestamp before sorting. Two suffice to exclude the pair."""
    timestamp_counts = points.groupBy(PAIR_COL, "ts").agg(
        F.max("value").alias("value"), F.count("*").alias("n")
    )
    capped_values = F.array_repeat("value", F.when(F.col("n") > 1, 2).otherwise(1))
    return timestamp_counts.select(
        PAIR_COL, "ts", F.explode(capped_values).alias("value")
    )


def is_duplicate_timestamp() -> Column:
    """Check whether a row's timestamp equals the previous row's timestamp, ``ts_1``."""
    return F.col("ts").eqNullSafe(F.col("ts_1"))


def validate_series(
    bars: DataFrame,
    target: str = DEFAULT_TARGET,
    *,
    min_rows: int = MIN_ROWS,
    on_error: OnError = "skip",
) -> DataFrame:
    """Return each pair's row counts, time range and ``status``: too_short, repeated_time or ok.

    With ``on_error="abort"``, any status other than ok raises ``UnfittableSeriesError``.
    """
    timestamp_counts = (
        bars.filter(all_not_null(PAIR_COL))
        .groupBy(
            PAIR_COL, F.when(all_not_null(target), F.col(PERIOD_START_COL)).alias("ts")
        )
        .count()
    )
    valid_row_count = F.when(all_not_null("ts"), F.col("count")).otherwise(0)
    status = (
        F.when(F.col("training_rows") < min_rows, TOO_SHORT)
        .when(F.col("repeated_times") > 0, REPEATED_TIME)
        .otherwise("ok")
    )
    pair_stats = timestamp_counts.groupBy(PAIR_COL).agg(
        F.sum("count").alias("input_rows"),
        F.sum(valid_row_count).alias("training_rows"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
        F.count_if(valid_row_count > 1).alias("repeated_times"),
    )
    validation_results = pair_stats.withColumn("status", status)
    enforce_error_policy(validation_results.filter(F.col("status") != "ok"), on_error)
    return validation_results


def find_skipped_series(
    bars: DataFrame, model: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the pairs missing from ``model``, with their ``status``.

    Only per-pair counts are shuffled, not the underlying rows.
    """
    training_rows = F.count_if(all_not_null(PERIOD_START_COL, target)).alias(
        "training_rows"
    )
    skipped_pairs = (
        bars.filter(all_not_null(PAIR_COL))
        .groupBy(PAIR_COL)
        .agg(training_rows)
        .join(model, PAIR_COL, "anti")
    )
    status = F.when(F.col("training_rows") < MIN_ROWS, TOO_SHORT).otherwise(
        REPEATED_TIME
    )
    return skipped_pairs.withColumn("status", status)


def enforce_error_policy(skipped_pairs: DataFrame, on_error: OnError) -> None:
    """Raise ``UnfittableSeriesError`` if there are skipped pairs and ``on_error`` is abort."""
    if on_error not in get_args(OnError):
        raise ValueError(f"on_error must be 'skip' or 'abort', not {on_error!r}")
    if on_error == "abort" and (examples := skipped_pairs.take(_MAX_ERROR_EXAMPLES)):
        details = ", ".join(f"{row[PAIR_COL]!r} ({row.status})" for row in examples)
        raise UnfittableSeriesError(
            f"some series cannot be fitted, among them {details}"
        )
